"""Bootstrap confidence intervals for recall and ROC AUC without copying rows for each resample.

In a Poisson bootstrap each row has a Poisson(1) weight, so m interchangeable rows have a combined
Poisson(m) weight. All negatives between two adjacent positive scores are interchangeable for both
metrics, so only one ROC step per distinct positive score needs to be resampled.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    lit,
    percentile,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from rare_events.functions.numeric import DECISION_THRESHOLD
from rare_events.operators.metrics import counts_by_threshold

STEPS_PER_TASK = 5_000


def bootstrap_intervals(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    n_resamples: int,
    seed: int,
    steps_per_task: int = STEPS_PER_TASK,
) -> DataFrame:
    """Return the exact `estimate` and a 95% confidence interval per group and `metric`.

    Groups and resamples that lack a class are skipped. Sampling depends only on the seed and scores.
    """
    chunks_df = _resample_chunks(
        _build_score_steps(scored_df, group_cols),
        group_cols,
        n_resamples,
        seed,
        steps_per_task,
    )
    preceding_window = (
        Window.partitionBy(*group_cols, "resample")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cross_chunk_pairs = zeroifnull(F.sum("positives").over(preceding_window)) * col(
        "negatives"
    )
    total_pairs = F.sum("positives") * F.sum("negatives")
    metrics_df = (
        chunks_df.withColumn("won", col("won") + cross_chunk_pairs)
        .groupBy(*group_cols, "resample")
        .agg(
            try_divide(F.sum("caught"), F.sum("positives")).alias("recall"),
            try_divide(F.sum("won"), total_pairs).alias("roc_auc"),
        )
        .filter(col("roc_auc").isNotNull())
        .unpivot([*group_cols, "resample"], ["recall", "roc_auc"], "metric", "value")
    )
    estimate = F.max(when(col("resample") == 0, col("value")))
    resampled_value = when(col("resample") > 0, col("value"))
    return metrics_df.groupBy(*group_cols, "metric").agg(
        estimate.alias("estimate"),
        percentile(resampled_value, 0.025).alias("interval_low"),
        percentile(resampled_value, 0.975).alias("interval_high"),
    )


def _build_score_steps(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """For each positive score, count positives, tied negatives and negatives down to the next."""
    positives = col("positives")
    negatives = col("negatives")
    return (
        counts_by_threshold(scored_df, group_cols)
        .filter((col("total_positives") > 0) & (col("total_negatives") > 0))
        .groupBy(*group_cols, col("running_positives").alias("step"))
        .agg(
            F.sum(positives).alias("positives"),
            F.sum(when(positives > 0, negatives).otherwise(0)).alias("tied"),
            F.sum(when(positives == 0, negatives).otherwise(0)).alias("below"),
            bool_or((positives > 0) & (col("score") > DECISION_THRESHOLD)).alias(
                "flagged"
            ),
        )
    )


def _resample_chunks(
    steps_df: DataFrame,
    group_cols: Sequence[str],
    n_resamples: int,
    seed: int,
    steps_per_task: int,
) -> DataFrame:
    """Return totals per resample and chunk of consecutive steps. Resample 0 is the original data."""

    def resample_chunk(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("step")
        rng = np.random.default_rng(chunk["seed"][0].as_py() % 2**64)
        positives, tied, below = (
            np.vstack([counts, rng.poisson(counts, (n_resamples, len(counts)))]).astype(
                float
            )
            for counts in (
                chunk[name].to_numpy() for name in ("positives", "tied", "below")
            )
        )
        running_positives = positives.cumsum(axis=1)
        group_keys = chunk.select([*group_cols, "chunk"]).take([0] * (n_resamples + 1))
        totals = {
            "resample": np.arange(n_resamples + 1),
            "positives": positives.sum(axis=1),
            "negatives": (tied + below).sum(axis=1),
            "caught": positives @ chunk["flagged"].to_numpy(),
            "won": (running_positives * (tied + below) - positives * tied / 2).sum(
                axis=1
            ),
        }
        return pa.table(dict(zip(group_keys.column_names, group_keys.columns)) | totals)

    chunked_df = steps_df.withColumn(
        "chunk", expr(f"step div {steps_per_task}")
    ).withColumn("seed", xxhash64(lit(seed), "chunk", *group_cols))
    schema = (
        chunked_df.select(*group_cols, "chunk")
        .schema.toNullable()
        .add("resample", "long")
    )
    for name in ("positives", "negatives", "caught", "won"):
        schema = schema.add(name, "double")
    return chunked_df.groupBy(*group_cols, "chunk").applyInArrow(resample_chunk, schema)
