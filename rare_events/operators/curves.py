"""Model evaluation across thresholds: ROC and precision curves, calibration and risk deciles.

Like `metrics`, these operators read `actual` and `score` and group their results by `group_cols`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    percentile_approx,
    posexplode,
    try_divide,
)

from rare_events.functions.numeric import bin_index, safe_divide
from rare_events.operators.metrics import (
    class_count_aggs,
    roc_auc_agg,
    counts_by_threshold,
)
from rare_events.operators.ordering import with_running_totals


def roc_curve(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one ROC point per distinct score. A rate is null if its class is absent."""
    return counts_by_threshold(scored_df, group_cols).select(
        *group_cols,
        col("score").alias("threshold"),
        col("running_positives").alias("true_positives"),
        col("running_negatives").alias("false_positives"),
        try_divide("running_positives", "total_positives").alias("true_positive_rate"),
        try_divide("running_negatives", "total_negatives").alias("false_positive_rate"),
    )


def average_precision(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Average the precision at each positive row's score, without interpolation."""
    true_positives = col("running_positives")
    precision = true_positives / (true_positives + col("running_negatives"))
    positives = F.sum("positives")
    n_rows = F.sum(col("positives") + col("negatives"))
    mean_precision = try_divide(F.sum(col("positives") * precision), positives)
    return (
        counts_by_threshold(scored_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            n_rows.alias("n_rows"),
            positives.alias("n_positive"),
            (positives / n_rows).alias("base_rate"),
            mean_precision.alias("average_precision"),
        )
    )


def approx_roc_auc(
    scored_df: DataFrame, group_cols: Sequence[str], quantiles: int = 500
) -> DataFrame:
    """Approximate ROC AUC from one mergeable quantile sketch per class, without sorting the rows.

    Each class is represented by its mid-quantiles, whose CDF error is at most 0.5/quantiles plus
    the sketch's 0.1/quantiles. The AUC error is therefore at most 1.2/quantiles, regardless of
    the score distribution or ties.
    """
    midpoints = expr(
        f"array({', '.join(f'{(i + 0.5) / quantiles}D' for i in range(quantiles))})"
    )
    sketches_df = scored_df.groupBy(*group_cols, "actual").agg(
        count("*").alias("size"),
        percentile_approx("score", midpoints, 10 * quantiles).alias("scores"),
    )
    class_size = col("size")
    counts_df = (
        sketches_df.withColumn("score", explode("scores"))
        .groupBy(*group_cols, "score")
        .agg(
            *class_count_aggs(),
            F.max(class_size * col("actual")).alias("n_positive"),
            F.max(class_size * (1 - col("actual"))).alias("n_negative"),
        )
    )
    score_window = Window.partitionBy(*group_cols).orderBy(desc("score"))
    return (
        counts_df.withColumn("running_positives", F.sum("positives").over(score_window))
        .groupBy(*group_cols)
        .agg(
            (F.max("n_positive") + F.max("n_negative")).alias("n_rows"),
            F.max("n_positive").alias("n_positive"),
            roc_auc_agg().alias("roc_auc"),
        )
    )


def threshold_sweep(
    scored_df: DataFrame, group_cols: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute confusion matrix counts and rates at each `threshold_percent`.

    Scores strictly above the threshold are predicted positive. Rows are pre-aggregated into bins
    between adjacent thresholds, so only the bin counts are exploded.
    """
    percents = sorted(percents)
    score_bin = bin_index(
        col("score"), [percent / 100 for percent in percents], inclusive=False
    )
    prediction = (col("passed") > col("position")).cast("int")
    tp = F.sum(prediction * col("positives"))
    fp = F.sum(prediction * col("negatives"))
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return (
        scored_df.groupBy(*group_cols, score_bin.alias("passed"))
        .agg(*class_count_aggs())
        .select("*", posexplode(lit(percents)).alias("position", "threshold_percent"))
        .groupBy(*group_cols, "threshold_percent")
        .agg(
            tp.alias("true_positives"),
            fp.alias("false_positives"),
            (positives - tp).alias("false_negatives"),
            (negatives - fp).alias("true_negatives"),
            safe_divide(tp + negatives - fp, positives + negatives).alias("accuracy"),
            safe_divide(tp, positives).alias("recall"),
            safe_divide(tp, tp + fp).alias("precision"),
            safe_divide(fp, negatives).alias("false_positive_rate"),
        )
    )


def threshold_for_recall(
    scored_df: DataFrame, group_cols: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Find the highest inclusive score threshold whose recall reaches each `target_percent`."""
    tp = col("running_positives")
    scaled_target = col("target_percent") * col("total_positives")
    return (
        counts_by_threshold(scored_df, group_cols)
        .filter(col("positives") > 0)
        .withColumn("target_percent", explode(lit(list(percents))))
        .filter(
            (100 * tp >= scaled_target)
            & (100 * (tp - col("positives")) < scaled_target)
        )
        .select(
            *group_cols,
            "target_percent",
            col("score").alias("threshold"),
            tp.alias("true_positives"),
            col("running_negatives").alias("false_positives"),
            safe_divide(tp, "total_positives").alias("recall"),
            safe_divide("running_negatives", "total_negatives").alias(
                "false_positive_rate"
            ),
        )
    )


def calibration_bins(
    scored_df: DataFrame, group_cols: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute the mean score, positive rate and mean squared error per equal-width score bin."""
    edges = [edge / bins for edge in range(1, bins)]
    score_bin = bin_index(col("score"), edges, inclusive=True)
    return scored_df.groupBy(*group_cols, score_bin.alias("score_bin")).agg(
        count("*").alias("n_rows"),
        F.sum("actual").alias("n_positive"),
        avg("score").alias("mean_score"),
        avg("actual").alias("positive_rate"),
        avg((col("score") - col("actual")) ** 2).alias("mean_squared_error"),
    )


def risk_deciles(
    scored_df: DataFrame, group_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Compute cumulative gain and lift per decile of descending score, breaking ties by `id_col`.

    Duplicates of a message are ranked as one row with a count, which is then split across the
    deciles that its rank range overlaps.
    """
    counts_df = scored_df.groupBy(*group_cols, "score", id_col, "actual").agg(
        count("*").alias("copies")
    )
    ranked_df = with_running_totals(
        counts_df, group_cols, [desc("score"), id_col, "actual"], ["copies"]
    )
    decile_range = expr(
        "sequence(10 * (running_copies - copies) div total_copies + 1,"
        " 10 * (running_copies - 1) div total_copies + 1)"
    )
    overlap = expr(
        "least(running_copies, (decile * total_copies + 9) div 10)"
        " - greatest(running_copies - copies, ((decile - 1) * total_copies + 9) div 10)"
    )
    deciles_df = (
        ranked_df.withColumn("decile", explode(decile_range))
        .withColumn("overlap", overlap)
        .filter(col("overlap") > 0)
        .groupBy(*group_cols, col("decile").cast("int").alias("decile"))
        .agg(
            F.sum("overlap").alias("n_rows"),
            F.sum(col("overlap") * col("actual")).alias("n_positive"),
            F.min("score").alias("min_score"),
        )
    )
    group_window = Window.partitionBy(*group_cols)
    total_positives = F.sum("n_positive").over(group_window)
    running_positives = F.sum("n_positive").over(group_window.orderBy("decile"))
    base_rate = total_positives / F.sum("n_rows").over(group_window)
    return deciles_df.select(
        "*",
        try_divide(running_positives, total_positives).alias("captured_share"),
        try_divide(col("n_positive") / col("n_rows"), base_rate).alias("lift"),
    )
