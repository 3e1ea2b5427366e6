"""Bounded, deterministic sampling of labelled texts for classifier training."""

import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, xxhash64

from rare_events.llm import arrays
from rare_events.llm.text import column, sanitise_utf8
from rare_events.operators.ordering import top_k_per_group
from rare_events.workspace import materialize


class SampleLimits(NamedTuple):
    """Size limits for the training sample. `texts` and `characters` apply per stratum."""

    texts: int
    characters: int
    strata: int


def sample_examples(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits, id_col: str, text_col: str
) -> DataFrame:
    """Sample full texts with their `label`, `stratum` and deterministic random rank (`turn`).

    `labels` has the columns `id`, `label` and `stratum`. Ids are sampled first so that only sampled
    texts are shuffled. Rows with a null id or label are skipped, as are texts that are empty or
    exceed the character limit on their own. Rows that share an id are deduplicated to the text that
    sorts first, and each task shuffles at most one of them.
    """
    order_by = [xxhash64("id"), "id", "label"]
    ranked_df = top_k_per_group(
        labels.dropna(), ["stratum"], order_by, "turn", limits.texts
    )
    sampled_df = materialize(
        ranked_df.groupBy(labels.columns).agg(F.min("turn").alias("turn"))
    )
    if sampled_df.filter(col("turn") == 1).count() > limits.strata:
        raise ValueError(f"Found more than {limits.strata:,} classes to learn.")

    texts_df = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    valid_df = (
        texts_df.join(broadcast(sampled_df), "id")
        .select("stratum", "turn", "label", sanitise_utf8(col("text")).alias("text"))
        .filter(length("text").between(1, limits.characters))
    )
    cumulative_window = Window.partitionBy("stratum").orderBy("turn")
    return (
        top_k_per_group(valid_df, ["stratum", "turn"], ["text"], "version", 1)
        .drop("version")
        .withColumn("used", F.sum(length("text")).over(cumulative_window))
        .filter(col("used") <= limits.characters)
    )


def fit_on_executor(
    examples: DataFrame, fit: Callable[[pa.Array, list], tuple]
) -> tuple:
    """Run `fit(texts, labels)` in a single task so that only its result reaches the driver."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [pa.array([], pa.string())], []
        for batch in batches:
            texts.append(batch["text"].cast(pa.string()))
            labels += batch["label"].to_pylist()
        yield pa.record_batch(
            {"fitted": [pickle.dumps(fit(pa.concat_arrays(texts), labels))]}
        )
        arrays.release_memory()

    sorted_df = examples.repartition(1).sortWithinPartitions("turn", "stratum")
    rows = (
        sorted_df.select("text", "label")
        .mapInArrow(fit_partition, "fitted binary")
        .collect()
    )
    # Spark launches no task for an empty sample, so fit on the driver in that case.
    return pickle.loads(rows[0].fitted) if rows else fit(pa.array([], pa.string()), [])
