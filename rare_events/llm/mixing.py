"""Mix sources to target weights and distribute the result over shuffled shards. Spark SQL only.

1. Each source gets a target word count, based on its weight and an epoch limit.
2. Its documents form a stream, repeated as needed and truncated at the target. The stream is split
   into blocks, and the block count is the source's exact quota.
3. A tree of multivariate hypergeometric draws splits the quotas among the shards.
4. Each shard takes its own range of every source's permuted blocks and shuffles them locally.

Planning shuffles only ids and sizes. No step sorts or collects an entire source.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    arrays_zip,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    explode,
    get,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from rare_events.llm.groups import look_up, uniform_draw, with_offsets
from rare_events.llm.hypergeometric import allocate_shard_quotas
from rare_events.llm.text import column, document_key, word_count
from rare_events.workspace import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# A prime larger than any quota, so multiplying by it modulo the quota is a permutation.
_STRIDE = 2**61 - 1


class MixConfig(NamedTuple):
    """Size and sharding settings for a data mix."""

    # Word count of the mix, as a fraction of the corpus word count.
    share: float = 1.0
    # Rounded up, this is the maximum number of times a document is sampled.
    max_epochs: float = 3.0
    block_words: int = 2048
    shard_words: int = 1_000_000
    seed: int = 0


class MixPlan(NamedTuple):
    """The sampling plan for a data mix. Both DataFrames identify a document by its `key`."""

    # One row per document: `size`, `rows`, and its source's `source_size` and `target`.
    documents: DataFrame
    # One row per document occurrence: `epoch`, `shard`, and zero-based `position` in the shard.
    schedule: DataFrame


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    config: MixConfig = MixConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Build a deterministic plan of how often, and where, each document appears.

    `weights` maps sources to weights, and unlisted sources get 0. A list is instead assigned
    round-robin to the sources in code point order. Targets are capped at the epoch limit, and the
    excess is redistributed by weight. A source's sampled word count is within half a document of
    its target.

    Null is a separate source that sorts last. A null id is treated like any other id. Null and
    empty texts have size 0 and are excluded, and long texts are never truncated. Rows with the same
    id, text and source are all counted and are sampled together. Other columns are not read.
    """
    if min(config.share, config.max_epochs) < 0:
        raise ValueError("The share and the epochs cannot be negative.")
    if not 1 <= config.block_words <= config.shard_words:
        raise ValueError(
            "A block needs at least one word, and a shard at least one block."
        )
    doc_sizes = docs.select(
        _join_key(id_col, text_col, source_col).alias("key"),
        struct(column(source_col).cast("string").alias("name")).alias("source"),
        word_count(column(text_col)).alias("size"),
    )
    unique_docs = materialize(
        doc_sizes.groupBy("key", "source", "size").agg(count("*").alias("rows"))
    )
    sources = materialize(_compute_source_targets(unique_docs, weights, config))
    documents = materialize(
        _assign_stream_offsets(look_up(unique_docs, sources, "source", "key"), config)
    )
    return MixPlan(
        documents,
        _schedule_documents(
            documents, _assign_blocks_to_shards(sources, config), config
        ),
    )


def build_mix_report(plan: MixPlan) -> DataFrame:
    """Report each row's size, source size and target, words `taken` and shard positions."""
    placements = sort_array(collect_list(struct("shard", "position"))).alias("places")
    return (
        plan.documents.join(plan.schedule.groupBy("key").agg(placements), "key", "left")
        .withColumn("row", explode(sequence(lit(1), "rows")))
        .select(
            col("key.id").alias("doc_id"),
            "size",
            "source_size",
            "target",
            (col("size") * zeroifnull(array_size("places"))).alias("taken"),
            col("source.name").alias("source"),
            "places",
        )
    )


def apply_mix_plan(
    docs: DataFrame,
    plan: MixPlan,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    shard_col: str | None = None,
) -> DataFrame:
    """Return one full row per planned occurrence, partitioned by shard and sorted by position.

    `shard_col` adds or replaces a column with the shard number. No other column name can collide.
    """
    payload = struct(*(column(name) for name in docs.columns if name != shard_col))
    keyed_docs = docs.select(
        _join_key(id_col, text_col, source_col).alias("key"), payload.alias("row")
    )
    return (
        keyed_docs.join(plan.schedule, "key")
        .repartition("shard")
        .sortWithinPartitions("shard", "position")
        .select("row.*", *([col("shard").alias(shard_col)] if shard_col else []))
    )


def _join_key(*col_names: str) -> Column:
    return document_key(*map(column, col_names))


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("There must be weights, and none may be negative.")
    weight_array = lit([float(value) for value in values])
    if not isinstance(weights, Mapping):
        return weight_array[col("number") % len(values)]
    names = array(*(struct(lit(name).cast("string").alias("name")) for name in weights))
    return zeroifnull(
        get(weight_array, array_position(names, col("source")).cast("int") - 1)
    )


def _compute_source_targets(
    unique_docs: DataFrame, weights: Weights, config: MixConfig
) -> DataFrame:
    """Compute each source's `number`, `source_size`, `target` and block `quota`.

    Uses water-filling: sources saturate in order of their limit-to-weight ratio. Assuming that all
    earlier sources are saturated gives each source a candidate level, the remaining words per unit
    of remaining weight. The highest candidate is the actual level.
    """
    limit = col("source_size") * float(config.max_epochs)
    weight = col("weight")
    global_window = Window.partitionBy()
    fill_window = global_window.orderBy(
        try_divide(limit, weight).asc_nulls_last(), "number"
    )
    total_words = F.sum("source_size").over(global_window) * float(config.share)
    remaining_words = total_words - (F.sum(limit).over(fill_window) - limit)
    remaining_weight = F.sum(weight).over(global_window) - (
        F.sum(weight).over(fill_window) - weight
    )
    name_window = global_window.orderBy(col("source.name").asc_nulls_last())
    return (
        unique_docs.groupBy("source")
        .agg(F.sum(col("size") * col("rows")).alias("source_size"))
        .withColumn("number", row_number().over(name_window) - 1)
        .withColumn("weight", _source_weight(weights))
        .withColumn(
            "level",
            when(weight > 0, try_divide(remaining_words, remaining_weight)).otherwise(
                0.0
            ),
        )
        .withColumn("target", least(limit, weight * F.max("level").over(global_window)))
        .withColumn("quota", ceil(col("target") / config.block_words))
        .drop("weight", "level")
    )


def _assign_stream_offsets(unique_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add each document's `offset` in its source's stream and the number of `epochs` it appears in.

    A document longer than a block is placed at the front with probability equal to the fraction of
    the final, partial epoch, and otherwise at the back. The stream therefore ends among short
    documents, close to its target.
    """
    num_words = col("size") * col("rows")
    draw = uniform_draw(lit(config.seed), "key")
    epoch_fraction = try_divide("target", "source_size") % 1
    segment = (
        when(num_words <= config.block_words, 1)
        .when(draw < epoch_fraction, 0)
        .otherwise(2)
    )
    doc_offsets = with_offsets(
        unique_docs, "number", (segment + draw) / 3, col("key"), num_words
    )
    remaining = col("target") - col("offset") - num_words / 2
    epochs = when(
        (num_words > 0) & (remaining > 0), ceil(remaining / col("source_size"))
    ).otherwise(0)
    return doc_offsets.withColumn("epochs", epochs)


def _assign_blocks_to_shards(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Assign a `shard` to every `block` of every source `number`."""
    total_blocks = sources.agg(zeroifnull(F.sum("quota"))).first()[0]
    num_shards = max(
        1, math.ceil(total_blocks * config.block_words / config.shard_words)
    )
    root_quotas = sources.agg(
        sort_array(collect_list(struct("number", "quota")))["quota"].alias("quotas")
    )
    block_ranges = allocate_shard_quotas(
        root_quotas, total_blocks, num_shards, config.seed
    ).select("shard", posexplode(arrays_zip("quotas", "firsts")).alias("number", "run"))
    block_indices = sequence("run.firsts", col("run.firsts") + col("run.quotas") - 1)
    shift = xxhash64(lit(config.seed), "number")
    permuted = pmod(col("turn").cast("decimal(18)") * _STRIDE + shift, "quota").cast(
        "long"
    )
    return (
        block_ranges.filter(col("run.quotas") > 0)
        .join(sources.select("number", "quota"), "number")
        .withColumn("turn", explode(block_indices))
        .select("number", permuted.alias("block"), "shard")
    )


def _schedule_documents(
    documents: DataFrame, blocks: DataFrame, config: MixConfig
) -> DataFrame:
    """Assign each document occurrence to the shard of the block it starts in."""
    start = col("epoch") * col("source_size") + col("offset")
    sort_key = xxhash64(lit(config.seed), "key", "epoch")
    shard_window = Window.partitionBy("shard").orderBy(sort_key, "key", "epoch")
    return (
        documents.filter(col("epochs") > 0)
        .withColumn("epoch", explode(sequence(lit(0), col("epochs") - 1)))
        .withColumn("block", call_function("div", start, lit(config.block_words)))
        .join(blocks, ["number", "block"])
        .select(
            "key",
            "epoch",
            "shard",
            (row_number().over(shard_window) - 1).alias("position"),
        )
    )
