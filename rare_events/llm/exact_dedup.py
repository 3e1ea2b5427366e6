"""Exact deduplication using content-defined chunking, implemented entirely in Spark SQL.

Texts are split into chunks, and each distinct chunk is shuffled once per task to check for hash
collisions. A text is then represented by its recipe: the ordered list of its collision-free chunk
ids. Equal recipes imply equal texts, so full documents are never shuffled or sorted.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    shiftrightunsigned,
    sort_array,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from rare_events.llm.groups import with_group_aggregates
from rare_events.llm.text import (
    bind,
    column,
    lower_ascii,
    positions,
    slice_array,
    map_segments,
)
from rare_events.workspace import materialize


class ChunkingConfig(NamedTuple):
    """Chunking and hashing settings. These do not affect which duplicates are found."""

    # Average chunk size for long texts.
    mean_bytes: int = 2048
    # Width of the chunk hash. Collisions are resolved by comparing chunk bytes.
    hash_bits: int = 64


def content_defined_chunks(text: Column, mean_bytes: int) -> Column:
    """Split a text into one or more chunks that concatenate back to the original.

    Any line or sentence can end a chunk. Boundaries are chosen from its hash, with a probability
    that grows with its length, so an edit does not shift other boundaries. Very long sentences are
    split by length.
    """

    def build_chunks(sentences: Column) -> Column:
        def is_chunk_boundary(position: Column) -> Column:
            sentence = sentences[position - 1]
            is_hash_boundary = pmod(xxhash64(sentence), mean_bytes) < octet_length(
                sentence
            )
            return is_hash_boundary | (position == F.size(sentences))

        def concat_sentences(start: Column, size: Column) -> Column:
            return array_join(slice_array(sentences, start, size), "")

        return map_segments(
            F.filter(positions(sentences), is_chunk_boundary), concat_sentences
        )

    sentence_pattern = rf"(?s)(?=.)[^\n.]{{0,{mean_bytes}}}+[\n.]?|\A\z"
    return bind(regexp_extract_all(text, lit(sentence_pattern), 0), build_chunks)


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = lower_ascii,
    chunking: ChunkingConfig = ChunkingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `n_chunks` for each row.

    Rows with identical text after `normalise` form a duplicate group, and its largest id is kept.
    The digest of the normalised text is reported but is not used to identify these groups.

    Null and empty texts form one group, and long texts are compared in full. Repeated rows are each
    counted and get the same result. A null id is kept only if its group has no other id. Other
    input columns are not read, so their names cannot conflict.
    """
    if chunking.mean_bytes < 1 or not 1 <= chunking.hash_bits <= 64:
        raise ValueError("Chunks need at least one byte, and a hash from 1 to 64 bits.")
    text = normalise(coalesce(column(text_col), lit("")))
    texts_df = docs.select(column(id_col).alias("doc_id"), text.alias("text"))
    recipes_df = materialize(build_chunk_recipes(texts_df, chunking))
    groups_df = with_group_aggregates(
        recipes_df,
        "recipe",
        "doc_id",
        keep_id=(F.max, "doc_id"),
        group_size=(F.sum, "rows"),
    )
    return groups_df.withColumn("row", explode(sequence(lit(1), "rows"))).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("sha256")).alias("text_sha256"),
        F.size("recipe").alias("n_chunks"),
    )


def build_chunk_recipes(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return `sha256`, `recipe` and a `rows` count per distinct `doc_id` and non-null `text`.

    A chunk id consists of its hash and a `variant`: 0 if the hash has no collisions in the corpus,
    otherwise the chunk's 1-based rank in byte order among the colliding chunks.
    """
    hashed_df = docs.select("doc_id", "text", unhex(sha2("text", 256)).alias("sha256"))
    exploded = posexplode(content_defined_chunks(col("text"), chunking.mean_bytes))
    chunks_df = hashed_df.select(
        "doc_id", "sha256", exploded.alias("position", "chunk")
    ).withColumn("hash", shiftrightunsigned(xxhash64("chunk"), 64 - chunking.hash_bits))
    # Materialize so Spark knows the size. It is almost always empty, so the join avoids a shuffle.
    collisions_df = materialize(
        chunks_df.groupBy("hash")
        .agg(sort_array(collect_set("chunk")).alias("variants"))
        .filter(F.size("variants") > 1)
        .hint("rebalance")
    )
    variant = zeroifnull(array_position("variants", col("chunk"))).alias("variant")
    return (
        chunks_df.join(collisions_df, "hash", "left")
        .select("doc_id", "sha256", struct("position", "hash", variant).alias("step"))
        .groupBy("doc_id", "sha256")
        .agg(
            sort_array(collect_set("step")).alias("recipe"),
            count_if(col("step.position") == 0).alias("rows"),
        )
    )
