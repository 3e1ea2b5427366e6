"""Corpus-wide deduplication of line blocks using content-defined chunking.

A rolling hash is computed over each text's line hashes, with chunk boundaries at its local minima.
A boundary depends only on nearby lines, so a duplicate block is split the same way wherever it
appears. Chunks are counted by hash. Only those with a duplicate hash are fetched and compared byte
by byte, and the first occurrence of each is kept.

A short block may contain no complete chunk, and the chunks at a block's edges can include unrelated
lines. To cover these cases, passages (minimal line spans above a word count) are also chunks.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    inline,
    lit,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rare_events.llm.groups import with_group_aggregates
from rare_events.llm.text import (
    WORD_PATTERN,
    bind,
    column,
    document_key,
    positions,
    slice_array,
    map_segments,
)
from rare_events.workspace import materialize


class ChunkingConfig(NamedTuple):
    """Chunking parameters. Content-defined chunks average three lines, with a minimum of two."""

    # Rolling hash window size, in lines.
    window: int = 2
    # A passage is a minimal line span with more than this many words. None disables passages.
    passage_words: int | None = 50
    # Chunk hash width. Fewer bits cause more comparisons but never change the result.
    hash_bits: int = 64


def remove_duplicate_chunks(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    removed_col: str | None = None,
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove the lines of duplicate chunks from each text, keeping the first occurrence.

    Occurrences are ordered by id (nulls last), then line, so duplicates within a text are removed
    too. Regardless of chunk boundaries, no line span of more than `passage_words` words remains
    intact in a duplicate block. Blank chunks, isolated short duplicate lines and the first
    occurrence of every line are kept.

    Null and empty texts are unchanged, and long texts are not truncated. Rows with the same id and
    text are treated as one document and get the same result.

    `removed_col` adds or replaces a column of 1-based removed line numbers. Other columns pass
    through regardless of name. `drop_emptied` drops rows whose words were all removed.
    """
    if chunking.window < 1 or not 1 <= chunking.hash_bits <= 64:
        raise ValueError(
            "The window needs at least one line, and a hash from 1 to 64 bits."
        )
    if (chunking.passage_words or 0) < 0:
        raise ValueError("The words of a passage cannot be negative.")
    other_cols = [name for name in docs.columns if name not in (text_col, removed_col)]
    keyed = docs.select(
        document_key(column(id_col), column(text_col)).alias("key"),
        column(text_col).alias("text"),
        struct(*(column(name) for name in other_cols if name != id_col)).alias(
            "others"
        ),
    )
    cleaned = keyed.join(
        _find_duplicate_lines(keyed.drop("others"), chunking), "key", "left"
    ).withColumn("text", coalesce(_remove_lines(col("text"), col("removed")), "text"))
    if drop_emptied:
        cleaned = cleaned.filter(
            col("removed").isNull() | col("text").rlike(WORD_PATTERN)
        )

    output_cols = {name: col("others")[name] for name in docs.columns}
    output_cols |= {id_col: col("key.id"), text_col: col("text")}
    if removed_col:
        output_cols[removed_col] = coalesce("removed", array().cast("array<int>"))
    return cleaned.select(*(value.alias(name) for name, value in output_cols.items()))


def line_chunks(lines: Column, chunking: ChunkingConfig = ChunkingConfig()) -> Column:
    """Return the distinct chunks of `lines` as structs of `first` line (1-based) and `size`."""

    def build_chunks(bound_lines: Column) -> Column:
        hashes = transform(bound_lines, lambda line: xxhash64(line))
        rolling = bind(
            hashes, lambda bound_hashes: _rolling_hashes(bound_hashes, chunking.window)
        )
        segments = map_segments(bind(rolling, _local_minima), _chunk)
        blocks = F.filter(segments, lambda block: block["size"] > 1)
        if chunking.passage_words is None:
            return blocks
        span_lengths = _min_span_lengths(bound_lines, chunking.passage_words)
        return _deduplicate_chunks(concat(blocks, _shortest_spans(span_lengths)))

    return bind(lines, build_chunks)


def _chunk(first: Column, size: Column) -> Column:
    return struct(first.alias("first"), size.alias("size"))


def _min_span_lengths(lines: Column, word_threshold: int) -> Column:
    """For each start line, return the number of lines needed to exceed `word_threshold` words.

    The length is 0 if the line is blank or too few words remain.
    """
    pattern = rf"(?dm)^(?=([^\S\n]*+(?:\S++\s++){{{word_threshold}}}+\S)|).*+"
    matches = regexp_extract_all(array_join(lines, "\n"), lit(pattern))
    return transform(
        matches,
        lambda match: when(match == "", 0).otherwise(F.size(split(match, "\n"))),
    )


def _shortest_spans(span_lengths: Column) -> Column:
    """Return the shortest span for each end line."""

    def keep_shortest(spans: Column) -> Column:
        def is_shortest(span: Column, index: Column) -> Column:
            next_span = get(spans, index + 1)
            return ~(next_span["first"] + next_span["size"]).eqNullSafe(
                span["first"] + span["size"]
            )

        return F.filter(spans, is_shortest)

    candidate_spans = transform(
        span_lengths, lambda size, index: _chunk(index + 1, size)
    )
    return bind(F.filter(candidate_spans, lambda span: span["size"] > 0), keep_shortest)


def _deduplicate_chunks(chunks: Column) -> Column:
    """Deduplicate chunks by sorting, since `array_distinct` is quadratic on structs."""
    return bind(
        sort_array(chunks),
        lambda arr: F.filter(
            arr, lambda chunk, index: ~chunk.eqNullSafe(get(arr, index - 1))
        ),
    )


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash of the window centred on the boundary after each line."""

    def rotate_hash(index: Column, shift: int) -> Column:
        line_hash = coalesce(get(hashes, index + window // 2 - shift), lit(0))
        return shiftleft(line_hash, shift).bitwiseOR(
            shiftrightunsigned(line_hash, 64 - shift)
        )

    def hash_window(_: Column, index: Column) -> Column:
        terms = (rotate_hash(index, shift) for shift in range(window))
        return reduce(lambda left, right: left.bitwiseXOR(right), terms)

    return transform(hashes, hash_window)


def _local_minima(rolling: Column) -> Column:
    """Return each chunk's last line number, never isolating the text's first or last line."""
    last = F.size(rolling)

    def is_chunk_end(line: Column) -> Column:
        left, current, right = (get(rolling, line + offset) for offset in (-2, -1, 0))
        return (line == last) | (
            line.between(2, last - 2) & (current < left) & (current <= right)
        )

    return F.filter(positions(rolling), is_chunk_end)


def _with_contents(lines: Column, chunks: Column) -> Column:
    def attach_content(chunk: Column) -> Column:
        content = array_join(slice_array(lines, chunk["first"], chunk["size"]), "\n")
        return struct(chunk.alias("chunk"), content.alias("content"))

    return transform(chunks, attach_content)


def _find_duplicate_lines(texts: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return the sorted `removed` line numbers for each `key` that has lines to remove."""
    lines = split("text", "\n")
    location = struct("key", "chunk")
    contents = bind(lines, lambda arr: _with_contents(arr, line_chunks(arr, chunking)))
    content_hash = shiftrightunsigned(xxhash64("content"), 64 - chunking.hash_bits)
    hashed = materialize(
        texts.select("key", inline(contents))
        .filter(col("content").rlike(WORD_PATTERN))
        .select("key", "chunk", content_hash.alias("hash"))
    )
    counted = with_group_aggregates(hashed, "hash", location, copies=(F.sum, lit(1)))
    candidates = materialize(counted.filter(col("copies") > 1).select("key", "chunk"))

    # Group by content to compare bytes; partial aggregation shuffles a hot chunk once per task.
    candidates_by_key = candidates.groupBy("key").agg(
        collect_set("chunk").alias("chunks")
    )
    first_occurrences = (
        texts.join(candidates_by_key, "key")
        .select(
            "key", inline(bind(lines, lambda arr: _with_contents(arr, col("chunks"))))
        )
        .groupBy("content")
        .agg(F.min(location).alias("place"))
        .select("place.*")
    )
    line_nums = sequence("chunk.first", col("chunk.first") + col("chunk.size") - 1)
    return (
        candidates.join(first_occurrences, ["key", "chunk"], "left_anti")
        .groupBy("key")
        .agg(
            sort_array(array_distinct(flatten(collect_set(line_nums)))).alias("removed")
        )
    )


def _remove_lines(text: Column, line_nums: Column) -> Column:
    """Remove the given 1-based lines from the text. Return null if `line_nums` is null."""

    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(positions(lines), line_nums), lambda num: lines[num - 1]
        )

    return when(
        line_nums.isNotNull(), array_join(bind(split(text, "\n"), filter_lines), "\n")
    )
