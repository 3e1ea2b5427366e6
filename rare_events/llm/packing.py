"""Pack documents into training sequences using best-two-fit (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so the whole corpus is packed as one bin-packing problem
over the histogram of piece lengths, whose row count is at most the sequence capacity. That gives a
short list of sequence layouts with repeat counts, and each piece is assigned a slot by its rank
among pieces of the same length. Packing efficiency is therefore independent of the executor count.
"""

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    raise_error,
    sort_array,
    struct,
    transform,
    when,
)

from rare_events.frames import create_local_dataframe
from rare_events.llm.groups import uniform_draw, with_offsets
from rare_events.llm.text import column, sanitise_utf8
from rare_events.llm.tokenization import Vocabulary, ids_to_binary, make_encoder_getter
from rare_events.workspace import materialize

_PLACEMENT_COLUMNS = ("sequence_id", "offset")
_SLOT_RANGE_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, each int, start int"


class PackingLayout(NamedTuple):
    """A pattern of piece `lengths` shared by `repeats` sequences."""

    lengths: list[int]
    repeats: int


def tokenise_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise full texts into rows of `doc_id`, `piece`, `start`, `length` and binary `ids`.

    Only documents longer than `capacity` are split, and only the first piece may be shorter than
    `capacity`. A null or empty text yields just the end token. Every row is a document, including
    duplicates and rows with a null id. Other columns are not read, so their names cannot collide.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    get_encoder = make_encoder_getter(docs.sparkSession, vocabulary)

    def tokenise_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, doc_lengths in get_encoder().batches(batches):
            piece_counts = -(-doc_lengths // capacity)
            doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_index = (
                np.arange(len(doc_index))
                - (piece_counts.cumsum() - piece_counts)[doc_index]
            )
            end = (
                doc_lengths[doc_index]
                - (piece_counts[doc_index] - 1 - piece_index) * capacity
            )
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": ids_to_binary(token_ids, length),
                }
            )

    texts = docs.select(
        column(id_col).alias("doc_id"), sanitise_utf8(column(text_col)).alias("text")
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        tokenise_and_split,
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a `sequence_id` and contiguous `offset` to each row of `doc_id`, `piece` and `length`.

    Sequence ids are consecutive from 0. Pieces of equal length are assigned in a deterministic
    pseudorandom order, and duplicate rows each get a slot. Other columns pass through, but existing
    `sequence_id` and `offset` columns are replaced. A length that is null or outside 1 to
    `capacity` raises an error.
    """
    passthrough_cols = [
        name for name in pieces.columns if name not in _PLACEMENT_COLUMNS
    ]
    length = col("length").cast("long")
    length_error = raise_error(lit(f"A piece must have from 1 to {capacity} tokens."))
    validated = materialize(
        pieces.select(
            when(length.between(1, capacity), length)
            .otherwise(length_error)
            .alias("length"),
            struct(*map(column, passthrough_cols)).alias("row"),
        )
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for piece_length, count in validated.groupBy("length").count().collect():
        histogram[piece_length] = count
    slots = create_local_dataframe(
        pieces.sparkSession,
        _iter_slot_ranges(best_two_fit(histogram)),
        _SLOT_RANGE_SCHEMA,
    )

    piece_key = struct("row.doc_id", "row.piece")
    ranked = with_offsets(
        validated, "length", uniform_draw(piece_key), piece_key, lit(1)
    )
    rank = col("offset")
    slot_index = col("offset") - col("first_rank")
    # Every layout nearly exhausts some length, so the broadcast table grows only with the capacity.
    return (
        ranked.join(broadcast(slots), "length")
        .filter((slot_index >= 0) & (rank < col("end_rank")))
        .select(
            "row.*",
            (col("first_sequence") + call_function("div", slot_index, "each")).alias(
                "sequence_id"
            ),
            (col("start") + slot_index % col("each") * col("length")).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with binary `ids` and the document boundaries in `pieces`."""
    parts = collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    return (
        packed.groupBy("sequence_id")
        .agg(sort_array(parts).alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def best_two_fit(counts: np.ndarray) -> Iterator[PackingLayout]:
    """Pack `counts[n]` pieces of each length n into sequences of `len(counts) - 1` tokens.

    A sequence is filled greedily, longest piece first. Its smallest piece, unless it is the only
    one, is then replaced by the best-fitting pair of unpacked pieces, if that wastes less space.
    The layout is repeated as many times as packing one sequence at a time would repeat it.
    """
    available = counts.copy()
    capacity = len(counts) - 1
    while available.any():
        lengths, remaining = _fill_greedily(available, capacity)
        if len(lengths) > 1:
            pair = _find_best_pair(remaining, capacity - sum(lengths[:-1]))
            if sum(pair) > lengths[-1]:
                lengths[-1:] = pair
        used_lengths, used_counts = np.unique(lengths, return_counts=True)
        repeats = 1 + int(
            (
                np.minimum(
                    remaining[used_lengths], available[used_lengths] - used_counts
                )
                // used_counts
            ).min()
        )
        available[used_lengths] -= repeats * used_counts
        yield PackingLayout(lengths, repeats)


def _fill_greedily(
    available: np.ndarray, free_space: int
) -> tuple[list[int], np.ndarray]:
    """Fill `free_space` greedily and return the selected lengths and the remaining piece counts."""
    lengths, remaining = [], available.copy()
    while len(candidates := np.flatnonzero(remaining[: free_space + 1])):
        length = int(candidates[-1])
        count = min(free_space // length, int(remaining[length]))
        lengths += [length] * count
        remaining[length] -= count
        free_space -= length * count
    return lengths, remaining


def _find_best_pair(available: np.ndarray, free_space: int) -> list[int]:
    """Return the best-fitting pair of lengths, or [] if none fits. Ties go to the most balanced."""
    lengths = np.flatnonzero(available[: free_space + 1])
    smaller = lengths[2 * lengths <= free_space][::-1]
    larger = lengths[np.searchsorted(lengths, free_space - smaller, "right") - 1]
    sums = np.where((larger > smaller) | (available[smaller] > 1), smaller + larger, 0)
    return (
        [int(candidates[sums.argmax()]) for candidates in (larger, smaller)]
        if sums.any()
        else []
    )


def _iter_slot_ranges(layouts: Iterator[PackingLayout]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range, first sequence, pieces per sequence and offset by layout and length."""
    next_rank, sequence_id = {}, 0
    for lengths, repeats in layouts:
        start = 0
        for length, group in groupby(lengths):
            per_sequence = len(list(group))
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + per_sequence * repeats
            yield length, first_rank, next_rank[
                length
            ], sequence_id, per_sequence, start
            start += per_sequence * length
        sequence_id += repeats
