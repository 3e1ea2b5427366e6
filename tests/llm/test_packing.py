import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rare_events.llm import jobs, packing
from tests.llm import corpus


def reference_packing(lengths: list[int], capacity: int) -> list[list[int]]:
    pending = sorted(lengths, reverse=True)
    sequences = []
    while pending:
        sequence, skipped = [], []
        for length in pending:
            (sequence if sum(sequence) + length <= capacity else skipped).append(length)
        available = capacity - sum(sequence[:-1])
        pairs = [
            pair
            for pair in combinations(skipped, 2)
            if sequence[-1] < sum(pair) <= available
        ]
        if pairs and len(sequence) > 1:
            sequence[-1:] = max(pairs, key=lambda pair: (sum(pair), pair[1]))
        pending = sorted(
            (Counter(pending) - Counter(sequence)).elements(), reverse=True
        )
        sequences.append(sequence)
    return sequences


def pack_by_histogram(lengths: list[int], capacity: int) -> list[list[int]]:
    layouts = packing.best_two_fit(
        np.bincount(np.array(lengths, int), minlength=capacity + 1)
    )
    return [layout.lengths for layout in layouts for _ in range(layout.repeats)]


def reference_pieces(rows: list[tuple], capacity: int) -> Counter:
    pieces = Counter()
    for row, token_ids in zip(
        rows, corpus.token_ids(jobs.load_packing_vocabulary(), [row[1] for row in rows])
    ):
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            piece = token_ids[max(end - capacity, 0) : end]
            pieces[
                row[0],
                piece_index,
                end - len(piece),
                len(piece),
                zlib.crc32(np.array(piece, "<u4")),
            ] += 1
    return pieces


def validate_and_count_sequences(pieces: list, capacity: int) -> int:
    """Assert that the sequences have no gaps and fit within `capacity`, then return their count."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity and sorted(lengths) == list(
        range(len(lengths))
    )
    return len(lengths)


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.tuples(st.integers(1, 24), st.integers(1, 9)), max_size=10))
def test_histogram_packing_matches_sequential_reference(length_counts):
    lengths = [length for length, count in length_counts for _ in range(count)]
    assert pack_by_histogram(lengths, 24) == reference_packing(lengths, 24)


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    assert pack_by_histogram([5, 4, 4, 3, 2, 2], 10) == [[5, 3, 2], [4, 4, 2]]


def test_job_packs_all_tokens_efficiently(spark, medium_dir, documents):
    actual = jobs.packed_pieces(spark, medium_dir).collect()
    rows = [(doc["doc_id"], doc["text"]) for doc in documents]
    assert Counter(row[:5] for row in actual) == reference_pieces(rows, 1024)
    assert (
        validate_and_count_sequences(actual, 1024)
        <= 1.02 * sum(row.length for row in actual) / 1024
    )


def test_assembles_sequences_with_edge_cases_and_skewed_lengths(spark, as_on_a_cluster):
    rows = corpus.make_edge_case_rows() + [(doc_id, "a a a") for doc_id in range(300)]
    rows += [(400 + extra, "a" + " a" * (61 + extra)) for extra in range(3)]
    pieces_df = packing.tokenise_into_pieces(
        corpus.make_documents_df(spark, rows), jobs.load_packing_vocabulary(), 64
    )
    packed_df = packing.pack_pieces(
        pieces_df.selectExpr("*", "-1 AS offset", "'own' AS each"), 64
    )
    actual = packed_df.collect()
    assert Counter(
        (*row[:4], zlib.crc32(row.ids)) for row in actual
    ) == reference_pieces(rows, 64)
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(actual, 64) and {
        row.each for row in actual
    } == {"own"}
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )


def test_handles_empty_table_and_rejects_oversized_piece(spark):
    pieces_df = packing.tokenise_into_pieces(
        corpus.make_documents_df(spark, []), jobs.load_packing_vocabulary(), 8
    )
    assert packing.pack_pieces(pieces_df, 8).collect() == []
    with pytest.raises(Exception, match="from 1 to 8 tokens"):
        packing.pack_pieces(
            spark.range(1).selectExpr("id doc_id", "0 piece", "id + 9 length"), 8
        )
