from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from rare_events.llm import golay, jobs, simhash
from rare_events.llm.components import connected_components
from tests import support
from tests.llm import corpus


def reference_fingerprint(text: str | None) -> int:
    words = corpus.split_words(corpus.lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_component_roots(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component by comparing all pairs."""
    left, right = np.nonzero(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )
    labels = np.arange(len(fingerprints))
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, left, labels[right])
    return labels


def reference_components(rows: list[tuple]) -> Counter:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    fingerprints = np.array([reference_fingerprint(row[1]) for row in rows], np.uint64)
    roots = find_component_roots(fingerprints, 2)
    return Counter(
        (row[0], f"{fp:016x}", rows[root][0])
        for row, fp, root in zip(rows, fingerprints, roots)
    )


def test_golay_code_is_perfect():
    input_indices, codeword_indices = golay.GolayDecoder().nearby(
        np.arange(2**11, dtype=np.uint64)
    )
    assert Counter(np.bincount(input_indices).tolist()) == {1: 1 + 23 + 253, 6: 1771}
    assert codeword_indices.max() < 2**12


@pytest.mark.parametrize("distance, centres", [(0, 1), (1, 40), (2, 40), (3, 3)])
def test_hamming_neighbours_share_a_bucket_key(distance, centres):
    decoder = golay.GolayDecoder()
    key_schemes = golay.select_key_schemes(distance)
    flip_masks = golay.bit_flip_masks(2**64 - 1, distance)
    for centre in np.random.default_rng(distance).integers(
        2**64, size=centres, dtype=np.uint64
    ):
        keys, fingerprints = map(
            np.concatenate, zip(*decoder.keys(centre ^ flip_masks, key_schemes))
        )
        assert len(
            set(fingerprints[np.isin(keys, keys[fingerprints == centre])])
        ) == len(flip_masks)


def test_edges_preserve_components_for_chains_and_skewed_buckets(
    spark, as_on_a_cluster
):
    rng = np.random.default_rng(0)
    base_fingerprints = rng.integers(2**64, size=300, dtype=np.uint64)
    flip_masks = np.bitwise_or(
        *(np.uint64(1) << rng.integers(64, size=(2, 40), dtype=np.uint64))
    )
    chain = base_fingerprints[0] ^ np.bitwise_xor.accumulate(flip_masks)
    skewed_bucket = rng.choice(golay.bit_flip_masks(2**22 - 1, 3), 2500)
    skewed_bucket |= rng.integers(2**11, size=2500, dtype=np.uint64) << 22 | 1 << 63
    nodes = np.unique(
        np.concatenate([base_fingerprints, chain, skewed_bucket]).view(np.int64)
    )
    with support.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "700"}
    ):
        edges_df = simhash.build_similarity_edges(
            spark.createDataFrame(pa.table({"node": nodes})), 2
        )
        actual = connected_components(edges_df).collect()
    expected = zip(nodes, nodes[find_component_roots(nodes.view(np.uint64), 2)])
    assert sorted(actual) == [(node, root) for node, root in expected if node != root]
    assert len(actual) > 60


def test_job_matches_brute_force_reference(spark, medium_dir, documents):
    expected = reference_components([(doc["doc_id"], doc["text"]) for doc in documents])
    assert (
        Counter(map(tuple, jobs.near_copies(spark, medium_dir).collect())) == expected
    )


def test_edge_case_rows_and_large_duplicate_cluster(spark):
    text = corpus.generate_text("base", 3000)
    rows = corpus.make_edge_case_rows() + [
        (doc_id, f"{text} {doc_id % 20}") for doc_id in range(100)
    ]
    rows += [(200, "A b"), (201, "a\tB "), (202, "a b c d")]
    docs_df = corpus.make_documents_df(spark, rows)
    expected = reference_components(rows)
    assert (
        Counter(map(tuple, simhash.find_near_duplicates(docs_df).collect())) == expected
    )

    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    id_counts = Counter(row.doc_id for row in deduplicated_df.collect())
    assert deduplicated_df.columns == docs_df.columns
    # Two distinct texts share doc_id 908, so deduplication keeps one row for each.
    assert id_counts == Counter({root_id for _, _, root_id in expected}) + Counter(
        [908]
    )


def test_empty_table(spark):
    assert (
        simhash.drop_near_duplicates(corpus.make_documents_df(spark, [])).collect()
        == []
    )
