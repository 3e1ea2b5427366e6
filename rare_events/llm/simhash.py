"""Near-duplicate detection using SimHash (Charikar, 2002) and Golay-code bucket keys.

Fingerprints are deduplicated first, so exact duplicates add no matching cost. Each distinct
fingerprint gets bucket keys such that any two within the maximum Hamming distance share a key.
Candidates with the same key are verified by their exact distance, and each task emits only a
spanning forest of its matches, never all pairs.
"""

from collections.abc import Iterator
from itertools import islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lower, lpad, struct, to_json, xxhash64

from rare_events.llm import arrays, golay
from rare_events.llm.components import connected_components, union_components
from rare_events.llm.groups import look_up, with_group_aggregates
from rare_events.llm.text import column, document_key
from rare_events.workspace import materialize

HASH_SEED = 42

_SLICE_BYTES = 2**22


class SimilarityConfig(NamedTuple):
    """Shingle size and the maximum Hamming distance at which two fingerprints match."""

    shingle_words: int = 3
    max_distance: int = 2


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: the strict bitwise majority of the XXH64 hashes of word shingles.

    A-Z are lowercased, and every occurrence of a shingle is counted. A text with too few words is
    a single shingle. A null text or one with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def fingerprint_text(encoded: bytes) -> bytes:
        words = encoded.lower().split()
        shifted_words = (
            islice(words, shift, None)
            for shift in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            map(fingerprint_text, texts.cast(pa.binary()).to_pylist())
        )
        return pa.array(np.frombuffer(fingerprints, np.int64))

    return arrays.map_text_batches(fingerprint_batch, text, "long", _SLICE_BYTES)


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint` and `component_id`.

    `component_id` is the smallest id in the row's connected component, and is null only if all its
    ids are null. Matching is exhaustive and transitive. Texts without words are matched like any
    others, and long texts are never truncated. Duplicate rows get the same result. Other columns
    are not read, so their names cannot collide.
    """
    return _assign_components(docs, config, id_col, text_col).select(
        F.col("key.id").alias("doc_id"),
        lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each `find_near_duplicates` component, with all columns.

    Ties on id are broken by a hash of the row contents. Column names cannot collide.
    """
    representatives = _assign_components(docs, config, id_col, text_col).filter(
        F.col("key") == F.col("first")
    )
    keyed_docs = docs.select(
        document_key(column(id_col), column(text_col)).alias("key"),
        struct("*").alias("row"),
    )
    tiebreaker = xxhash64(to_json(F.col("row").dropFields(f"`{text_col}`")))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    unique_docs = keyed_docs.withColumn("turn", row_number).filter(F.col("turn") == 1)
    return unique_docs.join(
        representatives.select("key").distinct(), "key", "left_semi"
    ).select("row.*")


def build_similarity_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges from `node` to a smaller `parent` that span the match graph of distinct nodes."""
    schemes = golay.select_key_schemes(max_distance)
    # Above this bucket size, probing every allowed bit flip is cheaper than comparing all pairs.
    max_pairwise_size = max(
        len(golay.bit_flip_masks(scheme.free_bits, max_distance)) for scheme in schemes
    )

    def generate_bucket_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decoder = golay.GolayDecoder()
        for batch in batches:
            for keys, nodes in decoder.keys(
                batch["node"].to_numpy().view(np.uint64), schemes
            ):
                yield pa.record_batch(
                    {"key": keys.view(np.int64), "node": nodes.view(np.int64)}
                )

    def build_spanning_forest(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, members in _rebatch_by_key(batches):
            nodes, node_indices = np.unique(members, return_inverse=True)
            roots = np.arange(len(nodes))
            for left, right in _find_close_pairs(
                keys, members, max_distance, max_pairwise_size
            ):
                union_components(roots, node_indices[left], node_indices[right])
            children = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {"node": nodes[children], "parent": nodes[roots[children]]}
            )

    return (
        fingerprints.mapInArrow(generate_bucket_keys, "key long, node long")
        .repartition("key")
        .sortWithinPartitions("key", "node")
        .mapInArrow(build_spanning_forest, "node long, parent long")
    )


def _assign_components(
    docs: DataFrame, config: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's `key`, fingerprint (`node`) and its component's smallest key (`first`)."""
    text = column(text_col)
    fingerprints = materialize(
        docs.select(
            document_key(column(id_col), text).alias("key"),
            fingerprint(text, config.shingle_words).alias("node"),
        )
    )
    edges = build_similarity_edges(
        fingerprints.select("node").distinct(), config.max_distance
    )
    components = look_up(fingerprints, connected_components(edges), "node", "key")
    components = materialize(
        components.withColumn("parent", coalesce("parent", "node"))
    )
    return with_group_aggregates(components, "parent", "key", first=(F.min, "key"))


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted rows into [keys, fingerprints] arrays so that no key spans two batches.

    Fingerprints with the same key are distinct and agree in most bits, so the bucket size is
    bounded independently of the corpus.
    """
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.concatenate(
            [pending, [col.to_numpy() for col in batch.columns]], axis=1
        )
        complete, pending = np.split(
            rows, np.searchsorted(rows[0], rows[0, -1:]), axis=1
        )
        yield complete
    yield pending


def _find_close_pairs(
    keys: np.ndarray,
    fingerprints: np.ndarray,
    max_distance: int,
    max_pairwise_size: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of fingerprints that share a key and are within `max_distance` bits."""
    _, starts, sizes = np.unique(keys, return_index=True, return_counts=True)
    ends = np.repeat(np.where(sizes <= max_pairwise_size, starts + sizes, 0), sizes)
    left, offset = np.arange(len(keys)), 1
    while len(left := left[left + offset < ends[left]]):
        differences = (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
        pair_matches = left[np.bitwise_count(differences) <= max_distance]
        yield pair_matches, pair_matches + offset
        offset += 1

    for start, size in zip(
        starts[sizes > max_pairwise_size], sizes[sizes > max_pairwise_size]
    ):
        bucket = fingerprints[start : start + size]
        varying_bits = int(np.bitwise_or.reduce((bucket ^ bucket[0]).view(np.uint64)))
        for flip_mask in golay.bit_flip_masks(varying_bits, max_distance)[1:].view(
            np.int64
        ):
            probe_indices = np.searchsorted(bucket, bucket ^ flip_mask) % size
            probe_matches = np.flatnonzero(bucket[probe_indices] == bucket ^ flip_mask)
            yield start + probe_matches, start + probe_indices[probe_matches]
