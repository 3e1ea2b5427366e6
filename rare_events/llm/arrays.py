"""Executor-side helpers that flatten text batches into word, character and n-gram hash arrays."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from rare_events.llm.text import sanitise_utf8

# Fibonacci hashing multiplier (2**64 / golden ratio), which mixes a value into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless the session already sets a limit.

    Spark's default suits narrow rows. With documents, the JVM and Python copies of a single batch
    add up to hundreds of megabytes per task.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 8 * 2**20)


def release_memory() -> None:
    """Release freed memory to the OS so that the worker does not retain it in later stages."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices; each may exceed `limit` by less than its last item."""
    starts = np.flatnonzero(np.diff((sizes.cumsum() - sizes) // limit, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def iter_text_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Return consecutive slices of about `slice_bytes` bytes each, without splitting any text."""
    return slices_by_size(pc.binary_length(texts).to_numpy() + 1, slice_bytes)


def map_text_batches(
    func: Callable[[pa.Array], pa.Array],
    text: Column,
    return_type: str,
    slice_bytes: int,
) -> Column:
    """Apply `func` as an Arrow UDF, processing each batch in slices to bound memory usage."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [func(texts[span]) for span in iter_text_slices(texts, slice_bytes)]
            )
        release_memory()

    return arrow_udf(process_batches, return_type)(sanitise_utf8(text))


class TokenizedTexts(NamedTuple):
    """Flattened words in order, each with a `vocabulary` index (`ids`) and text index (`owners`)."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_nonempty = pc.not_equal(pc.binary_length(tokens), 0)
    words = tokens.filter(is_nonempty).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(is_nonempty)
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), text_indices.to_numpy()
    )


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all code points in order, along with the index of each one's source string."""
    string_list = pa.ListArray.from_arrays([0, len(strings)], strings.cast(pa.string()))
    codes = np.frombuffer(
        pc.binary_join(string_list, "")[0].as_py().encode("utf-32-le"), "<u4"
    )
    text_indices = np.repeat(
        np.arange(len(strings)), pc.utf8_length(strings).to_numpy()
    )
    return codes.astype(np.uint64), text_indices


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def hash_ngrams(
    items: np.ndarray, text_indices: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every n-gram that does not cross a text boundary."""
    count = max(len(items) - n + 1, 0)
    hashes = np.full(count, n, np.uint64)
    for offset in range(n):
        hashes *= _HASH_MULTIPLIER
        hashes += items[offset : offset + count]
    in_same_text = text_indices[:count] == text_indices[n - 1 :]
    return hashes[in_same_text], text_indices[:count][in_same_text]


def buckets(hashes: np.ndarray, bits: int, seed: int = 0) -> np.ndarray:
    """Map hashes to `2**bits` buckets. Each `seed` gives a different mapping."""
    return (
        (hashes ^ np.uint64(seed << 32)) * _HASH_MULTIPLIER >> np.uint64(64 - bits)
    ).view(np.int64)
