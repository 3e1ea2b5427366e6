"""NumPy helpers for per-partition computation."""

import numpy as np

WORD_BITS = 64


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take values at flat indices, which must be valid. Twice as fast as with bounds checking."""
    return values.take(indices, mode="clip")


def build_bit_matrix(
    rows: np.ndarray, bits: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Build a uint64 matrix with the given (row, bit) pairs set. The pairs must be unique."""
    matrix = np.zeros(shape, np.uint64)
    indices = rows * shape[1] + bits // WORD_BITS
    np.add.at(
        matrix.ravel(),
        indices,
        np.uint64(1) << (bits & (WORD_BITS - 1)).astype(np.uint64),
    )
    return matrix


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode small non-negative integers as (codes, sorted distinct values)."""
    is_present = np.bincount(values) > 0
    return take_unchecked(is_present.cumsum() - 1, values), np.flatnonzero(is_present)


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `sizes`."""
    return np.arange(sizes.sum()) + np.repeat(starts - sizes.cumsum() + sizes, sizes)


def pack_bitmask(flags: np.ndarray, n_words: int) -> np.ndarray:
    """Pack flags into uint64 words, setting one bit for each nonzero flag."""
    mask = np.zeros(n_words, np.uint64)
    packed = np.packbits(flags, bitorder="little")
    mask.view(np.uint8)[: len(packed)] = packed
    return mask


def popcount(masks: np.ndarray) -> np.ndarray:
    """Count the set bits in each row of a bit matrix."""
    return np.bitwise_count(masks).sum(axis=-1, dtype=np.uint32).astype(np.int64)


def sum_by_code(codes: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum the values for each code below `size`. Takes one pass, whereas `bincount` takes two."""
    sums = np.zeros(size, values.dtype)
    np.add.at(sums, codes, values)
    return sums
