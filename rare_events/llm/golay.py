"""Fuzzy match keys for 64-bit fingerprints, based on the perfect binary Golay code (23, 12, 7).

Every 23-bit word is within Hamming distance 3 of exactly one codeword. Two words at most 2 bits
apart have a midpoint whose codeword is within distance 4 of both. Using the one or six codewords
within distance 4 of a word as its keys therefore guarantees a shared key with any such neighbour
(Berkovich and El-Qawasmeh, 2000).

A codeword index has only 12 bits, which is not selective enough for a corpus. Each fingerprint is
therefore split into three segments of two halves each. A key scheme decodes one segment, ignores
some of the other halves and matches the rest exactly. Enough schemes are used to cover every
placement of the differing bits.
"""

from collections.abc import Iterator
from itertools import combinations, combinations_with_replacement
from typing import NamedTuple

import numpy as np

WORD_BITS, INDEX_BITS = 23, 12
MAX_DISTANCE = 3

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR_POLYNOMIAL = 0b110001110101
_CHECK_BITS = WORD_BITS - INDEX_BITS
_LIST_RADIUS, _TOLERATED = 4, 2
# Half n spans the bits from bound n up to, but excluding, bound n + 1, and is in segment n // 2.
_HALF_SEGMENT_BOUNDS = (0, 11, 22, 33, 43, 54, 64)
_HALF_SEGMENTS = range(len(_HALF_SEGMENT_BOUNDS) - 1)


class KeyScheme(NamedTuple):
    """A key generation scheme: the `segment` to decode and the `ignored` half segments."""

    segment: int
    ignored: tuple[int, ...]

    @property
    def free_bits(self) -> int:
        """Mask of the bits in which fingerprints with the same key may differ."""
        return _half_segment_mask(
            (2 * self.segment, 2 * self.segment + 1, *self.ignored)
        )

    def tolerates(self, differing_halves: tuple[int, ...]) -> bool:
        """Return whether fingerprints that differ by one bit per listed half must share a key."""
        errors = [half for half in differing_halves if half not in self.ignored]
        return len(errors) <= _TOLERATED and all(
            half // 2 == self.segment for half in errors
        )


def select_key_schemes(distance: int) -> list[KeyScheme]:
    """Greedily select a small set of schemes covering every way `distance` bits can differ."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must lie from 0 to {MAX_DISTANCE} bits.")
    candidates = [
        KeyScheme(segment, ignored)
        for segment in range(len(_HALF_SEGMENTS) // 2)
        for ignored in combinations(
            [half for half in _HALF_SEGMENTS if half // 2 != segment],
            max(distance - 1, 0),
        )
    ]
    schemes, uncovered = [], list(
        combinations_with_replacement(_HALF_SEGMENTS, distance)
    )
    while uncovered:
        schemes.append(
            max(candidates, key=lambda scheme: sum(map(scheme.tolerates, uncovered)))
        )
        uncovered = [case for case in uncovered if not schemes[-1].tolerates(case)]
    return schemes


def bit_flip_masks(mask: int, max_flips: int) -> np.ndarray:
    """Return all submasks of `mask` with at most `max_flips` bits set, starting with zero."""
    bits = [
        1 << position for position in range(mask.bit_length()) if mask >> position & 1
    ]
    masks = (
        sum(subset)
        for count in range(max_flips + 1)
        for subset in combinations(bits, count)
    )
    return np.fromiter(masks, np.uint64)


class GolayDecoder:
    """List decoder backed by a lookup table of error patterns per syndrome."""

    def __init__(self):
        errors = bit_flip_masks(2**WORD_BITS - 1, _LIST_RADIUS)
        syndromes = _syndromes(errors)
        self._errors = errors[np.argsort(syndromes, kind="stable")]
        self._counts = np.bincount(syndromes)
        self._firsts = self._counts.cumsum() - self._counts

    def nearby(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input position and codeword index of each codeword within 4 bits of a word."""
        syndromes = _syndromes(words)
        rows, offsets = np.nonzero(
            np.arange(self._counts.max()) < self._counts[syndromes, None]
        )
        errors = self._errors[self._firsts[syndromes[rows]] + offsets]
        return rows, (words[rows] ^ errors) >> _CHECK_BITS

    def keys(
        self, fingerprints: np.ndarray, schemes: list[KeyScheme]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the keys and their corresponding fingerprints for each scheme.

        In each key, the scheme id and codeword index replace the decoded segment.
        """
        for scheme_id, scheme in enumerate(schemes):
            low = _HALF_SEGMENT_BOUNDS[2 * scheme.segment]
            high = _HALF_SEGMENT_BOUNDS[2 * scheme.segment + 2]
            rows, indices = self.nearby(fingerprints >> low & 2 ** (high - low) - 1)
            expanded = fingerprints[rows]
            yield expanded & ~np.uint64(scheme.free_bits) | (
                indices | scheme_id << INDEX_BITS
            ) << low, expanded


def _half_segment_mask(halves: tuple[int, ...]) -> int:
    return sum(
        2 ** _HALF_SEGMENT_BOUNDS[half + 1] - 2 ** _HALF_SEGMENT_BOUNDS[half]
        for half in halves
    )


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder after division by the generator polynomial."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> _CHECK_BITS + shift) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words.astype(np.intp)
