"""Batched forward-backward inference for a linear-chain conditional random field (CRF)."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np


class Posterior(NamedTuple):
    """Scaled messages, one row per token; `forward` includes the token's own potential."""

    potentials: np.ndarray
    moves: np.ndarray
    forward: np.ndarray
    backward: np.ndarray

    def marginals(self) -> np.ndarray:
        """Return the marginal label probabilities for each token."""
        return _normalise_rows(self.forward * self.backward)

    def transition_counts(self, token_indices: np.ndarray) -> np.ndarray:
        """Return expected label transition counts from each given token's predecessor to it."""
        prev_forward = self.forward[token_indices - 1]
        weighted_backward = (
            self.potentials[token_indices] * self.backward[token_indices]
        )
        normalisers = np.vecdot(prev_forward @ self.moves, weighted_backward)
        return self.moves * (
            (prev_forward / normalisers[:, None]).T @ weighted_backward
        )


def scores_to_potentials(scores: np.ndarray) -> np.ndarray:
    """Exponentiate label scores into potentials, scaled so that each token's maximum is 1."""
    return np.exp(scores - scores.max(axis=1, keepdims=True))


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> Posterior:
    """Run exact inference on concatenated sequences of the given lengths.

    Tokens are packed in time-major order, longest sequence first, so that each step advances all
    active sequences with one matrix multiplication and no padding.
    """
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    timesteps = np.arange(len(potentials)) - np.repeat(
        lengths.cumsum() - lengths, lengths
    )
    batch_sizes = np.bincount(timesteps)
    packed_idx = (batch_sizes.cumsum() - batch_sizes)[timesteps] + np.repeat(
        ranks, lengths
    )

    exp_transitions = np.exp(transitions)
    ones = np.ones_like(exp_transitions)
    packed = np.empty_like(potentials)
    packed[packed_idx] = potentials
    forward = packed.copy()
    backward = np.ones_like(packed)
    start = 0
    for prev_size, size in pairwise(batch_sizes.tolist()):
        prev_start, start = start, start + prev_size
        message = (
            forward[prev_start : prev_start + size].dot(exp_transitions)
            * packed[start : start + size]
        )
        forward[start : start + size] = message / message.dot(ones)
    for size, prev_size in pairwise(batch_sizes[::-1].tolist()):
        next_slice = slice(start, start + size)
        start = start - prev_size
        message = (backward[next_slice] * packed[next_slice]).dot(exp_transitions.T)
        backward[start : start + size] = message / message.dot(ones)
    return Posterior(
        potentials,
        exp_transitions,
        forward.take(packed_idx, 0),
        backward.take(packed_idx, 0),
    )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / (matrix @ np.ones((matrix.shape[1], 1)))
