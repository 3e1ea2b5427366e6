"""Platt scaling: calibrate raw scores into probabilities with a fitted sigmoid (Platt, 1999)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 100


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Calibration(NamedTuple):
    """Platt scaling parameters, where the log-odds are `slope * score + intercept`."""

    slope: float
    intercept: float

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)


def fit_calibration(
    scores: Sequence[float], labels: Sequence[bool], counts: Sequence[int] | int = 1
) -> Calibration:
    """Fit the sigmoid to held-out scores, weighted by row `counts`, using Newton's method.

    Targets are smoothed by the class sizes, so separable classes give a finite slope. With only one
    class the model predicts the smoothed prior for every score, and with no rows it predicts 0.5.
    """
    scores = np.asarray(scores, float)
    labels = np.asarray(labels, bool)
    counts = np.broadcast_to(np.asarray(counts, float), scores.shape)
    positives = counts[labels].sum()
    negatives = counts[~labels].sum()
    params = np.array([0.0, np.log((positives + 1) / (negatives + 1))])
    if not positives or not negatives:
        return Calibration(*params.tolist())

    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.column_stack([scores, np.ones(len(scores))])

    def log_loss(candidate: np.ndarray) -> float:
        logits = design @ candidate
        return counts @ (np.logaddexp(0, logits) - targets * logits)

    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(design @ params)
        hessian = design.T * (counts * probs * (1 - probs)) @ design
        step = np.linalg.lstsq(hessian, design.T @ (counts * (probs - targets)))[0]
        while log_loss(params - step) > log_loss(params):
            step /= 2
        params -= step
        if np.abs(step).max() < 1e-9:
            break
    return Calibration(*params.tolist())
