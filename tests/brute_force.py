"""Slow, simple reference implementations of the models, independent of the library code."""

import numpy as np
import pandas as pd

from tests.support import run_reference_sql


class DesignMatrix:
    """Dense design matrix of collisions, with preprocessing fitted on the training rows only."""

    def __init__(self, entries: pd.DataFrame, train_keys=None):
        entries = entries.set_index("collision_index")
        labels = entries.target_fatal.groupby(level=0).first()
        is_train = labels.index.isin(
            labels.index if train_keys is None else list(train_keys)
        )
        numeric = entries[entries.level.isna()].pivot(columns="feature", values="value")
        numeric = numeric.fillna(numeric[is_train].mean()).loc[
            :, numeric[is_train].notna().any()
        ]
        stddevs = (
            numeric[is_train].std(ddof=0).mask(numeric[is_train].nunique() == 1, 1)
        )
        numeric = (numeric - numeric[is_train].mean()) / stddevs
        categorical = entries[entries.level.notna()].assign(one=1.0)
        indicators = categorical.pivot(columns="feature", values="one").fillna(0.0)
        self.all_rows = numeric.join(indicators.loc[:, indicators[is_train].any()])
        self.x = self.all_rows[is_train].to_numpy()
        self.y = labels[is_train].to_numpy()
        self.weights = len(self.y) / (2 * np.bincount(self.y)[self.y])
        self.labels = labels

    def objective(self, c: float, intercept: float, coefficients: np.ndarray) -> float:
        margins = (2 * self.y - 1) * (intercept + self.x @ coefficients)
        return np.abs(coefficients).sum() + c * self.weights @ np.logaddexp(0, -margins)

    def slopes(
        self, c: float, intercept: float, coefficients: np.ndarray
    ) -> np.ndarray:
        """Return the loss term's gradient with respect to the intercept, then each coefficient."""
        residuals = (
            c * self.weights * (_sigmoid(intercept + self.x @ coefficients) - self.y)
        )
        return np.append(residuals.sum(), residuals @ self.x)

    def fit(self, c: float) -> tuple[float, np.ndarray]:
        """Run accelerated proximal gradient descent with restarts until it converges."""
        augmented_x = np.column_stack([np.ones(len(self.y)), self.x])
        step = 4 / (
            c * np.linalg.eigvalsh(augmented_x.T * self.weights @ augmented_x)[-1]
        )
        thresholds = np.append(0, np.full(self.x.shape[1], step))
        params = np.zeros(len(thresholds))
        lookahead = np.zeros(len(thresholds))
        momentum_steps = 0
        for _ in range(100_000):
            updated = lookahead - step * self.slopes(c, lookahead[0], lookahead[1:])
            updated = np.sign(updated) * np.maximum(np.abs(updated) - thresholds, 0)
            if np.abs(updated - lookahead).max() < 1e-6 * step:
                return updated[0], updated[1:]
            momentum_steps = (
                0
                if (lookahead - updated) @ (updated - params) > 0
                else momentum_steps + 1
            )
            params, lookahead = updated, updated + momentum_steps / (
                momentum_steps + 3
            ) * (updated - params)
        raise AssertionError("The plain solver did not converge.")

    def probabilities(self, c: float) -> pd.Series:
        intercept, coefficients = self.fit(c)
        return _sigmoid(intercept + self.all_rows @ coefficients)


def collision_entries(data_dir: str) -> pd.DataFrame:
    return run_reference_sql(data_dir, "collision_entries").to_pandas()


def _sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def gini_decrease(
    left_mask: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    """Return a split's decrease in weighted Gini impurity, scaled by the total sample weight."""

    def impurity(mask: np.ndarray) -> float:
        positive_rate = np.average(labels[mask], weights=weights[mask])
        return weights[mask].sum() * (1 - positive_rate**2 - (1 - positive_rate) ** 2)

    return (
        impurity(np.ones(len(labels), bool))
        - impurity(left_mask)
        - impurity(~left_mask)
    )
