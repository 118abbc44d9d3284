"""Logistic regression on a bounded sample that fits in memory."""

import numpy as np

_MAX_STEPS = 2000
_TOLERANCE = 1e-5


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, lasso: float = 0.0
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize mean log loss with an L1 penalty of `lasso`.

    Uses accelerated proximal gradient descent (Beck and Teboulle, 2009). Labels are smoothed as in
    Platt (1999), so the result is finite even for a single class or perfectly separable data.
    """
    n_rows, n_features = features.shape
    if not n_rows:
        return 0.0, np.zeros(n_features)
    n_pos = labels.sum()
    targets = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_rows - n_pos + 2))
    feature_means = features.mean(axis=0)
    design = np.column_stack([np.ones(n_rows), features - feature_means])
    step_size = 4 * n_rows / np.linalg.eigvalsh(design.T @ design)[-1]
    shrinkage = np.r_[0.0, np.full(n_features, step_size * lasso)]
    weights = lookahead = np.zeros(n_features + 1)
    for iteration in range(_MAX_STEPS):
        updated = (
            lookahead
            - step_size * (design.T @ (sigmoid(design @ lookahead) - targets)) / n_rows
        )
        new_weights = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        delta = new_weights - weights
        weights = new_weights
        if (
            np.abs(delta).max() < _TOLERANCE
            and np.abs(new_weights - lookahead).max() < _TOLERANCE
        ):
            break
        lookahead = weights + iteration / (iteration + 3) * delta
    return float(weights[0] - feature_means @ weights[1:]), weights[1:]
