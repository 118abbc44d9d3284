"""A sparse ensemble of conjunctive rules (Friedman and Popescu, 2008), evaluated in Spark."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

from molinete.llm.logistic import fit_logistic

_LEARNING_RATE = 0.15
_ROW_SUBSAMPLE_RATIO = 0.7
_MIN_LEAF_ROWS = 3


@dataclass(frozen=True, order=True)
class Condition:
    """A split condition: `feature > threshold` if `above`, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a pandas DataFrame or a Spark struct column of features."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Path = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds are an intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Path, float]

    def probability(self, features: Column) -> Column:
        """Return the predicted probability as one expression over a struct column of features."""
        terms = (
            when(_evaluate_path(path, features), weight).otherwise(0.0)
            for path, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def describe(self) -> list[str]:
        """Return the rules as readable strings, sorted by descending absolute weight."""
        ranked = sorted(self.weights.items(), key=lambda rule: -abs(rule[1]))
        return [
            f"{weight:+.2f} if {' and '.join(map(str, path))}"
            for path, weight in ranked
        ]


def fit_rule_ensemble(
    features: pd.DataFrame,
    labels: np.ndarray,
    n_trees: int = 24,
    max_depth: int = 3,
    lasso: float = 0.001,
) -> RuleEnsemble:
    """Extract a rule from each boosted tree path, then select and weight rules with the lasso."""
    paths = (
        _fit_boosted_paths(features, labels, n_trees, max_depth)
        if len(labels)
        else set()
    )
    # Deduplicate paths that match the same rows, keeping the shortest.
    path_by_mask = {}
    for path in sorted(paths, key=lambda path: (len(path), path)):
        path_by_mask.setdefault(
            _evaluate_path(path, features).to_numpy().tobytes(), path
        )
    rule_matrix = (
        np.frombuffer(b"".join(path_by_mask), bool)
        .reshape(len(path_by_mask), len(labels))
        .T
    )
    intercept, weights = fit_logistic(rule_matrix, labels, lasso)
    nonzero_weights = {
        path: float(weight)
        for path, weight in zip(path_by_mask.values(), weights)
        if weight
    }
    return RuleEnsemble(intercept, nonzero_weights)


def _evaluate_path(path: Path, features):
    return reduce(and_, (condition.holds(features) for condition in path))


def _fit_boosted_paths(
    features: pd.DataFrame, labels: np.ndarray, n_trees: int, max_depth: int
) -> set:
    """Fit trees to residuals with row and feature subsampling, and return all node paths."""
    rng = np.random.default_rng(0)
    residuals = labels - labels.mean()
    paths = set()
    for _ in range(n_trees):
        row_mask = rng.random(len(labels)) < _ROW_SUBSAMPLE_RATIO
        columns = rng.permutation(features.columns)[: (features.shape[1] + 1) // 2]
        for path, leaf_value in _grow_tree(
            features.loc[row_mask, columns], residuals[row_mask], (), max_depth
        ):
            paths.add(tuple(sorted(path)))
            node_mask = _evaluate_path(path, features).to_numpy()
            residuals = residuals - _LEARNING_RATE * leaf_value * node_mask
    return paths


def _grow_tree(
    features: pd.DataFrame, targets: np.ndarray, path: Path, depth: int
) -> Iterator[tuple[Path, float]]:
    """Grow a regression tree, yielding each non-root node's path and value (0 for non-leaves)."""
    splits = (
        [(*_find_best_split(features[c].to_numpy(), targets), c) for c in features]
        if depth
        else []
    )
    gain, threshold, feature = max(splits, default=(0.0, 0.0, ""))
    is_leaf = gain < 1e-9
    if path:
        yield path, targets.mean() if is_leaf else 0.0
    for above in () if is_leaf else (False, True):
        condition = Condition(feature, above, threshold)
        mask = condition.holds(features).to_numpy()
        yield from _grow_tree(
            features[mask], targets[mask], (*path, condition), depth - 1
        )


def _find_best_split(values: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Return the gain and threshold of the split that most reduces squared error."""
    order = np.argsort(values, kind="stable")
    values, n_rows = values[order], len(values)
    n_left = np.flatnonzero(np.diff(values)) + 1
    n_left = n_left[np.minimum(n_left, n_rows - n_left) >= _MIN_LEAF_ROWS]
    if not len(n_left):
        return 0.0, 0.0
    left_sums = np.cumsum(targets[order] - targets.mean())[n_left - 1]
    gains = left_sums**2 * n_rows / (n_left * (n_rows - n_left))
    split_index = n_left[gains.argmax()]
    return float(gains.max()), float(values[split_index - 1] + values[split_index]) / 2
