"""Gradient-boosted trees, trained on a bounded sample and evaluated as column expressions."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# The L2 penalty on leaf values.
_L2_PENALTY = 1.0


class Condition(NamedTuple):
    """A split predicate: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Column | Mapping[str, np.ndarray]) -> Column | np.ndarray:
        """Evaluate the predicate on a struct column of features or a mapping of feature arrays."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Split:
    """An internal tree node. Each child is either another split or a leaf's log-odds contribution."""

    condition: Condition
    met: "Split | float"
    unmet: "Split | float"


def iter_tree_paths(
    tree: Split | float, prefix: tuple[Condition, ...] = ()
) -> Iterator[tuple[Condition, ...]]:
    """Yield the conditions along the path from the root to each non-root node."""
    if isinstance(tree, Split):
        negated = tree.condition._replace(above=not tree.condition.above)
        for condition, branch in ((tree.condition, tree.met), (negated, tree.unmet)):
            yield (*prefix, condition)
            yield from iter_tree_paths(branch, (*prefix, condition))


def predict_tree_column(tree: Split | float, features: Column) -> Column:
    """Evaluate a tree on a struct column of features."""
    if not isinstance(tree, Split):
        return F.lit(tree)
    met = predict_tree_column(tree.met, features)
    unmet = predict_tree_column(tree.unmet, features)
    return F.when(tree.condition.holds(features), met).otherwise(unmet)


def predict_tree_array(
    tree: Split | float, features: Mapping[str, np.ndarray]
) -> np.ndarray | float:
    """Evaluate a tree on NumPy feature arrays."""
    if not isinstance(tree, Split):
        return tree
    return np.where(
        tree.condition.holds(features),
        predict_tree_array(tree.met, features),
        predict_tree_array(tree.unmet, features),
    )


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of the positive class, with add-one smoothing to keep the result finite."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_boosted_trees(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    rounds: int,
    depth: int,
    rate: float,
    feature_share: float = 1.0,
) -> list[Split | float]:
    """Fit trees by Newton boosting on the logistic loss, with learning rate ``rate``.

    The trees sum to the log odds of the positive class, and the first entry is the prior. Each tree
    uses a random ``feature_share`` fraction of the features, which diversifies the decision paths.
    """
    rng = np.random.default_rng(0)
    sorted_indices = {
        name: np.argsort(values, kind="stable") for name, values in features.items()
    }
    trees: list[Split | float] = [prior_log_odds(labels)]
    margins = np.full(len(labels), trees[0])

    def grow_tree(
        node_indices: Mapping[str, np.ndarray],
        residuals: np.ndarray,
        hessians: np.ndarray,
        remaining_depth: int,
    ) -> Split | float:
        condition = (
            _find_best_split(features, node_indices, residuals, hessians)
            if remaining_depth
            else None
        )
        if condition is None:
            leaf_indices = next(iter(node_indices.values()))
            return float(
                rate
                * residuals[leaf_indices].sum()
                / (hessians[leaf_indices].sum() + _L2_PENALTY)
            )
        is_met = condition.holds(features)
        children = (
            {name: order[mask[order]] for name, order in node_indices.items()}
            for mask in (is_met, ~is_met)
        )
        return Split(
            condition,
            *(
                grow_tree(child, residuals, hessians, remaining_depth - 1)
                for child in children
            ),
        )

    for _ in range(rounds):
        sampled_features = rng.permutation(list(features))[
            : max(1, round(feature_share * len(features)))
        ].tolist()
        probabilities = sigmoid(margins)
        root_indices = {name: sorted_indices[name] for name in sampled_features}
        trees.append(
            grow_tree(
                root_indices,
                labels - probabilities,
                probabilities * (1 - probabilities),
                depth,
            )
        )
        margins += predict_tree_array(trees[-1], features)
    return trees


def _find_best_split(
    features: Mapping[str, np.ndarray],
    node_indices: Mapping[str, np.ndarray],
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> Condition | None:
    """Return the split with the highest gain, with its threshold midway between two adjacent values.

    ``node_indices`` maps each feature to the node's row indices, sorted by that feature.
    """
    best_condition, best_gain = None, 1e-6
    for name, order in node_indices.items():
        values = features[name][order]
        candidates = np.flatnonzero(values[1:] > values[:-1])
        if not len(candidates):
            continue
        cum_residual = np.cumsum(residuals[order])
        cum_hessian = np.cumsum(hessians[order])
        gains = (
            cum_residual[candidates] ** 2 / (cum_hessian[candidates] + _L2_PENALTY)
            + (cum_residual[-1] - cum_residual[candidates]) ** 2
            / (cum_hessian[-1] - cum_hessian[candidates] + _L2_PENALTY)
            - cum_residual[-1] ** 2 / (cum_hessian[-1] + _L2_PENALTY)
        )
        if gains.max() > best_gain:
            split_index = candidates[gains.argmax()]
            best_condition = Condition(
                name, True, float(values[split_index : split_index + 2].mean())
            )
            best_gain = gains.max()
    return best_condition


def to_feature_arrays(
    rows: Sequence[Sequence[float]], names: Sequence[str]
) -> dict[str, np.ndarray]:
    """Convert collected rows to one array per column, sorting the rows so training does not depend on their order."""
    return dict(
        zip(
            names,
            np.array(sorted(rows), float).reshape(-1, len(names)).T.copy(),
            strict=True,
        )
    )
