"""Gradient-boosted trees (Friedman, 2001), fitted to a sample and applied as a Spark expression."""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from curbcount.llm.support.learning import sigmoid

_LEARNING_RATE = 0.3
_L2_PENALTY = 1.0
_SPLITS_PER_FEATURE = 63


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of perfect binary trees, stored as arrays with one row per tree.

    Node ``i`` branches to ``2i + 2`` if its feature exceeds the split threshold in ``cuts``, and
    to ``2i + 1`` otherwise.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, x: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
    ) -> "BoostedTrees":
        """Fit the trees by Newton boosting on the logistic loss, using histogram-based splits."""
        quantiles = np.linspace(0, 1, _SPLITS_PER_FEATURE)
        bin_edges = np.array(
            [np.quantile(np.unique(c), quantiles, method="lower") for c in x.T]
        )
        bins = np.array(
            [np.searchsorted(edges, column) for edges, column in zip(bin_edges, x.T)]
        ).T
        margins, trees = np.zeros(len(x)), []
        for _ in range(n_trees):
            probs = sigmoid(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            features, split_bins, leaf = _grow_tree(bins, residuals, hessians, depth)
            resid_sum, hess_sum = (
                np.bincount(leaf, w, 2**depth) for w in (residuals, hessians)
            )
            leaf_values = _LEARNING_RATE * resid_sum / (hess_sum + _L2_PENALTY)
            margins += leaf_values[leaf]
            trees.append((features, bin_edges[features, split_bins], leaf_values))
        return cls(*map(np.array, zip(*trees)))

    @property
    def _depth(self) -> int:
        return self.cuts.shape[1].bit_length()

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Return the raw margin (sum of leaf values) for each row of the feature matrix."""
        total = np.zeros(len(x))
        row_indices = np.arange(len(x))
        for features, thresholds, leaf_values in zip(
            self.features, self.cuts, self.leaves
        ):
            node = np.zeros(len(x), int)
            for _ in range(self._depth):
                node = (
                    2 * node + 1 + (x[row_indices, features[node]] > thresholds[node])
                )
            total += leaf_values[node - len(thresholds)]
        return total

    def margin_column(self, row: Column) -> Column:
        """Compute ``margins`` for a feature array column, embedding the trees as a plan literal."""
        arrays = {name: values.tolist() for name, values in vars(self).items()}
        trees_json = json.dumps(
            [dict(zip(arrays, tree)) for tree in zip(*arrays.values())]
        )
        schema = (
            "array<struct<features:array<int>,cuts:array<double>,leaves:array<double>>>"
        )

        def add_leaf_value(acc: Column, tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (row[tree["features"][node]] > tree["cuts"][node]).cast("int")
                )

            node = F.aggregate(F.lit([0] * self._depth), F.lit(0), descend)
            return acc + tree["leaves"][node - self.cuts.shape[1]]

        return F.aggregate(
            F.from_json(F.lit(trees_json), schema), F.lit(0.0), add_leaf_value
        )


def _grow_tree(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree level by level.

    Return each node's split feature and split bin (the last to go left), and each row's leaf index.
    """
    n_rows, n_features = bins.shape
    node, splits = np.zeros(n_rows, int), []
    for level in range(depth):
        shape = 2**level, n_features, _SPLITS_PER_FEATURE
        idx = np.ravel_multi_index(
            (node[:, None], np.arange(n_features), bins), shape
        ).ravel()
        cum_resid, cum_hess = (
            np.bincount(idx, np.repeat(w, n_features), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for w in (residuals, hessians)
        )
        child_sums = (cum_resid, cum_hess), (
            cum_resid[..., -1:] - cum_resid,
            cum_hess[..., -1:] - cum_hess,
        )
        gains = sum(
            resid_sum**2 / (hess_sum + _L2_PENALTY)
            for resid_sum, hess_sum in child_sums
        )
        feature, split_bin = np.divmod(
            gains.reshape(shape[0], -1).argmax(1), _SPLITS_PER_FEATURE
        )
        splits.append((feature, split_bin))
        node = 2 * node + (bins[np.arange(n_rows), feature[node]] > split_bin[node])
    return *map(np.concatenate, zip(*splits)), node


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to log-odds (Platt, 1999)."""
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(design @ coefs)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        coefs += np.linalg.solve(hessian, design.T @ (targets - probs))
    return float(coefs[0]), float(coefs[1])


def find_min_cost_threshold(
    probs: np.ndarray, labels: np.ndarray, fn_cost: float
) -> float:
    """Return the threshold that minimises ``false positives + fn_cost * false negatives``.

    Ties go to the threshold closest to the optimum for perfectly calibrated probabilities.
    """
    thresholds = np.arange(1, 100) / 100
    predicted = probs >= thresholds[:, None]
    costs = (predicted & ~labels).sum(axis=1) + fn_cost * (~predicted & labels).sum(
        axis=1
    )
    return float(
        thresholds[np.lexsort((abs(thresholds - 1 / (1 + fn_cost)), costs))[0]]
    )
