"""Gradient-boosted trees, fitted on a bounded sample and evaluated as a Spark expression."""

import json
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteloom.llm.fitting import sigmoid

DEPTH = 5

_NUM_BINS = 48
_SHRINKAGE, _PENALTY = 0.3, 1.0
_INNER_NODES = 2**DEPTH - 1


class Tree(NamedTuple):
    """A complete binary tree stored in level order.

    Node n branches to 2n + 2 if its feature exceeds the split threshold `cut[n]`, otherwise to 2n + 1.
    """

    feature: list[int]
    cut: list[int]
    leaf: list[float]

    def margins(self, features: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(features), int)
        rows = np.arange(len(features))
        for _ in range(DEPTH):
            nodes = (
                2 * nodes
                + 1
                + (
                    features[rows, np.take(self.feature, nodes)]
                    > np.take(self.cut, nodes)
                )
            )
        return np.take(self.leaf, nodes - _INNER_NODES)


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, count: int = 40
) -> list[Tree]:
    """Fit `count` trees whose outputs sum to the label's log-odds. Each tree is a Newton step on the logistic loss."""
    trees, margins = [], np.zeros(len(labels))
    for _ in range(count):
        probs = sigmoid(margins)
        trees.append(_grow_tree(features, probs - labels, probs * (1 - probs)))
        margins += trees[-1].margins(features)
    return trees


def predict_margin(features: Column, trees: list[Tree]) -> Column:
    """Sum the tree outputs for a feature array. The trees are encoded as one literal to keep the query plan small."""
    trees_json = json.dumps([tree._asdict() for tree in trees])
    ensemble = F.from_json(
        F.lit(trees_json),
        "array<struct<feature array<int>, cut array<int>, leaf array<double>>>",
    )

    def get_leaf_value(tree: Column) -> Column:
        def descend(node: Column, _: Column) -> Column:
            return (
                2 * node
                + 1
                + (features[tree["feature"][node]] > tree["cut"][node]).cast("int")
            )

        return tree["leaf"][
            F.aggregate(F.array_repeat(F.lit(0), DEPTH), F.lit(0), descend)
            - _INNER_NODES
        ]

    return F.aggregate(
        ensemble, F.lit(0.0), lambda acc, tree: acc + get_leaf_value(tree)
    )


def _grow_tree(
    features: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
) -> Tree:
    splits, nodes = [], np.zeros(len(features), int)
    for node in range(_INNER_NODES):
        in_node = nodes == node
        feature, threshold = _find_best_split(
            features[in_node], gradients[in_node], hessians[in_node]
        )
        nodes[in_node] = 2 * node + 1 + (features[in_node, feature] > threshold)
        splits.append((feature, threshold))
    grad_sum, hess_sum = (
        np.bincount(nodes - _INNER_NODES, values, 2**DEPTH)
        for values in (gradients, hessians)
    )
    return Tree(
        *map(list, zip(*splits)),
        np.round(-_SHRINKAGE * grad_sum / (hess_sum + _PENALTY), 4).tolist()
    )


def _find_best_split(
    features: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
) -> tuple[int, int]:
    num_features = features.shape[1]
    bins = (
        np.minimum(features, _NUM_BINS - 1) + _NUM_BINS * np.arange(num_features)
    ).ravel()
    cum_grad, cum_hess = (
        np.bincount(bins, values.repeat(num_features), num_features * _NUM_BINS)
        .reshape(num_features, _NUM_BINS)
        .cumsum(axis=1)
        for values in (gradients, hessians)
    )
    left_gain = cum_grad**2 / (cum_hess + _PENALTY)
    right_gain = (cum_grad[:, -1:] - cum_grad) ** 2 / (
        cum_hess[:, -1:] - cum_hess + _PENALTY
    )
    return divmod(int((left_gain + right_gain).argmax()), _NUM_BINS)
