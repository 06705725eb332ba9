"""Anomaly detection with an isolation forest: outliers are isolated in few random splits.

See Liu, Ting and Zhou, "Isolation Forest" (2008). Their trees treat a point outside the sample's
range like one at its boundary, so a forest trained only on inliers misses such outliers. Here a
path terminates at each node with the probability that the split would have separated the point
from the sample, had the point been included. The score is based on the expected path length.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np


class _Tree(NamedTuple):
    """An array-backed full binary tree in which node i has children 2i + 1 and 2i + 2."""

    feature: np.ndarray
    split: np.ndarray
    low: np.ndarray  # low and high bound the feature over the node's examples
    high: np.ndarray
    length: np.ndarray  # the node's contribution to the path length


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of trees fitted on small random subsamples, capped at balanced-tree depth."""

    trees: list[_Tree]
    tree_examples: int

    @classmethod
    def grow(
        cls,
        examples: np.ndarray,
        num_trees: int,
        max_samples: int,
        margin: float,
        seed: int = 0,
    ) -> Self:
        """Fit a forest on feature rows. Each node's feature range is padded by `margin`."""
        rng = np.random.default_rng(seed)
        sample_size = min(max_samples, len(examples))
        samples = (
            examples[rng.choice(len(examples), sample_size, False)]
            for _ in range(num_trees)
        )
        return cls(
            [_build_tree(sample, margin, rng) for sample in samples if sample_size > 1],
            sample_size,
        )

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1. Inliers score about 0.5; an empty forest gives 0.5."""
        if not self.trees:
            return np.full(len(points), 0.5)
        mean_length = sum(_path_lengths(tree, points) for tree in self.trees) / len(
            self.trees
        )
        return 2 ** (-mean_length / _average_path_length(self.tree_examples))


def _average_path_length(num_examples: int) -> float:
    """Return the average path length in a random tree built on `num_examples` examples."""
    return sum(2 / count for count in range(2, num_examples + 1))


def _build_tree(examples: np.ndarray, margin: float, rng: np.random.Generator) -> _Tree:
    num_internal_nodes = 2 ** math.ceil(math.log2(len(examples))) - 1
    num_nodes = 2 * num_internal_nodes + 1
    features = rng.integers(examples.shape[1], size=num_nodes)
    tree = _Tree(
        features,
        np.zeros(num_nodes),
        np.zeros(num_nodes),
        np.ones(num_nodes),
        np.zeros(num_nodes),
    )
    stack = [(0, examples)]
    while stack:
        node, node_examples = stack.pop()
        if node >= num_internal_nodes or len(node_examples) < 2:
            tree.length[node] = _average_path_length(len(node_examples))
            continue
        values = node_examples[:, tree.feature[node]]
        tree.split[node] = rng.uniform(values.min(), values.max())
        tree.low[node], tree.high[node] = values.min() - margin, values.max() + margin
        tree.length[node] = 1
        if values.min() == values.max():
            tree.split[node] = np.inf
        is_right = values > tree.split[node]
        stack += [
            (2 * node + 1, node_examples[~is_right]),
            (2 * node + 2, node_examples[is_right]),
        ]
    return tree


def _path_lengths(tree: _Tree, points: np.ndarray) -> np.ndarray:
    rows = np.arange(len(points))
    node = np.zeros(len(points), np.intp)
    lengths = np.zeros(len(points))
    survival_prob = np.ones(len(points))
    for _ in range(len(tree.length).bit_length() - 1):
        lengths += survival_prob * tree.length[node]
        values = points[rows, tree.feature[node]]
        low = tree.low[node]
        high = tree.high[node]
        survival_prob *= (high - low) / (
            np.maximum(high, values) - np.minimum(low, values)
        )
        node = 2 * node + 1 + (values > tree.split[node])
    return lengths + survival_prob * tree.length[node]
