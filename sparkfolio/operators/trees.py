"""Fitted tree ensembles as plain arrays, for predictions that depend on earlier predictions.

MLlib scores whole tables.  A forecast that feeds each prediction into the next one needs single rows scored inside a
task; an ensemble is small, so its nodes travel with the task.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class TreeArrays(NamedTuple):
    """Nodes of all trees in one numbering; a leaf is its own child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    weights: np.ndarray
    depth: int

    def predict(self, row: np.ndarray) -> float:
        """Prediction for one row of numeric features."""
        at = self.roots
        for _ in range(self.depth):
            at = np.where(row[self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return float(self.weights @ self.value[at])


def tree_arrays(model) -> TreeArrays:
    """Read the nodes of a forest or boosted regressor with numeric splits from its printed form."""
    nodes: list[list[float]] = []
    roots: list[int] = []
    deepest = 0
    lines = iter(line.strip() for line in model.toDebugString.splitlines()[1:])

    def read_node(depth: int) -> int:
        nonlocal deepest
        deepest = max(deepest, depth)
        words = next(lines).strip("()").split()
        here = len(nodes)
        if words[0] == "Predict:":
            nodes.append([0, 0.0, here, here, float(words[1])])
            return here
        nodes.append([int(words[2]), float(words[4]), 0, 0, 0.0])
        nodes[here][2] = read_node(depth + 1)
        next(lines)  # the "Else" line repeats the split
        nodes[here][3] = read_node(depth + 1)
        return here

    for line in lines:
        if line.startswith("Tree"):
            roots.append(read_node(0))
    feature, threshold, left, right, value = (np.array(c) for c in zip(*nodes))
    weights = np.array(model.treeWeights, dtype=float)
    if "Forest" in type(model).__name__:
        weights = weights / weights.sum()
    return TreeArrays(feature.astype(int), threshold, left.astype(int), right.astype(int), value, np.array(roots), weights,
                      deepest)
