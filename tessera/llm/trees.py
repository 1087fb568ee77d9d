"""Forests of random-projection trees over vectors.

Every inner node of a tree cuts the vectors that reach it by their position along a random direction, at
the median of a sample. All nodes of one depth share a direction, so placing a batch of vectors takes one matrix
product. A forest is a few kilobytes per thousand leaves, however many vectors it later places.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000


def usable(vector: Column) -> Column:
    """True for vectors with a direction: not null or zero, and without null or non-finite components."""
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


class Forest:
    """Trees fitted on a sample; ``depth`` cuts lie between a vector and its leaf."""

    def __init__(self, sample: np.ndarray, trees: int, depth: int, seed: int = 11) -> None:
        rng = np.random.default_rng(seed)
        self.trees, self.depth = trees, depth
        self.directions = rng.standard_normal((trees, depth, sample.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        self.cuts = np.zeros((trees, (1 << depth) - 1))
        for tree in range(trees):
            node = np.zeros(len(sample), np.int64)
            for level in range(depth):
                along = sample @ self.directions[tree, level]
                order = np.lexsort((along, node))
                first = (1 << level) - 1
                bounds = np.searchsorted(node[order], np.arange(first, 2 * first + 2))
                middle = np.minimum((bounds[:-1] + bounds[1:]) // 2, len(sample) - 1)
                self.cuts[tree, first:2 * first + 1] = along[order][middle]
                node = 2 * node + 1 + (along >= self.cuts[tree, node])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree, as ``(vectors, trees)``."""
        found = np.zeros((len(vectors), self.trees), np.int64)
        for tree in range(self.trees):
            for level in range(self.depth):
                found[:, tree] = 2 * found[:, tree] + 1 + (
                    vectors @ self.directions[tree, level] >= self.cuts[tree, found[:, tree]])
        return found - ((1 << self.depth) - 1)

    def spilled(self, vectors: np.ndarray, overlap: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and leaves (numbered across trees); vectors within ``overlap`` of a cut go to both sides."""
        rows, leaves = [], []
        for tree in range(self.trees):
            row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
            for level in range(self.depth):
                side = (vectors @ self.directions[tree, level])[row] - self.cuts[tree, node]
                low, high = side < overlap, side >= -overlap
                row, node = np.append(row[low], row[high]), np.append(2 * node[low] + 1, 2 * node[high] + 2)
            rows.append(row)
            leaves.append(node - ((1 << self.depth) - 1) + (tree << self.depth))
        return np.concatenate(rows), np.concatenate(leaves)

    def visited(self, query: np.ndarray, budget: int) -> np.ndarray:
        """Leaves to search for a query, by one priority queue over all trees: nearest cuts are crossed first."""
        along = np.einsum("tld,d->tl", self.directions, query)
        seen = np.zeros((self.trees, 1 << self.depth), bool)
        queue = [(0.0, tree, 0, 0) for tree in range(self.trees)]
        while queue and budget:
            crossed, tree, node, level = heapq.heappop(queue)
            while level < self.depth:
                side = along[tree, level] - self.cuts[tree, node]
                heapq.heappush(queue, (crossed + side * side, tree, 2 * node + 1 + (side < 0), level + 1))
                node, level = 2 * node + 1 + int(side >= 0), level + 1
            seen[tree, node - ((1 << self.depth) - 1)] = True
            budget -= 1
        return seen


def sample_vectors(vectors: DataFrame, column: str = "vector", rows: int = SAMPLE_ROWS) -> np.ndarray:
    """At most ``rows`` vectors, picked by a hash of their components, to fit a forest on."""
    some = vectors.select(column).orderBy(F.xxhash64(column)).limit(rows).toArrow()
    return np.array(some[column].to_pylist(), np.float64)
