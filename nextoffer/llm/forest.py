"""A forest of random-projection trees over vectors, fitted on a bounded sample.

Every inner node projects vectors on a random direction and splits them at the sample's
median there, or, if vectors near a split go both ways, where few vectors are near. The
forest's size is bounded by the sample's, so it can go to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors that a forest is fitted on, at most about this many.
SAMPLE_ROWS = 20_000


def usable(vector: Column) -> Column:
    """Neither null nor zero, and all components finite."""
    return (
        F.coalesce(F.size(vector) > 0, F.lit(False))
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        & F.exists(vector, lambda x: x != 0)
    )


@dataclass
class Forest:
    directions: np.ndarray  # trees x inner nodes x dimensions
    thresholds: np.ndarray  # trees x inner nodes
    depth: int

    @property
    def trees(self) -> int:
        return len(self.directions)

    @property
    def dimensions(self) -> int:
        return self.directions.shape[2]

    @property
    def leaves(self) -> int:
        """Leaves of one tree; leaf i of tree t has the number t * leaves + i."""
        return 1 << self.depth

    def place(self, vectors: np.ndarray, spill: float = 0) -> tuple[np.ndarray, np.ndarray]:
        """Rows and their leaves in all trees. A vector nearer to a split than `spill` goes both ways."""
        rows, leaves = [], []
        for t in range(self.trees):
            row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                margin = np.einsum("ij,ij->i", vectors[row], self.directions[t][node]) - self.thresholds[t][node]
                right, left = margin > -spill, margin <= spill
                if spill <= 0:
                    left = ~right
                row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left] + 1, 2 * node[right] + 2])
            rows.append(row)
            leaves.append(node - (self.leaves - 1) + t * self.leaves)
        return np.concatenate(rows), np.concatenate(leaves)

    def preference(self, queries: np.ndarray) -> np.ndarray:
        """For each query and leaf of any tree the sum of its margins on the way there."""
        found = []
        for t in range(self.trees):
            margin = queries @ self.directions[t].T - self.thresholds[t]
            sums = np.zeros((len(queries), 1))
            for level in range(self.depth):
                here = margin[:, (1 << level) - 1 : (2 << level) - 1]
                sums = np.stack([sums - here, sums + here], axis=2).reshape(len(queries), -1)
            found.append(sums)
        return np.concatenate(found, axis=1)


def _sparse_cut(along: np.ndarray, margin: float) -> float:
    """Where to split so that few rows are within the margin; infinity, which sends all rows left, if most are.

    A dense group thus stays together instead of going both ways at every split.
    """
    along = np.sort(along)
    cuts = np.quantile(along, [0.5, 0.45, 0.55, 0.4, 0.6, 0.35, 0.65, 0.3, 0.7, 0.25, 0.75, 0.2, 0.8])
    near = np.searchsorted(along, cuts + margin, "right") - np.searchsorted(along, cuts - margin)
    return cuts[near.argmin()] if near.min() <= len(along) / 2 else np.inf


def fit_forest(vectors: DataFrame, trees: int, leaf_rows: int, seed: int = 5, spill: float = 0) -> tuple[Forest | None, int]:
    """A forest for a table of vec_id and usable vector, and the number of rows.

    Sampled vectors of another length than most are left out. None if there are no vectors.
    `spill` is how near to a split vectors will go both ways, in units of a unit vector's mean
    deviation along a random direction.
    """
    n = vectors.count()
    chosen = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(1 << 30)) < int((1 << 30) * min(1, SAMPLE_ROWS / max(n, 1)))
    found = [np.asarray(v) for v in vectors.where(chosen).select("vector").toPandas()["vector"]]
    if not found:
        return None, n
    lengths = [len(v) for v in found]
    width = max(sorted(set(lengths)), key=lengths.count)
    sample = np.stack([v for v in found if len(v) == width]).astype(np.float64)
    depth = max(0, min(int(np.ceil(np.log2(max(1, n / leaf_rows)))), int(np.log2(max(1, len(sample) / 16)))))
    rng = np.random.default_rng(seed)
    directions = rng.standard_normal((trees, max(1, (1 << depth) - 1), width))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    thresholds = np.zeros(directions.shape[:2])
    for t in range(trees):
        members = [np.arange(len(sample))]
        for node in range((1 << depth) - 1):
            rows = members[node]
            along = sample[rows] @ directions[t][node]
            if len(rows):
                thresholds[t][node] = _sparse_cut(along, spill / np.sqrt(width)) if spill else np.median(along)
            members += [rows[along <= thresholds[t][node]], rows[along > thresholds[t][node]]]
    return Forest(directions, thresholds, depth), n
