"""Small gradient-boosted trees for a few features, fitted to all rows of a DataFrame.

A tree is grown level by level. For each level, every task sums slopes and weights of its rows by
node, feature and bin; only these sums, whose size does not depend on the rows, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livedeck.llm.blocks import matrix

#: Candidate split points per feature.
BINS = 32
#: Slopes and weights are multiples of this, so that their sums are exact in any order.
STEP = 2.0 ** -20


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope * slope / (weight + 1.0)


class BoostedTrees:
    """Binary classifier: a sum of depth-limited regression trees on the log odds.

    Each tree is three arrays in heap order: the feature and the split point of every inner node,
    and the value of every leaf. Nodes that nothing reaches or improves pass all rows left.
    """

    def __init__(self, rounds: int = 40, depth: int = 3, rate: float = 0.3):
        self.rounds, self.depth, self.rate = rounds, depth, rate
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.prior = 0.0

    def fit(self, rows: DataFrame) -> BoostedTrees:
        """Fit to ``features`` (``array<double>`` of one length) and ``positive`` (boolean) of all rows.

        Without rows of both kinds only the prior is set. ``rows`` are read once per level of each tree.
        """
        total, positive, width = rows.agg(F.count("*"), F.count_if("positive"), F.max(F.size("features"))).first()
        share = (positive + 0.5) / (total + 1)
        self.prior = float(np.log(share / (1 - share)))
        if not 0 < positive < total:
            return self
        shares = np.linspace(0, 1, BINS).tolist()
        points = [np.unique(cuts) for cuts in rows.agg(*[
            F.percentile(F.get("features", F.lit(i)), shares).alias(str(i)) for i in range(width)]).first()]
        for _ in range(self.rounds):
            self.trees.append(self._grow(rows, points))
        return self

    def _grow(self, rows: DataFrame, points: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inner = 2 ** self.depth - 1
        features, splits = np.zeros(inner, np.int64), np.full(inner, np.inf)
        leaves = np.zeros((inner + 1, 2))
        for level in range(self.depth):
            first = 2 ** level - 1
            for at, sums in enumerate(self._sums(rows, points, features, splits, level), first):
                left, whole = np.cumsum(sums, axis=1), sums[0].sum(axis=0)
                best, below = 1e-6, whole
                for feature, cuts in enumerate(points):
                    s, w = left[feature, :len(cuts)].T
                    gains = _gain(s, w) + _gain(whole[0] - s, whole[1] - w) - _gain(*whole)
                    top = int(gains.argmax())
                    if gains[top] > best:
                        best, features[at], splits[at], below = gains[top], feature, cuts[top], left[feature, top]
                if level == self.depth - 1:
                    leaves[2 * (at - first):2 * (at - first) + 2] = below, whole - below
        return features, splits, self.rate * leaves[:, 0] / (leaves[:, 1] + 1.0)

    def _sums(self, rows: DataFrame, points: list[np.ndarray], features: np.ndarray, splits: np.ndarray,
              level: int) -> np.ndarray:
        """Slope and weight of all rows by node of ``level``, feature and bin."""
        shape = (2 ** level, len(points), BINS + 1, 2)

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape)
            for batch in batches:
                if not len(batch):
                    continue
                values, positive = matrix(batch.column("features")), batch.column("positive").to_numpy(zero_copy_only=False)
                chance = self.predict(values)
                node = _descend(features, splits, values, level) - (shape[0] - 1)
                for feature, cuts in enumerate(points):
                    slot = node * shape[2] + np.searchsorted(cuts, values[:, feature], "left")
                    for i, part in enumerate((positive - chance, chance * (1 - chance))):
                        sums[:, feature, :, i] += np.bincount(
                            slot, np.rint(part / STEP) * STEP, shape[0] * shape[2]).reshape(shape[0], -1)
            yield pa.RecordBatch.from_arrays([pa.array([sums.ravel()], pa.list_(pa.float64()))], ["sums"])

        found = rows.select("features", "positive").mapInArrow(summed, "sums array<double>").toArrow()
        return matrix(found["sums"].combine_chunks()).sum(axis=0).reshape(shape)

    def _apply(self, tree, rows: np.ndarray) -> np.ndarray:
        features, splits, values = tree
        return values[_descend(features, splits, rows, self.depth) - len(features)]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row."""
        odds = np.full(len(rows), self.prior)
        for tree in self.trees:
            odds += self._apply(tree, rows)
        return 1 / (1 + np.exp(-odds))


def _descend(features: np.ndarray, splits: np.ndarray, rows: np.ndarray, levels: int) -> np.ndarray:
    """The node that each row reaches after ``levels`` splits."""
    node = np.zeros(len(rows), np.int64)
    for _ in range(levels):
        node = 2 * node + 1 + (rows[np.arange(len(rows)), features[node]] > splits[node])
    return node
