"""Vectorized batch scoring with a fitted random forest, one tree at a time.

MLlib passes each row through all trees before the next, so no tree stays in the CPU cache. Here a whole batch traverses
one tree at a time. Votes are summed in MLlib's order, so the probabilities are bit-for-bit identical.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql.functions import coalesce, col, get, greatest, lit

# Rows are scored in chunks of at most this many outcomes (rows times distinct split conditions).
_ANSWERS_AT_ONCE = 1 << 24
# Up to this depth, one bit per row and node is cheaper than per-row traversal, and a row's path fits in a byte.
_BITMAP_LEVELS = 8


@dataclass(frozen=True, eq=False)
class Trees:
    """A forest's nodes as flat arrays. Each node tests `feature > threshold`, and a leaf points to itself."""

    features: np.ndarray
    thresholds: np.ndarray
    roots: np.ndarray
    depth: int
    rows_at_once: int
    # Each node has two adjacent entries in these arrays, one per outcome, and is identified by the first one's index.
    questions: np.ndarray
    children: np.ndarray
    votes: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, folder: str, depth: int) -> "Trees":
        """Load the node table of an MLlib forest saved in `folder`. All features must be continuous."""
        nodes_df = (
            spark.read.parquet(f"{folder}/data")
            .toDF("tree", "node")
            .select("tree", "node.*")
        )
        threshold = coalesce(get("split.leftCategoriesOrThreshold", 0), lit(0.0))
        condition_cols = greatest("split.featureIndex", lit(0)), threshold
        counts = (col("impurityStats")[label] for label in (0, 1))
        nodes = nodes_df.select(
            "tree", "id", "leftChild", "rightChild", *condition_cols, *counts
        ).toArrow()
        nodes = nodes.sort_by([("tree", "ascending"), ("id", "ascending")])
        _, node_id, left, right, feature, threshold, *counts = (
            column.to_numpy() for column in nodes.columns
        )

        root = np.arange(len(node_id)) - node_id
        children = np.column_stack(
            [root + np.where(child < 0, node_id, child) for child in (left, right)]
        )
        conditions, condition_ids = np.unique(
            np.column_stack([feature, threshold]), axis=0, return_inverse=True
        )
        votes = np.column_stack(counts) / np.maximum(sum(counts), 1)[:, None]
        node_arrays = (
            np.repeat(condition_ids, 2),
            2 * children.ravel(),
            np.repeat(votes, 2, axis=0),
        )
        chunk_size = max(_ANSWERS_AT_ONCE // len(conditions), 1)
        return cls(
            conditions[:, 0].astype(int),
            conditions[:, 1],
            2 * np.unique(root),
            depth,
            chunk_size,
            *node_arrays,
        )

    def probabilities(
        self, numbers: np.ndarray, dummies: np.ndarray, inputs: np.ndarray
    ) -> np.ndarray:
        """Return the probability of label 1 for `BatchEncoder` rows. `inputs` maps each feature to its input column."""
        votes = np.zeros((numbers.shape[1], 2))
        for start in range(0, len(votes), self.rows_at_once):
            chunk = slice(start, start + self.rows_at_once)
            outcomes = np.empty((len(self.features), len(votes[chunk])), bool)
            for outcome, feature, threshold in zip(
                outcomes, self.features, self.thresholds, strict=True
            ):
                cat_idx = inputs[feature] - len(numbers)
                outcome[:] = (
                    numbers[feature, chunk]
                    if cat_idx < 0
                    else dummies[cat_idx, chunk] == feature
                ) > threshold
            self._add_votes(outcomes, votes[chunk])
        return votes[:, 1] / votes.sum(axis=1)

    def _add_votes(self, outcomes: np.ndarray, votes: np.ndarray) -> None:
        row_idx = np.arange(len(votes))
        offsets = self.questions * len(votes)
        bitmaps = np.packbits(outcomes, axis=1)
        level_conditions = []
        frontiers = self.roots[:, None]
        for _ in range(min(self.depth, _BITMAP_LEVELS)):
            level_conditions.append(self.questions[frontiers])
            frontiers = np.hstack(
                [self.children[frontiers], self.children[frontiers + 1]]
            )
        for tree, frontier in enumerate(frontiers):
            nodes = frontier.take(
                _decision_paths(
                    bitmaps, [level[tree] for level in level_conditions], len(votes)
                )
            )
            for _ in range(len(level_conditions), self.depth):
                nodes = self.children.take(
                    nodes + outcomes.take(offsets.take(nodes) + row_idx)
                )
            votes += self.votes.take(nodes, axis=0)


def _decision_paths(
    bitmaps: np.ndarray, level_conditions: list[np.ndarray], size: int
) -> np.ndarray:
    """Encode each row's path through one tree as bits, root in the lowest. Each level has one condition per path."""
    paths = np.zeros(size, np.uint8)
    row_masks = np.empty((1 << len(level_conditions), bitmaps.shape[1]), np.uint8)
    row_masks[0] = 0xFF
    for conditions in level_conditions:
        width = len(conditions)
        right_masks = np.bitwise_and(
            row_masks[:width],
            bitmaps.take(conditions, axis=0),
            out=row_masks[width : 2 * width],
        )
        row_masks[:width] ^= right_masks
        paths |= np.unpackbits(
            np.bitwise_or.reduce(right_masks), count=size
        ) * np.uint8(width)
    return paths
