"""Compute label histograms by node, feature and bin for a block of rows, using a row bitmap per node and split."""

import math
from typing import NamedTuple

import numpy as np

# Most features are binary, so count this many of a node's features at once by grouping on their bit pattern.
_FEATURES_PER_BATCH = 9


class Frontier(NamedTuple):
    """One tree's nodes to split in the current pass, with their feature `subsets` and paths from the root."""

    nodes: np.ndarray
    subsets: np.ndarray
    # `steps` holds each level's internal node positions and split IDs; `places` locates `nodes` in that traversal.
    steps: list[tuple[np.ndarray, np.ndarray]]
    places: np.ndarray

    @classmethod
    def of(
        cls,
        root: int,
        nodes: np.ndarray,
        subsets: np.ndarray,
        left: np.ndarray,
        split_ids: np.ndarray,
    ) -> "Frontier":
        levels, steps = [np.array([root])], []
        while len(parent_positions := np.flatnonzero(left[levels[-1]] >= 0)):
            parents = levels[-1][parent_positions]
            steps.append((parent_positions, split_ids[parents]))
            levels.append(np.concatenate([left[parents], left[parents] + 1]))
        visited = np.concatenate(levels)
        order = visited.argsort()
        return cls(
            nodes, subsets, steps, order[visited.searchsorted(nodes, sorter=order)]
        )

    def members(self, split_bitmaps: np.ndarray, bag_counts: np.ndarray) -> np.ndarray:
        """Return a bitmap of the in-bag rows that reach each of `nodes`, given a row bitmap per candidate split."""
        levels = [np.packbits(bag_counts > 0)[None]]
        for parent_positions, split_ids in self.steps:
            parents = levels[-1].take(parent_positions, axis=0)
            right_children = parents & split_bitmaps.take(split_ids, axis=0)
            levels.append(np.concatenate([parents ^ right_children, right_children]))
        return np.concatenate(levels).take(self.places, axis=0)


class BinnedRows:
    """A block of binned rows. `cells` holds 2 * bin + label per row and feature; `widths` holds bins per feature."""

    def __init__(self, cells: np.ndarray, num_bins: np.ndarray) -> None:
        self.cells = cells
        self.widths = num_bins
        self.first_questions = np.cumsum(num_bins) - num_bins
        self.labels = np.packbits(cells[:, 0] & 1)
        # Build one bitmap per (feature, bin) candidate split, marking the rows in higher bins.
        feature_bins = zip(cells.T.copy() >> 1, num_bins, strict=True)
        self.answers = np.array(
            [
                np.packbits(bins > threshold)
                for bins, n in feature_bins
                for threshold in range(n)
            ]
        )

    def histograms(self, frontier: Frontier, bag_counts: np.ndarray) -> np.ndarray:
        """Return one tree's row counts by node, candidate feature, bin and label, weighted by `bag_counts`."""
        members = frontier.members(self.answers, bag_counts)
        subsets = frontier.subsets
        is_member = np.unpackbits(np.bitwise_or.reduce(members), count=len(bag_counts))
        nodes = np.arange(len(members))
        weights = (bag_counts * is_member).astype(float)
        node_bits = [
            np.bitwise_or.reduce(members[nodes >> i & 1 > 0])
            for i in range((len(nodes) - 1).bit_length())
        ]
        counts = np.zeros((*subsets.shape, max(self.widths.max(), 2), 2), np.int32)
        subset_size = subsets.shape[1]
        for slots in np.array_split(
            np.arange(subset_size), math.ceil(subset_size / _FEATURES_PER_BATCH)
        ):
            feature_bits = [
                self._beyond_first_bin(members, subsets[:, slot]) for slot in slots
            ]
            keys = _decode_bit_planes(
                np.array([*feature_bits, self.labels, *node_bits])
            )[: len(bag_counts)]
            pattern_counts = np.bincount(
                keys, weights, 2 * len(nodes) << len(slots)
            ).reshape(2 * len(nodes), -1)
            is_set = (
                np.arange(pattern_counts.shape[1])[:, None] >> np.arange(len(slots)) & 1
            )
            totals = pattern_counts @ np.hstack([1.0 - is_set, is_set])
            counts[:, slots, :2] = totals.reshape(len(nodes), 2, 2, -1).transpose(
                0, 3, 2, 1
            )

        # Features with more than two bins need per-row lookups. Process one feature per node in each iteration.
        is_pending = self.widths[subsets] > 2
        while len(pending_nodes := np.flatnonzero(is_pending.any(axis=1))):
            slot, histogram_size = is_pending.argmax(axis=1), counts[0, 0].size
            row_indices = np.flatnonzero(
                np.unpackbits(np.bitwise_or.reduce(members[pending_nodes])).view(bool)
            )
            row_nodes = keys.take(row_indices) >> (len(slots) + 1)
            cells = self.cells.take(
                row_indices * len(self.widths) + subsets[nodes, slot].take(row_nodes)
            )
            totals = np.bincount(
                row_nodes * histogram_size + cells,
                weights.take(row_indices),
                len(nodes) * histogram_size,
            )
            counts[pending_nodes, slot[pending_nodes]] = totals.reshape(
                len(nodes), -1, 2
            )[pending_nodes]
            is_pending[nodes, slot] = False
        return counts

    def _beyond_first_bin(
        self, members: np.ndarray, feature_indices: np.ndarray
    ) -> np.ndarray:
        split_bitmaps = self.answers.take(self.first_questions[feature_indices], axis=0)
        split_bitmaps &= members
        return np.bitwise_or.reduce(split_bitmaps)


def _decode_bit_planes(bit_planes: np.ndarray) -> np.ndarray:
    """Decode packed bit planes, least significant first, into one integer per row."""
    decoded = np.zeros((bit_planes.shape[1] * 8, 8), np.uint8)
    for offset in range(0, len(bit_planes), 8):
        bits = np.unpackbits(bit_planes[offset : offset + 8], axis=1).view(np.uint64)
        bits <<= np.arange(len(bits), dtype=np.uint64)[:, None]
        decoded[:, offset // 8] = np.bitwise_or.reduce(bits).view(np.uint8)
    return decoded.view("<i8").ravel()
