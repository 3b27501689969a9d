"""Random forest training for large datasets, using label histograms computed per row block and tree.

MLlib stores kilobytes per row and passes each row through all trees in turn. Here rows are binned once into compressed
blocks. Each pass shuffles only histograms and collects only each node's best split. The trees are identical to MLlib's.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    monotonically_increasing_id,
    spark_partition_id,
)

from tenura.errors import InvalidInputError
from tenura.ml import forest_draws
from tenura.ml.encoding import BatchEncoder, Encoding
from tenura.ml.forest_counting import BinnedRows, Frontier
from tenura.schema import LABEL
from tenura.session import cached
from tenura.sources.package import ship_package
from tenura.sources.small_tables import create_small_df

# Match MLlib's settings: max bins per feature, sample size for bin edges, and max histogram entries per pass.
_BINS = 32
_EDGE_ROWS = 10_000
_COUNTS_PER_PASS = 1 << 25

_BLOCK_BYTES = 1 << 24

# The right child is at `left` + 1, and `left` is -1 for a leaf. A node with no valid split has a negative gain.
_NODE = np.dtype(
    [(name, int) for name in ("tree", "level", "left", "feature", "bin")]
    + [("threshold", float), ("gain", float), ("counts", float, 2)]
)


def grow_forest(
    partitioned_df: DataFrame, encoding: Encoding, trees: int, depth: int, seed: int
) -> np.ndarray:
    """Train a forest and return its nodes, roots first. Requires 25,000+ rows with fixed partitioning and order."""
    ship_package(partitioned_df.sparkSession)
    row_counts = dict(partitioned_df.groupBy(spark_partition_id()).count().collect())
    partition_sizes = [
        row_counts.get(partition_id, 0) for partition_id in range(max(row_counts) + 1)
    ]
    edges = _bin_edges(partitioned_df, encoding, partition_sizes, seed)
    num_bins = np.array([len(feature_edges) + 1 for feature_edges in edges])
    nodes = _create_leaves(np.arange(trees), 0, 0)
    pending = np.arange(trees)[::-1]
    seeds = forest_draws.generate_seeds(seed)
    unused_seeds = []
    with cached(
        _build_binned_blocks(
            partitioned_df, encoding, edges, partition_sizes, trees, seed
        )
    ) as blocks_df:
        while len(pending):
            unused_seeds += islice(seeds, max(len(pending) - len(unused_seeds), 0))
            subsets = forest_draws.feature_subsets(
                unused_seeds[: len(pending)], len(edges)
            )
            num_selected = max(
                np.count_nonzero(
                    np.cumsum(2 * num_bins[subsets].sum(axis=1)) <= _COUNTS_PER_PASS
                ),
                1,
            )
            # The first node that doesn't fit into the pass also consumes a seed.
            del unused_seeds[: min(num_selected + 1, len(pending))]
            frontiers = _build_frontiers(
                nodes, pending[:num_selected], subsets, num_bins
            )
            children = _split(
                nodes, _best_splits(blocks_df, trees, frontiers, num_bins), edges, depth
            )
            is_splittable = (children["level"] < depth) & children["counts"].all(axis=1)
            pending = np.concatenate(
                [
                    len(nodes) + np.flatnonzero(is_splittable)[::-1],
                    pending[num_selected:],
                ]
            )
            nodes = np.concatenate([nodes, children])
    return nodes


def gini(counts: np.ndarray) -> np.ndarray:
    """Compute the Gini impurity of each pair of label counts along the last axis."""
    total = np.maximum(counts[..., 0] + counts[..., 1], 1)
    return 1 - (counts[..., 0] / total) ** 2 - (counts[..., 1] / total) ** 2


def _create_leaves(
    trees: np.ndarray, levels: np.ndarray | int, counts: np.ndarray | int
) -> np.ndarray:
    leaves = np.zeros(len(trees), _NODE)
    leaves["tree"], leaves["level"], leaves["counts"], leaves["left"] = (
        trees,
        levels,
        counts,
        -1,
    )
    return leaves


def _build_frontiers(
    nodes: np.ndarray, node_ids: np.ndarray, subsets: np.ndarray, num_bins: np.ndarray
) -> dict[int, Frontier]:
    by_tree = defaultdict(list)
    for index, tree in enumerate(nodes["tree"][node_ids].tolist()):
        by_tree[tree].append(index)
    condition_ids = (np.cumsum(num_bins) - num_bins)[nodes["feature"]] + nodes["bin"]
    return {
        tree: Frontier.of(
            tree,
            node_ids[by_tree[tree]],
            subsets[by_tree[tree]],
            nodes["left"],
            condition_ids,
        )
        for tree in forest_draws.sort_in_hash_trie_order(list(by_tree))
    }


def _split(
    nodes: np.ndarray, splits: np.ndarray, edges: list[np.ndarray], depth: int
) -> np.ndarray:
    """Apply the splits to `nodes` in place and return the new children, which the caller must append to `nodes`."""
    node_ids = splits[:, 0].astype(int)
    nodes["feature"][node_ids], nodes["bin"][node_ids], nodes["gain"][node_ids] = (
        splits[:, 1:4].T
    )
    nodes["counts"][node_ids] = splits[:, 4:6] + splits[:, 6:]
    is_split = (nodes["gain"][node_ids] > 0) & (nodes["level"][node_ids] < depth)
    parents = node_ids[is_split]
    nodes["left"][parents] = len(nodes) + 2 * np.arange(len(parents))
    nodes["threshold"][parents] = [
        edges[feature][edge]
        for feature, edge in splits[is_split, 1:3].astype(int).tolist()
    ]
    parent_nodes = nodes[np.repeat(parents, 2)]
    return _create_leaves(
        parent_nodes["tree"],
        parent_nodes["level"] + 1,
        splits[is_split, 4:].reshape(-1, 2),
    )


def _feature_values(encoder: BatchEncoder, rows: pa.Table) -> Iterator[np.ndarray]:
    numeric_values, dummies = encoder.encode(rows.columns)
    if not np.isfinite(numeric_values).all():
        raise InvalidInputError("A forest cannot learn from infinite numbers")
    yield from numeric_values
    for feature in range(len(numeric_values), len(encoder.inputs)):
        yield (
            dummies[encoder.inputs[feature] - len(numeric_values)] == feature
        ).astype(float)


def _bin_edges(
    df: DataFrame, encoding: Encoding, partition_sizes: list[int], seed: int
) -> list[np.ndarray]:
    """Compute candidate thresholds per feature. As in MLlib, they are quantiles of about `_EDGE_ROWS` sampled rows."""
    fraction = _EDGE_ROWS / sum(partition_sizes)
    row_ids = [
        ((partition_id << 33) + offset,)
        for partition_id, offset in forest_draws.sample_row_positions(
            seed, partition_sizes, fraction
        )
    ]
    row_ids_df = broadcast(
        create_small_df(df.sparkSession, row_ids, "forest_place long")
    )
    sample_df = df.withColumn("forest_place", monotonically_increasing_id()).join(
        row_ids_df, "forest_place", "semi"
    )
    columns = _feature_values(
        BatchEncoder.of(encoding), sample_df.select(*encoding.input_columns()).toArrow()
    )
    return [
        _quantile_edges(values, fraction * sum(partition_sizes)) for values in columns
    ]


def _quantile_edges(sample: np.ndarray, expected_size: float) -> np.ndarray:
    """Compute quantile bin edges, inferring the zero count as `expected_size` minus the non-zero count."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (zero_count := expected_size - counts.sum()) > np.finfo(
        float
    ).eps * counts.sum() * 100:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < _BINS:
        return midpoints
    edges = []
    target = expected_size / _BINS
    cumulative_counts = np.cumsum(counts).tolist()
    for midpoint, before, after in zip(
        midpoints, cumulative_counts, cumulative_counts[1:], strict=False
    ):
        if abs(before - target) < abs(after - target):
            edges.append(midpoint)
            target += expected_size / _BINS
    return np.array(edges)


def _build_binned_blocks(
    df: DataFrame,
    encoding: Encoding,
    edges: list[np.ndarray],
    partition_sizes: list[int],
    trees: int,
    seed: int,
) -> DataFrame:
    """Build blocks of `cells` (2 * bin + label per row and feature) and `bags` (bootstrap count per tree and row)."""
    encoder = BatchEncoder.of(encoding)
    rows_per_block = max(_BLOCK_BYTES // (len(edges) + trees), 1)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        bag_counts = None
        for rows in _rebatch(batches, rows_per_block):
            if bag_counts is None:
                bag_counts = forest_draws.bootstrap_counts(
                    seed, partition_id, partition_sizes[partition_id], trees
                )
            cells = np.empty((len(edges), len(rows)), np.uint8)
            labels = rows[LABEL].to_numpy()
            for feature_cells, feature_edges, values in zip(
                cells, edges, _feature_values(encoder, rows), strict=True
            ):
                feature_cells[:] = 2 * np.searchsorted(feature_edges, values) + labels
            block, bag_counts = {
                "cells": cells,
                "bags": bag_counts[: len(rows)],
            }, bag_counts[len(rows) :]
            compressed = {
                name: [pa.compress(array.T.ravel(), "zstd", asbytes=True)]
                for name, array in block.items()
            }
            yield pa.record_batch({"size": [len(rows)], **compressed})

    return df.select(*encoding.input_columns(), LABEL).mapInArrow(
        pack_partition, "size long, cells binary, bags binary"
    )


def _rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) >= size:
            yield table[:size]
            table = table[size:]
        buffered = table.to_batches()
    if sum(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def _unpack_binned_blocks(
    batches: Iterable[pa.RecordBatch], features: int, trees: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    def decompress_matrix(packed: pa.Scalar, height: int, width: int) -> np.ndarray:
        return np.frombuffer(
            pa.decompress(packed.as_buffer(), height * width, "zstd"), np.uint8
        ).reshape(height, width)

    for batch in batches:
        for size, cells, bag_counts in zip(
            batch["size"].to_pylist(), batch["cells"], batch["bags"], strict=True
        ):
            yield decompress_matrix(cells, size, features), decompress_matrix(
                bag_counts, trees, size
            )


def _best_splits(
    blocks_df: DataFrame,
    trees: int,
    frontiers: dict[int, Frontier],
    num_bins: np.ndarray,
) -> np.ndarray:
    """Find the best splits in one pass over the blocks, returning one row per node in `frontiers` order.

    Each row holds the node ID, the feature, the last bin on the left, the gain, and the label counts of both children.
    """
    bin_mask = np.arange(max(num_bins.max(), 2)) < num_bins[:, None]

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for cells, bag_counts in _unpack_binned_blocks(batches, len(num_bins), trees):
            binned_rows = BinnedRows(cells, num_bins)
            for tree, frontier in frontiers.items():
                counts = binned_rows.histograms(frontier, bag_counts[tree]).reshape(
                    -1, 2
                )
                totals[tree] += counts.compress(
                    bin_mask[frontier.subsets].ravel(), axis=0
                )
        for tree, counts in totals.items():
            yield pa.record_batch({"tree": [tree], "counts": [counts.tobytes()]})

    def select_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            for tree, counts in zip(
                batch["tree"].to_pylist(), batch["counts"], strict=True
            ):
                totals[tree] += np.frombuffer(counts.as_buffer(), np.int32)
        for tree, total in totals.items():
            subsets = frontiers[tree].subsets
            counts = np.zeros((*subsets.shape, bin_mask.shape[1], 2))
            counts[bin_mask[subsets]] = total.reshape(-1, 2)
            splits = np.column_stack(
                [frontiers[tree].nodes, *_largest_gains(counts, subsets)]
            )
            yield pa.record_batch({"tree": [tree], "splits": [splits.tobytes()]})

    num_partitions = min(
        blocks_df.sparkSession.sparkContext.defaultParallelism, len(frontiers)
    )
    histograms_df = blocks_df.mapInArrow(
        build_histograms, "tree long, counts binary"
    ).repartition(num_partitions, "tree")
    splits_by_tree = dict(
        histograms_df.mapInArrow(select_splits, "tree long, splits binary").collect()
    )
    return np.concatenate(
        [
            np.frombuffer(splits_by_tree[tree]).reshape(len(frontier.nodes), -1)
            for tree, frontier in frontiers.items()
        ]
    )


def _largest_gains(counts: np.ndarray, subsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pick each node's highest-gain split from `counts[node, candidate feature, bin, label]`. Ties go to the first."""
    left = counts.cumsum(axis=2).reshape(len(counts), -1, 2)
    parent = left[:, -1:]
    right, gains = parent - left, gini(parent)
    for child in (left, right):
        child_size = child[..., 0] + child[..., 1]
        gains = np.where(
            child_size > 0,
            gains - child_size / np.maximum(parent.sum(axis=2), 1) * gini(child),
            -1,
        )
    node_idx = np.arange(len(counts))
    best = gains.argmax(axis=1)
    subset_idx, last_bin = np.divmod(best, counts.shape[2])
    return (
        subsets[node_idx, subset_idx],
        last_bin,
        gains[node_idx, best],
        left[node_idx, best],
        right[node_idx, best],
    )
