"""Balancing the training set with synthetic minority-class rows: SMOTE (Chawla et al., 2002)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat_ws,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
    zip_with,
)

from tenura.ml.encoding import FEATURES, Encoding
from tenura.ml.logistic import LogisticModel
from tenura.ml.scaling import Scaling
from tenura.ml.splitting import DRAW, Holdout, require_both_labels
from tenura.operators.ordering import with_running_totals
from tenura.schema import KEY, LABEL, SCORE, WEIGHT
from tenura.sources.package import ship_package
from tenura.sources.scratch import materialize, staged

NEIGHBOURS = 5

# Target number of points per cell. The centroids are broadcast to every task, so beyond MAX_CELLS the cells grow.
CELL_ROWS = 2048
MAX_CELLS = 16_384
PROBED_CELLS = 12
_BLOCK_ROWS = 32_768
_ROWS_AT_ONCE = 256
_LANES = 256
_POINTS_PER_MERGE = 2048


def score_with_smote(holdout: Holdout, encoding: Encoding) -> DataFrame:
    """Return all rows plus the 'synthetic' rows that balance the training set, each with `features` and `score`.

    The scaling and the logistic regression are fitted on all rows except the test split.
    """
    require_both_labels(*holdout.train_sizes, least=NEIGHBOURS + 1)
    original_df = encoding.encode_as_array(holdout.rows).select(
        KEY, LABEL, "split", FEATURES
    )
    train_df = encoding.encode(holdout.train)
    synthetic_df = synthetic_rows(
        train_df, encoding, holdout.train_sizes, holdout.split.seed
    )
    df = materialize(
        synthetic_df.unionByName(original_df, allowMissingColumns=True), "balanced"
    )
    matrix_df = df.filter(col("split") != "test").withColumn(WEIGHT, lit(1.0))
    return df.withColumn(
        SCORE,
        LogisticModel.fit_matrix(matrix_df, encoding, odds=1.0).probability(
            col(FEATURES)
        ),
    )


def synthetic_rows(
    train_df: DataFrame, encoding: Encoding, class_counts: tuple[int, int], seed: int
) -> DataFrame:
    """Generate rows to balance the classes, each interpolated between a random minority row and a nearest neighbour."""
    minority_label = int(class_counts[1] <= class_counts[0])
    minority_count = min(class_counts)
    point = Scaling.learn(train_df, encoding).standardized().alias("point")
    minority_df = train_df.filter(col(LABEL) == minority_label).select(
        DRAW, KEY, vector_to_array(FEATURES).alias("values"), point
    )
    minority_df = materialize(
        with_running_totals(minority_df, [], [DRAW], {"row_no": lit(1)}), "rarer-rows"
    )

    def random_int(salt: str, upper_bound: int) -> Column:
        return pmod(xxhash64(lit(seed), lit(salt), "id"), lit(upper_bound))

    samples_df = train_df.sparkSession.range(max(class_counts) - minority_count).select(
        (random_int("row", minority_count) + 1).alias("row_no"),
        (random_int("neighbour", NEIGHBOURS) + 1).alias("nearness"),
        (random_int("gap", 1 << 53) / (1 << 53)).alias("gap"),
    )
    pairs_df = (
        samples_df.join(
            nearest_neighbours(minority_df.select("row_no", "point"), minority_count),
            ["row_no", "nearness"],
        )
        .join(minority_df.select("row_no", KEY, "values"), "row_no")
        .join(
            minority_df.select("row_no", KEY, "values").toDF(
                "other_no", "neighbour_id", "other_values"
            ),
            "other_no",
        )
    )
    interpolated = zip_with(
        "values",
        "other_values",
        lambda base, neighbour: base + col("gap") * (neighbour - base),
    )
    constant_cols = lit(minority_label).cast("long").alias(LABEL), lit(
        "synthetic"
    ).alias("split")
    return pairs_df.select(
        KEY, "neighbour_id", *constant_cols, interpolated.alias(FEATURES)
    )


def nearest_neighbours(points: DataFrame, count: int) -> DataFrame:
    """Find approximate nearest neighbours, returning `row_no`, `other_no` and the 1-based rank `nearness`.

    Expects `count` points numbered from 1 in random order. The first points serve as cell centroids. Each point is
    assigned to its nearest cell and compared with the members of its PROBED_CELLS nearest cells; with no more cells
    than that, the result is exact. Large cells are split into blocks on both the query and the member side, so skew
    from duplicate rows adds tasks rather than memory pressure.
    """
    ship_package(points.sparkSession)
    centroids_df = points.filter(
        col("row_no") <= min(math.ceil(count / CELL_ROWS), MAX_CELLS)
    )
    centroids = points.sparkSession.sparkContext.broadcast(
        np.unique(_stack_points(centroids_df.toArrow()), axis=0)
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _stack_points(batch)
            cells, _ = _nearest(matrix, centroids.value, PROBED_CELLS)
            # Each point is shuffled once per cell, and Spark shuffles a binary value much faster than an array.
            packed = pa.array([point.tobytes() for point in matrix], pa.binary())
            yield pa.record_batch(
                {
                    "row_no": batch["row_no"],
                    "point": packed,
                    "cells": _to_list_array(cells),
                }
            )

    with staged(
        points.mapInArrow(assign_cells, "row_no long, point binary, cells array<long>"),
        "cells",
    ) as assigned_df:
        probes_df = assigned_df.select(
            "row_no", "point", posexplode("cells").alias("choice", "cell")
        )
        sizes = {"seeking": F.count("*"), "member": count_if(col("choice") == 0)}
        block_counts = (
            ceil((size + 1) / _BLOCK_ROWS).alias(side) for side, size in sizes.items()
        )
        block_counts_df = probes_df.groupBy("cell").agg(*block_counts)
        probes_df = probes_df.join(broadcast(block_counts_df), "cell")

        def group_by_block(rows: DataFrame, side: str, other_side: str) -> GroupedData:
            rows = rows.withColumn(side, col("row_no") % col(side))
            rows = rows.withColumn(
                other_side, explode(sequence(lit(0), col(other_side) - 1))
            )
            keyed_df = rows.select(
                concat_ws("/", "cell", *sizes), "row_no", "point"
            ).toDF("block", side, "point")
            return keyed_df.groupBy("block")

        cogrouped = group_by_block(probes_df, "seeking", "member").cogroup(
            group_by_block(probes_df.filter("choice = 0"), "member", "seeking")
        )
        candidates_df = cogrouped.applyInArrow(
            _search_block, "row_no long, other_nos array<long>, distances array<double>"
        )
        merge_groups = candidates_df.withColumn(
            "merge", floor(col("row_no") / _POINTS_PER_MERGE)
        ).groupBy("merge")
        return materialize(
            merge_groups.applyInArrow(
                _merge_nearest, "row_no long, other_no long, nearness int"
            ),
            "neighbours",
        )


def _search_block(seeking: pa.Table, members: pa.Table) -> pa.Table:
    members = members.sort_by("member")
    indices, distances = _nearest(
        _unpack_points(seeking), _unpack_points(members), NEIGHBOURS + 1
    )
    neighbour_nos = members["member"].to_numpy()[indices]
    return pa.table(
        {
            "row_no": seeking["seeking"],
            "other_nos": _to_list_array(neighbour_nos),
            "distances": _to_list_array(distances),
        }
    )


def _merge_nearest(found: pa.Table) -> pa.Table:
    """Merge per-block candidates into each point's nearest neighbours, excluding itself. Lower row numbers win ties."""
    neighbour_lists, distances = (
        found[name].combine_chunks() for name in ("other_nos", "distances")
    )
    row_nos = np.repeat(
        found["row_no"].to_numpy(), neighbour_lists.value_lengths().to_numpy()
    )
    neighbour_nos = neighbour_lists.flatten().to_numpy()
    order = np.lexsort((neighbour_nos, distances.flatten().to_numpy(), row_nos))
    order = order[row_nos[order] != neighbour_nos[order]]
    row_nos = row_nos[order]
    neighbour_nos = neighbour_nos[order]
    ranks = (np.arange(1, len(order) + 1) - np.searchsorted(row_nos, row_nos)).astype(
        np.int32
    )
    return pa.table(
        {"row_no": row_nos, "other_no": neighbour_nos, "nearness": ranks}
    ).filter(ranks <= NEIGHBOURS)


def _nearest(
    points: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each point's `k` nearest candidates, nearest first."""
    k = min(k, len(candidates))
    indices = np.empty((len(points), k), np.int64)
    distances = np.empty((len(points), k))
    sq_norms = np.square(candidates).sum(axis=1)
    for start in range(0, len(points) if k else 0, _ROWS_AT_ONCE):
        chunk = slice(start, start + _ROWS_AT_ONCE)
        products = 2 * points[chunk] @ candidates.T
        nearest = _top_k_smallest_indices(
            np.subtract(sq_norms, products, out=products), k
        )
        sq_distances = np.square(candidates[nearest] - points[chunk, None]).sum(axis=2)
        order = np.lexsort((nearest, sq_distances))
        indices[chunk], distances[chunk] = (
            np.take_along_axis(array, order, 1) for array in (nearest, sq_distances)
        )
    return indices, distances


def _top_k_smallest_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's `k` smallest values, in no particular order.

    Columns are assigned round-robin to lanes, and the k-th smallest lane minimum is an upper bound on the `k` smallest
    values. Most rows have exactly `k` values within that bound; only the rest fall back to a full `argpartition`.
    """
    num_rows, num_cols = values.shape
    indices = np.empty((num_rows, k), np.int64)
    is_resolved = np.zeros(num_rows, bool)
    if num_cols >= 2 * _LANES:
        remainder = num_cols % _LANES
        minima = values[:, remainder:].reshape(num_rows, -1, _LANES).min(axis=1)
        minima[:, :remainder] = np.minimum(minima[:, :remainder], values[:, :remainder])
        bounds = np.partition(minima, k - 1, axis=1)[:, [k - 1]]
        row_idx, col_idx = np.divmod(np.flatnonzero(values <= bounds), num_cols)
        is_resolved = np.bincount(row_idx, minlength=num_rows) == k
        indices[is_resolved] = col_idx[is_resolved[row_idx]].reshape(-1, k)
    indices[~is_resolved] = np.argpartition(values[~is_resolved], k - 1, axis=1)[:, :k]
    return indices


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _unpack_points(rows: pa.Table) -> np.ndarray:
    return (
        np.frombuffer(b"".join(rows["point"].to_numpy())).reshape(len(rows), -1)
        if len(rows)
        else np.empty((0, 0))
    )


def _stack_points(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        np.stack(rows["point"].to_numpy(zero_copy_only=False))
        if len(rows)
        else np.empty((0, 0))
    )
