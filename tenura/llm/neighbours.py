"""Exact top-k inner product search, implemented as a Voronoi kNN join.

Queries and candidates are assigned to the cell of their nearest pivot. Per-cell statistics bound the distance from any
query in a group of cells to its k-th neighbour, and a candidate is replicated only to groups where that bound cannot
prune it. Each group is then searched in blocks of bounded size, so the join tolerates arbitrarily skewed cells.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sqrt,
    transform,
    when,
    xxhash64,
)

from tenura.errors import InvalidInputError
from tenura.llm.arrays import indices
from tenura.llm.voronoi import (
    Sphere,
    choose_pivots,
    pairwise_distances,
    group_cells,
    replication_bounds,
    search_block,
)
from tenura.session import shuffle_partitions
from tenura.sources.package import ship_package
from tenura.sources.scratch import materialize, staged
from tenura.sources.small_tables import create_small_df

# Limits the broadcast routing table, which has at most MAX_PIVOTS ** 2 rows.
MAX_PIVOTS = 1024
_MATCHES = "query_id long, vec_id long, score long"
_LARGEST_SCORE = 2.0**63 * (1 - 1e-9)


@dataclass(frozen=True)
class SearchSettings:
    """Pivots are fitted on `sample_rows` candidates. A block holds about `block_components` components per side.

    These settings affect performance only, not the result.
    """

    pivots: int = 64
    sample_rows: int = 4096
    block_components: int = 1 << 21


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Return floor(scale * x) for each component, or null if the vector is null or has a null or non-finite value."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    is_valid = forall(scaled, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return when(is_valid, transform(scaled, lambda x: floor(x)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return up to `k` candidates per query by highest inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer `vector`; other columns are ignored. Ties are broken by the smaller id, and
    a query never matches its own id. Rows with a null id, vector or component are skipped. Shorter vectors are
    zero-padded. Duplicate candidates get consecutive ranks, and queries with the same id share one ranking. Raises
    `InvalidInputError` if the vectors are large enough that a score could overflow 64 bits.
    """
    if k < 1 or not 1 <= settings.pivots <= MAX_PIVOTS:
        raise InvalidInputError(
            f"A search needs a positive k and 1 to {MAX_PIVOTS} pivots"
        )
    ship_package(queries.sparkSession)
    matches = _top_k_per_block(
        _filter_valid_vectors(queries), _filter_valid_vectors(candidates), k, settings
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    points = rows.select(
        col("vec_id").cast("long").alias("id"), col("vector").cast("array<long>")
    )
    return points.filter(
        col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _vector_stats(points: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum L2 norm."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return tuple(
        points.agg(
            F.count("*"), F.max(F.size("vector")), sqrt(F.max(squared_norm))
        ).first()
    )


def _top_k_per_block(
    queries: DataFrame, candidates: DataFrame, k: int, settings: SearchSettings
) -> DataFrame:
    query_count, query_dimensions, query_norm = _vector_stats(queries)
    candidate_count, candidate_dimensions, candidate_norm = _vector_stats(candidates)
    if not query_count or not candidate_count:
        return create_small_df(queries.sparkSession, [], _MATCHES)
    if query_norm * candidate_norm >= _LARGEST_SCORE:
        raise InvalidInputError(
            "These vectors are too large for their inner products to fit 64 bits"
        )
    sphere = Sphere(max(candidate_dimensions, query_dimensions, 1), candidate_norm)

    bucket = pmod(xxhash64("id"), lit(candidate_count))
    sample = (
        candidates.filter(bucket < 2 * settings.sample_rows)
        .orderBy(bucket, "id")
        .limit(settings.sample_rows)
        .toArrow()
    )
    sample_vectors = (
        sphere.matrix(sample["vector"])
        if len(sample)
        else np.zeros((1, sphere.dimensions))
    )
    pivots = choose_pivots(sphere.candidate_points(sample_vectors), settings.pivots)
    with (
        staged(
            _with_cells(queries.distinct(), sphere, sphere.query_points, pivots),
            "query-cells",
        ) as queries,
        staged(
            _with_cells(candidates, sphere, sphere.candidate_points, pivots),
            "candidate-cells",
        ) as candidates,
    ):
        block_rows = max(settings.block_components // sphere.dimensions, 1)
        query_blocks, candidate_blocks = _route(
            queries, candidates, pivots, k, block_rows
        )
        block_key = ("group", "query_block", "candidate_block")
        cogrouped = query_blocks.groupBy(*block_key).cogroup(
            candidate_blocks.groupBy(*block_key)
        )
        return materialize(
            cogrouped.applyInArrow(
                lambda left, right: search_block(left, right, sphere, pivots, k),
                _MATCHES,
            ),
            "winners",
        )


def _with_cells(
    rows: DataFrame,
    sphere: Sphere,
    place: Callable[[np.ndarray], np.ndarray],
    pivots: np.ndarray,
) -> DataFrame:
    """Add the `cell` of the nearest pivot and the `distance` to it."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = pairwise_distances(
                place(sphere.matrix(batch["vector"])), pivots
            )
            columns = [*batch.columns, distances.argmin(axis=1), distances.min(axis=1)]
            yield pa.record_batch(columns, ["id", "vector", "cell", "distance"])

    return rows.mapInArrow(
        assign_cells, "id long, vector array<long>, cell long, distance double"
    )


def _route(
    queries: DataFrame,
    candidates: DataFrame,
    pivots: np.ndarray,
    k: int,
    block_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Replicate both inputs to the blocks that need them, keyed by `group`, `query_block` and `candidate_block`."""
    spark = queries.sparkSession
    pivot_distances = pairwise_distances(pivots, pivots)
    sizes = np.zeros(len(pivots), np.int64)
    radii = np.zeros(len(pivots))
    for cell, size, radius in (
        queries.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        sizes[cell], radii[cell] = size, radius
    groups = group_cells(pivot_distances, sizes, block_rows)
    bounds = replication_bounds(
        pivot_distances, radii, _nearest_pivot_distances(candidates, len(pivots), k + 1)
    )

    group_ids = range(groups.max() + 1)
    routes = [
        (g, cell, bound)
        for g in group_ids
        for cell, bound in enumerate(bounds[groups == g].min(axis=0).tolist())
    ]
    replicated = candidates.join(
        broadcast(create_small_df(spark, routes, "group int, cell long, bound double")),
        "cell",
    )
    replicated = replicated.filter(col("distance") >= col("bound")).drop("bound")
    grouped = queries.join(
        broadcast(
            create_small_df(spark, enumerate(groups.tolist()), "cell long, group int")
        ),
        "cell",
    )

    candidate_counts = dict(replicated.groupBy("group").count().collect())
    candidate_block_rows = min(
        block_rows,
        math.ceil(sum(candidate_counts.values()) / shuffle_partitions(spark)),
    )
    grid_shapes = [
        (
            group_id,
            math.ceil(sizes[groups == group_id].sum() / block_rows),
            math.ceil(n_rows / candidate_block_rows),
        )
        for group_id, n_rows in candidate_counts.items()
    ]
    grid = broadcast(
        create_small_df(
            spark, grid_shapes, "group int, query_block int, candidate_block int"
        )
    )
    return (
        _assign_grid_blocks(
            grouped.drop("cell", "distance").join(grid, "group"),
            "query_block",
            "candidate_block",
        ),
        _assign_grid_blocks(
            replicated.join(grid, "group"), "candidate_block", "query_block"
        ),
    )


def _nearest_pivot_distances(
    candidates: DataFrame, cells: int, count: int
) -> np.ndarray:
    """Return each cell's `count` smallest candidate-to-pivot distances. Ids count once, as queries skip their own."""
    rank = row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest = candidates.select("id", "cell", "distance", rank.alias("place")).filter(
        col("place") <= count
    )
    distances = np.full((cells, count), np.inf)
    for row in {row.id: row for row in nearest.collect()}.values():
        distances[row.cell, row.place - 1] = row.distance
    return distances


def _assign_grid_blocks(rows: DataFrame, own: str, other: str) -> DataFrame:
    """Replace block counts with block ids: hash each row to one `own` block and replicate it to every `other` block."""
    bucketed = rows.withColumn(
        own, pmod(xxhash64("id", "vector"), col(own)).cast("int")
    )
    return bucketed.withColumn(other, explode(indices(col(other))))
