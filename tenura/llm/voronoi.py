"""Geometry for the Voronoi join: pivot selection, distance bounds and exact search within a block.

Inner product search is reduced to nearest neighbour search on a unit sphere. Candidates are scaled by the largest norm
and augmented with one component that gives them unit length; queries are normalized to unit length. A higher score then
corresponds exactly to a smaller distance, and the triangle inequality applies (Bachrach et al., 2014).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenura.llm.text_blocks import run_starts

# Margin applied to every bound. It far exceeds any floating-point rounding error on the unit sphere.
DISTANCE_TOLERANCE = 1e-5
_TILE_SIZE = 1024
_NO_SCORE = np.iinfo(np.int64).min + 1


@dataclass(frozen=True)
class Sphere:
    dimensions: int
    largest_norm: float

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Stack integer vectors as matrix rows, zero-padding the shorter ones."""
        rows = np.zeros((len(vectors), self.dimensions), np.int64)
        rows[
            np.arange(self.dimensions)
            < pc.list_value_length(vectors).to_numpy()[:, None]
        ] = pc.list_flatten(vectors)
        return rows

    def candidate_points(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / max(self.largest_norm, 1)
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
        )

    def query_points(self, vectors: np.ndarray) -> np.ndarray:
        """Project queries onto the unit sphere. A zero vector stays at the origin, equidistant from all candidates."""
        return np.pad(
            vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1),
            ((0, 0), (0, 1)),
        )


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        np.square(left).sum(axis=1)[:, None]
        + np.square(right).sum(axis=1)
        - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def choose_pivots(
    sample: np.ndarray, n_pivots: int, n_iterations: int = 5
) -> np.ndarray:
    """Choose pivots by running k-means on a shuffled sample. Pivot quality affects pruning, not correctness."""
    pivots = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])[:n_pivots]]
    for _ in range(n_iterations):
        cells = pairwise_distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [sample[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return pivots


def group_cells(
    pivot_distances: np.ndarray, sizes: np.ndarray, capacity: int
) -> np.ndarray:
    """Group nearby cells up to `capacity` and return each cell's group id, or -1 for cells without queries."""
    groups = np.full(len(sizes), -1)
    while len(pending := np.flatnonzero((groups < 0) & (sizes > 0))):
        nearest = pending[
            np.argsort(
                pivot_distances[pending[sizes[pending].argmax()], pending],
                kind="stable",
            )
        ]
        groups[
            nearest[
                : max(1, np.searchsorted(np.cumsum(sizes[nearest]), capacity, "right"))
            ]
        ] = (groups.max() + 1)
    return groups


def replication_bounds(
    pivot_dists: np.ndarray, query_radii: np.ndarray, knn_dists: np.ndarray
) -> np.ndarray:
    """Return, per query cell and candidate cell, the minimum candidate-to-pivot distance that requires replication.

    `knn_dists` holds each cell's n smallest candidate-to-pivot distances, padded with infinity if it has fewer.
    These give an upper bound on the distance from any query in a cell to its nth neighbour (Lu, Shen, Chen and Ooi,
    2012).
    """
    nth = knn_dists.shape[1] - 1
    bound = query_radii + np.array(
        [
            np.partition((row[:, None] + knn_dists).ravel(), nth)[nth]
            for row in pivot_dists
        ]
    )
    return pivot_dists - (query_radii + bound)[:, None] - DISTANCE_TOLERANCE


def search_block(
    queries: pa.Table, candidates: pa.Table, sphere: Sphere, pivots: np.ndarray, k: int
) -> pa.Table:
    """Return each query's top `k` candidates, excluding self-matches. Tiles that cannot improve on them are pruned."""
    query_ids = queries["id"].to_numpy()
    query_vectors = sphere.matrix(queries["vector"])
    distances_to_pivots = pairwise_distances(sphere.query_points(query_vectors), pivots)
    max_scores = np.linalg.norm(query_vectors, axis=1) * max(sphere.largest_norm, 1)
    # float64 multiplication is much faster, and is exact as long as no sum can reach 2^53.
    dtype = np.float64 if max_scores.max(initial=0) < 2**52 else np.int64
    query_vectors = query_vectors.astype(dtype)

    candidates = candidates.sort_by([("cell", "ascending"), ("id", "ascending")])
    ids, cells, radii = (
        candidates[name].to_numpy() for name in ("id", "cell", "distance")
    )
    best_scores = np.full((len(queries), k), _NO_SCORE)
    best_ids = np.zeros((len(queries), k), np.int64)
    tile_starts = np.flatnonzero(run_starts(cells, np.arange(len(cells)) // _TILE_SIZE))
    for tile in map(slice, tile_starts, [*tile_starts[1:], len(cells)]):
        lower_bounds = np.maximum(
            distances_to_pivots[:, cells[tile.start]]
            - radii[tile].max()
            - DISTANCE_TOLERANCE,
            0,
        )
        active = np.flatnonzero(
            max_scores * (1 - lower_bounds**2 / 2 + DISTANCE_TOLERANCE)
            >= best_scores[:, -1]
        )
        tile_matrix = sphere.matrix(candidates["vector"][tile]).astype(dtype).T
        for batch in (
            active[start : start + _TILE_SIZE]
            for start in range(0, len(active), _TILE_SIZE)
        ):
            scores = (query_vectors[batch] @ tile_matrix).astype(np.int64)
            scores[query_ids[batch, None] == ids[tile]] = _NO_SCORE
            top_k = _merge_best(best_scores[batch], best_ids[batch], scores, ids[tile])
            best_scores[batch], best_ids[batch] = top_k
    is_match = best_scores > _NO_SCORE
    query_ids = np.repeat(query_ids, is_match.sum(axis=1))
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": best_ids[is_match],
            "score": best_scores[is_match],
        }
    )


def _merge_best(
    best_scores: np.ndarray, best_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge `scores` into each row's running top k. The columns of `scores` must be sorted by their `ids`."""
    n_rows, k = best_scores.shape
    threshold = best_scores[:, -1:]
    is_eligible = scores >= threshold
    if is_eligible.sum() > n_rows * k:
        threshold = np.maximum(threshold, np.partition(scores, -k, axis=1)[:, -k, None])
        is_eligible = (scores > threshold) | (
            (scores == threshold) & (np.cumsum(scores == threshold, axis=1) <= k)
        )
    rows, columns = np.nonzero(is_eligible)
    all_rows = np.concatenate([np.repeat(np.arange(n_rows), k), rows])
    all_scores = np.append(best_scores, scores[rows, columns])
    all_ids = np.append(best_ids, ids[columns])
    order = np.lexsort((all_ids, -all_scores, all_rows))
    top_indices = order[
        np.flatnonzero(run_starts(all_rows[order]))[:, None] + np.arange(k)
    ]
    return all_scores[top_indices], all_ids[top_indices]
