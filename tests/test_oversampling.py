import numpy as np
import pytest

from tenura.ml import oversampling
from tenura.sources.small_tables import create_small_df


@pytest.mark.parametrize("width", [6, 511, 3000])
def test_top_k_indices_match_full_argpartition_with_ties(width):
    values = np.random.default_rng(0).integers(5000, size=(200, width)).astype(float)
    expected = np.argpartition(values, 5, axis=1)[:, :6]
    assert np.array_equal(
        np.sort(oversampling._top_k_smallest_indices(values, 6)), np.sort(expected)
    )


def test_nearest_avoids_full_argpartition_for_most_rows(monkeypatch):
    points = np.random.default_rng(0).normal(size=(2000, 5))
    original = np.argpartition
    sizes = []
    monkeypatch.setattr(
        np,
        "argpartition",
        lambda rows, k, axis: sizes.append(len(rows)) or original(rows, k, axis),
    )
    nearest_indices, _ = oversampling._nearest(points, points, 6)
    assert nearest_indices[:, 0].tolist() == list(range(2000))
    assert sum(sizes) < 400


def test_neighbours_merged_across_cells_match_brute_force_ranking(spark, monkeypatch):
    monkeypatch.setattr(oversampling, "CELL_ROWS", 30)
    monkeypatch.setattr(oversampling, "_POINTS_PER_MERGE", 64)
    points = np.random.default_rng(0).normal(size=(300, 4))
    df = create_small_df(
        spark, enumerate(points.tolist(), start=1), "row_no long, point array<double>"
    )
    neighbours = (
        oversampling.nearest_neighbours(df, 300)
        .toPandas()
        .sort_values(["row_no", "nearness"])
    )
    expected = np.argsort(np.linalg.norm(points - points[:, None], axis=2))[:, 1:6] + 1
    assert neighbours.other_no.tolist() == expected.ravel().tolist()
    assert neighbours.nearness.tolist() == [1, 2, 3, 4, 5] * 300
