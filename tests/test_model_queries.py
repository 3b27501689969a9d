"""Test the model queries on sample data where churn depends on subscriber attributes."""

from collections import Counter

import numpy as np
import pytest

from tenura.ml import oversampling
from tenura.queries import models, preparation, statistics, streams
from tenura.sources.small_tables import create_small_df
from tests.comparison import exact_logistic_fit, pairwise_auc, run_sql
from tests.concurrency import run_cases_concurrently


@pytest.fixture(scope="module")
def result_of(spark, sample_dir):
    queries = (
        models.backtest_churn_model,
        models.logistic_regression,
        models.random_forest,
        models.class_weighted_logistic,
        models.shortlist_logistic,
        preparation.stratified_split,
        streams.stream_score_feed,
    )
    futures = run_cases_concurrently(lambda query: query(spark, sample_dir), queries)
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def matrix(sample_dir):
    table = run_sql(preparation.DESIGN_MATRIX_SQL, sample_dir)
    return np.array(table["features"].to_pylist()), table["label"].to_numpy()


@pytest.fixture(scope="module")
def tenure_auc(matrix):
    """Return the baseline AUC from ranking by shorter tenure alone, which any useful model should beat."""
    features, labels = matrix
    return pairwise_auc(labels, -features[:, 1])


def test_logistic_coefficients_match_exact_fit(result_of, matrix):
    coefficients = result_of(models.logistic_regression).toPandas()
    assert coefficients.feature.iloc[-1] == "(intercept)"
    assert coefficients.coefficient.tolist() == pytest.approx(
        exact_logistic_fit(*matrix)[0], abs=1e-6
    )
    assert coefficients.feature_mean[:-1].tolist() == pytest.approx(
        matrix[0].mean(axis=0)
    )
    assert coefficients.feature_scale[:-1].tolist() == pytest.approx(
        matrix[0].std(axis=0)
    )


def test_forest_is_calibrated_and_beats_baseline_on_holdout(result_of, tenure_auc):
    scored = result_of(models.random_forest).toPandas()
    expected_split = Counter(
        map(tuple, result_of(preparation.stratified_split).collect())
    )
    assert (
        Counter(zip(scored.customer_id, scored.label, scored.split, strict=True))
        == expected_split
    )
    assert (scored.prediction == (scored.probability > 0.5)).all()
    holdout = scored[scored.split == "test"]
    assert holdout.probability.mean() == pytest.approx(holdout.label.mean(), abs=0.03)
    assert pairwise_auc(holdout.label, holdout.probability) > tenure_auc + 0.03


def test_class_weighting_improves_recall(result_of, tenure_auc):
    balanced, unweighted = sorted(result_of(models.class_weighted_logistic).collect())
    assert (balanced.test_rows, balanced.test_churned) == (
        unweighted.test_rows,
        unweighted.test_churned,
    )
    assert balanced.recall > unweighted.recall
    assert min(balanced.roc_auc, unweighted.roc_auc) > tenure_auc + 0.03


def test_shortlist_logistic_matches_exact_fit_on_selected_features(
    result_of, sample_dir, matrix
):
    significance = run_sql(statistics.SIGNIFICANT_FEATURES_SQL, sample_dir).to_pandas()
    shortlist = set(significance.feature[significance.verdict == "shortlisted"])
    vocabulary = (
        run_sql(preparation.ONE_HOT_VOCABULARY_SQL, sample_dir)
        .to_pandas()
        .dropna()
        .sort_values("feature_index")
    )
    feature_mask = [
        name in shortlist
        for name in (*preparation.NUMERIC_INPUTS, *vocabulary.column_name)
    ]
    _, expected_probabilities = exact_logistic_fit(
        matrix[0][:, feature_mask], matrix[1]
    )

    scored = result_of(models.shortlist_logistic).toPandas()
    assert set(scored.attribute_count) == {len(shortlist)}
    assert np.sort(scored.probability) == pytest.approx(
        np.sort(expected_probabilities), abs=1e-6
    )


def test_approx_nearest_neighbours_have_high_recall_with_small_cells_and_blocks(
    spark, matrix, monkeypatch
):
    monkeypatch.setattr(oversampling, "CELL_ROWS", 24)
    monkeypatch.setattr(oversampling, "_BLOCK_ROWS", 200)
    features, labels = matrix
    points = np.random.default_rng(0).permutation(
        (features / features.std(axis=0))[labels == 1]
    )
    points_df = create_small_df(
        spark, enumerate(points.tolist(), start=1), "row_no long, point array<double>"
    )
    neighbours = oversampling.nearest_neighbours(points_df, len(points)).toPandas()
    kth_distances = np.array(
        [np.sort(np.linalg.norm(points - point, axis=1))[5] for point in points]
    )
    distances = np.linalg.norm(
        points[neighbours.row_no - 1] - points[neighbours.other_no - 1], axis=1
    )
    assert len(neighbours) == 5 * len(points)
    assert (distances <= kth_distances[neighbours.row_no - 1] + 1e-9).mean() >= 0.9


def test_backtest_matches_exact_fit_on_prior_months_only(result_of, sample_dir):
    snapshots = run_sql(preparation.MONTHLY_SNAPSHOTS_SQL, sample_dir).to_pandas()
    backtest_rows = result_of(models.backtest_churn_model).collect()
    assert [row.snapshot_date for row in backtest_rows] == sorted(
        set(snapshots.snapshot_date)
    )[1:]
    for row in backtest_rows:
        is_train, is_test = (
            snapshots.snapshot_date < row.snapshot_date,
            snapshots.snapshot_date == row.snapshot_date,
        )
        columns = [snapshots[name].fillna(0) for name in preparation.NUMERIC_INPUTS]
        for name in preparation.TEXT_INPUTS:
            columns += [
                snapshots[name] == level
                for level in sorted(set(snapshots[name][is_train].dropna()))[1:]
            ]
        features = np.array(columns, float).T
        labels = snapshots.label.to_numpy()
        coefficients, _ = exact_logistic_fit(features[is_train], labels[is_train])
        standardized = (features[is_test] - features[is_train].mean(axis=0)) / features[
            is_train
        ].std(axis=0)
        probabilities = 1 / (
            1 + np.exp(-standardized @ coefficients[:-1] - coefficients[-1])
        )
        assert row[1:6] == (
            is_train.sum(),
            labels[is_train].sum(),
            is_test.sum(),
            labels[is_test].sum(),
            len(columns),
        )
        assert row[7:] == pytest.approx(
            (probabilities.mean(), pairwise_auc(labels[is_test], probabilities)),
            abs=1e-5,
        )


def test_streaming_scores_beat_baseline_on_change_feed(result_of, sample_dir):
    changes = run_sql(
        "SELECT DISTINCT change_id, tenure, churn FROM subscriber_feed WHERE op <> 'delete'",
        sample_dir,
    )
    scores = result_of(streams.stream_score_feed).drop("changed_at").toPandas()
    scored = changes.to_pandas().merge(scores, how="outer", validate="one_to_one")
    assert len(scored) == len(scores) == changes.num_rows
    labels = scored.churn == "Yes"
    assert (
        pairwise_auc(labels, scored.churn_probability)
        > pairwise_auc(labels, -scored.tenure.fillna(0)) + 0.03
    )
