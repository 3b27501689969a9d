"""Check model queries that have no SQL equivalent against NumPy and each other, using small dirty tables."""

import math
from collections import Counter

import numpy as np
import pytest

from tenura.queries.catalog import QUERIES
from tenura.queries.evaluation import BINARY_METRICS_SQL
from tenura.queries.preparation import BUILD_FEATURE_TABLE_SQL, DESIGN_MATRIX_SQL
from tenura.session import map_concurrently
from tests.comparison import (
    assert_matches_sql,
    exact_logistic_fit,
    pairwise_auc,
    run_sql,
)

QUERY_NAMES = (
    "run_all_phases",
    "retrain_and_promote",
    "custom_training_run",
    "train_with_smote",
    "cross_validate_models",
    "evaluate_saved_models",
    "permutation_importance",
    "model_roundtrip",
    "train_churn_models",
    "random_forest",
    "forest_top_features",
    "publish_dashboard",
    "export_dashboard_scores",
    "score_new_extract",
    "risk_reasons",
    "logistic_top_features",
    "recalibrate_scores",
    "bootstrap_auc_interval",
)


@pytest.fixture(scope="module")
def results(spark, dirty_dir):
    """Return results by query name. Each query fits its own models, so agreement also shows training is deterministic."""
    return dict(
        map_concurrently(
            spark, lambda name: (name, QUERIES[name](spark, dirty_dir)), QUERY_NAMES
        )
    )


@pytest.fixture(scope="module")
def matrix(dirty_dir):
    return run_sql(DESIGN_MATRIX_SQL, dirty_dir).to_pandas()


@pytest.fixture(scope="module")
def trained(results):
    return results["train_churn_models"].toPandas().set_index("model_name")


def test_training_report_matches_forest_holdout_predictions(results, trained, matrix):
    holdout = results["random_forest"].where("split = 'test'").toPandas()
    metrics = trained.loc["random_forest"]
    assert (metrics.test_rows, metrics.feature_count) == (
        math.ceil(len(matrix) / 5),
        len(matrix.features[0]),
    )
    assert metrics.accuracy == pytest.approx(
        (holdout.prediction == holdout.label).mean()
    )
    assert metrics.roc_auc == pytest.approx(
        pairwise_auc(holdout.label, holdout.probability)
    )


def test_evaluation_and_importance_baseline_aucs_match_training_report(
    results, trained
):
    evaluated_df = results["evaluate_saved_models"].select("model_name", "roc_auc")
    baseline_df = results["permutation_importance"].selectExpr(
        "model_name", "roc_auc + auc_drop"
    )
    assert (evaluated_df.count(), baseline_df.count()) == (4, 2 * 19)
    for name, auc in evaluated_df.union(baseline_df).collect():
        assert auc == pytest.approx(trained.roc_auc[name])


def test_saved_model_scores_match_fitted_models_and_export(results, matrix):
    roundtrip = results["model_roundtrip"].toPandas()
    assert len(roundtrip) == 2 * len(matrix)
    assert roundtrip.probability_before.tolist() == roundtrip.probability_after.tolist()
    logistic_scores = roundtrip.probability_after[
        roundtrip.model_name == "logistic_regression"
    ]
    exported_scores = results["export_dashboard_scores"].toPandas().churn_probability
    assert sorted(exported_scores) == pytest.approx(
        sorted(logistic_scores), abs=0.00005
    )


def test_export_preserves_feature_rows_and_matches_dashboard(results, dirty_dir):
    export_df = results["export_dashboard_scores"]
    assert_matches_sql(
        export_df.drop("churn_probability", "predicted_churn"),
        BUILD_FEATURE_TABLE_SQL,
        dirty_dir,
    )
    churners = Counter(
        row.customer_id for row in export_df.where("predicted_churn = 'Yes'").collect()
    )
    assert (
        results["publish_dashboard"].where("all_mask = 15").first().predicted_churners
        == churners.total()
    )
    assert (
        Counter(
            row.customer_id
            for row in results["risk_reasons"].where("reason_rank = 1").collect()
        )
        == churners
    )


def test_all_extract_rows_and_joined_csv_rows_are_scored(spark, results, dirty_dir):
    def count_scored_rows_by_key(name):
        return Counter(
            row.customer_id
            for row in results[name]
            .where("churn_probability BETWEEN 0 AND 1")
            .collect()
        )

    extract_keys = run_sql("SELECT customer_id FROM subscriber_extract", dirty_dir)[
        "customer_id"
    ].to_pylist()
    assert count_scored_rows_by_key("score_new_extract") == Counter(extract_keys)
    loaded_counts = Counter(
        row.customer_id for row in QUERIES["csv_scan"](spark, dirty_dir).collect()
    )
    assert count_scored_rows_by_key("run_all_phases") == {
        key: n**3 for key, n in loaded_counts.items() if key is not None
    }


def test_top_features_are_the_fifteen_most_important(results, matrix):
    coefficients, _ = exact_logistic_fit(
        np.stack(matrix.features), matrix.label.to_numpy()
    )
    logistic, forest = (
        results[f"{model_type}_top_features"].toPandas()
        for model_type in ("logistic", "forest")
    )
    assert logistic.importance.tolist() == pytest.approx(
        sorted(coefficients[:-1], key=abs, reverse=True)[:15], abs=1e-7
    )
    assert forest.importance_rank.tolist() == list(range(1, 16))
    assert forest.importance.is_monotonic_decreasing


def test_cross_validation_folds_cover_all_rows(results, matrix):
    totals_df = (
        results["cross_validate_models"]
        .groupBy("model_name")
        .sum("fold", "test_rows", "test_churned")
    )
    assert [row[1:] for row in totals_df.collect()] == [
        (15, len(matrix), matrix.label.sum())
    ] * 2


def test_logged_models_with_both_classes_are_recalibrated_and_bootstrapped(
    results, dirty_dir
):
    exact_aucs = {
        row["model_name"]: row["roc_auc"]
        for row in run_sql(BINARY_METRICS_SQL, dirty_dir).to_pylist()
    }
    two_class_aucs = {name: auc for name, auc in exact_aucs.items() if auc is not None}
    intervals_df = results["bootstrap_auc_interval"].where(
        "auc_low < roc_auc AND roc_auc < auc_high"
    )
    assert dict(
        intervals_df.select("model_name", "roc_auc").collect()
    ) == pytest.approx(two_class_aucs)
    loss_improved_df = results["recalibrate_scores"].selectExpr(
        "model_name", "log_loss_after < log_loss_before"
    )
    assert dict(loss_improved_df.collect()) == dict.fromkeys(
        exact_aucs
    ) | dict.fromkeys(two_class_aucs, True)


def test_custom_run_uses_added_features_and_custom_split(results, matrix):
    run = results["custom_training_run"].toPandas()
    for _, model_rows in run.groupby("model_name"):
        assert {"log_tenure", "segment_Two year|DSL", "tenure"} <= set(
            model_rows.feature
        )
    assert set(run.test_rows) == {math.ceil(len(matrix) / 4)}
    assert set(run.train_rows + run.test_rows) == {len(matrix)}
    assert run.roc_auc.tolist() == run.roc_auc_before_saving.tolist()
    assert run.importance[run.model_name == "random_forest"].sum() == pytest.approx(1)


def test_model_with_best_holdout_auc_is_promoted(results):
    scored = results["retrain_and_promote"].toPandas()
    holdout = scored[scored.split == "test"]
    prefixes = {
        "incumbent": "incumbent",
        "logistic_regression": "logistic",
        "random_forest": "forest",
    }
    best_model = max(
        prefixes,
        key=lambda name: pairwise_auc(
            holdout.label, holdout[f"{prefixes[name]}_probability"]
        ),
    )
    assert set(scored.promoted_model) == {best_model}
    assert scored.churn_probability.tolist() == pytest.approx(
        scored[f"{prefixes[best_model]}_probability"], abs=0.0000501
    )
    assert scored.notna().all(axis=None)


def test_smote_interpolates_between_training_neighbours_and_balances_classes(
    results, matrix
):
    rows = results["train_with_smote"].toPandas()
    train = rows[rows.split == "train"]
    synthetic = rows[rows.split == "synthetic"]
    resampled = rows[rows.split != "test"]
    assert len(rows) - len(synthetic) == len(matrix)
    assert len(synthetic) > 0 and resampled.label.mean() == 0.5

    minority = train[train.label == synthetic.label.iloc[0]]
    feature_std = np.stack(train.features).std(axis=0)
    points = np.stack(minority.features)
    distances = np.linalg.norm(
        (points[:, None] - points) / np.where(feature_std > 0, feature_std, 1), axis=2
    )
    is_neighbour = distances <= np.sort(distances, axis=1)[:, [5]] + 1e-9
    for row in synthetic.itertuples():
        matches_ids = np.outer(
            minority.customer_id == row.customer_id,
            minority.customer_id == row.neighbour_id,
        )
        endpoints = points[np.argwhere(is_neighbour & matches_ids)]
        assert any(
            np.allclose(abs(a - row.features) + abs(b - row.features), abs(a - b))
            for a, b in endpoints
        )
    _, expected_probabilities = exact_logistic_fit(
        np.stack(resampled.features), resampled.label.to_numpy()
    )
    assert resampled.probability.tolist() == pytest.approx(
        expected_probabilities, abs=1e-6
    )
