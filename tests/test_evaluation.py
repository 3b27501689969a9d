import math

import numpy as np
import pytest

from tenura.ml.recalibration import recalibrate
from tenura.operators import evaluation, roc
from tenura.sources.small_tables import create_small_df
from tests.comparison import pairwise_auc, pairwise_wins
from tests.made_up import collect_sorted, make_scored_df


def make_noisy_scores(num_rows, slope=1.0, intercept=0.0, seed=0):
    """Return random (labels, scores), with labels sampled at log-odds of slope * logit(score) + intercept."""
    rng = np.random.default_rng(seed)
    log_odds = rng.normal(-1, 1.5, num_rows)
    labels = rng.random(num_rows) < 1 / (1 + np.exp(-(slope * log_odds + intercept)))
    return labels.astype(int), 1 / (1 + np.exp(-log_odds))


def make_model_scores_df(spark, models):
    return make_scored_df(
        spark,
        [
            (name, *row)
            for name, columns in models.items()
            for row in zip(*columns, strict=True)
        ],
    )


def collect_by_model(df):
    return {row.model_name: row for row in df.collect()}


LABELS, SCORES = make_noisy_scores(2000)
MODELS = {
    "distinct": (LABELS, SCORES),
    "tied": (LABELS, SCORES.round(1)),
    "crowded": (LABELS, 0.3 + SCORES * 1e-7),
    "constant": ([0, 1, 1], [0.5] * 3),
    "one class": ([1, 1], [0.0, 1.0]),
}


def test_roc_auc_matches_pairwise_auc(spark):
    aucs = {
        name: row.roc_auc
        for name, row in collect_by_model(
            roc.roc_auc(make_model_scores_df(spark, MODELS))
        ).items()
    }
    assert aucs == pytest.approx(
        {name: pairwise_auc(*columns) for name, columns in MODELS.items()}, abs=1e-14
    )


def test_roc_curve_integrates_to_pairwise_auc(spark):
    curve = (
        roc.roc_curve(make_model_scores_df(spark, {"m": MODELS["distinct"]}))
        .orderBy("point_no")
        .toPandas()
    )
    assert curve.point_no.tolist() == list(range(len(curve)))
    assert len(curve) < len(SCORES)
    assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(
        pairwise_auc(LABELS, SCORES)
    )


def test_roc_curve_drops_only_intermediate_points_between_equal_steps(spark):
    scored_df = make_model_scores_df(
        spark, {"m": ([1, 1, 1, 0, 0], [0.9, 0.8, 0.7, 0.6, 0.5])}
    )
    points_df = roc.roc_curve(scored_df).select(
        "point_no", "threshold", "false_positives", "true_positives"
    )
    assert collect_sorted(points_df) == [
        (0, None, 0, 0),
        (1, 0.9, 0, 1),
        (2, 0.7, 0, 3),
        (3, 0.5, 2, 3),
    ]


def test_approx_auc_bounds_hold_for_tightly_clustered_scores(spark):
    estimates = collect_by_model(
        roc.approx_roc_auc(make_model_scores_df(spark, MODELS))
    )
    assert tuple(estimates.pop("one class"))[1:] == (2, 0, None, None, None)
    assert len(estimates) == len(MODELS) - 1
    for name, estimate in estimates.items():
        assert (
            estimate.auc_lower - 1e-12
            <= pairwise_auc(*MODELS[name])
            <= estimate.auc_upper + 1e-12
        )
        assert (
            estimate.auc_lower
            <= estimate.approx_auc
            <= estimate.auc_upper
            <= estimate.auc_lower + 0.004
        )


def test_bootstrap_interval_is_deterministic_and_matches_delong(spark, monkeypatch):
    monkeypatch.setattr(roc, "_BLOCK_SIZE", 32)
    scored_df = make_model_scores_df(spark, MODELS)
    intervals = collect_by_model(roc.bootstrap_auc_interval(scored_df))
    assert intervals == collect_by_model(
        roc.bootstrap_auc_interval(scored_df.repartition(7))
    )
    assert "one class" not in intervals

    for name in ("distinct", "tied"):
        wins, interval = pairwise_wins(*MODELS[name]), intervals[name]
        std_error = math.sqrt(
            sum(
                means.var(ddof=1) / len(means)
                for means in (wins.mean(axis=0), wins.mean(axis=1))
            )
        )
        assert (interval.positives, interval.negatives) == wins.shape
        assert interval.roc_auc == pytest.approx(wins.mean(), abs=1e-14)
        assert interval.auc_low == pytest.approx(
            wins.mean() - 1.96 * std_error, abs=std_error
        )
        assert interval.auc_high == pytest.approx(
            wins.mean() + 1.96 * std_error, abs=std_error
        )


def test_score_at_threshold_predicts_no_churn_and_undefined_metrics_are_zero(spark):
    scored_df = make_model_scores_df(spark, {"m": ([1, 0, 0, 0], [0.5, 0.5, 0.1, 0.2])})
    assert collect_sorted(evaluation.binary_metrics(scored_df)) == [
        ("m", 4, 0.75, 0.0, 0.0, 0.0, 2.5 / 3)
    ]


def test_classification_report_averages(spark):
    scored_df = make_model_scores_df(
        spark, {"m": ([1, 1, 0, 0, 0, 0], [0.9, 0.1, 0.9, 0.9, 0.1, 0.1])}
    )
    report_df = evaluation.classification_report(evaluation.confusion_counts(scored_df))
    assert {row.report_line: row[2:] for row in report_df.collect()} == {
        "No Churn": pytest.approx((2 / 3, 1 / 2, 4 / 7, 4)),
        "Churn": pytest.approx((1 / 3, 1 / 2, 2 / 5, 2)),
        "accuracy": (None, None, 1 / 2, 6),
        "macro avg": pytest.approx((1 / 2, 1 / 2, 17 / 35, 6)),
        "weighted avg": pytest.approx((5 / 9, 1 / 2, 18 / 35, 6)),
    }


@pytest.mark.parametrize(
    ("first_labels", "second_labels", "winner"),
    [
        ([1, 0], [0, 1], "second"),
        ([0, 1], [0, 1], "first"),
        ([0, 0], [0, 1], "first"),
        ([1, 0], [1, 1], "first"),
    ],
)
def test_later_model_is_selected_only_if_auc_is_strictly_higher(
    spark, first_labels, second_labels, winner
):
    scored_df = make_model_scores_df(
        spark,
        {"first": (first_labels, [0.2, 0.8]), "second": (second_labels, [0.2, 0.8])},
    )
    comparison_df = evaluation.model_comparison(scored_df, ["first", "second"])
    assert [row.model_name for row in comparison_df.collect() if row.selected] == [
        winner
    ]


def test_thresholds_are_inclusive_and_exclude_next_lower_double(spark):
    thresholds = [percent / 100 for percent in range(1, 100)]
    scored_df = make_model_scores_df(
        spark,
        {
            "m": (
                [1] * 99 + [0] * 99,
                thresholds + [math.nextafter(score, 0) for score in thresholds],
            )
        },
    )
    metrics = evaluation.threshold_tuning(scored_df).orderBy("threshold_pct").collect()
    assert [(row.true_positives, row.false_positives) for row in metrics] == [
        (n, n - 1) for n in range(99, 0, -1)
    ]


def test_best_threshold_is_found_when_f1_ties_at_double_precision(spark):
    n = 10**9
    rows = [
        ("m", 1, 0.9, n + 1),
        ("m", 0, 0.9, n - 1),
        ("m", 1, 0.1, 1),
        ("m", 0, 0.1, 2),
    ]
    weighted_df = create_small_df(
        spark, rows, "model_name string, label long, score double, weight long"
    )
    # F1 is (2n + 4) / (3n + 5) for thresholds up to 10%. Above that it is (2n + 2) / (3n + 2), marginally higher.
    metrics = {
        row.threshold_pct: row
        for row in evaluation.threshold_tuning(weighted_df).collect()
    }
    assert metrics[10].f1 == metrics[11].f1
    assert [percent for percent, row in metrics.items() if row.is_best] == [11]


def test_recalibration_minimizes_log_loss_or_returns_nulls(spark):
    labels, scores = make_noisy_scores(4000, slope=0.5, intercept=-1.0)
    scores[:2] = 0.0, 1.0
    nearly_separable = ([0] * 50 + [1, 0] + [1] * 50, np.linspace(0.01, 0.99, 102))
    solvable_cases = {
        "skewed": (labels, scores),
        "crowded": MODELS["crowded"],
        "nearly separable": nearly_separable,
    }
    separable = ([0, 0, 1, 1], [0.1, 0.4, 0.4, 0.9])
    degenerate_cases = {
        "separable": separable,
        "constant": MODELS["constant"],
        "one class": MODELS["one class"],
    }
    fits = collect_by_model(
        recalibrate(make_model_scores_df(spark, solvable_cases | degenerate_cases))
    )

    assert (fits["skewed"].slope, fits["skewed"].intercept) == pytest.approx(
        (0.5, -1.0), abs=0.1
    )
    for name, (labels, scores) in solvable_cases.items():
        fit = fits[name]
        labels = np.array(labels)
        clipped_scores = np.clip(scores, 1e-6, 0.999999)
        log_odds = np.log(clipped_scores / (1 - clipped_scores))
        calibrated_log_odds = fit.slope * log_odds + fit.intercept
        residuals = 1 / (1 + np.exp(-calibrated_log_odds)) - labels
        assert [
            residuals.mean(),
            np.cov(residuals, log_odds)[0, 1] / log_odds.std(),
        ] == pytest.approx([0, 0], abs=1e-8)
        assert fit.log_loss_before == pytest.approx(
            np.logaddexp(0, log_odds * (1 - 2 * labels)).mean()
        )
        assert fit.log_loss_after == pytest.approx(
            np.logaddexp(0, calibrated_log_odds * (1 - 2 * labels)).mean()
        )
    for name in degenerate_cases:
        assert (fits[name].slope, fits[name].intercept, fits[name].log_loss_after) == (
            None,
            None,
            None,
        )
        assert fits[name].log_loss_before > 0
