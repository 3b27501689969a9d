"""Check queries against hand-computed results on a small synthetic dataset."""

import math
from datetime import UTC, date, datetime

import pytest

from tenura.queries.catalog import QUERIES
from tenura.session import map_concurrently
from tests.made_up import START, make_record, write_tables

SUBSCRIBERS = [
    make_record(
        customer_id="A",
        churn="Yes",
        tenure=2,
        monthly_charges=80.0,
        total_charges=None,
        tech_support="Yes",
    ),
    make_record(
        customer_id="B", churn="Yes", tenure=4, monthly_charges=60.0, tech_support="Yes"
    ),
    make_record(
        customer_id="C",
        contract="Two year",
        gender="Male",
        tenure=30,
        monthly_charges=20.0,
    ),
    make_record(
        customer_id="D",
        contract="Two year",
        gender="Male",
        tenure=60,
        monthly_charges=20.0,
    ),
]
# The champion ranks three of the four churned/retained pairs correctly; the challenger ranks all four correctly.
SCORES = {
    "champion": [
        ("A", 0.9, "Yes"),
        ("B", 0.4, "Yes"),
        ("C", 0.6, "No"),
        ("D", 0.1, "No"),
        ("E", 0.0, "No"),
    ],
    "challenger": [
        ("A", 0.8, "Yes"),
        ("B", 0.7, "Yes"),
        ("C", 0.3, "No"),
        ("D", 0.2, "No"),
        ("E", 0.5, "Yes"),
    ],
}


def make_change(change_id, changed_month, op, received_month=None, **overrides):
    months = {
        "changed_at": changed_month,
        "received_at": received_month or changed_month,
    }
    timestamps = {
        column: datetime(2026, month, 15, tzinfo=UTC)
        for column, month in months.items()
    }
    record = (
        {"customer_id": overrides["customer_id"]}
        if op == "delete"
        else make_record(**overrides, total_charges="500")
    )
    return {"change_id": change_id, "op": op} | timestamps | record


FEED = [
    make_change(1, 1, "update", customer_id="A", monthly_charges=70.0),
    make_change(
        2,
        1,
        "update",
        received_month=3,
        customer_id="C",
        contract="Two year",
        churn="Yes",
        monthly_charges=25.0,
    ),
    make_change(3, 1, "delete", customer_id="D"),
    make_change(4, 2, "insert", customer_id="D", monthly_charges=35.0),
]

# Query name -> (filter condition, columns to compare, expected rows in sorted order).
EXPECTED = {
    "orphan_keys": (
        "true",
        "missing_from customer_id row_count",
        [("billing", "Z", 2), ("services", "Z", 2)],
    ),
    "duplicate_keys": (
        "true",
        "table_name customer_id surplus_rows distinct_versions",
        [("customers", "Z", 1, 2)],
    ),
    "unexpected_nulls": (
        "true",
        "customer_id tenure monthly_charges",
        [("A", 2, 80.0)],
    ),
    "label_and_impute": (
        "customer_id IN ('A', 'D')",
        "label total_charges num_services avg_charge_per_service charge_to_tenure_ratio",
        [(0, 500, 0, 20, 500 / 60), (1, 0, 1, 40, 0)],
    ),
    "charge_rank_all": (
        "true",
        "customer_id charge_rank_in_contract contract_size",
        [("A", 1, 2), ("B", 2, 2), ("C", 1, 2), ("D", 1, 2)],
    ),
    "churn_by_addon_bundle": (
        "true",
        "bundle total_customers churn_rate_pct avg_monthly_charges",
        [("none", 2, 0, 20), ("tech_support", 2, 100, 70)],
    ),
    "column_profile": (
        "column_name = 'tenure'",
        "null_count distinct_count min_value max_value",
        [(0, 4, 12, 70)],
    ),
    # All four contingency table cells differ from their expected count of 1 by 1; Yates' correction reduces this to 0.5.
    "feature_associations": (
        "feature_a = 'contract' AND feature_b = 'gender'",
        "n statistic cramers_v",
        [(4, 1, 0.5)],
    ),
    # Charges per service are 40 and 30 (churned) vs. 20 and 20 (retained). The three tenure buckets predict churn perfectly.
    "derived_feature_tests": (
        "feature IN ('avg_charge_per_service', 'tenure_bucket')",
        "statistic effect_size",
        [(3, 3), (4, 1)],
    ),
    # Every tenure is 10 higher in the extract; the sample variance is 2216 / 3.
    "extract_drift": (
        "feature IN ('tenure', 'gender')",
        "effect_size",
        [(0,), (10 / math.sqrt(2216 / 3),)],
    ),
    "calibration_check": (
        "model_name = 'challenger'",
        "mean_score churn_rate gap brier_score",
        [(0.5, 0.6, -0.1, (0.04 + 0.09 + 0.09 + 0.04 + 0.25) / 5)],
    ),
    "calibration_bins": (
        "model_name = 'champion'",
        "score_bin row_count churned",
        [(0, 1, 0), (1, 1, 0), (4, 1, 1), (6, 1, 0), (9, 1, 1)],
    ),
    "lift_by_decile": (
        "model_name = 'champion'",
        "decile lift cumulative_capture",
        [(1, 2.5, 0.5), (3, 0, 0.5), (5, 2.5, 1), (7, 0, 1), (9, 0, 1)],
    ),
    "metrics_by_segment": (
        "model_name = 'champion'",
        "contract churn_rate mean_score recall roc_auc",
        [("Month-to-month", 1, 0.65, 0.5, None), ("Two year", 0, 0.35, 0, None)],
    ),
    "risk_by_segment": (
        "true",
        "contract avg_churn_probability predicted_churners share_of_predicted",
        [("Month-to-month", 0.65, 1, 0.5), ("Two year", 0.35, 1, 0.5)],
    ),
    # DeLong placement differences are 0 and -1/2 in each class (variance 1/8). E is excluded for conflicting churn labels.
    "auc_difference_test": (
        "true",
        "customer_count champion_auc challenger_auc standard_error p_value excluded_count",
        [(4, 0.75, 1, math.sqrt(1 / 8), math.erfc(0.5), 1)],
    ),
    "subscriber_transitions": (
        "true",
        "column_name old_value new_value transitions monthly_revenue_change",
        [
            ("churn", "No", "Yes", 1, 5),
            ("churn", "Yes", "No", 1, -10),
            ("presence", "deleted", "present", 1, 35),
            ("presence", "present", "deleted", 1, -20),
        ],
    ),
    # C's churn event sets the January label but arrives too late to exclude C from the February snapshot.
    "monthly_snapshots": (
        "true",
        "snapshot_date customer_id monthly_charges label",
        [
            (date(2026, 1, 1), "C", 20, 1),
            (date(2026, 1, 1), "D", 20, 0),
            (date(2026, 2, 1), "A", 70, 0),
            (date(2026, 2, 1), "C", 20, 0),
        ],
    ),
    # The two January training rows differ in only one categorical feature, the tenure bucket.
    "backtest_churn_model": (
        "mean_probability > 0.5",
        "snapshot_date train_rows train_churned test_rows test_churned feature_count roc_auc",
        [(date(2026, 2, 1), 2, 1, 2, 0, 11, None)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    score_rows = [
        (model, *row) for model, model_scores in SCORES.items() for row in model_scores
    ]
    tables = {
        "customers": [
            *SUBSCRIBERS,
            make_record(customer_id="Z"),
            make_record(customer_id="Z", tenure=11),
        ],
        "services": SUBSCRIBERS,
        "billing": SUBSCRIBERS,
        "subscriber_extract": [
            row | {"tenure": row["tenure"] + 10, "total_charges": "1"}
            for row in SUBSCRIBERS
        ],
        "subscriber_feed": [*FEED, FEED[0]],
        "risk_scores": [
            dict(
                score_id=score_id,
                scored_at=START,
                model_name=model,
                customer_id=customer_id,
                score=score,
                churn=churn,
            )
            for score_id, (model, customer_id, score, churn) in enumerate(score_rows)
        ],
    }
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), tables)
    return dict(
        map_concurrently(
            spark, lambda name: (name, QUERIES[name](spark, data_dir)), EXPECTED
        )
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(results, name):
    condition, columns, expected_rows = EXPECTED[name]
    actual_rows = sorted(
        map(tuple, results[name].filter(condition).select(*columns.split()).collect())
    )
    assert actual_rows == [pytest.approx(row) for row in expected_rows]
