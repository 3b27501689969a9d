import pytest
from pyspark.sql.functions import col

from tenura.functions.outcomes import prediction_columns
from tenura.operators import dashboard
from tenura.operators.features import with_features
from tenura.sources.small_tables import create_small_df
from tests.made_up import (
    make_flat_df,
    make_normalized_tables,
    make_record,
    collect_sorted,
)

RECORDS = [
    make_record(customer_id="A", tenure=3),
    make_record(customer_id="B", tenure=3, internet_service=None),
    make_record(customer_id="C", tenure=60, contract="Two year"),
    make_record(customer_id="D", tenure=5, internet_service="No", churn="Yes"),
]
SCORES = [("A", 0.75), ("B", 0.25), ("C", 0.5), ("D", 1.0)]


@pytest.fixture(params=["flat export", "stored tables"])
def scored(spark, request):
    scores = create_small_df(spark, SCORES, "customer_id string, score double")
    scores = scores.withColumns(prediction_columns(col("score")))
    if request.param == "flat export":
        return with_features(make_flat_df(spark, RECORDS)).join(
            scores.drop("score"), "customer_id"
        )
    return dashboard.filter_scored_subscribers(
        make_normalized_tables(spark, RECORDS), scores
    )


def test_slicers_filter_kpis_and_top_at_risk(scored):
    filtered_df = dashboard.apply_slicers(
        scored, tenure_bucket=["0-1yr"], internet_service=["DSL", None]
    )
    assert collect_sorted(dashboard.risk_kpis(filtered_df)) == [(2, 0.5, 1)]
    assert collect_sorted(
        dashboard.top_at_risk(filtered_df).select("risk_rank", "customer_id")
    ) == [(1, "A"), (2, "B")]


def test_empty_slice_returns_kpi_row(scored):
    assert collect_sorted(
        dashboard.risk_kpis(dashboard.apply_slicers(scored, payment_method=[]))
    ) == [(0, None, 0)]


def test_rejects_unknown_slicer(scored):
    with pytest.raises(ValueError, match="region"):
        dashboard.apply_slicers(scored, region=["North"])


def test_revenue_at_risk_excludes_churned_customers(scored):
    assert collect_sorted(dashboard.expected_revenue_at_risk(scored, ["contract"])) == [
        ("Month-to-month", 2, 100.0, 50.0, 600.0),
        ("Two year", 1, 50.0, 25.0, 300.0),
    ]
