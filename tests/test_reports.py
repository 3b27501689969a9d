import pytest

from tenura.operators import extracts, quality, reports
from tenura.queries.reports import churn_by_segment, revenue_at_risk
from tenura.sources.small_tables import create_small_df
from tests.comparison import physical_plan
from tests.made_up import (
    make_flat_df,
    make_normalized_tables,
    make_record,
    collect_sorted,
)


def collect_in_order(df):
    return [tuple(row) for row in df.collect()]


def test_overview_percentages_count_unbilled_customers(spark):
    tables = make_normalized_tables(
        spark, [make_record(customer_id=key, churn="Yes") for key in ("A", "B", None)]
    )
    assert collect_sorted(reports.churn_overview(tables.customers, tables.billing)) == [
        ("Yes", 2, 66.7, 100.0)
    ]


def test_segments_sort_by_descending_churn_rate_and_duplicate_keys_fan_out(spark):
    records = [
        make_record(),
        make_record(),
        make_record(customer_id="B", contract=None, churn="Yes"),
    ]
    assert collect_in_order(
        reports.churn_by_segment(make_normalized_tables(spark, records))
    ) == [
        (None, "DSL", 1, 1, 100.0),
        ("Month-to-month", "DSL", 8, 0, 0.0),
    ]


def test_cohorts_are_ordered_with_negative_tenure_in_first_and_null_in_last(spark):
    customers_df = make_flat_df(
        spark,
        [
            make_record(tenure=tenure)
            for tenure in (None, 49, 48, 25, 24, 13, 12, 0, -1)
        ],
    )
    cohorts = [
        row[:2] for row in collect_in_order(reports.churn_by_cohort(customers_df))
    ]
    assert cohorts == [
        ("0-12 months", 3),
        ("13-24 months", 2),
        ("25-48 months", 2),
        ("49+ months", 2),
    ]


def test_charge_rank_handles_ties_and_limits_globally_or_per_contract(spark):
    charges = [
        ("A", "a", 9.0),
        ("B", "a", 9.0),
        ("C", "a", None),
        ("D", "b", 5.0),
        ("E", "b", 5.0),
        ("F", None, 1.0),
    ]
    df = make_flat_df(
        spark,
        [
            make_record(customer_id=k, contract=c, monthly_charges=m)
            for k, c, m in charges
        ],
    )
    ranks = [
        (key, rank)
        for key, _, _, rank in collect_in_order(reports.charge_rank(df, limit=5))
    ]
    assert ranks == [("F", 1), ("A", 1), ("B", 1), ("C", 3), ("D", 1)]
    assert [
        row[0]
        for row in collect_in_order(reports.charge_rank(df, limit=1, per_contract=True))
    ] == ["F", "A", "D"]


def test_cumulative_revenue_is_null_until_first_charge(spark):
    charges = [(2, -1.5), (None, None), (1, 10.0), (3, None), (1, 0.25)]
    df = make_flat_df(
        spark,
        [
            make_record(tenure=tenure, monthly_charges=charge)
            for tenure, charge in charges
        ],
    )
    assert collect_in_order(reports.cumulative_revenue(df)) == [
        (None, 1, None),
        (1, 2, 10.25),
        (2, 1, 8.75),
        (3, 1, 8.75),
    ]


def test_annual_loss_uses_unrounded_monthly_loss(spark):
    losses = [("a", 0.004), ("b", None), ("c", 20.0)]
    churned = [
        make_record(churn="Yes", payment_method=method, monthly_charges=charge)
        for method, charge in losses
    ]
    report_df = reports.revenue_at_risk(make_flat_df(spark, [make_record(), *churned]))
    assert collect_in_order(report_df) == [
        ("c", 1, 20.0, 240.0),
        ("a", 1, 0.0, 0.05),
        ("b", 1, None, None),
    ]


def test_survival_right_censors_active_subscribers_at_their_tenure(spark):
    histories = [
        (1, "Yes"),
        (1, "No"),
        (2, None),
        (3, "Yes"),
        (3, "No"),
        (5, "Yes"),
        (-1, "Yes"),
        (None, "Yes"),
    ]
    customers_df = make_flat_df(
        spark, [make_record(tenure=tenure, churn=churn) for tenure, churn in histories]
    )
    survival_df = reports.tenure_survival(customers_df).orderBy("tenure")
    assert [row.at_risk for row in survival_df.collect()] == [6, 4, 3, 1]
    assert [row.survival for row in survival_df.collect()] == pytest.approx(
        [5 / 6, 5 / 6, 5 / 9, 0]
    )


def test_audit_counts_null_keys_as_orphans_and_as_duplicates(spark):
    missing_total = make_record(total_charges=None)
    new_customer = make_record(customer_id="B", tenure=0, total_charges=None)
    records = [
        missing_total,
        missing_total,
        new_customer,
        make_record(customer_id=None),
    ]
    tables = make_normalized_tables(spark, records)
    tables = tables._replace(services=tables.services.filter("customer_id = 'B'"))
    assert [count for _, count in collect_in_order(quality.quality_audit(tables))] == [
        3,
        1,
        2,
        4,
    ]


def test_reload_diff_compares_sets_of_values_per_column(spark):
    def make_df(**versions):
        rows = [
            (key, *record) for key, records in versions.items() for record in records
        ] + [(None, len(versions), "a")]
        return create_small_df(
            spark, rows, "customer_id string, tenure long, gender string"
        )

    stored_df = make_df(
        same=[(1, None)],
        swapped=[(1, "a"), (2, "b")],
        grew=[(1, "a")],
        edited=[(1, "a")],
    )
    extract_df = make_df(
        same=[(1, None), (1, None)],
        swapped=[(1, "b"), (2, "a")],
        grew=[(1, "a"), (None, "a")],
        edited=[(2, None)],
        added=[(1, "a")],
    )
    assert collect_sorted(extracts.reload_diff(stored_df, extract_df)) == [
        ("added", "new", None),
        ("edited", "changed", "tenure,gender"),
        ("grew", "changed", "tenure"),
    ]


def test_reports_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    segment_plan = physical_plan(churn_by_segment(spark, sample_dir))
    assert (
        "ReadSchema: struct<customer_id:string,contract:string,churn:string>"
        in segment_plan
    )
    assert "ReadSchema: struct<customer_id:string>" in segment_plan
    assert "EqualTo(churn,Yes)" in physical_plan(revenue_at_risk(spark, sample_dir))
