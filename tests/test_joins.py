import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from tenura.operators import dashboard, joins, quality, reports
from tenura.operators.contingency import chi_square_tests
from tenura.operators.moments import moments
from tenura.operators.significance import significance_summary
from tenura.operators.tables import SubscriberTables
from tenura.queries import dashboard as dashboard_queries
from tenura.queries import estimates
from tenura.queries import reports as report_queries
from tenura.queries import statistics as statistics_queries
from tenura.sources.small_tables import create_small_df
from tests.comparison import assert_matches_sql, physical_plan
from tests.made_up import make_flat_df, make_record, collect_sorted


@pytest.fixture
def without_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def make_skewed_df(spark, column, num_rows, hot_key_rows, values=7):
    """Build a DataFrame with `hot_key_rows` rows for one hot key. Every tenth remaining key is null; the rest are unique."""
    row_id = col("id")
    key = when(row_id < hot_key_rows, "heavy").when(
        row_id % 10 > 0, (num_rows - row_id).cast("string")
    )
    return spark.range(num_rows, numPartitions=2).select(
        key.alias("customer_id"), (row_id % values).alias(column)
    )


def plain_join(tables):
    return tables[0].join(tables[1], "customer_id").join(tables[2], "customer_id")


@pytest.mark.parametrize(
    "heavy_rows", [(20_000, 1, 2), (2, 1, 20_000), (1, 600, 500), (20_000, 0, 1)]
)
def test_salted_join_matches_plain_join(spark, without_broadcasts, heavy_rows):
    tables = [
        make_skewed_df(spark, column, count + 300, count)
        for column, count in zip("abc", heavy_rows, strict=True)
    ]
    salted_df = joins.join_on_key(tables, rows_per_task=500)
    plain_df = plain_join(tables)
    assert "salt" in physical_plan(salted_df)
    assert salted_df.columns == plain_df.columns
    assert collect_sorted(
        salted_df.groupBy(*salted_df.columns).count()
    ) == collect_sorted(plain_df.groupBy(*plain_df.columns).count())


def test_duplicate_hot_key_rows_are_spread_across_partitions(spark, without_broadcasts):
    tables = [
        make_skewed_df(spark, "a", 100, 1),
        make_skewed_df(spark, "b", 100, 1),
        make_skewed_df(spark, "c", 40_100, 40_000, values=1),
    ]
    partition_counts_df = (
        joins.join_on_key(tables, rows_per_task=500)
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 40_000 / 3


def test_only_hot_key_rows_are_sorted_before_shuffle(spark, without_broadcasts):
    tables = [
        make_skewed_df(spark, "a", 100, 1),
        make_skewed_df(spark, "b", 20_100, 20_000),
    ]
    plan = (
        joins.join_on_key(tables, rows_per_task=500)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .splitlines()
    )
    sort_indices = [index for index, line in enumerate(plan) if "Sort [" in line]
    assert sort_indices
    assert all(
        "Join Inner" in plan[index + 1] + plan[index + 2] for index in sort_indices
    )


@pytest.mark.parametrize("count", [0, 12, 900])
def test_filter_by_keys_uses_predicate_pushdown_for_small_key_sets(
    spark, tmp_path, count
):
    make_skewed_df(spark, "a", 1000, 2).write.parquet(str(tmp_path / "table"))
    df = spark.read.parquet(str(tmp_path / "table"))
    keys_df = make_skewed_df(spark, "b", count, min(count, 1))
    filtered_df = joins.filter_by_keys(df, keys_df)
    assert collect_sorted(filtered_df) == collect_sorted(
        df.join(keys_df, "customer_id", "left_semi")
    )
    assert ("PushedFilters: [Or(In(" in physical_plan(filtered_df)) == (count == 12)


def test_significance_summary_joins_once(spark, monkeypatch):
    join_calls = []
    monkeypatch.setattr(
        joins,
        "_join_all",
        lambda tables, _: join_calls.append(tables) or plain_join(tables),
    )
    assert (
        significance_summary(
            SubscriberTables.split(make_flat_df(spark, [make_record()]))
        ).count()
        == 19
    )
    assert len(join_calls) == 1


def test_quantiles_correlations_and_derived_tests_apply_hot_key_weights(
    spark, tmp_path
):
    records = [
        make_record(churn="Yes", tenure=1, monthly_charges=10.0),
        make_record(tenure=30, monthly_charges=30.0),
    ]
    duplicated_df = make_flat_df(spark, records).withColumn(
        "copy", explode(sequence(lit(1), lit(10_000)))
    )
    for name, df in SubscriberTables.split(duplicated_df)._asdict().items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    quantiles_df = estimates.approx_charge_quantiles(spark, str(tmp_path)).filter(
        "feature = 'monthly_charges'"
    )
    assert {row[2:] for row in quantiles_df.collect()} == {
        (percentile, 10_000 * 20_000, 10.0 if percentile <= 50 else 30.0)
        for percentile in (5, 25, 50, 75, 95, 99)
    }
    correlations = {
        row[:2]: row[2:]
        for row in statistics_queries.numeric_correlations(
            spark, str(tmp_path)
        ).collect()
    }
    assert correlations["monthly_charges", "tenure"] == (20_000**3, pytest.approx(0))
    assert correlations["avg_charge_per_service", "monthly_charges"] == (
        20_000**3,
        pytest.approx(1),
    )
    feature_tests_df = statistics_queries.derived_feature_tests(spark, str(tmp_path))
    assert feature_tests_df.select("feature", "effect_size").first() == (
        "tenure_bucket",
        1.0,
    )


def test_tables_without_hot_keys_are_shuffled_once_each(spark, without_broadcasts):
    tables = [make_skewed_df(spark, column, 1000, 2) for column in "abc"]
    for joined_df in (
        joins.join_on_key(tables),
        joins.weighted_rows(tables, ["a", "b"], ["c"]),
    ):
        assert physical_plan(joined_df).count("Exchange") == 3


@pytest.mark.parametrize("heavy_rows", [2, 3000])
def test_large_joins_skip_broadcast_and_scale_partitions_with_row_count(
    spark, monkeypatch, heavy_rows
):
    monkeypatch.setattr(joins, "_SORTED_ROWS_PER_TASK", 500)
    tables = [
        make_skewed_df(spark, "a", 12_000, heavy_rows),
        make_skewed_df(spark, "b", 12_000, 1),
        make_skewed_df(spark, "c", 12_000, 1),
    ]
    joined_df = joins.join_on_key(tables, rows_per_task=500)
    assert collect_sorted(joined_df) == collect_sorted(plain_join(tables))
    assert "BroadcastHashJoin" not in physical_plan(
        joins.weighted_rows(tables, ["a"], ["c"])
    )
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count_distinct("customer_id")
    )
    assert max(key_count for _, key_count in partition_counts_df.collect()) < 600


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (report_queries.churn_overview, report_queries.CHURN_OVERVIEW_SQL),
        (
            report_queries.churn_by_addon_bundle,
            report_queries.CHURN_BY_ADDON_BUNDLE_SQL,
        ),
        (report_queries.charge_rank, report_queries.CHARGE_RANK_SQL),
        (report_queries.cumulative_revenue, report_queries.CUMULATIVE_REVENUE_SQL),
        (
            statistics_queries.contingency_table,
            statistics_queries.CONTINGENCY_TABLE_SQL,
        ),
        (statistics_queries.welch_t_tests, statistics_queries.WELCH_T_TESTS_SQL),
        (
            dashboard_queries.top_at_risk_per_slice,
            dashboard_queries.TOP_AT_RISK_PER_SLICE_SQL,
        ),
        (
            dashboard_queries.expected_revenue_at_risk,
            dashboard_queries.EXPECTED_REVENUE_AT_RISK_SQL,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_skew_join_plan_matches_reference_sql(
    spark, dirty_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1)
    monkeypatch.setattr(joins, "_INSPECTED_SHARE", 1.0)
    assert_matches_sql(query(spark, dirty_dir), sql, dirty_dir)


def test_aggregates_avoid_join_explosion_when_key_is_hot_in_all_tables(spark):
    records = [
        make_record(churn="Yes", monthly_charges=10.0),
        make_record(churn="No", monthly_charges=30.0),
    ]
    duplicated_df = make_flat_df(spark, records).withColumn(
        "copy", explode(sequence(lit(1), lit(10_000)))
    )
    tables = SubscriberTables.split(duplicated_df)
    joined_count = 20_000**3

    assert collect_sorted(reports.churn_by_segment(tables)) == [
        ("Month-to-month", "DSL", joined_count, joined_count // 2, 50.0)
    ]
    assert chi_square_tests(tables, ["gender"]).first().n == joined_count
    assert (
        dict(quality.quality_audit(tables).collect())["duplicate customerIDs"] == 19_999
    )
    charge_stats = moments(tables, ["monthly_charges"]).first()
    assert (charge_stats.n, charge_stats.mean) == (joined_count, 20.0)
    assert charge_stats.variance == pytest.approx(statistics.pvariance([10, 30]))

    scores_df = create_small_df(
        spark, [("A", 0.75)], "customer_id string, churn_probability double"
    )
    assert (
        dashboard.top_at_risk(
            dashboard.filter_scored_subscribers(tables, scores_df), limit=5
        ).count()
        == 5
    )
