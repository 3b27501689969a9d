"""Check that approximate results stay within their stated error bounds."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tenura.operators import sketches
from tenura.queries import estimates
from tenura.queries.evaluation import BINARY_METRICS_SQL
from tests.comparison import run_sql


@pytest.fixture(params=["dirty_dir", "empty_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    groups = run_sql(
        """SELECT churn, feature, list(value) AS values
           FROM (UNPIVOT (FROM customers JOIN billing USING (customer_id)) ON tenure, monthly_charges, total_charges
                 INTO NAME feature VALUE value)
           GROUP BY ALL""",
        data_dir,
    )
    values_by_group = {
        (group["churn"], group["feature"]): np.array(group["values"])
        for group in groups.to_pylist()
    }
    rows = estimates.approx_charge_quantiles(spark, data_dir).collect()
    expected_keys = [
        (*group, percentile)
        for group in values_by_group
        for percentile in sketches.PERCENTILES
    ]
    assert Counter(row[:3] for row in rows) == Counter(expected_keys)
    for churn, feature, percentile, n, estimate in rows:
        values = values_by_group[churn, feature]
        assert n == len(values)
        assert estimate in values
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * n + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * n - 1


def test_active_subscribers_per_day_and_overall(spark, data_dir):
    exact_counts = run_sql(
        """SELECT make_timestamp(epoch_us(changed_at))::DATE AS day, contract, count(*), count(DISTINCT customer_id)
           FROM subscriber_feed WHERE customer_id IS NOT NULL GROUP BY GROUPING SETS ((day, contract), (contract))""",
        data_dir,
    )
    rows = estimates.approx_active_subscribers(spark, data_dir).collect()
    assert len(rows) == exact_counts.num_rows
    assert {row[:2]: row[2:] for row in rows} == {
        (day, contract): (row_count, pytest.approx(distinct_count, rel=0.05, abs=2))
        for day, contract, row_count, distinct_count in map(
            dict.values, exact_counts.to_pylist()
        )
    }


def test_approx_auc_bounds_contain_exact_auc(spark, data_dir):
    exact_aucs = {
        row["model_name"]: row["roc_auc"]
        for row in run_sql(BINARY_METRICS_SQL, data_dir).to_pylist()
    }
    rows = estimates.approx_roc_auc(spark, data_dir).collect()
    assert {row.model_name: row.approx_auc for row in rows} == pytest.approx(
        exact_aucs, abs=0.002
    )
    for row in rows:
        assert (
            row.approx_auc is None
            or row.auc_lower - 1e-12
            <= exact_aucs[row.model_name]
            <= row.auc_upper + 1e-12
        )


def assert_frequent_keys_match(rows, exact_counts):
    total = sum(exact_counts.values())
    assert {key for key, count in exact_counts.items() if count >= 0.001 * total} <= {
        row.customer_id for row in rows
    }
    for key, approx_rows, total_rows in rows:
        assert total_rows == total
        assert exact_counts[key] >= 0.0005 * total
        assert abs(approx_rows - exact_counts[key]) <= 0.00025 * total


def test_frequent_feed_keys(spark, data_dir):
    keys = run_sql(
        "SELECT customer_id FROM subscriber_feed WHERE customer_id IS NOT NULL",
        data_dir,
    )
    rows = estimates.frequent_feed_keys(spark, data_dir).collect()
    assert_frequent_keys_match(rows, Counter(keys["customer_id"].to_pylist()))


def test_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    key = (
        when(row_id % 1000 == 1, "just enough")
        .when(row_id % 2500 == 2, "too few")
        .when(row_id % 3 == 0, "flood")
    )
    feed_df = spark.range(300_000, numPartitions=20).select(
        key.otherwise(row_id.cast("string")).alias("customer_id")
    )
    rows = sketches.frequent_keys(feed_df).collect()
    assert_frequent_keys_match(
        rows, Counter(feed_df.toArrow()["customer_id"].to_pylist())
    )
