"""Approximate queries with known error bounds, for tables too large for a full sort or exact per-key counts."""

from pyspark.sql import DataFrame, SparkSession

from tenura.operators import roc, sketches
from tenura.queries.common import read_customers_and_billing, read_scores
from tenura.sources.parquet_files import read_table


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of tenure and charges for churned and retained subscribers."""
    return sketches.approx_quantiles(read_customers_and_billing(spark, data_dir))


def approx_active_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall distinct subscriber counts in the change feed, by contract type."""
    return sketches.approx_active_subscribers(
        read_table(spark, data_dir, "subscriber_feed")
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC in a single pass over the score log, with guaranteed bounds."""
    return roc.approx_roc_auc(read_scores(spark, data_dir))


def frequent_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent keys (heavy hitters) in the change feed, with their estimated row counts."""
    return sketches.frequent_keys(read_table(spark, data_dir, "subscriber_feed"))
