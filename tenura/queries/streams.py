"""Streaming queries that process all available input and stop. The SQL defines the expected final result."""

from pyspark.sql import DataFrame, SparkSession

from tenura.plans.modelling import load_model
from tenura.queries.common import (
    LATEST_CHANGES_SQL,
    REVENUE_SQL,
    cleaned_sql,
    percent_sql,
    trained_store,
)
from tenura.schema import RECORD_COLUMNS
from tenura.sources.parquet_files import read_stream, read_table, table_path
from tenura.sources.scratch import scratch_folder
from tenura.streaming.deliveries import FeedAudit, FeedHistory, FeedScores
from tenura.streaming.scores import RiskKpis
from tenura.streaming.subscribers import (
    ChurnBySegment,
    CurrentSubscribers,
    DailyRevenueAtRisk,
)


def _read_table_stream(
    spark: SparkSession, data_dir: str, name: str = "subscriber_feed"
) -> DataFrame:
    return read_stream(spark, table_path(data_dir, name), name)


def _utc_date_sql(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"


def stream_load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the change feed and append each change to the history table exactly once."""
    return FeedHistory(spark, scratch_folder(spark, "feed-history")).catch_up(
        _read_table_stream(spark, data_dir)
    )


STREAM_LOAD_FEED_SQL = f"SELECT DISTINCT * FROM {cleaned_sql('subscriber_feed')}"


def stream_current_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current record for each subscriber, handling late and duplicate changes."""
    return CurrentSubscribers(
        spark, scratch_folder(spark, "current-subscribers")
    ).catch_up(_read_table_stream(spark, data_dir))


STREAM_CURRENT_SUBSCRIBERS_SQL = f"""
SELECT customer_id, change_id, changed_at, {", ".join(RECORD_COLUMNS[1:])} FROM {LATEST_CHANGES_SQL} WHERE op <> 'delete'"""


def stream_churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain churn rates per segment as subscribers change segment, churn or are deleted."""
    return ChurnBySegment(spark, scratch_folder(spark, "churn-by-segment")).catch_up(
        _read_table_stream(spark, data_dir)
    )


STREAM_CHURN_BY_SEGMENT_SQL = f"""
SELECT contract, internet_service, count(*) AS total_customers, count(*) FILTER (churn = 'Yes') AS churned_customers,
       {percent_sql("churned_customers", "total_customers")} AS churn_rate_pct
FROM ({STREAM_CURRENT_SUBSCRIBERS_SQL}) GROUP BY contract, internet_service"""


def stream_daily_revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churned subscribers and their revenue by first churn date and payment method."""
    return DailyRevenueAtRisk(spark, scratch_folder(spark, "daily-revenue")).catch_up(
        _read_table_stream(spark, data_dir)
    )


STREAM_DAILY_REVENUE_AT_RISK_SQL = f"""
SELECT {_utc_date_sql("changed_at")} AS churn_date, payment_method, count(*) AS churned_customers,
       round({REVENUE_SQL}, 2)::DOUBLE AS monthly_revenue_at_risk,
       round(12 * {REVENUE_SQL}, 2)::DOUBLE AS annualized_revenue_at_risk
FROM (FROM subscriber_feed WHERE customer_id IS NOT NULL AND churn = 'Yes' AND op <> 'delete'
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at, change_id) = 1)
GROUP BY churn_date, payment_method"""


def stream_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the change feed's duplicates, late records, invalid keys and missing totals per day."""
    audit_job = FeedAudit(
        spark,
        scratch_folder(spark, "feed-audit"),
        lambda: read_table(spark, data_dir, "customers"),
    )
    return audit_job.catch_up(_read_table_stream(spark, data_dir))


STREAM_QUALITY_AUDIT_SQL = f"""
SELECT {_utc_date_sql("received_at")} AS received_date, count(*) AS row_count,
       count(*) - count(DISTINCT change_id) AS repeated_rows,
       count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 86400e6) AS late_rows,
       count(*) - count(customer_id) AS null_keys,
       count(customer_id) FILTER (op <> 'insert' AND is_stored IS NULL) AS unknown_keys,
       count(*) FILTER (tenure > 0 AND total_charges IS NULL) AS null_totals
FROM {cleaned_sql("subscriber_feed")}
LEFT JOIN (SELECT DISTINCT customer_id, true AS is_stored FROM customers) USING (customer_id)
GROUP BY received_date"""


def stream_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming subscriber changes with the saved logistic regression model."""
    model = load_model(trained_store(spark, data_dir))
    return FeedScores(spark, scratch_folder(spark, "feed-scores"), model).catch_up(
        _read_table_stream(spark, data_dir)
    )


def stream_risk_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each model's daily mean score, predicted churners, actual churn rate and scoring failures."""
    return RiskKpis(spark, scratch_folder(spark, "risk-kpis")).catch_up(
        _read_table_stream(spark, data_dir, "risk_scores")
    )


STREAM_RISK_KPIS_SQL = f"""
SELECT model_name, {_utc_date_sql("scored_at")} AS score_date, count(*) FILTER (is_scored) AS scored_rows,
       count(*) - scored_rows AS failed_rows, avg(score) FILTER (is_scored) AS avg_score,
       count(*) FILTER (is_scored AND score >= 0.5) AS predicted_churners,
       avg(coalesce(churn = 'Yes', false)::INTEGER) FILTER (is_scored) AS churn_rate
FROM (SELECT *, score BETWEEN 0 AND 1 AS is_scored FROM risk_scores) GROUP BY model_name, score_date"""
