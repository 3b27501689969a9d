"""Retention dashboard queries based on each stored subscriber's latest champion model score."""

from pyspark.sql import DataFrame, SparkSession

from tenura.operators import dashboard
from tenura.operators.joins import Subscribers
from tenura.operators.score_log import get_latest_scores
from tenura.queries.common import VALID_SCORES_SQL, features_sql, read_subscribers
from tenura.schema import SCORE
from tenura.sources.parquet_files import read_table


def _read_scored_subscribers(spark: SparkSession, data_dir: str) -> Subscribers:
    scores = get_latest_scores(read_table(spark, data_dir, "risk_scores"))
    return dashboard.filter_scored_subscribers(
        read_subscribers(spark, data_dir), scores
    )


_SCORED = f"""(
WITH latest AS (
    SELECT customer_id, score, score::VARCHAR::DECIMAL(28, 24) * 10000 AS points
    FROM {VALID_SCORES_SQL} WHERE model_name = 'champion'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, score_id DESC) = 1)
SELECT *, if(points % 2 = 0.5, floor(points), round(points))::BIGINT / 10000 AS churn_probability
FROM {features_sql()} JOIN latest USING (customer_id))"""
_FIGURES = """count(*) AS customer_count, avg(churn_probability) AS avg_churn_probability,
       count(*) FILTER (score >= 0.5) AS predicted_churners"""
_SLICERS = ", ".join(dashboard.SLICERS)
_LISTED = "customer_id, tenure, monthly_charges, contract, churn_probability"
_RISKIEST_FIRST = """churn_probability DESC, customer_id,
       tenure NULLS FIRST, monthly_charges NULLS FIRST, contract NULLS FIRST"""


def risk_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall KPIs: mean churn probability and the number of predicted churners."""
    return dashboard.risk_kpis(_read_scored_subscribers(spark, data_dir))


RISK_KPIS_SQL = f"SELECT {_FIGURES} FROM {_SCORED}"


def risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted risk by contract type, with each type's share of the predicted churners."""
    return dashboard.risk_by_segment(_read_scored_subscribers(spark, data_dir))


RISK_BY_SEGMENT_SQL = f"""
SELECT *, predicted_churners / nullif(sum(predicted_churners) OVER (), 0) AS share_of_predicted
FROM (SELECT contract, {_FIGURES} FROM {_SCORED} GROUP BY contract)"""


def risk_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the KPIs over a cube of the three slicer columns and contract type."""
    return dashboard.risk_slices(_read_scored_subscribers(spark, data_dir))


RISK_SLICES_SQL = f"""
SELECT grouping({_SLICERS}, contract) AS all_mask, {_SLICERS}, contract, {_FIGURES}
FROM {_SCORED} GROUP BY CUBE ({_SLICERS}, contract) HAVING count(*) > 0"""


def top_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 subscribers with the highest churn probability."""
    return dashboard.top_at_risk(_read_scored_subscribers(spark, data_dir))


TOP_AT_RISK_SQL = f"""
SELECT row_number() OVER (ORDER BY {_RISKIEST_FIRST}) AS risk_rank, {_LISTED}
FROM {_SCORED} QUALIFY risk_rank <= 100"""


def top_at_risk_per_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk subscribers for each combination of the three slicers."""
    return dashboard.top_at_risk(
        _read_scored_subscribers(spark, data_dir), limit=10, within=dashboard.SLICERS
    )


TOP_AT_RISK_PER_SLICE_SQL = f"""
SELECT {_SLICERS}, row_number() OVER (PARTITION BY {_SLICERS} ORDER BY {_RISKIEST_FIRST}) AS risk_rank, {_LISTED}
FROM {_SCORED} QUALIFY risk_rank <= 10"""


def expected_revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected revenue loss for active subscribers, weighting charges by unrounded churn probability."""
    return dashboard.expected_revenue_at_risk(
        _read_scored_subscribers(spark, data_dir), probability=SCORE
    )


EXPECTED_REVENUE_AT_RISK_SQL = f"""
SELECT contract, payment_method, count(*) AS customer_count, sum(monthly_charges) AS monthly_revenue,
       sum(monthly_charges * score) AS expected_monthly_loss, 12 * expected_monthly_loss AS expected_annual_loss
FROM {_SCORED} WHERE churn IS DISTINCT FROM 'Yes' GROUP BY contract, payment_method"""
