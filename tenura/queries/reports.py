"""Business reports over the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tenura.operators import changes, reports
from tenura.plans import reporting
from tenura.queries.common import (
    CUSTOMERS_BILLING_SQL,
    JOINED_TABLES_SQL,
    REVENUE_SQL,
    features_sql,
    create_temp_store,
    percent_sql,
    read_customers_and_billing,
    read_subscribers,
)
from tenura.queries.quality import QUALITY_AUDIT_SQL
from tenura.schema import ADD_ONS
from tenura.sources.parquet_files import read_table

_CHURN_FIGURES = f"""count(*) AS total_customers, count(*) FILTER (churn = 'Yes') AS churned_customers,
       {percent_sql("churned_customers", "total_customers")} AS churn_rate_pct"""


def churn_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate subscriber counts and monthly revenue by churn status."""
    return reports.churn_overview(*read_customers_and_billing(spark, data_dir))


CHURN_OVERVIEW_SQL = f"""
SELECT churn, count(*) AS customer_count,
       {percent_sql("count(*)", "(SELECT count(*) FROM customers)")} AS pct_of_total,
       round({REVENUE_SQL}, 2)::DOUBLE AS total_monthly_revenue
FROM {CUSTOMERS_BILLING_SQL} GROUP BY churn"""


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn rate by contract type and internet service, highest first."""
    return reports.churn_by_segment(read_subscribers(spark, data_dir))


CHURN_BY_SEGMENT_SQL = f"""
SELECT contract, internet_service, {_CHURN_FIGURES}
FROM {JOINED_TABLES_SQL} GROUP BY contract, internet_service"""


def churn_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn rate by tenure cohort, shortest tenure first."""
    return reports.churn_by_cohort(read_table(spark, data_dir, "customers"))


CHURN_BY_COHORT_SQL = f"""
SELECT CASE WHEN tenure <= 12 THEN '0-12 months' WHEN tenure <= 24 THEN '13-24 months'
            WHEN tenure <= 48 THEN '25-48 months' ELSE '49+ months' END AS tenure_cohort,
       count(*) AS total_customers, count(*) FILTER (churn = 'Yes') AS churned,
       {percent_sql("churned", "total_customers")} AS churn_rate_pct
FROM customers GROUP BY tenure_cohort"""


def churn_by_addon_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn rate and average monthly charge for each combination of internet service and add-ons."""
    return reports.churn_by_addon_bundle(read_subscribers(spark, data_dir))


_TAKEN_ADD_ONS = ", ".join(
    f"CASE WHEN {name} = 'Yes' THEN '{name}' END" for name in ADD_ONS
)
CHURN_BY_ADDON_BUNDLE_SQL = f"""
SELECT internet_service, if(num_services = 0, 'none', concat_ws('+', {_TAKEN_ADD_ONS})) AS bundle, num_services,
       {_CHURN_FIGURES}, avg(monthly_charges) AS avg_monthly_charges
FROM {features_sql()} GROUP BY internet_service, bundle, num_services"""


def charge_rank_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all subscribers by monthly charge within each contract type."""
    return reports.charge_rank_all(*read_customers_and_billing(spark, data_dir))


CHARGE_RANK_ALL_SQL = f"""
SELECT customer_id, contract, monthly_charges,
       rank() OVER (PARTITION BY contract ORDER BY monthly_charges DESC NULLS LAST) AS charge_rank_in_contract,
       count(*) OVER (PARTITION BY contract) AS contract_size
FROM {CUSTOMERS_BILLING_SQL}"""


def charge_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 30 subscribers, ordered by contract type and monthly charge rank."""
    return reports.charge_rank(read_customers_and_billing(spark, data_dir))


CHARGE_RANK_SQL = f"""
SELECT * EXCLUDE (contract_size) FROM ({CHARGE_RANK_ALL_SQL})
ORDER BY contract NULLS FIRST, charge_rank_in_contract, customer_id LIMIT 30"""


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of monthly revenue, ordered by months of tenure."""
    return reports.cumulative_revenue(read_customers_and_billing(spark, data_dir))


CUMULATIVE_REVENUE_SQL = f"""
SELECT tenure, customers_at_this_tenure,
       (sum(revenue) OVER (ORDER BY tenure NULLS FIRST))::DOUBLE AS cumulative_monthly_revenue
FROM (SELECT tenure, count(*) AS customers_at_this_tenure, {REVENUE_SQL} AS revenue FROM {CUSTOMERS_BILLING_SQL} GROUP BY tenure)"""


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly and annualized revenue of churned subscribers by payment method, highest first."""
    return reports.revenue_at_risk(read_customers_and_billing(spark, data_dir))


REVENUE_AT_RISK_SQL = f"""
SELECT payment_method, count(*) AS churned_customers, round({REVENUE_SQL}, 2)::DOUBLE AS monthly_revenue_at_risk,
       round(12 * {REVENUE_SQL}, 2)::DOUBLE AS annualized_revenue_at_risk
FROM {CUSTOMERS_BILLING_SQL} WHERE churn = 'Yes' GROUP BY payment_method"""


def tenure_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve over months of tenure for each contract type."""
    return reports.tenure_survival(read_table(spark, data_dir, "customers"))


TENURE_SURVIVAL_SQL = """
WITH months AS (
    SELECT contract, tenure, (sum(count(*)) OVER (PARTITION BY contract ORDER BY tenure DESC))::BIGINT AS at_risk,
           count(*) FILTER (churn = 'Yes') AS churned
    FROM customers WHERE tenure >= 0 GROUP BY contract, tenure)
SELECT *, churned / at_risk AS hazard,
       product(1 - churned / at_risk) OVER (PARTITION BY contract ORDER BY tenure) AS survival
FROM months"""


def subscriber_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the change feed's contract, service, payment method and churn transitions, with their revenue impact."""
    feed_df = read_table(spark, data_dir, "subscriber_feed")
    return changes.transitions(feed_df, read_subscribers(spark, data_dir).stacked())


_FOLLOWED = ("monthly_charges", *changes.TRACKED_COLUMNS)
_HISTORIES = f"""
SELECT DISTINCT customer_id, changed_at, change_id, if(op = 'delete', 'deleted', 'present') AS presence,
       if(op = 'delete', 0, monthly_charges) AS monthly_charges,
       {", ".join(f"if(op = 'delete', NULL, {name}) AS {name}" for name in changes.TRACKED_COLUMNS)}
FROM subscriber_feed WHERE customer_id IS NOT NULL
UNION ALL BY NAME
SELECT customer_id, 'present' AS presence,
       {", ".join(f"if(count(DISTINCT {name}) = 1, min({name}), NULL) AS {name}" for name in _FOLLOWED)}
FROM (FROM customers UNION ALL BY NAME FROM services UNION ALL BY NAME FROM billing) GROUP BY customer_id"""
SUBSCRIBER_TRANSITIONS_SQL = f"WITH histories AS MATERIALIZED ({_HISTORIES})\n" + "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, old_value, new_value, count(*) AS transitions,
       round(sum(charge_change::DECIMAL(34, 10)), 2)::DOUBLE AS monthly_revenue_change
FROM (SELECT lag({name}) OVER history AS old_value, {name} AS new_value,
             monthly_charges - lag(monthly_charges) OVER history AS charge_change
      FROM histories WINDOW history AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST, change_id))
WHERE old_value <> new_value GROUP BY old_value, new_value"""
    for name in (changes.PRESENCE, *changes.TRACKED_COLUMNS)
)


def run_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six business reports and the quality audit as one job, and return the status of each."""
    return reporting.run_report_pack(
        create_temp_store(spark), read_subscribers(spark, data_dir)
    )


_PACKED = (
    CHURN_OVERVIEW_SQL,
    CHURN_BY_SEGMENT_SQL,
    CHURN_BY_COHORT_SQL,
    CHARGE_RANK_SQL,
    CUMULATIVE_REVENUE_SQL,
    REVENUE_AT_RISK_SQL,
    QUALITY_AUDIT_SQL,
)
RUN_REPORT_PACK_SQL = "\nUNION ALL\n".join(
    f"""SELECT {report_no}::BIGINT AS report_no, '{report.name}' AS report, 'ok' AS status, count(*) AS row_count,
       coalesce(sum({report.control_column}), 0)::BIGINT AS control_total FROM ({sql})"""
    for report_no, (report, sql) in enumerate(
        zip(reporting.REPORT_PACK, _PACKED, strict=True), start=1
    )
)
