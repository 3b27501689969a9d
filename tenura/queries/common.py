"""Shared query inputs and their reference SQL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tenura.ml.models import LOGISTIC_REGRESSION, TRAINERS
from tenura.operators.features import with_features
from tenura.operators.score_log import get_valid_scores
from tenura.operators.tables import SubscriberTables
from tenura.plans import modelling
from tenura.schema import ADD_ONS, TABLE_COLUMNS
from tenura.sources.parquet_files import read_table, read_tables
from tenura.sources.scratch import scratch_folder, scratch_scope
from tenura.sources.store import Store


def create_temp_store(spark: SparkSession) -> Store:
    return Store(spark, scratch_folder(spark, "store"))


def read_subscribers(spark: SparkSession, data_dir: str) -> SubscriberTables:
    return SubscriberTables(*read_tables(spark, data_dir, *TABLE_COLUMNS))


JOINED_TABLES_SQL = "(FROM customers JOIN services USING (customer_id) JOIN billing USING (customer_id))"


def read_customers_and_billing(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "customers", "billing")


CUSTOMERS_BILLING_SQL = "(FROM customers JOIN billing USING (customer_id))"


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_features(read_subscribers(spark, data_dir).joined())


def features_sql(records: str = JOINED_TABLES_SQL) -> str:
    add_ons = " + ".join(
        f"CASE WHEN {name} = 'Yes' THEN 1 ELSE 0 END" for name in ADD_ONS
    )
    return f"""(
SELECT *,
       CASE WHEN tenure > 48 THEN '4yr+' WHEN tenure > 24 THEN '2-4yr'
            WHEN tenure > 12 THEN '1-2yr' WHEN tenure >= 0 THEN '0-1yr' END AS tenure_bucket,
       ({add_ons})::BIGINT AS num_services,
       monthly_charges / (num_services + 1) AS avg_charge_per_service,
       CASE WHEN tenure > 0 THEN total_charges / tenure END AS charge_to_tenure_ratio,
       coalesce(contract = 'Month-to-month', false)::BIGINT AS is_month_to_month,
       coalesce(internet_service <> 'No', true)::BIGINT AS has_internet,
       coalesce(senior_citizen = 1 AND partner = 'No' AND dependents = 'No', false)::BIGINT AS senior_and_alone
FROM {records})"""


def create_store_with_features(spark: SparkSession, data_dir: str) -> Store:
    """Create a temporary store containing the feature table built from `data_dir`."""
    store = create_temp_store(spark)
    modelling.build_features(store, read_subscribers(spark, data_dir), csv_copy=False)
    return store


@scratch_scope()
def trained_store(
    spark: SparkSession, data_dir: str, models: Sequence[str] = (LOGISTIC_REGRESSION,)
) -> Store:
    """Create a temporary store with the feature table and `models`, fitted and saved as in the training phase."""
    store = create_store_with_features(spark, data_dir)
    holdout, encoding = modelling.prepare(store.read(modelling.FEATURE_TABLE))
    with store.update() as draft:
        modelling.fit_and_save(
            draft, holdout, encoding, {name: TRAINERS[name] for name in models}
        )
    return store


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_scores(read_table(spark, data_dir, "risk_scores"))


VALID_SCORES_SQL = """(
SELECT * EXCLUDE (churn), coalesce(churn = 'Yes', false)::BIGINT AS label
FROM risk_scores WHERE score BETWEEN 0 AND 1)"""


def parse_decimal_sql(text: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast(trim({text}, ' ') AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END"


def cleaned_sql(records: str) -> str:
    return f"(SELECT * REPLACE ({parse_decimal_sql('total_charges')} AS total_charges) FROM {records})"


def union_tables_sql(customers: str, services: str, billing: str) -> str:
    sources = zip(TABLE_COLUMNS.items(), (customers, services, billing), strict=True)
    selects = (
        f"SELECT '{name}' AS table_name, {', '.join(columns)} FROM {source}"
        for (name, columns), source in sources
    )
    return "\nUNION ALL BY NAME\n".join(selects)


def percent_sql(numerator: str, denominator: str) -> str:
    return f"(2000 * {numerator} + {denominator}) // (2 * {denominator}) / 10"


def tail_probability_sql(log_density: str, lower_bound: str) -> str:
    """Build SQL that integrates exp(`log_density`) over x from `lower_bound` to infinity by exp-sinh quadrature."""
    offset = "exp(sinh(step / 64))"
    node_log_density = log_density.format(x=f"({lower_bound} + {offset})")
    integral = f"list_sum([exp({node_log_density}) * {offset} * cosh(step / 64) / 64 FOR step IN range(-320, 280)])"
    return f"list_transform([{integral}], lambda tail: if(tail < 1e-300, 0, tail))[1]"


REVENUE_SQL = "sum(monthly_charges::DECIMAL(34, 10))"

LATEST_CHANGES_SQL = f"""(
FROM {cleaned_sql("subscriber_feed")} WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1)"""
