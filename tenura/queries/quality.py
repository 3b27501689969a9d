"""Data quality: audits of the stored tables and checks of a new extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from tenura.operators import extracts, quality
from tenura.plans import loading
from tenura.queries.common import (
    CUSTOMERS_BILLING_SQL,
    create_temp_store,
    read_customers_and_billing,
    read_subscribers,
)
from tenura.schema import ADD_ONS, RAW_TYPES, TABLE_COLUMNS
from tenura.sources.parquet_files import read_table, read_tables

_TEXT_COLUMNS = [
    name for name, data_type in RAW_TYPES.items() if data_type == StringType()
]


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscribers missing a services or billing row. Inner joins drop them from reports."""
    return quality.orphan_keys(read_subscribers(spark, data_dir))


ORPHAN_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS missing_from, customer_id, count(*) AS row_count
FROM customers ANTI JOIN {table} USING (customer_id) GROUP BY customer_id"""
    for table in ("services", "billing")
)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null keys in each stored table, distinguishing exact duplicates from conflicting versions."""
    return quality.duplicate_keys(read_subscribers(spark, data_dir))


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, customer_id, count(*) AS row_count,
       count(*) - count(DISTINCT customer_id) AS surplus_rows, count(DISTINCT {table}) AS distinct_versions
FROM {table} GROUP BY customer_id HAVING surplus_rows > 0""" for table in TABLE_COLUMNS
)


def unexpected_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscribers with null total charges despite a positive tenure."""
    return quality.unexpected_nulls(*read_customers_and_billing(spark, data_dir))


UNEXPECTED_NULLS_SQL = f"""
SELECT customer_id, tenure, contract, monthly_charges FROM {CUSTOMERS_BILLING_SQL} WHERE tenure > 0 AND total_charges IS NULL"""


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows, duplicate keys and unexpected nulls in total charges."""
    return quality.quality_audit(read_subscribers(spark, data_dir))


QUALITY_AUDIT_SQL = f"""
WITH orphans AS ({ORPHAN_KEYS_SQL}), duplicates AS ({DUPLICATE_KEYS_SQL}), null_totals AS ({UNEXPECTED_NULLS_SQL})
SELECT check_name, coalesce(violations, 0)::BIGINT AS violation_count
FROM (VALUES
    ('services missing customers', (SELECT sum(row_count) FROM orphans WHERE missing_from = 'services')),
    ('billing missing customers', (SELECT sum(row_count) FROM orphans WHERE missing_from = 'billing')),
    ('duplicate customerIDs', (SELECT sum(surplus_rows) FROM duplicates WHERE table_name = 'customers')),
    ('null TotalCharges (expected only for tenure=0)', (SELECT count(*) FROM null_totals))
) AS checks (check_name, violations)"""


def validate_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the extract against the data dictionary and basic rules, quarantine failures, and return violations."""
    extract_df, allowed_levels_df = read_tables(
        spark, data_dir, "subscriber_extract", "allowed_levels"
    )
    return loading.validate_extract(
        create_temp_store(spark), extract_df, allowed_levels_df
    )


_IS_UNKNOWN = "(SELECT bool_and(allowed_value <> {0}) FROM allowed_levels WHERE column_name = '{0}')"
_RULES = [
    ("missing_key", "customer_id", "coalesce(customer_id, '') = ''"),
    *(("unknown_level", name, _IS_UNKNOWN.format(name)) for name in _TEXT_COLUMNS),
    *(
        ("negative_number", name, f"{name} < 0")
        for name in ("tenure", "monthly_charges")
    ),
    (
        "service_conflict",
        "multiple_lines",
        "multiple_lines = 'Yes' AND phone_service = 'No'",
    ),
    *(
        ("service_conflict", name, f"{name} = 'Yes' AND internet_service = 'No'")
        for name in ADD_ONS
    ),
]
VALIDATE_EXTRACT_SQL = "\nUNION ALL\n".join(
    f"SELECT customer_id, '{rule}' AS rule_name, '{column}' AS column_name FROM subscriber_extract WHERE {predicate}"
    for rule, column, predicate in _RULES
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the extract: null, blank and distinct counts, and value range."""
    return extracts.column_profile(read_table(spark, data_dir, "subscriber_extract"))


_TEXT_PROFILE = "count(*) FILTER (trim({0}, ' ') = '') AS blank_count, max(length({0})) AS max_length"
_NUMBER_PROFILE = "min({0})::DOUBLE AS min_value, max({0})::DOUBLE AS max_value"
COLUMN_PROFILE_SQL = "\nUNION ALL BY NAME\n".join(
    f"""SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
       count(DISTINCT {name}) AS distinct_count,
       {(_TEXT_PROFILE if name in _TEXT_COLUMNS else _NUMBER_PROFILE).format(name)}
FROM subscriber_extract"""
    for name in RAW_TYPES
)


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscribers that a reload from the extract would insert, delete or update in `customers`."""
    return extracts.reload_diff(
        *read_tables(spark, data_dir, "customers", "subscriber_extract")
    )


_COMPARED = TABLE_COLUMNS["customers"][1:]
_VALUE_SETS = ", ".join(
    f"list_sort(list(DISTINCT {name})) AS {name}" for name in _COMPARED
)
_DIFFERENCES = ", ".join(
    f"CASE WHEN s.{name} IS DISTINCT FROM e.{name} THEN '{name}' END"
    for name in _COMPARED
)
RELOAD_DIFF_SQL = f"""
WITH s AS (SELECT customer_id, {_VALUE_SETS} FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id),
e AS (SELECT customer_id, {_VALUE_SETS} FROM subscriber_extract WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, 'new' AS status, NULL::VARCHAR AS changed_columns FROM e ANTI JOIN s USING (customer_id)
UNION ALL SELECT customer_id, 'gone', NULL FROM s ANTI JOIN e USING (customer_id)
UNION ALL SELECT customer_id, 'changed', concat_ws(',', {_DIFFERENCES}) AS names
FROM s JOIN e USING (customer_id) WHERE names <> ''"""
