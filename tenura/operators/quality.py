"""Audits of the stored tables: counts of what breaks their one-to-one relation, and the rows behind each count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tenura.functions.measures import sum_if
from tenura.operators.joins import join_on_key
from tenura.operators.reshape import explode_rows, union_tables
from tenura.operators.tables import SubscriberTables
from tenura.schema import KEY

_RELATED_TABLES = ("services", "billing")


def quality_audit(tables: SubscriberTables) -> DataFrame:
    """Return the violation counts of four checks, including zeros, using a single shuffle on the key."""
    in_customers = col("customers") > 0
    checks = {
        "services missing customers": sum_if(_is_missing_from("services"), "customers"),
        "billing missing customers": sum_if(_is_missing_from("billing"), "customers"),
        "duplicate customerIDs": sum_if(
            in_customers, _excess_row_count(col("customers"))
        ),
        "null TotalCharges (expected only for tenure=0)": sum_if(
            col(KEY).isNotNull(), col("past_first_month") * col("null_totals")
        ),
    }
    counts = _count_rows_per_key(tables).agg(
        *(count.alias(name) for name, count in checks.items())
    )
    return counts.unpivot([], list(checks), "check_name", "violation_count")


def orphan_keys(tables: SubscriberTables) -> DataFrame:
    """Return customer keys that lack a services or billing row and are therefore dropped from joined reports."""
    candidates = explode_rows(
        {"missing_from": lit(name), "missing": _is_missing_from(name)}
        for name in _RELATED_TABLES
    )
    return (
        _count_rows_per_key(tables)
        .filter(col("customers") > 0)
        .select(candidates, KEY, col("customers").alias("row_count"))
        .filter("missing")
        .drop("missing")
    )


def duplicate_keys(tables: SubscriberTables) -> DataFrame:
    """Return duplicate and null keys per table. `distinct_versions` is 1 for exact duplicates, higher for conflicts."""
    versions = {
        name: table.groupBy(*table.columns).count()
        for name, table in tables._asdict().items()
    }
    by_key = union_tables(versions, "table_name").groupBy("table_name", KEY)
    key_counts = by_key.agg(
        F.sum("count").alias("row_count"), F.count("*").alias("distinct_versions")
    )
    return key_counts.select(
        "table_name",
        KEY,
        "row_count",
        _excess_row_count(col("row_count")).alias("surplus_rows"),
        "distinct_versions",
    ).filter(col("surplus_rows") > 0)


def unexpected_nulls(customers: DataFrame, billing: DataFrame) -> DataFrame:
    """Return subscribers with null total charges despite a positive tenure."""
    return join_on_key(
        [
            customers.filter(col("tenure") > 0).select(KEY, "tenure", "contract"),
            billing.filter(col("total_charges").isNull()).select(
                KEY, "monthly_charges"
            ),
        ]
    )


def _count_rows_per_key(tables: SubscriberTables) -> DataFrame:
    """Count each table's rows per key, including the null key. Uses a union to avoid joins."""
    table_name = col("table_name")
    return (
        tables.stacked()
        .groupBy(KEY)
        .agg(
            *(count_if(table_name == name).alias(name) for name in tables._fields),
            count_if(col("tenure") > 0).alias("past_first_month"),
            count_if((table_name == "billing") & col("total_charges").isNull()).alias(
                "null_totals"
            ),
        )
    )


def _is_missing_from(table_name: str) -> Column:
    return col(KEY).isNull() | (col(table_name) == 0)


def _excess_row_count(row_count: Column) -> Column:
    """Count rows beyond the number allowed: one for a non-null key, zero for the null key."""
    return row_count - col(KEY).isNotNull().cast("long")
