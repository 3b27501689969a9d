"""Operators for the change data capture (CDC) feed, where each change contains the full subscriber record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tenura.functions.measures import money_sum, round_to_cents
from tenura.operators.ordering import (
    deduplicate_by_key,
    materialize_range_buckets,
    with_lag_and_lead,
)
from tenura.operators.reshape import explode_rows
from tenura.schema import CHURN, KEY

# Changes are ordered by event time, not arrival time.
CHANGE_ORDER = ("changed_at", "change_id")
TRACKED_COLUMNS = (CHURN, "contract", "internet_service", "payment_method")
PRESENCE = "presence"


def is_live() -> Column:
    """Return a predicate that matches non-delete changes."""
    return col("op") != "delete"


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each key, which may be a delete. Changes with a null key are ignored."""
    return deduplicate_by_key(changes, CHANGE_ORDER)


def apply_changes(target_df: DataFrame, latest_changes_df: DataFrame) -> DataFrame:
    """Apply upserts and deletes, replacing or removing all rows for each changed key. Other rows are unchanged."""
    unchanged_df = target_df.join(latest_changes_df.select(KEY), KEY, "left_anti")
    return unchanged_df.unionByName(
        latest_changes_df.filter(is_live()).select(*target_df.columns)
    )


def transitions(
    feed_df: DataFrame,
    snapshot_df: DataFrame,
    tracked_cols: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Count value transitions in each tracked column and sum the associated change in monthly charges.

    Transitions cover upgrades, downgrades and win-backs. Each change is compared with the previous change for its key.
    A key's first change is compared with its values in `snapshot_df`, with conflicting values treated as null.
    Transitions from or to null are ignored. Deletes and re-inserts are transitions of the 'presence' column that
    remove or restore the full charge. Redelivered changes are deduplicated.
    """
    order_cols = [KEY, *CHANGE_ORDER]
    value_cols = ["monthly_charges", *tracked_cols]
    changes = feed_df.filter(col(KEY).isNotNull()).select(
        *order_cols,
        when(is_live(), "present").otherwise("deleted").alias(PRESENCE),
        when(is_live(), col("monthly_charges")).otherwise(0.0).alias("monthly_charges"),
        *(when(is_live(), col(name)).alias(name) for name in tracked_cols),
    )
    consistent_values = (
        when(F.min(name) == F.max(name), F.min(name)).alias(name) for name in value_cols
    )
    # Snapshot records have a null timestamp, so they sort before all changes for their key.
    baseline_df = snapshot_df.groupBy(KEY).agg(
        lit("present").alias(PRESENCE), *consistent_values
    )
    history_df = changes.distinct().unionByName(baseline_df, allowMissingColumns=True)
    tracked_cols = [PRESENCE, *tracked_cols]
    # Use one global ordering so that a hot key's history is split across range buckets, avoiding skew.
    lagged_df = with_lag_and_lead(
        materialize_range_buckets(history_df, [], order_cols),
        [],
        order_cols,
        [KEY, PRESENCE, *value_cols],
    )
    previous = col("previous")
    charge_change = col("monthly_charges") - previous["monthly_charges"]
    pairs = (
        {"column_name": lit(name), "old_value": previous[name], "new_value": col(name)}
        for name in tracked_cols
    )
    return (
        lagged_df.filter(previous[KEY] == col(KEY))
        .select(explode_rows(pairs), charge_change.alias("charge_change"))
        .filter(col("old_value") != col("new_value"))
        .groupBy("column_name", "old_value", "new_value")
        .agg(
            count("*").alias("transitions"),
            round_to_cents(money_sum(col("charge_change"))).alias(
                "monthly_revenue_change"
            ),
        )
    )
