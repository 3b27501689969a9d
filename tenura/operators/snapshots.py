"""Point-in-time subscriber snapshots at the start of each month, for training without data leakage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lead,
    lit,
    row_number,
    struct,
    trunc,
)

from tenura.functions.dates import utc_date
from tenura.functions.outcomes import is_yes
from tenura.operators.changes import CHANGE_ORDER, is_live
from tenura.operators.features import with_features
from tenura.operators.ingest import clean_records
from tenura.schema import ATTRIBUTES, CHURN, KEY, LABEL
from tenura.sources.scratch import materialize

SNAPSHOT_DATE = "snapshot_date"


def monthly_snapshots(features: DataFrame, change_feed: DataFrame) -> DataFrame:
    """Build feature rows for all active subscribers as of the first day of each UTC month with a change in the feed.

    A change applies from the month after it has both taken effect and been received. Until a key has such a change, its
    rows in `features` are used. `label` is 1 if the subscriber churns during the month, even if the event arrives late.
    """
    # The collected array stays small: one entry per month, regardless of feed size.
    months = change_feed.agg(collect_set(_utc_month_start(col("changed_at")))).scalar()
    changes = clean_records(change_feed.filter(col(KEY).isNotNull()))

    # Partial aggregation reduces a hot key to one row per month before the shuffle.
    known_from = add_months(
        _utc_month_start(greatest("changed_at", "received_at")), 1
    ).alias("known_from")
    record = struct(*CHANGE_ORDER, "op", *ATTRIBUTES, CHURN)
    history_window = Window.partitionBy(KEY).orderBy("known_from")
    periods = changes.groupBy(KEY, known_from).agg(F.max(record).alias("record"))
    periods = periods.withColumns(
        {
            "record": F.max("record").over(history_window),
            "known_until": lead("known_from").over(history_window),
            "is_first": row_number().over(history_window) == 1,
        }
    )
    periods = materialize(periods, "known-records")
    first_changes = periods.filter("is_first").select(
        KEY, col("known_from").alias("known_until")
    )
    updates = with_features(
        periods.select(KEY, "known_from", "known_until", "record.*").filter(is_live())
    )
    versions = (
        features.join(first_changes, KEY, "left")
        .unionByName(updates, allowMissingColumns=True)
        .filter(~is_yes(CHURN))
    )

    month = col(SNAPSHOT_DATE)
    is_out_of_range = coalesce(
        (month < col("known_from")) | (month >= col("known_until")), lit(False)
    )
    snapshots = (
        versions.withColumn(SNAPSHOT_DATE, months)
        .withColumn(SNAPSHOT_DATE, explode(month))
        .filter(~is_out_of_range)
    )
    churn_events = changes.filter(is_live() & is_yes(CHURN))
    churn_events = churn_events.select(
        KEY, _utc_month_start(col("changed_at")).alias(SNAPSHOT_DATE)
    ).distinct()
    labelled = snapshots.join(
        materialize(churn_events.withColumn(LABEL, lit(1)), "monthly-losses"),
        [KEY, SNAPSHOT_DATE],
        "left",
    )
    columns = (name for name in features.columns if name != CHURN)
    return labelled.select(
        SNAPSHOT_DATE, *columns, coalesce(LABEL, lit(0)).cast("long").alias(LABEL)
    )


def _utc_month_start(timestamp: Column) -> Column:
    return trunc(utc_date(timestamp), "month")
