"""Running totals, lag/lead, top-N rows and deduplication for groups of any size.

A window partitioned by contract type or model would sort a third or more of a table in one task. This module splits
the sorted rows into range buckets of bounded size instead. Windows run within a bucket, and only one summary row
per bucket is compared across a whole group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
)

from tenura.schema import KEY, WEIGHT
from tenura.sources.scratch import materialize

RANGE_BUCKET = "slice"
# A bucket has at most 2^_RANGE_BUCKET_BITS rows. Many small buckets spread evenly across tasks, whereas a few
# large ones can hash to the same partition.
_RANGE_BUCKET_BITS = 16

SortOrder = Sequence[Column | str]


def with_range_buckets(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add `slice`, an order-preserving bucket ID for a contiguous range of sorted rows within a group.

    Bucket boundaries come from Spark's range partitioner and may differ between evaluations. A plan that reads the
    buckets more than once must use `materialize_range_buckets`.
    """
    # Break ties by source partition ID so that large runs of identical rows can also be split.
    partitioned_df = df.withColumn(
        RANGE_BUCKET, spark_partition_id()
    ).repartitionByRange(*group_cols, *order_by, RANGE_BUCKET)
    bucket_id = shiftright(monotonically_increasing_id(), _RANGE_BUCKET_BITS)
    return partitioned_df.sortWithinPartitions(*group_cols, *order_by).withColumn(
        RANGE_BUCKET, struct(*group_cols, bucket_id.alias("slice_no"))
    )


def materialize_range_buckets(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Materialize `with_range_buckets` to a scratch table so that bucket boundaries are stable."""
    return materialize(with_range_buckets(df, group_cols, order_by), "slices")


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    counts: Mapping[str, Column],
) -> DataFrame:
    """For each name in `counts`, add its running total through the current row and its group total, `<name>_total`.

    Rows that tie on `order_by` are accumulated one at a time, so a count of 1 yields row numbers.
    """
    return with_bucketed_running_totals(
        materialize_range_buckets(df, group_cols, order_by),
        group_cols,
        order_by,
        counts,
    )


def with_bucketed_running_totals(
    bucketed_df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    counts: Mapping[str, Column],
) -> DataFrame:
    """Compute `with_running_totals` on `materialize_range_buckets` output with the same grouping and sort order."""
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(RANGE_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_totals_df = bucketed_df.groupBy(*group_cols, RANGE_BUCKET).agg(
        *(F.sum(count).alias(name) for name, count in counts.items())
    )
    offsets_df = bucket_totals_df.select(
        RANGE_BUCKET,
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(f"{name}_before")
            for name in counts
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in counts),
    )
    running_window = (
        Window.partitionBy(RANGE_BUCKET)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed_df.withColumns(
            {name: F.sum(count).over(running_window) for name, count in counts.items()}
        )
        .join(offsets_df, RANGE_BUCKET)
        .withColumns({name: col(f"{name}_before") + col(name) for name in counts})
        .drop(RANGE_BUCKET, *(f"{name}_before" for name in counts))
    )


def with_lag_and_lead(
    bucketed_df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    columns: Sequence[str],
) -> DataFrame:
    """Add `previous` and `next`: structs of the adjacent rows' `columns`, null at group boundaries.

    The input must come from `materialize_range_buckets` with the same grouping and sort order, which must be ascending.
    """
    row = struct(*columns)
    sort_key = struct(*order_by)
    first_row = min_by(row, sort_key)
    last_row = max_by(row, sort_key)
    boundaries_df = bucketed_df.groupBy(*group_cols, RANGE_BUCKET).agg(
        first_row.alias("head"), last_row.alias("tail")
    )
    group_window = Window.partitionBy(*group_cols).orderBy(RANGE_BUCKET)
    bucket_window = Window.partitionBy(RANGE_BUCKET).orderBy(*order_by)
    adjacent_df = boundaries_df.select(
        RANGE_BUCKET,
        lag("tail").over(group_window).alias("before"),
        lead("head").over(group_window).alias("after"),
    )
    return (
        bucketed_df.withColumns(
            {
                "previous": lag(row).over(bucket_window),
                "next": lead(row).over(bucket_window),
            }
        )
        .join(adjacent_df, RANGE_BUCKET)
        .withColumns(
            {
                "previous": coalesce("previous", "before"),
                "next": coalesce("next", "after"),
            }
        )
        .drop("before", "after")
    )


def get_top_n_rows(
    weighted_df: DataFrame, order_by: SortOrder, limit: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top `limit` rows after expanding by weight, overall or per group, with a 1-based rank in `place`.

    Each task keeps only its local top rows before the shuffle. Per group, Spark does that for limits up to
    `spark.sql.optimizer.windowGroupLimitThreshold`, which is 1,000 by default.
    """
    rank = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    if within:
        top_df = weighted_df.withColumn("place", rank).filter(col("place") <= limit)
    else:
        top_df = weighted_df.orderBy(*order_by).limit(limit)
    expanded_df = top_df.withColumn(
        "copy", explode(sequence(lit(1), least(WEIGHT, lit(limit))))
    )
    return (
        expanded_df.withColumn("place", rank.cast("long"))
        .filter(col("place") <= limit)
        .drop("copy", WEIGHT)
    )


def deduplicate_by_key(
    df: DataFrame, order_by: Sequence[str], earliest: bool = False, **aggregates: Column
) -> DataFrame:
    """Keep the last row per non-null key by `order_by`, or the first if `earliest` is set.

    Columns named in `aggregates` are computed over all of the key's rows. This uses an aggregation rather than
    a window, so skewed keys are reduced before the shuffle.
    """
    agg_func = min_by if earliest else max_by
    record = agg_func(
        struct(*(name for name in df.columns if name not in (KEY, *aggregates))),
        struct(*order_by),
    )
    grouped = df.filter(col(KEY).isNotNull()).groupBy(KEY)
    deduplicated_df = grouped.agg(
        record.alias("record"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return deduplicated_df.select(KEY, "record.*", *aggregates).select(*df.columns)
