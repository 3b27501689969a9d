"""Single-pass, bounded-memory approximations of aggregations that would otherwise shuffle the whole table."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    count,
    explode,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    log2,
    percentile_approx,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tenura.functions.dates import utc_date
from tenura.operators.joins import Subscribers, weighted_rows
from tenura.schema import CHURN, KEY, NUMERIC_ATTRIBUTES, WEIGHT
from tenura.session import shuffle_partitions

PERCENTILES = (5, 25, 50, 75, 95, 99)

_GRID_POINTS = 2000
# 2^14 registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14
# Counters per 1 / min_share. Keeps the frequent-items sketch error below min_share / 4.
_COUNTERS_PER_ITEM = 16


def approx_quantiles(
    subscribers: Subscribers,
    features: Sequence[str] = NUMERIC_ATTRIBUTES,
    by: Sequence[str] = (CHURN,),
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of each feature's n non-null values, with rank error up to about n / accuracy + n / 4000.

    Sketches do not support weights, so each row is added to one sketch per set bit of its weight. Each sketch is
    then summarized by evenly spaced quantiles, which are merged by weight.
    """
    group_cols = [*by, "feature"]
    weight = col(WEIGHT)
    bit_value = col("unit")
    columns = [col(name).cast("double") for name in features]
    long_df = weighted_rows(subscribers, [*by, *features]).unpivot(
        [*by, WEIGHT], columns, "feature", "value"
    )
    bit_index = explode(sequence(lit(0), ceil(log2(weight))))
    bits = long_df.dropna(subset=["value"]).withColumn("digit", bit_index)
    set_bits = bits.withColumn("unit", expr("shiftleft(1L, digit)")).filter(
        weight.bitwiseAND(bit_value) != 0
    )
    grid = from_json(
        lit(str([(step + 0.5) / _GRID_POINTS for step in range(_GRID_POINTS)])),
        "array<double>",
    )
    sketches = set_bits.groupBy(*group_cols, bit_value).agg(
        F.sum(bit_value).alias("rows"),
        percentile_approx("value", grid, accuracy).alias("quantiles"),
    )
    # Window partitions stay small: at most 63 sketches per group.
    window = Window.partitionBy(*group_cols)
    points = sketches.withColumn("n", F.sum("rows").over(window)).withColumn(
        "value", explode("quantiles")
    )
    cdf = F.sum(col("rows") / col("n") / _GRID_POINTS).over(window.orderBy("value"))
    candidates = points.select(
        *group_cols, "n", "value", cdf.alias("share")
    ).withColumn("percent_point", explode(lit(list(percentiles)).cast("array<long>")))
    upper_tail = candidates.filter(col("share") + 1e-9 >= col("percent_point") / 100)
    return upper_tail.groupBy(*group_cols, "percent_point", "n").agg(
        F.min("value").alias("estimate")
    )


def approx_active_subscribers(
    change_feed: DataFrame, by: Sequence[str] = ("contract",)
) -> DataFrame:
    """Estimate the number of distinct subscribers with changes per UTC day and overall (null `change_date`).

    The overall count merges the daily HyperLogLog sketches to avoid rescanning the feed.
    """
    daily_sketches = (
        change_feed.filter(col(KEY).isNotNull()).groupBy(
            utc_date(col("changed_at")).alias("day"), *by
        )
        # Hash the key first because the sketch ignores empty strings.
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64(KEY), _REGISTER_BITS).alias("sketch"),
        )
    )
    periods = daily_sketches.withColumn("change_date", explode(array("day", lit(None))))
    return periods.groupBy("change_date", *by).agg(
        F.sum("rows").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_subscribers"),
    )


def frequent_keys(df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every key with at least `min_share` of the non-null-key rows, and no key with less than half that share.

    `total_rows` is exact. The error in `approx_rows` is less than `min_share * total_rows / 4`.
    """
    max_keys = math.ceil(1 / min_share)
    counters = lit(_COUNTERS_PER_ITEM * max_keys)
    # Merge the per-task sketches in two stages, so the final task receives at most one per shuffle partition.
    merge_bucket = spark_partition_id() % shuffle_partitions(df.sparkSession)
    partial_sketches = (
        df.filter(col(KEY).isNotNull())
        .withColumn("merger", merge_bucket)
        .groupBy("merger")
        .agg(
            call_function("approx_top_k_accumulate", col(KEY), counters).alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), counters)
    top_keys = call_function("approx_top_k_estimate", merged_sketch, lit(2 * max_keys))
    summary = partial_sketches.groupBy(lit(True)).agg(
        top_keys.alias("top_keys"), F.sum("rows").alias("total_rows")
    )
    candidates = summary.select(
        inline("top_keys").alias(KEY, "approx_rows"), "total_rows"
    )
    return candidates.filter(col("approx_rows") >= 0.75 * min_share * col("total_rows"))
