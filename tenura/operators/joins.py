"""Skew-tolerant inner joins on the subscriber key.

Key constraints are not enforced, so duplicate keys fan out and null keys never match. A first pass over only the
key column detects skew. If there is none, the tables are joined directly, with one shuffle each. Otherwise:

* `weighted_rows`, for aggregates, pre-aggregates each table to avoid materializing the fan-out.
* `join_on_key`, for row-level results, salts the skewed keys to distribute them across tasks.
"""

import math
import operator
from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    ceil,
    col,
    count_if,
    desc_nulls_first,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    var_pop,
    when,
    xxhash64,
)

from tenura.schema import KEY, WEIGHT
from tenura.session import shuffle_partitions
from tenura.sources.small_tables import create_small_df

# Either one denormalized table with an optional `weight` column, or several tables to inner join on the key.
Subscribers = DataFrame | Sequence[DataFrame]

NUMBER_SUMMARY = (
    "struct<n:long,total:double,mean:double,variance:double,low:double,high:double>"
)

# A key is skewed if it produces more joined rows than this.
ROWS_PER_TASK = 100_000

# Sampling fraction for skew detection. It only affects the choice of plan: every plan joins all rows.
_INSPECTED_SHARE = 0.05
# Only the most skewed keys are salted. The rest each hold a negligible share of the rows and are joined unsalted.
_MAX_SALTED_KEYS = 10_000
_SALTS_PER_PARTITION = 4
_KEYS_IN_A_FILTER = 200
# Approximate maximum number of rows a task sorts from each table when joining large tables.
_SORTED_ROWS_PER_TASK = 250_000


def weighted_rows(
    subscribers: Subscribers, by: Sequence[str] = (), numbers: Sequence[str] = ()
) -> DataFrame:
    """Return rows that each represent `weight` joined rows with the same values in the `by` columns.

    Each column in `numbers` becomes a struct of summary statistics for its non-null values in those joined rows:
    count `n`, `total`, `mean`, population `variance`, minimum `low` and maximum `high`. Fields that the caller
    doesn't use are not computed.
    """
    if not isinstance(subscribers, DataFrame):
        skewed_keys, row_counts = _detect_skewed_keys(subscribers, ROWS_PER_TASK)
        if skewed_keys:
            return preaggregated_join(subscribers, by, numbers)
        subscribers = _join_all(
            _repartition_large_tables(subscribers, [KEY], row_counts), [KEY]
        )
    weight = col(WEIGHT) if WEIGHT in subscribers.columns else lit(1).cast("long")
    return subscribers.select(
        *by,
        weight.alias(WEIGHT),
        *(_single_value_stats(name, weight) for name in numbers),
    )


def preaggregated_join(
    tables: Sequence[DataFrame], by: Sequence[str] = (), numbers: Sequence[str] = ()
) -> DataFrame:
    """Compute `weighted_rows` by aggregating each table per key before the shuffle, then multiplying the counts.

    Join cost then depends on a key's distinct values, even if it has a million rows in each of three tables. When
    keys are nearly unique, this saves nothing and adds a second shuffle.
    """
    counts = [col(f"rows_{side}") for side in range(len(tables))]
    aggregated_tables, summaries = [], {}
    for side, df in enumerate(tables):
        group_cols = [name for name in by if name in df.columns and name != KEY]
        numeric_cols = [name for name in numbers if name in df.columns]
        aggregates = [
            aggregate
            for name in numeric_cols
            for aggregate in _numeric_aggregates(name)
        ]
        aggregated_tables.append(
            df.groupBy(KEY, *group_cols).agg(
                F.count("*").alias(f"rows_{side}"), *aggregates
            )
        )
        fanout = math.prod(counts[:side] + counts[side + 1 :])
        summaries |= {name: _replicated_stats(name, fanout) for name in numeric_cols}
    # A key with many distinct values can still be skewed after aggregation.
    return join_on_key(aggregated_tables).select(
        *by, math.prod(counts).alias(WEIGHT), *(summaries[name] for name in numbers)
    )


def _numeric_aggregates(name: str) -> list[Column]:
    agg_funcs = {
        "n": F.count,
        "total": F.sum,
        "mean": avg,
        "variance": var_pop,
        "low": F.min,
        "high": F.max,
    }
    value = col(name).cast("double")
    return [
        agg_func(value).alias(f"{name}_{field}")
        for field, agg_func in agg_funcs.items()
    ]


def _replicated_stats(name: str, fanout: Column) -> Column:
    """Scale pre-aggregated statistics as if each input row were repeated `fanout` times."""
    scaled = [
        (col(f"{name}_{field}") * fanout).alias(field) for field in ("n", "total")
    ]
    unchanged = [
        col(f"{name}_{field}").alias(field)
        for field in ("mean", "variance", "low", "high")
    ]
    return struct(*scaled, *unchanged).alias(name)


def _single_value_stats(name: str, weight: Column) -> Column:
    value = col(name).cast("double")
    return struct(
        when(value.isNotNull(), weight).otherwise(0).alias("n"),
        (value * weight).alias("total"),
        value.alias("mean"),
        when(value.isNotNull(), 0.0).alias("variance"),
        value.alias("low"),
        value.alias("high"),
    ).alias(name)


def join_on_key(
    tables: Sequence[DataFrame], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Inner join the tables, keeping a single key column and shuffling each table once.

    Adaptive query execution cannot split a skewed partition that feeds a chain of joins, so keys that produce more
    than about `rows_per_task` joined rows are salted. A key's rows are distributed across salts in the table that has
    the most of them, and replicated to every salt in the other tables. Salting sorts only those keys' rows, but on all
    columns, so select the required columns first.
    """
    skewed_keys, row_counts = _detect_skewed_keys(tables, rows_per_task)
    if not skewed_keys:
        return _join_all(_repartition_large_tables(tables, [KEY], row_counts), [KEY])
    schema = f"{tables[0].select(KEY).schema.toDDL()}, largest_side long, salts long"
    skewed_keys_df = broadcast(
        create_small_df(tables[0].sparkSession, skewed_keys, schema)
    )
    salted_tables = [
        _salt_skewed_keys(df, side, skewed_keys_df) for side, df in enumerate(tables)
    ]
    join_keys = [KEY, "salt"]
    return _join_all(
        _repartition_large_tables(
            salted_tables,
            join_keys,
            row_counts,
            shuffle_partitions(skewed_keys_df.sparkSession),
        ),
        join_keys,
    ).drop("salt")


def _repartition_large_tables(
    tables: Sequence[DataFrame],
    join_keys: list[str],
    row_counts: Sequence[float],
    min_partitions: int = 1,
) -> Sequence[DataFrame]:
    """If at least two tables are large, repartition all of them for a sort-merge join, sized by row count.

    By default Spark plans by compressed size: it broadcasts millions of keys if few other columns are read,
    and otherwise sorts a fixed fraction of each table per task.
    """
    if sum(row_count > _SORTED_ROWS_PER_TASK for row_count in row_counts) < 2:
        return tables
    cores = tables[0].sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        cores * math.ceil(max(row_counts) / _SORTED_ROWS_PER_TASK / cores),
        min_partitions,
    )
    return [df.repartition(num_partitions, *join_keys).hint("merge") for df in tables]


def _detect_skewed_keys(
    tables: Sequence[DataFrame], rows_per_task: int
) -> tuple[list[Row], list[float]]:
    """Return (key, largest_side, salts) for keys that need multiple tasks, and each table's estimated row count."""
    sides = range(len(tables))
    keys_df = reduce(
        DataFrame.union,
        (tables[side].select(KEY, lit(side).alias("side")) for side in sides),
    )
    sample_df = keys_df.sample(_INSPECTED_SHARE, seed=0).filter(col(KEY).isNotNull())
    sample_counts = [count_if(col("side") == side) for side in sides]
    # A single sampled row is no evidence of skew, so a key's first occurrence is not extrapolated.
    estimated_rows = [
        greatest((count - 1) / _INSPECTED_SHARE, lit(1.0)) for count in sample_counts
    ]
    max_rows = array_max(array(*estimated_rows))
    max_salts = _SALTS_PER_PARTITION * shuffle_partitions(keys_df.sparkSession)
    estimates_df = sample_df.groupBy(KEY).agg(
        (array_position(array(*estimated_rows), max_rows) - 1).alias("largest_side"),
        ceil(
            least(math.prod(estimated_rows) / rows_per_task, max_rows, lit(max_salts))
        ).alias("salts"),
        array(*sample_counts).alias("sightings"),
    )
    # All non-skewed keys fall into a single null group, which sorts first.
    skew_info = when(col("salts") > 1, struct(KEY, "largest_side", "salts")).alias(
        "heavy"
    )
    groups_df = estimates_df.groupBy(skew_info).agg(
        array(*(F.sum(col("sightings")[side]) for side in sides))
    )
    top_groups = groups_df.orderBy(
        desc_nulls_first("heavy.salts"), f"heavy.{KEY}"
    ).take(_MAX_SALTED_KEYS + 1)
    row_counts = [
        sum(counts[side] for _, counts in top_groups) / _INSPECTED_SHARE
        for side in sides
    ]
    return [key for key, _ in top_groups if key is not None], row_counts


def _salt_skewed_keys(df: DataFrame, side: int, skewed_keys_df: DataFrame) -> DataFrame:
    non_skewed_df = df.join(skewed_keys_df, KEY, "left_anti").select(
        *df.columns, lit(0).cast("long").alias("salt")
    )
    # Sort so that salts are deterministic across task retries. Hashing row values would give duplicates the same salt.
    skewed_df = df.join(skewed_keys_df, KEY).sortWithinPartitions(*df.columns)
    assigned_salt = array(pmod(xxhash64("serial"), "salts"))
    salts = when(col("largest_side") == side, assigned_salt).otherwise(
        sequence(lit(0), col("salts") - 1)
    )
    skewed_df = skewed_df.withColumn("serial", monotonically_increasing_id())
    return non_skewed_df.union(
        skewed_df.select(*df.columns, explode(salts).alias("salt"))
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter a stored table to the rows whose key is in `keys_df`.

    A small key set is pushed down as a predicate, letting Parquet skip other pages if the table is sorted by key.
    """
    key_rows = keys_df.select(KEY).dropna().take(_KEYS_IN_A_FILTER + 1)
    if len(key_rows) > _KEYS_IN_A_FILTER:
        return df.join(keys_df.select(KEY), KEY, "left_semi")
    # Spark pushes an IN list down to Parquet as individual values only if it has at most ten.
    predicates = (
        col(KEY).isin(*batch)
        for batch in batched(sorted({key for (key,) in key_rows}), 10)
    )
    return df.filter(reduce(operator.or_, predicates, lit(False)))


def _join_all(tables: Sequence[DataFrame], join_keys: list[str]) -> DataFrame:
    return reduce(lambda left, right: left.join(right, join_keys), tables)
