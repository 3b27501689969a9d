"""Helpers for unpivoting columns into rows, so that many columns can be processed in a single scan."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, posexplode, struct

from tenura.sources.small_tables import create_small_df


def union_tables(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union tables by column name, prepending the table name as `source_col` and filling missing columns with null."""
    tagged_dfs = (
        table.select(lit(name).alias(source_col), "*") for name, table in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator column that emits one row per mapping of column names to values."""
    return inline(
        array(
            *(
                struct(*(value.alias(name) for name, value in row.items()))
                for row in rows
            )
        )
    )


def explode_column_pairs(
    df: DataFrame, columns: Sequence[str], data_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into (pair_no, value_a, value_b) for every pair of `columns` where both are non-null.

    Use `build_pair_lookup` to map a pair_no to its column names.
    """
    values = array(*(col(name).cast(data_type) for name in sorted(columns)))
    remaining_values = F.slice("values", col("a") + 2, len(columns))
    return (
        df.select(*keep, values.alias("values"))
        .select("*", posexplode("values").alias("a", "value_a"))
        .select(
            *keep, "a", "value_a", posexplode(remaining_values).alias("gap", "value_b")
        )
        .select(
            *keep,
            (col("a") * len(columns) + col("gap")).alias("pair_no"),
            "value_a",
            "value_b"
        )
        .dropna(subset=["value_a", "value_b"])
    )


def build_pair_lookup(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Return (pair_no, feature_a, feature_b) for each column pair, where feature_a sorts first by code point."""
    pairs = combinations(enumerate(sorted(columns)), 2)
    rows = [
        (a * len(columns) + b - a - 1, name_a, name_b)
        for (a, name_a), (b, name_b) in pairs
    ]
    return create_small_df(
        spark, rows, "pair_no int, feature_a string, feature_b string"
    )


def build_feature_lookup(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Return one `feature` row per column, so that columns with no values still appear in results."""
    return create_small_df(spark, [(name,) for name in columns], "feature string")
