"""Pre-load checks for a raw extract: validation, column profiling and a diff against the stored table."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    concat_ws,
    count,
    get,
    length,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructField

from tenura.functions.measures import sum_if
from tenura.functions.outcomes import is_yes
from tenura.functions.parsing import is_blank
from tenura.operators.reshape import union_tables
from tenura.schema import ADD_ONS, KEY
from tenura.sources.scratch import materialize
from tenura.sources.small_tables import collect_bounded, create_small_df

VIOLATIONS = "violations"
MAX_DICTIONARY_ROWS = 100_000

_NON_NEGATIVE_COLUMNS = ("tenure", "monthly_charges")
# Maps each option to the service it requires.
_REQUIRED_SERVICE = {"multiple_lines": "phone_service"} | dict.fromkeys(
    ADD_ONS, "internet_service"
)


def with_violations(extract_df: DataFrame, allowed_levels_df: DataFrame) -> DataFrame:
    """Add a `violations` array with the (rule_name, column_name) of each failed rule, without a shuffle.

    Keys must not be null or empty, strings must match their column's allowed levels (if defined), tenure and monthly
    charges must be non-negative, and options require their parent service. Only the key rule rejects nulls.
    """
    rules = [
        ("missing_key", KEY, col(KEY).isNull() | (col(KEY) == "")),
        *(
            ("unknown_level", name, ~col(name).isin(levels))
            for name, levels in _collect_allowed_levels(extract_df, allowed_levels_df)
        ),
        *(("negative_number", name, col(name) < 0) for name in _NON_NEGATIVE_COLUMNS),
        *(
            ("service_conflict", option, is_yes(option) & (col(service) == "No"))
            for option, service in _REQUIRED_SERVICE.items()
        ),
    ]
    violations = (
        when(
            is_violated,
            struct(lit(rule).alias("rule_name"), lit(name).alias("column_name")),
        )
        for rule, name, is_violated in rules
    )
    return extract_df.withColumn(VIOLATIONS, array_compact(array(*violations)))


def _collect_allowed_levels(
    extract_df: DataFrame, allowed_levels_df: DataFrame
) -> list[tuple[str, list[str]]]:
    string_cols = [
        field.name
        for field in extract_df.schema
        if isinstance(field.dataType, StringType)
    ]
    entries_df = allowed_levels_df.filter(col("column_name").isin(string_cols)).dropna()
    levels = defaultdict(list)
    for entry in collect_bounded(
        entries_df, MAX_DICTIONARY_ROWS, "entries in the data dictionary"
    ):
        levels[entry.column_name].append(entry.allowed_value)
    return sorted(levels.items())


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column: null and exact distinct counts, plus min/max if numeric, else blank count and max length."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    string_exprs = [_to_canonical_string(field) for field in df.schema]
    value_counts_df = (
        df.select(posexplode(array(*string_exprs)).alias("position", "value"))
        .groupBy("position", "value")
        .count()
    )

    value = col("value")
    is_numeric = col("position").isin([df.columns.index(name) for name in numeric_cols])
    numeric_value = when(is_numeric, value.try_cast("double"))
    # Zero-count placeholder rows keep every column in the profile when the table is empty.
    placeholders_df = create_small_df(
        df.sparkSession,
        [(index, None, 0) for index in range(len(string_exprs))],
        value_counts_df.schema,
    )
    profile_df = (
        value_counts_df.union(placeholders_df)
        .groupBy("position")
        .agg(
            get(lit(df.columns), "position").alias("column_name"),
            F.sum("count").alias("row_count"),
            sum_if(value.isNull(), "count").alias("null_count"),
            count(value).alias("distinct_count"),
            when(~is_numeric, sum_if(is_blank(value), "count")).alias("blank_count"),
            when(~is_numeric, F.max(length(value))).cast("long").alias("max_length"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )
    return profile_df.drop("position")


def reload_diff(stored_df: DataFrame, extract_df: DataFrame) -> DataFrame:
    """Return the keys that a reload from the extract would insert ('new'), delete ('gone') or update ('changed').

    A column has changed if its set of distinct values for the key differs, so duplicate rows are ignored.
    Nearly all keys have one distinct record on each side and are resolved in a single aggregation.
    """
    value_cols = [name for name in stored_df.columns if name != KEY]
    combined_df = union_tables(
        {"stored": stored_df, "extract": extract_df.select(*stored_df.columns)}, "side"
    ).filter(col(KEY).isNotNull())
    old, new = (
        when(col("side") == side, struct(*value_cols)) for side in ("stored", "extract")
    )
    status = (
        when(F.min(old).isNull(), "new")
        .when(F.min(new).isNull(), "gone")
        .when((F.min(old) != F.max(old)) | (F.min(new) != F.max(new)), "conflicting")
        .when(F.min(old) != F.min(new), "changed")
    )
    changed_cols = _concat_matching_names(
        {name: ~F.min(old)[name].eqNullSafe(F.min(new)[name]) for name in value_cols}
    )
    diff_df = combined_df.groupBy(KEY).agg(
        status.alias("status"),
        when(status == "changed", changed_cols).alias("changed_columns"),
    )
    diff_df = materialize(diff_df.filter(col("status").isNotNull()), "reload-diff")

    is_conflicting = col("status") == "conflicting"
    conflicting_df = combined_df.join(
        materialize(diff_df.filter(is_conflicting).select(KEY), "conflicts"),
        KEY,
        "left_semi",
    )
    return diff_df.filter(~is_conflicting).unionByName(
        _changed_value_sets(conflicting_df, value_cols)
    )


def _changed_value_sets(combined_df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Compare the two sides value by value to avoid collecting all of a key's values in one task."""
    exploded_values = posexplode(
        array(*map(_to_canonical_string, combined_df.select(*value_cols).schema))
    ).alias("position", "value")
    grouped_values = combined_df.select(KEY, "side", exploded_values).groupBy(
        KEY, "position", "value"
    )
    is_stored = col("side") == "stored"
    unmatched_df = grouped_values.agg(
        (F.min(is_stored) == F.max(is_stored)).alias("one_sided")
    ).filter("one_sided")
    changed_cols = _concat_matching_names(
        {
            name: bool_or(col("position") == index)
            for index, name in enumerate(value_cols)
        }
    )
    return unmatched_df.groupBy(KEY).agg(
        lit("changed").alias("status"), changed_cols.alias("changed_columns")
    )


def _concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def _to_canonical_string(field: StructField) -> Column:
    """Cast a column to strings that are equal if and only if the values are. Adding 0 normalizes -0.0 to 0.0."""
    column = col(field.name)
    return (column + 0 if isinstance(field.dataType, NumericType) else column).cast(
        "string"
    )
