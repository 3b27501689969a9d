"""Contingency tables and chi-square tests, for any number of columns in one pass over the data.

Tables are stored in long format, with one row per non-empty cell. A free-text column can have as many levels as rows,
so marginal totals use aggregates and joins rather than windows, and the tests never enumerate empty cells.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from tenura.functions.measures import WIDE_COUNT
from tenura.functions.statistics import chi_square_p_value
from tenura.operators.joins import Subscribers, weighted_rows
from tenura.operators.reshape import (
    explode_column_pairs,
    build_feature_lookup,
    build_pair_lookup,
)
from tenura.schema import CATEGORICAL_ATTRIBUTES, CHURN, WEIGHT
from tenura.sources.scratch import materialize


def level_counts(
    subscribers: Subscribers, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return value counts as (group_cols..., feature, level, observed). Levels are cast to string and include null."""
    df = weighted_rows(subscribers, [*group_cols, *features])
    levels_df = df.unpivot(
        [*group_cols, WEIGHT],
        [col(name).cast("string") for name in features],
        "feature",
        "level",
    )
    return levels_df.groupBy(*group_cols, "feature", "level").agg(
        F.sum(WEIGHT).alias("observed")
    )


def contingency_table(
    subscribers: Subscribers,
    features: Sequence[str] = CATEGORICAL_ATTRIBUTES,
    target: str = CHURN,
) -> DataFrame:
    """Return observed and expected counts of each feature's levels against the target, including empty cells."""
    cells = materialize(level_counts(subscribers, features, [target]).dropna(), "cells")
    grid_df = (
        _marginal_totals(cells, ["feature"], "n")
        .join(_marginal_totals(cells, ["feature", target], "column_total"), "feature")
        .join(_marginal_totals(cells, ["feature", "level"], "row_total"), "feature")
    )
    return grid_df.join(cells, ["feature", "level", target], "left").select(
        "feature",
        "level",
        target,
        coalesce("observed", lit(0)).alias("observed"),
        (col("row_total").cast("double") * col("column_total") / col("n")).alias(
            "expected"
        ),
    )


def chi_square_tests(
    subscribers: Subscribers,
    features: Sequence[str] = CATEGORICAL_ATTRIBUTES,
    target: str = CHURN,
) -> DataFrame:
    """Test each feature for independence from the target; see `independence_tests`."""
    cells = materialize(level_counts(subscribers, features, [target]), "cells")
    return independence_tests(
        build_feature_lookup(cells.sparkSession, features), cells, "level", target
    )


def chi_square_tests_within(
    subscribers: Subscribers,
    group_col: str,
    features: Sequence[str] = CATEGORICAL_ATTRIBUTES,
    target: str = CHURN,
) -> DataFrame:
    """Run the chi-square tests within each non-null value of `group_col`, to control for it as a confounder."""
    other_cols = [name for name in features if name != group_col]
    cells = materialize(
        level_counts(subscribers, other_cols, [group_col, target]).dropna(
            subset=[group_col]
        ),
        "cells",
    )
    return independence_tests(
        cells.select(group_col, "feature").distinct(), cells, "level", target
    )


def feature_associations(
    subscribers: Subscribers, features: Sequence[str] = CATEGORICAL_ATTRIBUTES
) -> DataFrame:
    """Compute Cramer's V for every pair of features. Values near 1 indicate redundant model inputs."""
    # Pre-aggregate subscribers with identical feature values, since each row explodes into one row per column pair.
    profiles_df = (
        weighted_rows(subscribers, features)
        .groupBy(*features)
        .agg(F.sum(WEIGHT).alias(WEIGHT))
    )
    pairs_df = explode_column_pairs(profiles_df, features, "string", keep=[WEIGHT])
    cells = materialize(
        pairs_df.groupBy("pair_no", "value_a", "value_b").agg(
            F.sum(WEIGHT).alias("observed")
        ),
        "cells",
    )
    results_df = independence_tests(
        build_pair_lookup(cells.sparkSession, features), cells, "value_a", "value_b"
    )
    return results_df.drop("pair_no", "p_value")


def independence_tests(
    tables_df: DataFrame, cells: DataFrame, row: str, column: str
) -> DataFrame:
    """Add n, dof, statistic, p_value and cramers_v to each row of `tables_df`.

    `cells` holds each contingency table's `observed` counts and is joined on the shared columns. It is read
    several times, so it should be materialized. Cells with a null `row` or `column` are ignored.

    Uses Pearson's chi-square statistic, with Yates' correction for 2x2 tables. A table with fewer than two rows
    or columns shows no association: its statistic is 0 and its p-value is 1.
    """
    join_keys = [name for name in tables_df.columns if name in cells.columns]
    cells = cells.dropna(subset=[row, column])
    shapes_df = cells.groupBy(*join_keys).agg(
        F.sum("observed").alias("n"),
        count_distinct(row).alias("rows"),
        count_distinct(column).alias("columns"),
    )
    marginals_df = (
        cells.join(
            _marginal_totals(cells, [*join_keys, row], "row_total"), [*join_keys, row]
        )
        .join(
            _marginal_totals(cells, [*join_keys, column], "column_total"),
            [*join_keys, column],
        )
        .join(shapes_df, join_keys)
    )

    n, row_total, column_total = (
        col(name).cast("double") for name in ("n", "row_total", "column_total")
    )
    expected = row_total * column_total / n
    deviation = F.abs(col("observed") - expected)
    # Each empty cell contributes its expected count, and the expected counts of all cells sum to n.
    marginal_product_sum = F.sum(
        col("row_total").cast(WIDE_COUNT) * col("column_total")
    )
    empty_cell_contribution = (
        col("n").cast(WIDE_COUNT) * col("n") - marginal_product_sum
    ).cast("double") / n
    pearson = F.sum(deviation**2 / expected) + empty_cell_contribution
    # All cells of a 2x2 table have the same absolute deviation, so any one of them determines the statistic.
    marginal_product = row_total * (n - row_total) * column_total * (n - column_total)
    yates = F.max(
        try_divide(greatest(deviation - 0.5, lit(0.0)) ** 2 * n**3, marginal_product)
    )

    dof = (col("rows") - 1) * (col("columns") - 1)
    statistic = when(dof == 1, yates).when(dof > 1, pearson)
    stats_df = marginals_df.groupBy(*join_keys, "n", "rows", "columns").agg(
        dof.alias("dof"),
        statistic.alias("statistic"),
        sqrt(try_divide(statistic, n * (least("rows", "columns") - 1))).alias(
            "cramers_v"
        ),
    )
    results_df = tables_df.join(stats_df, join_keys, "left").fillna(
        0, ["n", "dof", "statistic", "cramers_v"]
    )
    p_value = chi_square_p_value(col("statistic"), col("dof")).alias("p_value")
    return results_df.select(
        *tables_df.columns, "n", "dof", "statistic", p_value, "cramers_v"
    )


def _marginal_totals(
    cells: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    return cells.groupBy(*group_cols).agg(F.sum("observed").alias(output_col))
