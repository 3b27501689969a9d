"""Means, variances, Welch's t-test and correlations, for any number of columns in one pass over the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    signum,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tenura.functions.statistics import student_t_p_value
from tenura.operators.joins import Subscribers, weighted_rows
from tenura.operators.reshape import (
    explode_column_pairs,
    build_feature_lookup,
    build_pair_lookup,
)
from tenura.schema import CHURN, NUMERIC_ATTRIBUTES, WEIGHT


def moments(
    subscribers: Subscribers, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute (by..., feature, n, mean, variance) over non-null values, omitting groups that have none.

    The variance is the sample variance: null for a single value and exactly 0 for a constant.
    """
    partials_df = weighted_rows(subscribers, by, features).unpivot(
        list(by), list(features), "feature", "part"
    )
    return merge_partial_moments(
        aggregate_partial_moments(partials_df, [*by, "feature"]), [*by, "feature"]
    )


def aggregate_partial_moments(
    partials_df: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate the `part` structs from `weighted_rows`, plus any `extra_aggs`, by group and `part.n`.

    Partials with the same count have equal weight, so Spark's numerically stable aggregates can pool them directly.
    """
    return partials_df.groupBy(*group_cols, col("part.n").alias("part_size")).agg(
        F.sum("part.n").alias("n"),
        avg("part.mean").alias("pool_mean"),
        (avg("part.variance") + var_pop("part.mean")).alias("pool_variance"),
        F.min("part.low").alias("low"),
        F.max("part.high").alias("high"),
        *extra_aggs,
    )


def merge_partial_moments(pooled_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge the output of `aggregate_partial_moments` into the final `moments`.

    Each group has one row per `part_size`, few enough to compute the mean first and then the squared deviations.
    """
    pooled_df = pooled_df.filter(col("n") > 0)
    n = col("n")
    pool_mean = col("pool_mean")
    group_window = Window.partitionBy(*group_cols)
    with_mean_df = pooled_df.withColumn(
        "mean", F.sum(n * pool_mean).over(group_window) / F.sum(n).over(group_window)
    )
    sum_of_squares = F.sum(n * (col("pool_variance") + (pool_mean - col("mean")) ** 2))
    sum_of_squares = when(F.min("low") < F.max("high"), sum_of_squares).otherwise(0.0)
    return with_mean_df.groupBy(*group_cols).agg(
        F.sum(n).alias("n"),
        F.first("mean").alias("mean"),
        try_divide(sum_of_squares, F.sum(n) - 1).alias("variance"),
    )


def compare_means(
    moments_df: DataFrame,
    features: Sequence[str],
    group_col: str,
    first: str,
    second: str,
) -> DataFrame:
    """Compute Welch's two-sided t-test and Cohen's d per feature, for group `first` minus group `second`.

    Cohen's d uses the unweighted average of the two variances, regardless of group size. If a group has fewer than
    two values, or both are constant, the test is undefined: statistic, dof and p_value are null and cohens_d is 0.
    """
    pivoted_df = moments_df.groupBy("feature").agg(
        *(
            F.max(when(col(group_col) == value, col(moment))).alias(f"{side}_{moment}")
            for moment in ("n", "mean", "variance")
            for side, value in (("first", first), ("second", second))
        )
    )
    pivoted_df = build_feature_lookup(pivoted_df.sparkSession, features).join(
        pivoted_df, "feature", "left"
    )

    first_n = col("first_n")
    second_n = col("second_n")
    first_mean_var = col("first_variance") / first_n
    second_mean_var = col("second_variance") / second_n
    diff_var = first_mean_var + second_mean_var
    inverse_dof = (first_mean_var / diff_var) ** 2 / (first_n - 1) + (
        second_mean_var / diff_var
    ) ** 2 / (second_n - 1)
    mean_diff = col("first_mean") - col("second_mean")
    pooled_stddev = sqrt((col("first_variance") + col("second_variance")) / 2)
    statistic = when(diff_var > 0, mean_diff / sqrt(diff_var))
    dof = when(diff_var > 0, 1 / inverse_dof)
    return pivoted_df.select(
        "feature",
        "first_n",
        "second_n",
        "first_mean",
        "second_mean",
        statistic.alias("statistic"),
        dof.alias("dof"),
        student_t_p_value(statistic, dof).alias("p_value"),
        try_divide(mean_diff, pooled_stddev).alias("cohens_d"),
    ).fillna(0, ["first_n", "second_n", "cohens_d"])


def welch_t_tests(
    subscribers: Subscribers,
    features: Sequence[str] = NUMERIC_ATTRIBUTES,
    target: str = CHURN,
) -> DataFrame:
    """Run `compare_means` for churned (target 'Yes') minus retained ('No') subscribers. Other rows are ignored."""
    return welch_t_tests_from_moments(
        moments(subscribers, features, [target]), features, target
    )


def welch_t_tests_from_moments(
    moments_df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Compute `welch_t_tests` from precomputed `moments` grouped by the target."""
    results_df = compare_means(moments_df, features, target, "Yes", "No")
    return results_df.withColumnsRenamed(
        {
            "first_n": "churned_n",
            "second_n": "retained_n",
            "first_mean": "churned_mean",
            "second_mean": "retained_mean",
        }
    )


def compute_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the n rows where both are non-null.

    The correlation is null if either column is constant over those rows. Rows may have a `weight`; those with
    equal weight are pooled first, as in `moments`.
    """
    values = {"a": col("value_a"), "b": col("value_b")}
    covariance_terms = ("aa", "ab", "bb")
    pairs_df = explode_column_pairs(
        weighted_rows(df, features), features, "double", keep=[WEIGHT]
    )
    pooled_df = pairs_df.groupBy("pair_no", WEIGHT).agg(
        F.sum(WEIGHT).alias("n"),
        *(
            agg_func(value).alias(f"{agg_func.__name__}_{side}")
            for side, value in values.items()
            for agg_func in (avg, F.min, F.max)
        ),
        *(
            covar_pop(values[left], values[right]).alias(left + right)
            for left, right in covariance_terms
        ),
    )
    n = col("n")
    pair_window = Window.partitionBy("pair_no")
    means = {
        side: F.sum(n * col(f"avg_{side}")).over(pair_window)
        / F.sum(n).over(pair_window)
        for side in values
    }
    centered_df = pooled_df.withColumns(
        {side: col(f"avg_{side}") - mean for side, mean in means.items()}
    )
    sum_aa, sum_ab, sum_bb = (
        F.sum(n * (col(left + right) + col(left) * col(right)))
        for left, right in covariance_terms
    )
    both_non_constant = (F.min("min_a") < F.max("max_a")) & (
        F.min("min_b") < F.max("max_b")
    )
    coefficient = try_divide(sum_ab, sqrt(sum_aa) * sqrt(sum_bb))
    clamped = when(F.abs(coefficient) > 1, signum(coefficient)).otherwise(coefficient)
    correlations_df = centered_df.groupBy("pair_no").agg(
        F.sum(n).alias("n"), when(both_non_constant, clamped).alias("correlation")
    )
    return (
        build_pair_lookup(df.sparkSession, features)
        .join(correlations_df, "pair_no", "left")
        .fillna(0, ["n"])
        .drop("pair_no")
    )
