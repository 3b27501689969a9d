"""Significance tests and effect sizes for the association between features and churn.

On a large table nearly every difference is statistically significant. The p-value only indicates that an effect
exists; the effect size measures its practical importance, so results are ranked by effect size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bround,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    row_number,
    when,
)

from tenura.functions.statistics import EFFECT_MAGNITUDES, effect_magnitude
from tenura.operators.contingency import independence_tests
from tenura.operators.joins import NUMBER_SUMMARY, Subscribers, weighted_rows
from tenura.operators.moments import (
    welch_t_tests_from_moments,
    compare_means,
    merge_partial_moments,
    aggregate_partial_moments,
)
from tenura.operators.reshape import explode_rows, build_feature_lookup, union_tables
from tenura.schema import CATEGORICAL_ATTRIBUTES, CHURN, NUMERIC_ATTRIBUTES, WEIGHT
from tenura.sources.scratch import materialize

ALPHA = 0.05

_MEAN_COLUMNS = ("churned_mean", "retained_mean")


def significance_summary(
    subscribers: Subscribers,
    categorical: Sequence[str] = CATEGORICAL_ATTRIBUTES,
    numeric: Sequence[str] = NUMERIC_ATTRIBUTES,
    target: str = CHURN,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a chi-square test per categorical feature and Welch's t-test per numeric feature.

    Results are sorted by signed effect size, descending. Statistics are rounded half to even for display;
    p-values, significance flags and effect magnitudes are derived from the unrounded values.
    """
    if not categorical and not numeric:
        raise ValueError("There is no feature to test")
    cells, moments_by_target = _counts_and_moments(
        subscribers, categorical, numeric, [target]
    )
    chi_square = independence_tests(
        build_feature_lookup(cells.sparkSession, categorical), cells, "level", target
    ).select(
        *_summary_columns("chi-square", "cramers_v", "Cramer's V", alpha),
        *(lit(None).cast("double").alias(name) for name in _MEAN_COLUMNS),
    )
    welch = welch_t_tests_from_moments(moments_by_target, numeric, target).select(
        *_summary_columns("welch_t_test", "cohens_d", "Cohen's d", alpha),
        *(bround(name, 2).alias(name) for name in _MEAN_COLUMNS),
    )
    declared_order = array_position(lit([*categorical, *numeric]), col("feature"))
    return chi_square.union(welch).orderBy(desc("effect_size"), declared_order)


def _counts_and_moments(
    subscribers: Subscribers,
    categorical: Sequence[str],
    numeric: Sequence[str],
    by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Compute level counts for categorical features and moments for numeric features in a single join and scan."""
    levels = [col(name).cast("string") for name in categorical] + [
        lit(None).cast("string")
    ] * len(numeric)
    partial_moments = [lit(None).cast(NUMBER_SUMMARY)] * len(categorical) + [
        col(name) for name in numeric
    ]
    rows = zip(map(lit, [*categorical, *numeric]), levels, partial_moments, strict=True)
    long_df = weighted_rows(subscribers, [*by, *categorical], numeric).select(
        *by,
        WEIGHT,
        explode_rows(
            {"feature": feature, "level": level, "part": part}
            for feature, level, part in rows
        ),
    )
    cells = materialize(
        aggregate_partial_moments(
            long_df, [*by, "feature", "level"], F.sum(WEIGHT).alias("observed")
        ),
        "cells",
    )
    counts = cells.filter(col("level").isNotNull()).select(
        *by, "feature", "level", "observed"
    )
    return counts, merge_partial_moments(cells, [*by, "feature"])


def _summary_columns(
    test_name: str, effect_col: str, metric_name: str, alpha: float
) -> list[Column]:
    return [
        col("feature"),
        lit(test_name).alias("test"),
        bround("statistic", 3).alias("statistic"),
        col("p_value"),
        coalesce(col("p_value") < alpha, lit(False)).alias("significant"),
        bround(effect_col, 3).alias("effect_size"),
        lit(metric_name).alias("effect_size_metric"),
        effect_magnitude(col(effect_col)).alias("effect_magnitude"),
    ]


def significant_features(
    summary: DataFrame, min_magnitude: str = "moderate"
) -> DataFrame:
    """Classify each feature in a significance summary and rank the features by absolute effect size.

    The `verdict` is 'shortlisted' if the feature is significant with an effect of at least `min_magnitude`,
    'significant_only' if it is significant with a smaller effect, and 'not_significant' otherwise.
    """
    eligible_magnitudes = [
        name
        for name, cutoff in EFFECT_MAGNITUDES.items()
        if cutoff >= EFFECT_MAGNITUDES[min_magnitude]
    ]
    verdict = (
        when(~col("significant"), "not_significant")
        .when(col("effect_magnitude").isin(eligible_magnitudes), "shortlisted")
        .otherwise("significant_only")
    )
    # An unpartitioned window is safe: there is only one row per feature.
    rank = (
        row_number()
        .over(Window.orderBy(F.abs("effect_size").desc(), "feature"))
        .cast("long")
    )
    return summary.select(
        "feature",
        "effect_size",
        "effect_magnitude",
        verdict.alias("verdict"),
        rank.alias("strength_rank"),
    )


def get_shortlisted_features(
    summary: DataFrame, min_magnitude: str = "moderate"
) -> list[str]:
    """Return the feature names shortlisted by `significant_features`, largest absolute effect size first."""
    shortlisted = significant_features(summary, min_magnitude).filter(
        col("verdict") == "shortlisted"
    )
    return [row.feature for row in shortlisted.orderBy("strength_rank").collect()]


def compute_feature_drift(
    stored: Subscribers,
    extract: Subscribers,
    categorical: Sequence[str] = CATEGORICAL_ATTRIBUTES,
    numeric: Sequence[str] = NUMERIC_ATTRIBUTES,
) -> DataFrame:
    """Measure each feature's drift between a cleaned extract and the stored data used by the models.

    The effect size is Cohen's d (extract minus stored) for numeric features and Cramer's V (level vs. source) for
    categorical features. `new_levels` counts the levels that appear only in the extract.
    """
    sources = {"stored": stored, "extract": extract}
    profiles = {
        name: _counts_and_moments(source, categorical, numeric)
        for name, source in sources.items()
    }
    moments_by_source = union_tables(
        {name: moments for name, (_, moments) in profiles.items()}, "source"
    )
    numeric_drift = compare_means(
        moments_by_source, numeric, "source", "extract", "stored"
    ).select(
        "feature",
        col("second_n").alias("stored_n"),
        col("first_n").alias("extract_n"),
        col("cohens_d").alias("effect_size"),
    )

    cells = union_tables(
        {name: counts for name, (counts, _) in profiles.items()}, "source"
    )
    counts_by_level = (
        cells.groupBy("feature", "level").pivot("source", list(sources)).sum("observed")
    )
    sample_sizes = counts_by_level.groupBy("feature").agg(
        F.sum("stored").alias("stored_n"),
        F.sum("extract").alias("extract_n"),
        count_if(col("stored").isNull()).alias("new_levels"),
    )
    tests = independence_tests(
        build_feature_lookup(cells.sparkSession, categorical), cells, "level", "source"
    )
    categorical_drift = (
        tests.join(sample_sizes, "feature", "left")
        .select(
            "feature",
            "stored_n",
            "extract_n",
            "new_levels",
            col("cramers_v").alias("effect_size"),
        )
        .fillna(0)
    )
    drift = categorical_drift.unionByName(numeric_drift, allowMissingColumns=True)
    return drift.withColumn("effect_magnitude", effect_magnitude(col("effect_size")))
