"""Hypothesis tests, effect sizes and associations."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tenura.ml.encoding import NUMERIC_INPUTS
from tenura.operators import contingency, moments, significance
from tenura.operators.features import (
    DERIVED_CATEGORICAL,
    DERIVED_NUMERIC,
    SOURCE_COLUMNS,
    with_features,
)
from tenura.operators.ingest import clean_records
from tenura.operators.joins import weighted_rows
from tenura.plans import reporting
from tenura.queries.common import (
    JOINED_TABLES_SQL,
    cleaned_sql,
    features_sql,
    create_temp_store,
    read_subscribers,
    tail_probability_sql,
)
from tenura.schema import CATEGORICAL_ATTRIBUTES, CHURN, NUMERIC_ATTRIBUTES
from tenura.sources.parquet_files import read_table


def _wide_sql(rows: str) -> str:
    """Build the `wide` CTE. An all-null row, ignored by the statistics, keeps every feature present on empty input."""
    return f"WITH wide AS MATERIALIZED (FROM {rows} UNION ALL BY NAME SELECT NULL::VARCHAR AS churn)"


def _unpivot_sql(rows: str, features: Sequence[str], data_type: str, keep: str) -> str:
    selects = (
        f"SELECT {keep}, '{name}' AS feature, {name}::{data_type} AS value FROM wide"
        for name in features
    )
    return f"({_wide_sql(rows)} {' UNION ALL '.join(selects)})"


def _chi_square_sql(pairs_sql: str, keys: str) -> str:
    """Build SQL for chi-square tests of column `a` against `b`, grouped by `keys`, including zero-count cells."""
    p_value_sql = tail_probability_sql(
        "(dof / 2 - 1) * ln({x}) - {x} - lgamma(dof / 2)", "statistic / 2"
    )
    return f"""(
WITH counts AS (SELECT {keys}, a, b, count(*) AS observed FROM {pairs_sql} GROUP BY ALL),
cells AS (FROM counts WHERE a IS NOT NULL AND b IS NOT NULL),
shapes AS (SELECT {keys}, sum(observed) AS n, count(DISTINCT a) AS r, count(DISTINCT b) AS c FROM cells GROUP BY ALL),
grid AS (
    SELECT {keys}, n, r, c, row_total * column_total / n AS expected, abs(coalesce(observed, 0) - expected) AS gap
    FROM shapes
    JOIN (SELECT {keys}, a, sum(observed) AS row_total FROM cells GROUP BY ALL) USING ({keys})
    JOIN (SELECT {keys}, b, sum(observed) AS column_total FROM cells GROUP BY ALL) USING ({keys})
    LEFT JOIN cells USING ({keys}, a, b)
    WHERE r > 1 AND c > 1),
sums AS (SELECT {keys}, sum(greatest(gap - if(r * c = 4, 0.5, 0), 0) ** 2 / expected) AS total FROM grid GROUP BY ALL),
tests AS (
    SELECT {keys}, coalesce(n, 0)::BIGINT AS n, coalesce((r - 1) * (c - 1), 0) AS dof, coalesce(total, 0) AS statistic,
           coalesce(sqrt(total / (n * (least(r, c) - 1))), 0) AS cramers_v
    FROM (SELECT DISTINCT {keys} FROM counts) LEFT JOIN shapes USING ({keys}) LEFT JOIN sums USING ({keys}))
SELECT {keys}, n, dof, statistic, CASE WHEN dof = 0 THEN 1 ELSE {p_value_sql} END AS p_value, cramers_v FROM tests)"""


def _churn_tests_sql(rows: str, features: Sequence[str], keys: str = "feature") -> str:
    pairs_sql = f"(SELECT *, value AS a, churn AS b FROM {_unpivot_sql(rows, features, 'VARCHAR', 'contract, churn')})"
    return _chi_square_sql(pairs_sql, keys)


def _welch_sql(rows: str, features: Sequence[str]) -> str:
    two_sided_log_norm = (
        "lgamma((dof + 1) / 2) - lgamma(dof / 2) - ln(dof * pi() / 4) / 2"
    )
    log_density = two_sided_log_norm + " - (dof + 1) / 2 * ln(1 + {x} ** 2 / dof)"
    return f"""(
WITH sides AS (
    SELECT feature, count(yes) AS churned_n, count(no) AS retained_n,
           avg(yes) AS churned_mean, avg(no) AS retained_mean,
           var_samp(yes) / count(yes) AS a, var_samp(no) / count(no) AS b, nullif(a + b, 0) AS error,
           nullif(var_samp(yes) + var_samp(no), 0) / 2 AS variance
    FROM (SELECT feature, if(churn = 'Yes', value, NULL) AS yes, if(churn = 'No', value, NULL) AS no
          FROM {_unpivot_sql(rows, features, "DOUBLE", "churn")})
    GROUP BY feature),
tests AS (
    SELECT *, (churned_mean - retained_mean) / sqrt(error) AS statistic,
           error ** 2 / (a ** 2 / (churned_n - 1) + b ** 2 / (retained_n - 1)) AS dof
    FROM sides)
SELECT * EXCLUDE (a, b, error, variance), {tail_probability_sql(log_density, "abs(statistic)")} AS p_value,
       coalesce((churned_mean - retained_mean) / sqrt(variance), 0) AS cohens_d
FROM tests)"""


_MAGNITUDE = """CASE WHEN abs(effect) < 0.1 THEN 'negligible' WHEN abs(effect) < 0.3 THEN 'small'
            WHEN abs(effect) < 0.5 THEN 'moderate' ELSE 'large' END AS effect_magnitude"""


def _summary_sql(
    rows: str, categorical_cols: Sequence[str], numeric_cols: Sequence[str]
) -> str:
    return f"""
SELECT feature, test, round_even(statistic, 3) AS statistic, p_value, coalesce(p_value < 0.05, false) AS significant,
       round_even(effect, 3) AS effect_size, effect_size_metric, {_MAGNITUDE},
       round_even(churned_mean, 2) AS churned_mean, round_even(retained_mean, 2) AS retained_mean
FROM (SELECT *, 'chi-square' AS test, cramers_v AS effect, 'Cramer''s V' AS effect_size_metric
      FROM {_churn_tests_sql(rows, categorical_cols)}
      UNION ALL BY NAME
      SELECT *, 'welch_t_test' AS test, cohens_d AS effect, 'Cohen''s d' AS effect_size_metric
      FROM {_welch_sql(rows, numeric_cols)})"""


def contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed and expected counts by level and churn status for all categorical attributes."""
    return contingency.contingency_table(read_subscribers(spark, data_dir))


CONTINGENCY_TABLE_SQL = f"""
WITH cells AS (
    SELECT feature, value AS level, churn, count(*) AS observed
    FROM {_unpivot_sql(JOINED_TABLES_SQL, CATEGORICAL_ATTRIBUTES, "VARCHAR", "churn")}
    WHERE value IS NOT NULL AND churn IS NOT NULL GROUP BY ALL)
SELECT feature, level, churn, coalesce(observed, 0) AS observed,
       sum(observed) OVER (PARTITION BY feature, level) * sum(observed) OVER (PARTITION BY feature, churn)
           / sum(observed) OVER (PARTITION BY feature) AS expected
FROM (SELECT DISTINCT feature, level FROM cells) JOIN (SELECT DISTINCT feature, churn FROM cells) USING (feature)
LEFT JOIN cells USING (feature, level, churn)"""


def chi_square_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrounded chi-square test results and Cramer's V for each categorical attribute against churn."""
    return contingency.chi_square_tests(read_subscribers(spark, data_dir))


CHI_SQUARE_TESTS_SQL = (
    f"SELECT * FROM {_churn_tests_sql(JOINED_TABLES_SQL, CATEGORICAL_ATTRIBUTES)}"
)


def welch_t_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrounded Welch's t-test results and Cohen's d for each numeric attribute, churned vs. retained."""
    return moments.welch_t_tests(read_subscribers(spark, data_dir))


WELCH_T_TESTS_SQL = f"SELECT * FROM {_welch_sql(JOINED_TABLES_SQL, NUMERIC_ATTRIBUTES)}"


def significance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test all 19 attributes against churn and export them ranked by effect size."""
    return reporting.export_significance(
        create_temp_store(spark), read_subscribers(spark, data_dir)
    )


SIGNIFICANCE_SUMMARY_SQL = _summary_sql(
    JOINED_TABLES_SQL, CATEGORICAL_ATTRIBUTES, NUMERIC_ATTRIBUTES
)


def significant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank attributes by effect size, distinguishing practical significance from statistical significance alone."""
    return significance.significant_features(
        significance.significance_summary(read_subscribers(spark, data_dir))
    )


SIGNIFICANT_FEATURES_SQL = f"""
SELECT feature, effect_size, effect_magnitude,
       CASE WHEN significant AND effect_magnitude IN ('moderate', 'large') THEN 'shortlisted'
            WHEN significant THEN 'significant_only' ELSE 'not_significant' END AS verdict,
       row_number() OVER (ORDER BY abs(effect_size) DESC, feature) AS strength_rank
FROM ({SIGNIFICANCE_SUMMARY_SQL})"""


def derived_feature_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the seven derived features for association with churn, using the same tests as for the raw attributes."""
    return significance.significance_summary(
        _read_weighted_features(spark, data_dir), DERIVED_CATEGORICAL, DERIVED_NUMERIC
    )


def _read_weighted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_features(
        weighted_rows(read_subscribers(spark, data_dir), [CHURN, *SOURCE_COLUMNS])
    )


DERIVED_FEATURE_TESTS_SQL = _summary_sql(
    features_sql(), DERIVED_CATEGORICAL, DERIVED_NUMERIC
)


def drivers_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square tests of the categorical attributes against churn, stratified by contract type."""
    return contingency.chi_square_tests_within(
        read_subscribers(spark, data_dir), "contract"
    )


DRIVERS_BY_CONTRACT_SQL = f"""
SELECT * FROM {_churn_tests_sql(JOINED_TABLES_SQL, CATEGORICAL_ATTRIBUTES, "contract, feature")}
WHERE contract IS NOT NULL AND feature <> 'contract'"""


def feature_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Cramer's V between categorical attributes to detect redundant model inputs."""
    return contingency.feature_associations(read_subscribers(spark, data_dir))


_ATTRIBUTE_PAIRS = " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, {a}::VARCHAR AS a, {b}::VARCHAR AS b FROM wide"
    for a, b in combinations(sorted(CATEGORICAL_ATTRIBUTES), 2)
)
FEATURE_ASSOCIATIONS_SQL = f"""
{_wide_sql(JOINED_TABLES_SQL)}
SELECT * EXCLUDE (p_value) FROM {_chi_square_sql(f"({_ATTRIBUTE_PAIRS})", "feature_a, feature_b")}"""


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric model inputs to detect collinearity affecting the coefficients."""
    return moments.compute_correlations(
        _read_weighted_features(spark, data_dir), NUMERIC_INPUTS
    )


NUMERIC_CORRELATIONS_SQL = _wide_sql(features_sql()) + "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, count({a} + {b}) AS n,
       nullif(corr({a}, {b}), 'NaN'::DOUBLE) AS correlation FROM wide"""
    for a, b in combinations(sorted(NUMERIC_INPUTS), 2)
)


def extract_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each attribute's drift between the stored training data and the new extract."""
    extract_df = clean_records(read_table(spark, data_dir, "subscriber_extract"))
    return significance.compute_feature_drift(
        read_subscribers(spark, data_dir), extract_df
    )


# Reuse the churn tests for drift by replacing `churn` with a source flag: 'Yes' for the extract, 'No' for stored rows.
_BOTH_SOURCES = f"""(
SELECT * REPLACE ('No' AS churn) FROM {JOINED_TABLES_SQL}
UNION ALL BY NAME SELECT * REPLACE ('Yes' AS churn) FROM {cleaned_sql("subscriber_extract")})"""
EXTRACT_DRIFT_SQL = f"""
WITH levels AS (
    SELECT feature, count(*) FILTER (churn = 'No') AS old_rows, count(*) FILTER (churn = 'Yes') AS new_rows
    FROM {_unpivot_sql(_BOTH_SOURCES, CATEGORICAL_ATTRIBUTES, "VARCHAR", "churn")}
    WHERE value IS NOT NULL GROUP BY feature, value)
SELECT feature, stored_n, extract_n, new_levels, effect AS effect_size, {_MAGNITUDE}
FROM (SELECT feature, coalesce(sum(old_rows), 0)::BIGINT AS stored_n, coalesce(sum(new_rows), 0)::BIGINT AS extract_n,
             count(*) FILTER (old_rows = 0) AS new_levels, cramers_v AS effect
      FROM {_churn_tests_sql(_BOTH_SOURCES, CATEGORICAL_ATTRIBUTES)} LEFT JOIN levels USING (feature) GROUP BY ALL
      UNION ALL
      SELECT feature, retained_n, churned_n, NULL, cohens_d FROM {_welch_sql(_BOTH_SOURCES, NUMERIC_ATTRIBUTES)})"""
