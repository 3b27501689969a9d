import math

import numpy as np
import pytest

from tenura.operators.contingency import chi_square_tests_within, contingency_table
from tenura.operators.moments import compute_correlations, welch_t_tests
from tenura.operators.significance import get_shortlisted_features, significance_summary
from tenura.sources.small_tables import create_small_df
from tests.made_up import make_flat_df, make_record, collect_sorted

# Observed counts, with hand-calculated degrees of freedom, chi-square statistic and Cramer's V.
TABLES = {
    "independent": ([[50, 50], [50, 50]], 1, 0.0, 0.0),
    "perfect, so two cells are empty": ([[100, 0], [0, 100]], 1, 196.02, 0.99),
    "moderate": ([[30, 20], [15, 35]], 1, 7.919192, 0.281411),
    "closer than the correction": ([[5, 5], [5, 6]], 1, 0.0, 0.0),
    "larger, so uncorrected": ([[10, 0], [0, 10], [5, 5]], 2, 20.0, math.sqrt(2 / 3)),
    "one column": ([[10], [20]], 0, 0.0, 0.0),
}


def test_chi_square_on_known_tables(spark):
    rows = [
        (name, str(level), str(outcome))
        for name, (counts, *_) in TABLES.items()
        for (level, outcome), count in np.ndenumerate(counts)
        for _ in range(count)
    ]
    rows_with_nulls = [("moderate", None, "0"), ("moderate", "0", None)]
    df = create_small_df(
        spark, rows + rows_with_nulls, "name string, x string, churn string"
    )
    stats = {
        row.name: row for row in chi_square_tests_within(df, "name", ["x"]).collect()
    }
    for name, (counts, *expected) in TABLES.items():
        assert stats[name].n == np.sum(counts)
        assert [
            stats[name].dof,
            stats[name].statistic,
            stats[name].cramers_v,
        ] == pytest.approx(expected, abs=1e-6)


def test_contingency_table_includes_zero_count_cells(spark):
    df = make_flat_df(
        spark,
        [
            make_record(senior_citizen=1, churn="Yes"),
            make_record(),
            make_record(),
            make_record(),
        ],
    )
    assert collect_sorted(
        contingency_table(df, ["senior_citizen"]).drop("feature")
    ) == [
        ("0", "No", 3, 2.25),
        ("0", "Yes", 0, 0.75),
        ("1", "No", 0, 0.75),
        ("1", "Yes", 1, 0.25),
    ]


def run_welch_test(spark, churned, retained):
    rows = (
        [("Yes", value) for value in churned]
        + [("No", value) for value in retained]
        + [("yes", 1.0), ("No", None)]
    )
    return welch_t_tests(
        create_small_df(spark, rows, "churn string, x double").repartition(3), ["x"]
    ).first()


def test_welch_is_numerically_stable_for_large_means(spark):
    rng = np.random.default_rng(0)
    churned = rng.normal(1e8, 1, 40)
    retained = rng.normal(1e8 + 2, 3, 300)
    mean_diff = churned.mean() - retained.mean()
    squared_se = np.array([churned.var(ddof=1) / 40, retained.var(ddof=1) / 300])

    result = run_welch_test(spark, churned, retained)
    assert result.statistic == pytest.approx(
        mean_diff / math.sqrt(squared_se.sum()), rel=1e-6
    )
    assert result.dof == pytest.approx(
        squared_se.sum() ** 2 / (squared_se**2 / [39, 299]).sum(), rel=1e-6
    )
    assert result.cohens_d == pytest.approx(
        mean_diff / math.sqrt(squared_se @ [40, 300] / 2), rel=1e-6
    )


@pytest.mark.parametrize(
    ("churned", "retained"),
    [([0.1] * 7, [0.7] * 11), ([1.0], [1.0, 2.0]), ([], [1.0, 2.0])],
)
def test_welch_statistic_is_null_for_zero_variance_or_too_few_samples(
    spark, churned, retained
):
    result = run_welch_test(spark, churned, retained)
    assert (result.churned_n, result.retained_n) == (len(churned), len(retained))
    assert (result.statistic, result.dof, result.p_value, result.cohens_d) == (
        None,
        None,
        None,
        0,
    )


def test_correlation_uses_complete_pairs_and_is_null_for_constant_column(spark):
    rows = [(step * 0.1, step * -0.3, 0.1) for step in range(9)] + [(5.0, None, 0.1)]
    df = create_small_df(
        spark, rows, "x double, y double, constant double"
    ).repartition(3)
    assert collect_sorted(compute_correlations(df, ["x", "y", "constant"])) == [
        ("constant", "x", 10, None),
        ("constant", "y", 9, None),
        ("x", "y", 9, pytest.approx(-1)),
    ]


def test_summary_ranks_by_signed_effect_size_and_shortlist_by_magnitude(spark):
    churned = [
        make_record(churn="Yes", tenure=month % 5, monthly_charges=50.0 + month)
        for month in range(40)
    ]
    retained = [
        make_record(contract="Two year", tenure=month, monthly_charges=49.0 + month)
        for month in range(40)
    ]
    df = make_flat_df(spark, churned + retained)
    summary_df = significance_summary(
        df, ["gender", "contract"], ["tenure", "monthly_charges"]
    )
    assert [row.feature for row in summary_df.collect()] == [
        "contract",
        "monthly_charges",
        "gender",
        "tenure",
    ]
    assert get_shortlisted_features(summary_df) == ["tenure", "contract"]
    assert (
        significance_summary(df, [], ["tenure"]).collect()
        == summary_df.filter("feature = 'tenure'").collect()
    )
