import csv
import itertools
import math
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql.functions import col

from tenura.functions.measures import money_sum, percent, round_to_cents
from tenura.functions.outcomes import is_probability, prediction_columns
from tenura.functions.parsing import csv_fields, parse_decimal, parse_integer
from tenura.functions.statistics import (
    chi_square_p_value,
    effect_magnitude,
    student_t_p_value,
)
from tenura.sources.small_tables import create_small_df


def evaluate(spark, column_fn, data_type, arguments):
    """Apply a column function to each argument or tuple of arguments and return the results."""
    rows = [
        argument if isinstance(argument, tuple) else (argument,)
        for argument in arguments
    ]
    df = create_small_df(
        spark,
        rows,
        ", ".join(f"argument_{index} {data_type}" for index in range(len(rows[0]))),
    )
    return [
        result for (result,) in df.select(column_fn(*map(col, df.columns))).collect()
    ]


def assert_results(spark, column_fn, data_type, cases):
    assert (
        dict(zip(cases, evaluate(spark, column_fn, data_type, cases), strict=True))
        == cases
    )


def test_parse_decimal_accepts_only_finite_ascii_decimals(spark):
    valid_cases = {
        "684.5": 684.5,
        "  1.5 ": 1.5,
        "+3.": 3.0,
        "-.5": -0.5,
        "1.2e3": 1200.0,
        "1E-2": 0.01,
        "1e-999": 0.0,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "-",
        "1e",
        "1.2.3",
        "12d",
        "1f",
        "0x10",
        "NaN",
        "Infinity",
        "1e999",
        "1,207.40",
        "$5",
    ]
    assert_results(
        spark,
        parse_decimal,
        "string",
        valid_cases | dict.fromkeys([*invalid_inputs, "\t1", "1\n", "1 2", "１２"]),
    )


def test_parse_integer_accepts_only_ascii_integers_in_long_range(spark):
    valid_cases = {
        " 12 ": 12,
        "+7": 7,
        "-0": 0,
        "0" * 30 + "5": 5,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    assert_results(
        spark,
        parse_integer,
        "string",
        valid_cases | dict.fromkeys([None, "", "1.0", "1e2", "two", str(2**63)]),
    )


def test_csv_fields_matches_strict_reader_on_all_short_lines(spark):
    def parse_strict(line):
        try:
            return next(csv.reader([line], strict=True))
        except csv.Error:
            return []

    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in itertools.product('a ,"', repeat=length)
    ]
    assert_results(
        spark, csv_fields, "string", {line: parse_strict(line) for line in lines}
    )


def test_csv_fields_handles_very_long_lines(spark):
    cases = {
        '"' + 'a""' * 50_000 + '"': ['a"' * 50_000],
        '"a"' + ",b" * 50_000: ["a"] + ["b"] * 50_000,
    }
    assert_results(spark, csv_fields, "string", cases)


def test_percent_rounds_half_up(spark):
    cases = {
        (1, 16): 6.3,
        (1, 2000): 0.1,
        (1, 2001): 0.0,
        (2, 3): 66.7,
        (0, 5): 0.0,
        (2**62, 2**62): 100.0,
    }
    assert_results(spark, percent, "long", cases)


@pytest.mark.parametrize(
    ("amounts", "total"),
    [([1.0, 0.005], 1.01), ([-1.005], -1.01), ([1e17, 0.01, -1e17], 0.01)],
)
def test_money_is_summed_exactly_and_rounded_half_away_from_zero(spark, amounts, total):
    df = create_small_df(spark, [(amount,) for amount in amounts], "amount double")
    assert df.agg(round_to_cents(money_sum(col("amount")))).first()[0] == total


def test_is_probability_rejects_invalid_scores(spark):
    scores = [0.0, 1.0, math.nan, -0.01, 1.01, None]
    assert evaluate(spark, is_probability, "double", scores) == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


def test_churn_probability_rounds_half_to_even(spark):
    midpoints = [Decimal(step * 10 + 5) / 100_000 for step in range(10_000)]
    cases = {
        float(midpoint): float(midpoint.quantize(Decimal("0.0001"), ROUND_HALF_EVEN))
        for midpoint in midpoints
    }
    assert_results(
        spark,
        lambda score: prediction_columns(score)["churn_probability"],
        "double",
        cases,
    )


def test_predicted_churn_uses_unrounded_score(spark):
    cases = {0.49996: "No", 0.5: "Yes", 0.9: "Yes"}
    assert_results(
        spark,
        lambda score: prediction_columns(score)["predicted_churn"],
        "double",
        cases,
    )


def test_effect_magnitudes(spark):
    cases = {
        0.05: "negligible",
        0.1: "small",
        0.2999: "small",
        0.3: "moderate",
        0.5: "large",
        -0.6: "large",
    }
    assert_results(spark, effect_magnitude, "double", cases | {None: None})


def test_chi_square_p_values_match_closed_forms(spark):
    statistics = [0.0, 0.484, 11.33, 258.278, 1184.597]
    formulas = {
        1.0: lambda x: math.erfc(math.sqrt(x / 2)),
        2.0: lambda x: math.exp(-x / 2),
        3.0: lambda x: math.erfc(math.sqrt(x / 2))
        + math.sqrt(2 * x / math.pi) * math.exp(-x / 2),
    }
    cases = {(x, dof): fn(x) for dof, fn in formulas.items() for x in statistics} | {
        (1400.0, 2.0): 0,
        (0.0, 0.0): 1,
    }
    assert evaluate(spark, chi_square_p_value, "double", cases) == pytest.approx(
        list(cases.values()), rel=1e-10, abs=0
    )


def test_student_t_p_values_match_closed_forms(spark):
    formulas = {
        1.0: lambda t: 1 - 2 * math.atan(abs(t)) / math.pi,
        2.0: lambda t: 1 - abs(t) / math.sqrt(2 + t * t),
        1e15: lambda t: math.erfc(abs(t) / math.sqrt(2)),
    }
    cases = {
        (t, dof): fn(t) for dof, fn in formulas.items() for t in (0.0, 0.3, -2.5, 12.0)
    } | {(80.0, 1e5): 0}
    assert evaluate(spark, student_t_p_value, "double", cases) == pytest.approx(
        list(cases.values()), rel=1e-9, abs=0
    )


def test_student_t_p_value_is_continuous_at_approximation_threshold(spark):
    below, above, undefined = evaluate(
        spark, student_t_p_value, "double", [(9.0, 1e7 - 1), (9.0, 1e7), (None, None)]
    )
    assert above == pytest.approx(below, rel=1e-7, abs=0)
    assert undefined is None
