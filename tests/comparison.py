"""Independent reference implementations for verifying results, using DuckDB or brute force."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tenura.schema import INPUT_SCHEMAS
from tenura.sources.parquet_files import table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB against the input tables present in `data_dir`."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match DuckDB's result, ignoring row order and floating-point error."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        for name, value in actual_row.items():
            # P-values can be tiny, and they amplify rounding error in the test statistic.
            tolerance = (
                {"rel_tol": 1e-7}
                if name == "p_value"
                else {"rel_tol": 1e-9, "abs_tol": 1e-10}
            )
            assert _values_match(
                value, expected_row[name], tolerance
            ), f"{name} differs:\n{actual_row}\n{expected_row}"


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {data_type.value_type}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sorted_rows(table: pa.Table) -> list[dict]:
    def sort_key(value: object) -> object:
        if isinstance(value, list):
            return [sort_key(item) for item in value]
        return (
            value is not None,
            round(value, 6) if isinstance(value, float) else value,
        )

    sort_cols = sorted(
        table.column_names,
        key=lambda name: "double" in _normalize_type(table.schema.field(name).type),
    )
    return sorted(
        table.to_pylist(), key=lambda row: [sort_key(row[name]) for name in sort_cols]
    )


def _values_match(
    actual: object, expected: object, tolerance: dict[str, float]
) -> bool:
    if (
        isinstance(actual, list)
        and isinstance(expected, list)
        and len(actual) == len(expected)
    ):
        return all(
            _values_match(*pair, tolerance)
            for pair in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, **tolerance)
    return actual == expected


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    """Compute ROC AUC by comparing every positive-negative pair."""
    wins = pairwise_wins(labels, scores)
    return float(wins.mean()) if wins.size else None


def pairwise_wins(labels: Sequence[int], scores: Sequence[float]) -> np.ndarray:
    """Return a positives-by-negatives matrix: 1 where the positive scores higher, 0.5 for a tie, else 0."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])) + 1
    ) / 2


def exact_logistic_fit(
    features: Sequence[Sequence[float]],
    labels: Sequence[int],
    weights: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit L2 logistic regression on standardized features; return coefficients (intercept last) and probabilities."""
    features = np.array(features, dtype=float)
    std = features.std(axis=0)
    design = np.column_stack(
        [
            (features - features.mean(axis=0)) / np.where(std > 0, std, 1),
            np.ones(len(features)),
        ]
    )
    ridge = np.diag([1.0] * features.shape[1] + [0.0])
    coefficients = np.zeros(design.shape[1])
    for _ in range(80):
        probabilities = 1 / (1 + np.exp(-design @ coefficients))
        gradient = (
            design.T @ (weights * (probabilities - labels)) + ridge @ coefficients
        )
        hessian = (
            design.T * (weights * probabilities * (1 - probabilities))
        ) @ design + ridge
        coefficients -= np.linalg.solve(hessian, gradient) / 2
    assert np.abs(gradient).max() < 1e-8
    return coefficients, probabilities
