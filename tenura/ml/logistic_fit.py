"""Newton solver for logistic regression on standardized features, used regardless of the feature count.

The design matrix is strongly collinear: the six 'No internet service' dummies are nearly identical. L-BFGS needs
hundreds of passes over the data to converge on such coefficients, while Newton's method needs fewer than ten.

A full Hessian is quadratic in the feature count, but wide matrices consist mostly of rare categories, which seldom
co-occur. So the Hessian is exact for the most common features and their cross terms with the rare ones, while the
block among the rare features is replaced by a diagonal upper bound. The gradient is exact, and so is the minimum.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.errors import TenuraError
from tenura.ml.blocks import Block, unpack_blocks
from tenura.ml.newton import NewtonSearch
from tenura.ml.scaling import Scaling

COMMON_DUMMIES = 128


class ClassWeighting(NamedTuple):
    """Per-class row weight multipliers and the resulting `odds`, the ratio of label 1's total weight to label 0's."""

    odds: float
    per_negative: float = 1.0
    per_positive: float = 1.0


# A parameter vector and the class weighting with which to evaluate its loss.
_Trial = tuple[np.ndarray, ClassWeighting]


def fit_by_newton(
    blocks_df: DataFrame,
    scaling: Scaling,
    num_numeric: int,
    weightings: Sequence[ClassWeighting],
    penalty: float,
    max_iterations: int,
) -> list[np.ndarray]:
    """Minimize the weighted log loss plus `penalty` times half the squared L2 norm; the intercept is returned last.

    The first `num_numeric` features are numeric and the rest are dummies. Each weighting has its own solver and
    solution, and all solvers share each pass over the blocks.
    """
    layout = _Layout.of(scaling, num_numeric)
    penalties = np.append(0.0, np.full(layout.size - 1, penalty))
    solvers = [
        NewtonSearch(np.append(math.log(weighting.odds), np.zeros(layout.size - 1)))
        for weighting in weightings
    ]
    for _ in range(max_iterations):
        active = {
            solver: weighting
            for solver, weighting in zip(solvers, weightings, strict=True)
            if not solver.done
        }
        evaluations = layout.measure(
            blocks_df,
            [(solver.point, weighting) for solver, weighting in active.items()],
        )
        for solver, (loss, gradient, diagonal, columns) in zip(
            active, evaluations, strict=True
        ):
            point = solver.point
            gradient = gradient + penalties * point
            step = _solve_newton_step(columns, diagonal + penalties, gradient)
            solver.take(loss + penalties @ point**2 / 2, gradient, step)
        if all(solver.done for solver in solvers):
            return [
                _extract_coefficients(solver.point, layout, scaling)
                for solver in solvers
            ]
    raise TenuraError(
        f"The logistic regression has not converged after {max_iterations} iterations: allow more"
    )


def _extract_coefficients(
    point: np.ndarray, layout: "_Layout", scaling: Scaling
) -> np.ndarray:
    coefficients = point[layout.places]
    intercept_offset = coefficients @ ((scaling.mean - layout.centres) * layout.factors)
    return np.append(coefficients, point[0] + intercept_offset)


def _solve_newton_step(
    columns: np.ndarray, diagonal: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step via the Schur complement, given the Hessian's leading `columns` plus a `diagonal`."""
    num_dense = columns.shape[1]
    cross = columns[num_dense:]
    rare_diagonal = np.maximum(diagonal[num_dense:], np.finfo(float).tiny)
    schur = (
        columns[:num_dense]
        + np.diag(diagonal[:num_dense])
        - (cross.T / rare_diagonal) @ cross
    )
    dense_step = np.linalg.lstsq(
        schur, gradient[:num_dense] - cross.T @ (gradient[num_dense:] / rare_diagonal)
    )[0]
    return np.append(
        dense_step, (gradient[num_dense:] - cross @ dense_step) / rare_diagonal
    )


@dataclass(frozen=True)
class _Layout:
    """Parameter order: intercept, numeric features, dummies by descending variance. The first `common` are dense."""

    places: np.ndarray
    common: int
    # Centring only shifts the intercept, so dummies are left sparse. A constant feature has a scale factor of 0.
    centres: np.ndarray
    factors: np.ndarray

    @classmethod
    def of(cls, scaling: Scaling, num_numeric: int) -> "_Layout":
        is_numeric = np.arange(len(scaling.mean)) < num_numeric
        order = np.argsort(
            np.where(is_numeric, -np.inf, -scaling.deviation), kind="stable"
        )
        num_dense = 1 + min(len(order), num_numeric + COMMON_DUMMIES)
        return cls(
            np.argsort(order) + 1,
            num_dense,
            scaling.mean * is_numeric,
            (scaling.deviation > 0) / scaling.scale,
        )

    @property
    def size(self) -> int:
        return len(self.places) + 1

    def measure(self, blocks_df: DataFrame, trials: Sequence[_Trial]) -> list[tuple]:
        """Compute each trial's loss, gradient, rare-feature diagonal and dense Hessian columns in one pass."""
        totals = blocks_df.mapInArrow(
            lambda batches: self._task_sums(batches, trials), "entry long, value double"
        )
        totals = totals.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
        sums = np.zeros((len(trials), self.size, self.common + 3))
        sums.flat[totals["entry"].to_numpy()] = totals["value"].to_numpy()
        return [
            (trial_sums[0, 0], trial_sums[:, 1], trial_sums[:, 2], trial_sums[:, 3:])
            for trial_sums in sums
        ]

    def _task_sums(
        self, batches: Iterator[pa.RecordBatch], trials: Sequence[_Trial]
    ) -> Iterator[pa.RecordBatch]:
        """Yield non-zero partial sums per block and trial, laid out per parameter: loss, gradient, diagonal, columns."""
        for block in unpack_blocks(batches):
            dense, row_idx, param_idx, values = self._split(block)
            rare_params, inverse = np.unique(param_idx, return_inverse=True)
            label = block.label
            block_params = np.append(np.arange(self.common), rare_params)
            for trial_idx, (point, weighting) in enumerate(trials):
                weight = block.weight * np.where(
                    label == 1, weighting.per_positive, weighting.per_negative
                )
                log_odds = dense @ point[: self.common] + np.bincount(
                    row_idx, values * point[param_idx], len(label)
                )
                probability = np.exp(-np.logaddexp(0, -log_odds))
                error = weight * (probability - label)
                curvature = weight * probability * (1 - probability)

                sums = np.zeros((len(block_params), self.common + 3))
                sums[0, 0] = weight @ np.logaddexp(0, log_odds * (1 - 2 * label))
                weighted_dense = dense * np.sqrt(curvature)[:, None]
                sums[: self.common, 1], sums[: self.common, 3:] = (
                    error @ dense,
                    weighted_dense.T @ weighted_dense,
                )
                weighted_rare = curvature[row_idx] * values
                diagonal_bound = weighted_rare * values * np.bincount(row_idx)[row_idx]
                rare_terms = np.column_stack(
                    [
                        error[row_idx] * values,
                        diagonal_bound,
                        dense[row_idx] * weighted_rare[:, None],
                    ]
                )
                np.add.at(sums[self.common :, 1:], inverse, rare_terms)

                nonzero_rows, nonzero_cols = np.nonzero(sums)
                flat_idx = (
                    trial_idx * self.size + block_params[nonzero_rows]
                ) * sums.shape[1] + nonzero_cols
                yield pa.record_batch(
                    {"entry": flat_idx, "value": sums[nonzero_rows, nonzero_cols]}
                )

    def _split(
        self, block: Block
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Scale a block and split it into a dense common-feature matrix and rare (row, parameter, value) entries."""
        num_numeric = len(block.numbers)
        dense = np.zeros((self.common, len(block.label)))
        dense[0] = 1
        dense[1 : 1 + num_numeric] = (
            block.numbers - self.centres[:num_numeric, None]
        ) * self.factors[:num_numeric, None]
        row_idx = block.rows
        param_idx = self.places.take(block.features)
        values = block.values * self.factors.take(block.features)
        is_common = param_idx < self.common
        dense[param_idx[is_common], row_idx[is_common]] = values[is_common]
        return dense.T, row_idx[~is_common], param_idx[~is_common], values[~is_common]
