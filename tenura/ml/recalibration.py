"""Recalibrate model probabilities without retraining, using a linear fit on the log-odds (Platt scaling).

Each model's slope and intercept are fitted with Newton's method. Optimizer state is stored in a table with one row per
model, and each pass over the scores updates all models at once, so this scales to any number of models.
"""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tenura.ml.newton import TOLERANCE
from tenura.schema import LABEL, MODEL, SCORE
from tenura.session import cached
from tenura.sources.scratch import materialize, staged

# Clip scores to this range so that 0 and 1 have finite log-odds.
LOWEST_SCORE, HIGHEST_SCORE = 0.000001, 0.999999


def recalibrate(scored_df: DataFrame, max_iterations: int = 100) -> DataFrame:
    """Fit the slope and intercept that minimize each model's mean log loss, and report the loss before and after.

    The calibrated probability is sigmoid(slope * log-odds + intercept). If the scores of the two classes do not
    overlap, there is no unique finite optimum and the fitted columns are null.
    """
    clipped_score = least(greatest(SCORE, lit(LOWEST_SCORE)), lit(HIGHEST_SCORE))
    log_odds = log(clipped_score / (1 - clipped_score)).alias("log_odds")
    with cached(
        scored_df.select(MODEL, LABEL, log_odds)
    ) as log_odds_df, ExitStack() as stack:
        models_df = stack.enter_context(
            staged(_describe_models(log_odds_df), "searches")
        )
        for _ in range(max_iterations):
            if models_df.filter("search.open").isEmpty():
                break
            with stack.pop_all():
                models_df = stack.enter_context(
                    staged(_run_newton_iteration(log_odds_df, models_df), "searches")
                )
        slope = col("search.slope") / col("spread")
        best_loss = when(
            slope.isNotNull(),
            least(col("search.loss") / col("row_count"), "log_loss_before"),
        )
        calibration_df = models_df.select(
            MODEL,
            "row_count",
            slope.alias("slope"),
            (col("search.intercept") - slope * col("centre")).alias("intercept"),
            "log_loss_before",
            best_loss.alias("log_loss_after"),
        )
        return materialize(calibration_df, "recalibration")


def _search_state(
    trial: tuple[Column, Column],
    best: tuple[Column, Column],
    loss: Column,
    is_active: Column,
) -> Column:
    """Build the optimizer state: the next trial parameters, the best parameters and their loss, and an active flag."""
    names = ("slope", "intercept", "best_slope", "best_intercept", "loss", "open")
    return struct(
        *(
            value.alias(name)
            for value, name in zip((*trial, *best, loss, is_active), names, strict=True)
        )
    )


def _describe_models(log_odds_df: DataFrame) -> DataFrame:
    negative, positive = (
        when(col(LABEL) == label, col("log_odds")) for label in (0, 1)
    )
    has_overlap = (F.min(positive) < F.max(negative)) & (
        F.max(positive) > F.min(negative)
    )
    init_params = lit(0.0), log(try_divide(count(positive), count(negative)))
    return log_odds_df.groupBy(MODEL).agg(
        count("*").alias("row_count"),
        avg(_log_loss(col("log_odds"))).alias("log_loss_before"),
        # Fit on standardized log-odds to keep the problem well conditioned when the score range is narrow.
        avg("log_odds").alias("centre"),
        when(has_overlap, stddev_pop("log_odds")).alias("spread"),
        when(
            has_overlap,
            _search_state(init_params, init_params, lit(float("inf")), lit(True)),
        ).alias("search"),
    )


def _run_newton_iteration(df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Evaluate all unconverged models in one pass. Take a Newton step, or halve the last step if the loss increased."""
    state = col("search")
    slope = state["slope"]
    intercept = state["intercept"]
    x = (col("log_odds") - col("centre")) / col("spread")
    probability = 1 / (1 + exp(-(slope * x + intercept)))
    error = probability - col(LABEL)
    curvature = probability * (1 - probability)
    terms = (
        _log_loss(slope * x + intercept),
        error * x,
        error,
        curvature * x * x,
        curvature * x,
        curvature,
    )
    sums_df = (
        df.join(models_df.filter(state["open"]), MODEL)
        .groupBy(MODEL)
        .agg(array(*map(F.sum, terms)).alias("sums"))
    )

    loss, grad_slope, grad_intercept, h00, h01, h11 = (
        col("sums")[index] for index in range(len(terms))
    )
    hessian_det = greatest(h00 * h11 - h01 * h01, lit(1e-300))
    step = (h11 * grad_slope - h01 * grad_intercept) / hessian_det, (
        h00 * grad_intercept - h01 * grad_slope
    ) / hessian_det
    should_continue = (
        grad_slope * step[0] + grad_intercept * step[1]
    ) / 2 > TOLERANCE * loss
    newton_state = _search_state(
        (slope - step[0], intercept - step[1]),
        (slope, intercept),
        loss,
        should_continue,
    )
    best = state["best_slope"], state["best_intercept"]
    backtrack_state = _search_state(
        ((slope + best[0]) / 2, (intercept + best[1]) / 2),
        best,
        state["loss"],
        lit(True),
    )
    next_state = (
        when(loss.isNull(), state)
        .when(loss <= state["loss"], newton_state)
        .otherwise(backtrack_state)
    )
    return (
        models_df.join(sums_df, MODEL, "left")
        .withColumn("search", next_state)
        .drop("sums")
    )


def _log_loss(log_odds: Column) -> Column:
    negative_margin = log_odds * (1 - 2 * col(LABEL))
    return greatest(negative_margin, lit(0.0)) + log1p(exp(-F.abs(negative_margin)))
