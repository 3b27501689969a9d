"""Probability calibration metrics. `scored_df` must have a 0/1 `label` and a `score` in [0, 1]."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, least, lit

from tenura.operators.roc import BY_MODEL
from tenura.schema import LABEL, SCORE


def calibration_check(
    scored_df: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compare the mean score with the actual churn rate. A positive `gap` means that the model overestimates churn."""
    return scored_df.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        avg(SCORE).alias("mean_score"),
        avg(LABEL).alias("churn_rate"),
        (avg(SCORE) - avg(LABEL)).alias("gap"),
        avg((col(SCORE) - col(LABEL)) ** 2).alias("brier_score"),
    )


def calibration_bins(
    scored_df: DataFrame, group_cols: Sequence[str] = BY_MODEL, num_bins: int = 10
) -> DataFrame:
    """Compare mean score and churn rate in equal-width bins, numbered from 0. A score of 1 falls in the last bin."""
    score_bin = least(floor(col(SCORE) * num_bins), lit(num_bins - 1))
    return scored_df.groupBy(*group_cols, score_bin.alias("score_bin")).agg(
        count("*").alias("row_count"),
        F.sum(LABEL).alias("churned"),
        avg(SCORE).alias("mean_score"),
        avg(LABEL).alias("churn_rate"),
    )
