"""Transformations that prepare the score log for model evaluation and dashboards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    forall,
    get,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

from tenura.functions.outcomes import (
    DEFAULT_THRESHOLD,
    churn_label,
    is_probability,
    prediction_columns,
)
from tenura.operators.joins import join_on_key
from tenura.operators.ordering import deduplicate_by_key
from tenura.schema import CHURN, KEY, LABEL, MODEL, SCORE, WEIGHT

CHAMPION = "champion"
CHALLENGER = "challenger"

# The latest score takes precedence; timestamp ties are broken by the highest score_id.
_RECENCY_ORDER = ("scored_at", "score_id")


def get_valid_scores(score_log: DataFrame) -> DataFrame:
    """Return the rows whose score is a valid probability, with the observed outcome as `label`."""
    return (
        score_log.filter(is_probability(col(SCORE)))
        .withColumn(LABEL, churn_label())
        .drop(CHURN)
    )


def get_latest_scores(
    score_log: DataFrame, model: str = CHAMPION, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return each subscriber's latest valid score from `model`, with churn_probability and predicted_churn."""
    scores = (
        get_valid_scores(score_log)
        .filter(col(MODEL) == model)
        .select(KEY, SCORE, *_RECENCY_ORDER)
    )
    latest_scores = deduplicate_by_key(scores, _RECENCY_ORDER).select(KEY, SCORE)
    return latest_scores.withColumns(prediction_columns(col(SCORE), threshold))


def get_common_latest_scores(score_log: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return each model's latest (score, label) for the subscribers scored by all of `models`."""
    scores = get_valid_scores(score_log).filter(
        col(MODEL).isin(*models) & col(KEY).isNotNull()
    )
    score_struct = struct(*_RECENCY_ORDER, SCORE, LABEL)
    latest_per_model = array(
        *(F.max(when(col(MODEL) == model, score_struct)) for model in models)
    )
    common_scores = (
        scores.groupBy(KEY)
        .agg(latest_per_model.alias("latest"))
        .filter(forall("latest", isnotnull))
    )
    return common_scores.select(
        KEY, posexplode("latest").alias("position", "scoring")
    ).select(
        get(lit(list(models)), "position").alias(MODEL),
        KEY,
        f"scoring.{SCORE}",
        f"scoring.{LABEL}",
    )


def join_scores_with_segments(
    score_log: DataFrame, customers: DataFrame, segment: Sequence[str]
) -> DataFrame:
    """Join valid scores to subscriber segments. Duplicate customer rows increase the weight instead of adding rows."""
    segments = customers.groupBy(KEY, *segment).agg(count("*").alias(WEIGHT))
    return join_on_key(
        [get_valid_scores(score_log).select(KEY, MODEL, SCORE, LABEL), segments]
    )
