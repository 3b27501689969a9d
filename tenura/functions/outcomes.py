"""Column expressions for churn labels, score validation and predictions."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, col, when

from tenura.errors import InvalidInputError
from tenura.schema import CHURN

DEFAULT_THRESHOLD = 0.5


def is_yes(column_name: str) -> Column:
    """Return true if the column is exactly 'Yes' and false otherwise, including for null."""
    return col(column_name).eqNullSafe("Yes")


def churn_label() -> Column:
    """Return 1 for a churned subscriber and 0 otherwise."""
    return is_yes(CHURN).cast("long")


def is_probability(score: Column) -> Column:
    """Check that a score is within [0, 1]. Scoring failures are null, NaN or out of range."""
    return score.between(0.0, 1.0)


def validate_threshold(threshold: float) -> None:
    if not 0 <= threshold <= 1:
        raise InvalidInputError(f"The threshold must be within [0, 1], not {threshold}")


def prediction_columns(
    score: Column, threshold: float = DEFAULT_THRESHOLD
) -> dict[str, Column]:
    """Return the score rounded half to even at four decimal places, and a prediction from the unrounded score."""
    validate_threshold(threshold)
    return {
        "churn_probability": bround(score, 4),
        "predicted_churn": when(score >= threshold, "Yes").otherwise("No"),
    }
