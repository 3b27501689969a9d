"""Fitting, scoring and feature ranking shared by both churn model types."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tenura.functions.outcomes import DEFAULT_THRESHOLD, prediction_columns
from tenura.ml.forest import ForestModel
from tenura.ml.logistic import LogisticModel
from tenura.ml.training import TrainingSet
from tenura.schema import LABEL, MODEL, SCORE
from tenura.session import map_concurrently
from tenura.sources.small_tables import create_small_df

ChurnModel = LogisticModel | ForestModel
Trainer = Callable[[TrainingSet], ChurnModel]

LOGISTIC_REGRESSION = "logistic_regression"
RANDOM_FOREST = "random_forest"
MODEL_TYPES = {LOGISTIC_REGRESSION: LogisticModel, RANDOM_FOREST: ForestModel}
TRAINERS: Mapping[str, Trainer] = {
    name: model_type.fit for name, model_type in MODEL_TYPES.items()
}


def fit_models(
    training: TrainingSet, trainers: Mapping[str, Trainer] = TRAINERS
) -> dict[str, ChurnModel]:
    """Fit several models concurrently on the same training rows, each with its own scaling, if any."""
    models = map_concurrently(
        training.rows.sparkSession, lambda trainer: trainer(training), trainers.values()
    )
    return dict(zip(trainers, models, strict=True))


def with_scores(models: Mapping[str, ChurnModel], df: DataFrame) -> DataFrame:
    """Add each model's churn probability as a column named after the model."""
    for name, model in models.items():
        df = model.score(df).withColumnRenamed(SCORE, name)
    return df


def score_by_model(
    models: Mapping[str, ChurnModel], df: DataFrame, id_cols: Sequence[str] = (LABEL,)
) -> DataFrame:
    """Score all models in one scan, returning (id_cols..., model_name, score) per input row and model."""
    return with_scores(models, df).unpivot(list(id_cols), list(models), MODEL, SCORE)


def with_predictions(
    features_df: DataFrame, model: ChurnModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add churn_probability and predicted_churn. Input columns are preserved, and no label is required."""
    return (
        model.score(features_df)
        .withColumns(prediction_columns(col(SCORE), threshold))
        .drop(SCORE)
    )


def top_features(spark: SparkSession, model: ChurnModel, limit: int = 15) -> DataFrame:
    """Return the top features, ranked by the magnitude of their signed coefficient or by impurity importance."""
    if not isinstance(model, ChurnModel):
        raise ValueError(
            f"A {type(model).__name__} has neither coefficients nor feature importances"
        )
    names = (feature.name for feature in model.encoding.features)
    ranked = sorted(
        zip(names, model.importances, strict=True),
        key=lambda entry: (-abs(entry[1]), entry[0]),
    )
    rows = [(rank, *entry) for rank, entry in enumerate(ranked[:limit], start=1)]
    return create_small_df(
        spark, rows, "importance_rank long, feature string, importance double"
    )
