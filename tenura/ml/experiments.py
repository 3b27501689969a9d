"""Model selection experiments run on the feature table."""

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tenura.ml.encoding import (
    NUMERIC_INPUTS,
    TEXT_INPUTS,
    Encoding,
    first_seen_levels,
    with_label,
)
from tenura.ml.logistic import LogisticModel
from tenura.ml.models import TRAINERS, Trainer, fit_models, score_by_model
from tenura.ml.splitting import Holdout, stratified_folds
from tenura.ml.training import TrainingSet
from tenura.operators.evaluation import measure
from tenura.operators.snapshots import SNAPSHOT_DATE
from tenura.schema import LABEL, MODEL
from tenura.session import map_concurrently
from tenura.sources.scratch import materialize, scratch_scope
from tenura.sources.small_tables import create_small_df

# Limit on the total training rows across folds that are fitted concurrently.
_ROWS_IN_PROGRESS = 500_000


def compare_class_weights(features: DataFrame) -> DataFrame:
    """Compare precision and recall with and without balanced class weights on the same holdout set."""
    holdout = Holdout.of(features)
    training_set = TrainingSet.held_in(holdout, Encoding.learn(features))
    unweighted, balanced = LogisticModel.fit_each(training_set, balanced=[False, True])
    return measure(
        score_by_model({"plain": unweighted, "balanced": balanced}, holdout.test)
    ).select(
        col(MODEL).alias("weighting"),
        col("row_count").alias("test_rows"),
        col("positives").alias("test_churned"),
        "true_positives",
        "false_positives",
        "precision",
        "recall",
        "f1",
        "roc_auc",
    )


def fit_on_attributes(
    features: DataFrame, attributes: Collection[str]
) -> LogisticModel:
    """Fit a logistic regression on all rows using only `attributes`, or an intercept-only model if there are none."""
    numeric, text = (
        [name for name in inputs if name in attributes]
        for inputs in (NUMERIC_INPUTS, TEXT_INPUTS)
    )
    return LogisticModel.fit(
        TrainingSet.of(with_label(features), Encoding.learn(features, numeric, text))
    )


def cross_validate(
    features: DataFrame, trainers: Mapping[str, Trainer] = TRAINERS, folds: int = 5
) -> DataFrame:
    """Run stratified k-fold cross-validation and return each model's per-fold and mean ROC AUC.

    Scaling and model fitting use only the training folds.
    """
    encoding = Encoding.learn(features)
    df = stratified_folds(with_label(features), folds, keep_draws=True)

    def score_fold(fold: int) -> DataFrame:
        models = fit_models(
            TrainingSet.of(df.filter(col("fold") != fold), encoding), trainers
        )
        return materialize(
            score_by_model(models, df.filter(col("fold") == fold), ["fold", LABEL]),
            "fold-scores",
        )

    # Forest training uses kilobytes of memory per row, so limit concurrency by row count rather than core count.
    parallelism = max(_ROWS_IN_PROGRESS * folds // (df.count() * (folds - 1)), 1)
    fold_scores = map_concurrently(
        df.sparkSession, score_fold, range(1, folds + 1), parallelism
    )
    scored_df = reduce(DataFrame.union, fold_scores)
    model_window = Window.partitionBy(MODEL)
    return measure(scored_df, [MODEL, "fold"]).select(
        MODEL,
        "fold",
        F.sum("row_count").over(model_window).alias("total_rows"),
        col("row_count").alias("test_rows"),
        col("positives").alias("test_churned"),
        "roc_auc",
        avg("roc_auc").over(model_window).alias("mean_roc_auc"),
    )


@scratch_scope()
def backtest(snapshots: DataFrame) -> DataFrame:
    """Run an expanding-window backtest of logistic regression on the output of `monthly_snapshots`.

    Each month after the first is evaluated with levels, scaling and coefficients fitted on earlier months only.
    If those months contain a single class, no model is fitted and the model metrics are null.
    """
    # Safe to collect: one row per month.
    months = sorted(
        snapshots.groupBy(SNAPSHOT_DATE).agg(count("*"), F.sum(LABEL)).collect()
    )
    history_df = snapshots.filter(
        col(SNAPSHOT_DATE).isin([date for date, _, _ in months[:-1]])
    )
    levels_df = materialize(first_seen_levels(history_df, SNAPSHOT_DATE), "levels")

    def evaluate_month(month_index: int) -> tuple:
        date, test_rows, test_churned = months[month_index]
        rows, churned = (
            sum(month[field] for month in months[:month_index]) for field in (1, 2)
        )
        train_df = snapshots.filter(col(SNAPSHOT_DATE) < date)
        encoding = Encoding.from_vocabulary(levels_df.filter(col(SNAPSHOT_DATE) < date))
        metrics = (None, None)
        if 0 < churned < rows:
            model = LogisticModel.fit(
                TrainingSet(train_df, encoding, rows - churned, churned)
            )
            scored_df = model.score(snapshots.filter(col(SNAPSHOT_DATE) == date))
            metrics = (
                measure(scored_df, [SNAPSHOT_DATE])
                .select("mean_score", "roc_auc")
                .first()
            )
        return (
            date,
            rows,
            churned,
            test_rows,
            test_churned,
            len(encoding.features),
            test_churned / test_rows,
            *metrics,
        )

    results = map_concurrently(
        snapshots.sparkSession, evaluate_month, range(1, len(months)), at_once=2
    )
    count_fields = "train_rows long, train_churned long, test_rows long, test_churned long, feature_count long"
    schema = f"{SNAPSHOT_DATE} date, {count_fields}, churn_rate double, mean_probability double, roc_auc double"
    return create_small_df(snapshots.sparkSession, results, schema)
