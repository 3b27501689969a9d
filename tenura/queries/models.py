"""Training, saving, evaluating and applying the churn models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, log1p, when

from tenura.functions.outcomes import DEFAULT_THRESHOLD
from tenura.ml import experiments, importance, oversampling, reasons
from tenura.ml.encoding import Encoding, with_label
from tenura.ml.forest import ForestModel
from tenura.ml.logistic import LogisticModel
from tenura.ml.models import (
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    TRAINERS,
    top_features,
    with_scores,
)
from tenura.ml.splitting import Holdout, SplitSettings
from tenura.ml.training import TrainingSet
from tenura.operators import significance
from tenura.operators.evaluation import binary_metrics
from tenura.operators.reshape import explode_rows, union_tables
from tenura.plans import dashboards, loading, modelling, promotion, runner
from tenura.plans.loading import Source
from tenura.queries.common import (
    create_store_with_features,
    create_temp_store,
    read_subscribers,
    trained_store,
)
from tenura.schema import KEY, LABEL, MODEL, SCORE
from tenura.sources.parquet_files import read_parquet, read_table, table_path
from tenura.sources.store import Output

SMOTE_METRICS = Output("reports/smote_metrics", "train_with_smote")


def run_all_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw CSV lines to the scored export, and return the scored table."""
    return runner.run_all(
        create_temp_store(spark), Source(table_path(data_dir, "extract_lines"), "lines")
    )


def train_churn_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a logistic regression and a random forest, and return their test set metrics."""
    return modelling.train_models(create_store_with_features(spark, data_dir))


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload both saved models and compare their per-class metrics on the test set."""
    return modelling.evaluate_models(trained_store(spark, data_dir, list(TRAINERS)))


def export_dashboard_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every subscriber with the saved logistic regression and export one flat, readable table."""
    return modelling.export_scores(trained_store(spark, data_dir))


def publish_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the dashboard from the exported scores, and return its metrics for every slicer combination."""
    store = trained_store(spark, data_dir)
    modelling.export_scores(store)
    dashboards.publish_dashboard(store)
    return store.read(dashboards.RISK_SLICES)


def score_new_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the new extract with the saved logistic regression, counting unseen categorical levels."""
    extract_df = read_parquet(spark, table_path(data_dir, "subscriber_extract"))
    return modelling.score_extract(trained_store(spark, data_dir), extract_df)


def risk_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three attributes that most increase each predicted churner's risk under the saved model."""
    store = trained_store(spark, data_dir)
    return reasons.risk_reasons(
        store.read(modelling.FEATURE_TABLE), modelling.load_model(store)
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every subscriber's churn probability from each model, before and after saving and reloading it."""
    store = create_store_with_features(spark, data_dir)
    features_df = store.read(modelling.FEATURE_TABLE)
    with store.update() as txn:
        fitted = modelling.fit_and_save(txn, *modelling.prepare(features_df))
    reloaded = {
        f"reloaded_{name}": modelling.load_model(store, name) for name in fitted
    }
    comparison_rows = (
        {
            MODEL: lit(name),
            KEY: col(KEY),
            "probability_before": col(name),
            "probability_after": col(after_col),
        }
        for name, after_col in zip(fitted, reloaded, strict=True)
    )
    return with_scores(fitted | reloaded, features_df).select(
        explode_rows(comparison_rows)
    )


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a standardized, L2-regularized logistic regression fitted on all subscribers."""
    return _fit_logistic_on_all_rows(spark, data_dir).coefficient_table(spark)


def logistic_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 features by standardized logistic coefficient magnitude, with their signs."""
    return top_features(spark, _fit_logistic_on_all_rows(spark, data_dir))


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training set and return every subscriber's churn probability."""
    holdout, forest = _fit_forest_on_training_rows(spark, data_dir)
    prediction = (col(SCORE) > DEFAULT_THRESHOLD).cast("long").alias("prediction")
    return forest.score(holdout.rows).select(
        KEY, LABEL, "split", col(SCORE).alias("probability"), prediction
    )


def forest_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's top 15 features by impurity-based importance."""
    _, forest = _fit_forest_on_training_rows(spark, data_dir)
    return top_features(spark, forest)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each saved model's drop in test ROC AUC when one attribute is permuted across subscribers."""
    store = trained_store(spark, data_dir, list(TRAINERS))
    models = {name: modelling.load_model(store, name) for name in TRAINERS}
    return importance.permutation_importance(
        models, Holdout.of(store.read(modelling.FEATURE_TABLE)).test
    )


def class_weighted_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logistic regression's recall and precision with and without balanced class weights."""
    return experiments.compare_class_weights(_materialize_features(spark, data_dir))


def shortlist_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every subscriber with a logistic regression fitted only on attributes shortlisted by significance tests."""
    features_df = _materialize_features(spark, data_dir)
    shortlist = significance.get_shortlisted_features(
        significance.significance_summary(features_df)
    )
    scored_df = experiments.fit_on_attributes(features_df, shortlist).score(
        with_label(features_df)
    )
    attribute_count = lit(len(shortlist)).cast("long").alias("attribute_count")
    return scored_df.select(
        KEY, LABEL, attribute_count, col(SCORE).alias("probability")
    )


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both models' ROC AUC over five folds to check that model selection is stable across splits."""
    return experiments.cross_validate(_materialize_features(spark, data_dir))


def custom_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with two extra features and a 25% test split (seed 7), then evaluate the reloaded models."""
    tenure = col("tenure")
    store = create_temp_store(spark)
    extra_features = {
        "log_tenure": when(tenure >= 0, log1p(tenure)),
        "segment": concat("contract", lit("|"), "internet_service"),
    }
    modelling.build_features(
        store, read_subscribers(spark, data_dir), csv_copy=False, extra=extra_features
    )
    metrics_df = modelling.train_models(
        store, split=SplitSettings(test_share=0.25, seed=7)
    )
    modelling.evaluate_models(store)
    models = {name: modelling.load_model(store, name) for name in TRAINERS}
    rankings = {
        name: top_features(spark, model, len(model.encoding.features))
        for name, model in models.items()
    }
    pre_save_df = metrics_df.select(
        MODEL, "train_rows", col("roc_auc").alias("roc_auc_before_saving")
    )
    column_renames = {"row_count": "test_rows", "positives": "test_churned"}
    post_load_df = store.read(modelling.TEST_METRICS).withColumnsRenamed(column_renames)
    metric_cols = (
        "train_rows",
        "test_rows",
        "test_churned",
        "roc_auc_before_saving",
        "roc_auc",
    )
    return (
        union_tables(rankings, MODEL)
        .join(pre_save_df, MODEL)
        .join(post_load_df, MODEL)
        .select(MODEL, "feature", "importance", *metric_cols)
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the latest extract, and score it with the best of the retrained and incumbent models."""
    store = trained_store(spark, data_dir)
    loading.load(store, Source(table_path(data_dir, "subscriber_extract"), "extract"))
    modelling.build_features(store, loading.stored_tables(store))
    probability_cols = {
        promotion.INCUMBENT: "incumbent_probability",
        LOGISTIC_REGRESSION: "logistic_probability",
        RANDOM_FOREST: "forest_probability",
    }
    scored_df = promotion.retrain_and_promote(store).withColumnsRenamed(
        probability_cols
    )
    result_cols = ("promoted_model", "churn_probability", "predicted_churn")
    return scored_df.select(
        KEY, LABEL, "split", *probability_cols.values(), *result_cols
    )


def backtest_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the logistic regression by predicting each month's churn with a model trained on earlier months."""
    feed_df = read_table(spark, data_dir, "subscriber_feed")
    return experiments.backtest(
        modelling.build_snapshots(create_store_with_features(spark, data_dir), feed_df)
    )


def train_with_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row with a regression fitted on a SMOTE-balanced training set, and save its test metrics."""
    store = create_store_with_features(spark, data_dir)
    scored_df = oversampling.score_with_smote(
        *modelling.prepare(store.read(modelling.FEATURE_TABLE))
    )
    with store.update() as txn:
        txn.write(
            SMOTE_METRICS,
            binary_metrics(scored_df.filter(col("split") == "test"), ["split"]),
        )
    return scored_df.withColumnRenamed(SCORE, "probability")


def _materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return create_store_with_features(spark, data_dir).read(modelling.FEATURE_TABLE)


def _fit_logistic_on_all_rows(spark: SparkSession, data_dir: str) -> LogisticModel:
    features_df = _materialize_features(spark, data_dir)
    return LogisticModel.fit(
        TrainingSet.of(with_label(features_df), Encoding.learn(features_df))
    )


def _fit_forest_on_training_rows(
    spark: SparkSession, data_dir: str
) -> tuple[Holdout, ForestModel]:
    holdout, encoding = modelling.prepare(_materialize_features(spark, data_dir))
    return holdout, ForestModel.fit(TrainingSet.held_in(holdout, encoding))
