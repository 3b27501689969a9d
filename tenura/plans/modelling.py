"""From the stored tables to features, saved models, their evaluation and the scored export."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tenura.errors import InvalidInputError
from tenura.functions.outcomes import DEFAULT_THRESHOLD
from tenura.ml.encoding import Encoding, model_inputs
from tenura.ml.models import (
    LOGISTIC_REGRESSION,
    MODEL_TYPES,
    TRAINERS,
    ChurnModel,
    Trainer,
    fit_models,
    score_by_model,
    top_features,
    with_predictions,
)
from tenura.ml.splitting import Holdout, SplitSettings
from tenura.ml.training import TrainingSet
from tenura.operators import evaluation
from tenura.operators.features import with_features
from tenura.operators.ingest import clean_records
from tenura.operators.reshape import union_tables
from tenura.operators.roc import roc_curve
from tenura.operators.snapshots import monthly_snapshots
from tenura.operators.tables import SubscriberTables
from tenura.schema import ATTRIBUTES, INPUT_SCHEMAS, KEY, MODEL, require_columns
from tenura.session import map_concurrently
from tenura.sources.scratch import scratch_scope, staged
from tenura.sources.store import Draft, Output, Store

FEATURE_TABLE = Output("tables/features", "features")
FEATURE_EXPORT = Output("exports/features", "features")
SNAPSHOTS = Output("tables/monthly_snapshots", "backtest")

MODELS = {name: Output(f"models/{name}", "train") for name in MODEL_TYPES}
TRAINING_METRICS = Output("reports/training_metrics", "train")
SERVING_MODEL_NAME = "in_service"
SERVING_MODEL = Output(f"models/{SERVING_MODEL_NAME}", "promote")

TEST_SCORES = Output("evaluation/test_scores", "evaluate")
TEST_METRICS = Output("evaluation/metrics", "evaluate")
CONFUSION_MATRIX = Output("evaluation/confusion_matrix", "evaluate")
CLASSIFICATION_REPORT = Output("evaluation/classification_report", "evaluate")
ROC_CURVE = Output("evaluation/roc_curve", "evaluate")
TOP_FEATURES = Output("evaluation/top_features", "evaluate")

DASHBOARD_SCORES = Output("tables/dashboard_scores", "export")
DASHBOARD_EXPORT = Output("exports/dashboard_scores", "export")
EXTRACT_SCORES = Output("tables/extract_scores", "score")


def build_features(
    store: Store,
    tables: SubscriberTables,
    csv_copy: bool = True,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Join the tables, add features and any `extra` columns, and write the result, with a CSV export by default."""
    with store.update() as draft:
        features = draft.write(
            FEATURE_TABLE, with_features(tables.joined()).withColumns(dict(extra or {}))
        )
        if csv_copy:
            draft.export(FEATURE_EXPORT, features)
    return features


@scratch_scope()
def build_snapshots(store: Store, feed: DataFrame) -> DataFrame:
    """Build monthly snapshots from the stored feature table and the change feed, overwriting existing snapshots."""
    require_columns(feed, INPUT_SCHEMAS["subscriber_feed"].names, "The feed")
    with store.update() as draft:
        return draft.write(
            SNAPSHOTS, monthly_snapshots(store.read(FEATURE_TABLE), feed)
        )


@scratch_scope()
def train_models(
    store: Store,
    trainers: Mapping[str, Trainer] = TRAINERS,
    split: SplitSettings = SplitSettings(),
    inputs: Sequence[str] | None = None,
) -> DataFrame:
    """Fit the models on the stored feature table's training split, save them, and return their test set metrics."""
    holdout, encoding = prepare(store.read(FEATURE_TABLE), split, inputs)
    with store.update() as draft:
        models = fit_and_save(draft, holdout, encoding, trainers)
        with staged(score_by_model(models, holdout.test), "test-scores") as scored:
            metrics = evaluation.measure(scored).select(
                MODEL,
                lit(sum(holdout.train_sizes)).cast("long").alias("train_rows"),
                col("row_count").alias("test_rows"),
                lit(len(encoding.features)).cast("long").alias("feature_count"),
                *evaluation.BINARY_METRICS,
            )
            return draft.write(TRAINING_METRICS, metrics)


def prepare(
    features: DataFrame,
    split: SplitSettings = SplitSettings(),
    inputs: Sequence[str] | None = None,
) -> tuple[Holdout, Encoding]:
    """Create the train/test split and concurrently learn the categorical levels from the full feature table.

    `inputs` defaults to all columns except the key and the label.
    """
    numeric_columns, categorical_columns = model_inputs(
        features if inputs is None else features.select(*inputs)
    )
    tasks = partial(Holdout.of, features, split), partial(
        Encoding.learn, features, numeric_columns, categorical_columns
    )
    holdout, encoding = map_concurrently(
        features.sparkSession, lambda task: task(), tasks
    )
    return holdout, encoding


def fit_and_save(
    draft: Draft,
    holdout: Holdout,
    encoding: Encoding,
    trainers: Mapping[str, Trainer] = TRAINERS,
) -> dict[str, ChurnModel]:
    """Fit scaling and models on the training set only, and save each model with its encoding and split settings."""
    spark = holdout.features.sparkSession
    models = fit_models(TrainingSet.held_in(holdout, encoding), trainers)

    def save_model(name: str) -> None:
        models[name].save(
            spark, draft.folder(MODELS[name], split=asdict(holdout.split))
        )

    map_concurrently(spark, save_model, models)
    return models


def load_model(store: Store, name: str = LOGISTIC_REGRESSION) -> ChurnModel:
    """Load a model from the last completed training run, or the serving model ('in_service'). Raise if missing."""
    output = SERVING_MODEL if name == SERVING_MODEL_NAME else MODELS[name]
    return MODEL_TYPES[store.entry(output).get("kind", name)].load(
        store.spark, store.location(output)
    )


@scratch_scope()
def evaluate_models(store: Store) -> DataFrame:
    """Reload both models and compare them on the test set defined by their saved split settings, without refitting.

    Writes their metrics, confusion matrices, classification reports, ROC curves and top features,
    and returns one row per model and actual class.
    """
    model_entries = [store.entry(output) for output in MODELS.values()]
    if store.entry(FEATURE_TABLE)["version"] > min(
        entry["version"] for entry in model_entries
    ):
        raise InvalidInputError(
            "The feature table has changed, so its held-out rows have too: run 'train' first"
        )
    split = model_entries[0].get("split")
    if split is None or any(entry.get("split") != split for entry in model_entries):
        raise InvalidInputError(
            "The saved models have no held-out rows in common: run 'train' first"
        )
    models = {name: load_model(store, name) for name in MODELS}
    test_set = Holdout.of(store.read(FEATURE_TABLE), SplitSettings(**split)).test

    with store.update() as draft:
        scored = draft.write(TEST_SCORES, score_by_model(models, test_set))
        metrics = draft.write(TEST_METRICS, evaluation.measure(scored))
        draft.write_all(
            {
                CONFUSION_MATRIX: evaluation.confusion_matrix(metrics),
                CLASSIFICATION_REPORT: evaluation.classification_report(metrics),
                ROC_CURVE: roc_curve(scored),
                TOP_FEATURES: union_tables(
                    {
                        name: top_features(store.spark, model)
                        for name, model in models.items()
                    },
                    MODEL,
                ),
            }
        )
    return evaluation.class_breakdown(metrics)


def export_scores(
    store: Store,
    threshold: float = DEFAULT_THRESHOLD,
    model_name: str = LOGISTIC_REGRESSION,
) -> DataFrame:
    """Score the full feature table with a saved model, and write the result with a flat CSV export for dashboards."""
    scored = with_predictions(
        store.read(FEATURE_TABLE), load_model(store, model_name), threshold
    )
    with store.update() as draft:
        scores = draft.write(DASHBOARD_SCORES, scored)
        draft.export(DASHBOARD_EXPORT, scores)
    return scores


def score_extract(
    store: Store,
    extract: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    model_name: str = LOGISTIC_REGRESSION,
) -> DataFrame:
    """Score each row of a raw extract with a saved model and write the result. The churn column is not required.

    `unseen_levels` counts the row's categorical values unknown to the model, which make the score less reliable.
    """
    require_columns(extract, [KEY, *ATTRIBUTES], "The extract")
    model = load_model(store, model_name)
    scored = with_predictions(
        with_features(clean_records(extract)), model, threshold
    ).select(
        KEY,
        model.encoding.unseen_levels().alias("unseen_levels"),
        "churn_probability",
        "predicted_churn",
    )
    with store.update() as draft:
        return draft.write(EXTRACT_SCORES, scored)
