from threading import Lock

from pyspark.ml.classification import RandomForestClassifier

from tenura.ml import experiments
from tenura.ml.encoding import Encoding
from tenura.ml.forest import ForestModel
from tenura.ml.logistic import LogisticModel
from tenura.ml.training import TrainingSet
from tenura.queries.preparation import build_feature_table


def test_fits_large_folds_sequentially_regardless_of_core_count(
    spark, dirty_dir, monkeypatch
):
    features = build_feature_table(spark, dirty_dir)
    fit_lock = Lock()
    monkeypatch.setattr(experiments, "_ROWS_IN_PROGRESS", features.count() // 2)

    def fit_with_lock(training_set):
        assert fit_lock.acquire(blocking=False), "Two folds are being fitted at once"
        try:
            return LogisticModel.fit(training_set)
        finally:
            fit_lock.release()

    folds = experiments.cross_validate(
        features, {"model": fit_with_lock}, folds=2
    ).collect()
    assert sum(fold.test_rows for fold in folds) == features.count()


def test_forest_fit_does_not_cache_design_matrix(spark, monkeypatch):
    original_fit = RandomForestClassifier.fit
    storage_levels = []

    def recording_fit(classifier, matrix):
        storage_levels.append(
            (matrix.storageLevel.useMemory, matrix.storageLevel.useDisk)
        )
        return original_fit(classifier, matrix)

    monkeypatch.setattr(RandomForestClassifier, "fit", recording_fit)
    df = spark.range(50).selectExpr(
        "string(id) AS customer_id", "id AS tenure", "id % 2 AS label"
    )
    ForestModel.fit(TrainingSet.of(df, Encoding(("tenure",), {})), trees=2, max_depth=1)
    assert storage_levels == [(False, False)]
