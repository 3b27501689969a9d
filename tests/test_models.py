from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, current_date, when

from tenura.errors import InvalidInputError, MissingInputError, TenuraError
from tenura.ml import encoding as encoding_module
from tenura.ml import experiments, logistic_fit
from tenura.ml.encoding import Encoding, vocabulary, with_label
from tenura.ml.forest import ForestModel
from tenura.ml.importance import permutation_importance
from tenura.ml.logistic import LogisticModel
from tenura.ml.models import fit_models, top_features, with_predictions, with_scores
from tenura.ml.newton import NewtonSearch
from tenura.ml.reasons import risk_reasons
from tenura.ml.training import TrainingSet
from tenura.operators.features import with_features
from tenura.plans import modelling
from tenura.queries.preparation import DESIGN_MATRIX_SQL, build_feature_table
from tenura.schema import ATTRIBUTES
from tests.comparison import exact_logistic_fit, run_sql
from tests.made_up import make_flat_df, make_record, collect_sorted

SMALL_TRAINERS = {
    "logistic_regression": LogisticModel.fit,
    "random_forest": partial(ForestModel.fit, trees=10),
}


@pytest.fixture(scope="module")
def features(spark, dirty_dir):
    return build_feature_table(spark, dirty_dir)


@pytest.fixture(scope="module")
def training(features):
    return TrainingSet.of(with_label(features), Encoding.learn(features))


@pytest.fixture(scope="module")
def models(training):
    return fit_models(training, SMALL_TRAINERS)


@pytest.fixture(scope="module")
def exact_solution(dirty_dir):
    matrix = run_sql(DESIGN_MATRIX_SQL, dirty_dir)
    return exact_logistic_fit(
        matrix["features"].to_pylist(), matrix["label"].to_pylist()
    )[0]


def test_unseen_and_null_levels_encode_as_baseline(spark):
    train_df = make_flat_df(
        spark, [make_record(contract=level) for level in ("b", "a", "c", None)]
    )
    encoding = Encoding.learn(train_df, ["tenure"], ["contract", "gender"])
    assert [feature.name for feature in encoding.features] == [
        "tenure",
        "contract_b",
        "contract_c",
    ]

    new_df = make_flat_df(
        spark,
        [
            make_record(contract=level, tenure=None)
            for level in ("c", "a", None, "unseen")
        ],
    )
    assert [row.features for row in encoding.design_matrix(new_df).collect()] == [
        [0, 0, 1],
        *[[0, 0, 0]] * 3,
    ]
    assert [
        count for (count,) in new_df.select(encoding.unseen_levels()).collect()
    ] == [0, 0, 0, 1]


def test_encoding_from_vocabulary_matches_learned_encoding(features, models):
    assert (
        Encoding.from_vocabulary(vocabulary(features))
        == models["logistic_regression"].encoding
    )


def test_logistic_regression_matches_exact_solution(models, exact_solution):
    model = models["logistic_regression"]
    assert [*model.coefficients, model.intercept] == pytest.approx(
        exact_solution, abs=1e-7
    )


def test_sparse_encoding_matches_dense_encoding(
    features, training, models, exact_solution, monkeypatch
):
    dense = models["logistic_regression"]
    dense_matrix = dense.encoding.design_matrix(features)
    dense_scores = with_scores({"narrow": dense}, features)
    monkeypatch.setattr(encoding_module, "MAX_DENSE_FEATURES", 0)

    assert sorted(dense.encoding.design_matrix(features).collect()) == sorted(
        dense_matrix.collect()
    )
    sparse = LogisticModel.fit(training)
    assert [*sparse.coefficients, sparse.intercept] == pytest.approx(
        exact_solution, abs=1e-7
    )
    assert (
        sparse.score(dense_scores)
        .agg(F.max(F.abs(col("score") - col("narrow"))))
        .first()[0]
        < 1e-7
    )


def test_fit_converges_with_levels_outside_dense_hessian_block(
    training, exact_solution, monkeypatch
):
    monkeypatch.setattr(logistic_fit, "COMMON_DUMMIES", 30)
    model = LogisticModel.fit(training)
    assert [*model.coefficients, model.intercept] == pytest.approx(
        exact_solution, abs=1e-4
    )


def test_fit_raises_when_not_converged(training):
    with pytest.raises(TenuraError, match="not converged"):
        LogisticModel.fit(training, max_iterations=1)


def test_encoding_supports_high_cardinality_columns(spark):
    notes_df = spark.range(250_002).select(col("id").cast("string").alias("note"))
    assert len(Encoding.learn(notes_df, [], ["note"]).features) == 250_001


def test_model_inputs_exclude_only_key_and_target(features):
    assert encoding_module.model_inputs(features) == (
        [*encoding_module.NUMERIC_INPUTS],
        [*encoding_module.TEXT_INPUTS],
    )
    with pytest.raises(InvalidInputError, match="since"):
        encoding_module.model_inputs(features.withColumn("since", current_date()))


def test_holdout_rows_do_not_leak_into_scaling_or_fitting(features, store):
    holdout, encoding = modelling.prepare(features)
    trainers = {"logistic_regression": LogisticModel.fit}
    corrupted_charge = when(col("split") == "test", 1e6).otherwise(
        col("monthly_charges")
    )
    fitted_params = []
    for df in (
        holdout.rows,
        holdout.rows.withColumn("monthly_charges", corrupted_charge),
    ):
        with store.update() as transaction:
            modelling.fit_and_save(
                transaction, replace(holdout, rows=df), encoding, trainers
            )
        model = modelling.load_model(store)
        fitted_params.append(
            [*model.coefficients, *model.scaling.mean, *model.scaling.scale]
        )
    assert fitted_params[0] == pytest.approx(fitted_params[1], abs=1e-9)


def test_constant_collinear_and_separating_features_have_finite_coefficients(spark):
    retained = [make_record(customer_id=f"S{i}", monthly_charges=0.1) for i in range(7)]
    churned = [
        make_record(monthly_charges=0.1, churn="Yes", partner="Yes", dependents="Yes")
    ] * 3
    df = make_flat_df(spark, retained + churned)
    model = experiments.fit_on_attributes(
        df, ["monthly_charges", "partner", "dependents"]
    )
    solution, _ = exact_logistic_fit(
        [[0, 0, 0]] * 7 + [[0, 1, 1]] * 3, [0] * 7 + [1] * 3
    )
    assert [*model.coefficients, model.intercept] == pytest.approx(solution, abs=1e-7)
    assert (model.scaling.mean[0], model.scaling.scale[0]) == (0.1, 1.0)


def test_intercept_only_model_predicts_base_churn_rate(spark):
    df = make_flat_df(
        spark,
        [
            make_record(churn="Yes"),
            make_record(),
            make_record(),
            make_record(churn=None),
        ],
    )
    scored_df = experiments.fit_on_attributes(df, []).score(df)
    assert [row.score for row in scored_df.collect()] == pytest.approx([0.25] * 4)


def test_balanced_fit_matches_exact_weighted_solution(training, dirty_dir):
    matrix = run_sql(DESIGN_MATRIX_SQL, dirty_dir)
    labels = matrix["label"].to_numpy()
    weights = len(labels) / 2 / np.bincount(labels)[labels]
    solution, _ = exact_logistic_fit(matrix["features"].to_pylist(), labels, weights)
    model = LogisticModel.fit(training, balanced=True)
    assert [*model.coefficients, model.intercept] == pytest.approx(solution, abs=1e-7)


def test_fit_raises_on_single_class(spark):
    with pytest.raises(InvalidInputError, match="found 0 and 2"):
        experiments.fit_on_attributes(
            make_flat_df(spark, [make_record(), make_record(churn="yes")]), ["tenure"]
        )


def test_newton_search_recovers_from_overshoot():
    search = NewtonSearch(np.array([3.0]))
    for _ in range(30):
        x = search.point[0]
        gradient = np.array([x / np.hypot(1, x)])
        curvature = np.hypot(1, x) ** -3
        search.take(np.hypot(1, x), gradient, gradient / curvature)
    assert search.done
    assert search.point == pytest.approx([0], abs=1e-9)


def test_forest_is_independent_of_partitioning(features, training, models):
    forest = models["random_forest"]
    refitted_forest = SMALL_TRAINERS["random_forest"](
        replace(training, rows=training.rows.repartition(5))
    )
    assert (
        with_scores({"first": forest, "second": refitted_forest}, features)
        .where("first <> second")
        .isEmpty()
    )


def test_forest_is_independent_of_default_parallelism(spark, monkeypatch):
    columns = (
        "string(id) AS customer_id",
        "id % 70 AS tenure",
        "bigint(id % 9 < id % 7) AS label",
    )
    df = spark.range(20_000).selectExpr(*columns)
    training = TrainingSet.of(df, Encoding(("tenure",), {}))
    forests = {}
    for name, cores in (("on_two", 2), ("on_four", 4)):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        forests[name] = ForestModel.fit(training, trees=3, max_depth=2)
    assert with_scores(forests, df).where("on_two <> on_four").isEmpty()


def test_default_forest_bootstraps_duplicate_rows_independently(spark):
    df = spark.range(2000).selectExpr(
        "if(id < 900, 'copied', string(id)) AS customer_id",
        "if(id < 900, 0, id % 70 + 1) AS tenure",
        "bigint(id < 900) AS label",
    )
    model = ForestModel.fit(TrainingSet.of(df, Encoding(("tenure",), {})))
    assert (
        model.forest.getNumTrees,
        model.forest.getSeed(),
        model.forest.getBootstrap(),
    ) == (200, 42, True)
    assert model.score(df).agg(avg("score")).first()[0] == pytest.approx(0.45, abs=0.02)


def test_forest_scores_after_session_uses_observation(spark, features, models):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert models["random_forest"].score(features).agg(F.max("score")).first()[0] <= 1


@pytest.mark.parametrize("name", SMALL_TRAINERS)
def test_save_load_round_trip_preserves_scores(spark, features, models, tmp_path, name):
    model = models[name]
    model_dir = str(tmp_path / "model")
    with pytest.raises(MissingInputError):
        type(model).load(spark, model_dir)
    model.save(spark, model_dir)
    scored_df = with_scores(
        {"before": model, "after": type(model).load(spark, model_dir)}, features
    )
    assert (
        scored_df.where("before = after AND after BETWEEN 0 AND 1").count()
        == features.count()
    )


@pytest.mark.parametrize("name", SMALL_TRAINERS)
def test_predictions_on_unlabelled_data_preserve_input_columns(spark, models, name):
    edge_cases = [
        make_record(),
        make_record(contract="never seen", tenure=10**15),
        dict.fromkeys(make_record()),
    ]
    unlabelled_df = with_features(make_flat_df(spark, edge_cases)).drop("churn")
    predictions_df = with_predictions(unlabelled_df, models[name], threshold=0.3)
    assert collect_sorted(
        predictions_df.drop("churn_probability", "predicted_churn")
    ) == collect_sorted(unlabelled_df)
    for row in predictions_df.collect():
        assert 0 <= row.churn_probability <= 1
        assert (row.predicted_churn == "Yes") == (row.churn_probability >= 0.3)


def test_top_features_ranks_by_magnitude_and_preserves_sign(spark, models):
    coefficients = [
        row.importance
        for row in top_features(spark, models["logistic_regression"]).collect()
    ]
    assert (
        coefficients
        == sorted(models["logistic_regression"].coefficients, key=abs, reverse=True)[
            :15
        ]
    )
    importances = [
        row.importance
        for row in top_features(spark, models["random_forest"], limit=1000).collect()
    ]
    assert importances == sorted(importances, reverse=True)
    assert sum(importances) == pytest.approx(1)
    with pytest.raises(ValueError, match="neither"):
        top_features(spark, object())


def test_risk_reasons_are_largest_log_odds_contributions(features, models):
    model = models["logistic_regression"]
    deduplicated_df = features.dropDuplicates(["customer_id"]).cache()
    reasons = risk_reasons(deduplicated_df, model).toPandas().sort_values("reason_rank")
    all_reasons = risk_reasons(deduplicated_df, model, reasons=100).toPandas()
    churners = (
        with_predictions(deduplicated_df, model)
        .where("predicted_churn = 'Yes'")
        .toPandas()
    )
    deduplicated_df.unpersist()

    assert set(reasons.customer_id) == set(churners.customer_id) != set()
    for key, customer_reasons in reasons.groupby("customer_id"):
        candidates = all_reasons[all_reasons.customer_id == key]
        assert (
            customer_reasons.log_odds_added.tolist()
            == candidates.log_odds_added.nlargest(3).tolist()
        )
    assert not {
        "tenure_bucket",
        "is_month_to_month",
        "has_internet",
        "num_services",
    } & set(all_reasons.attribute)

    male_idx = [feature.name for feature in model.encoding.features].index(
        "gender_Male"
    )
    for row in all_reasons[all_reasons.attribute == "gender"].itertuples():
        standardized = (
            (row.attribute_value == "Male") - model.scaling.mean[male_idx]
        ) / model.scaling.scale[male_idx]
        assert row.log_odds_added == pytest.approx(
            model.coefficients[male_idx] * standardized
        )


def test_permutation_importance_is_nonzero_only_for_used_attributes(spark):
    records = [
        make_record(
            customer_id=str(n), tenure=n % 40, churn="Yes" if n % 40 < 13 else "No"
        )
        for n in range(600)
    ]
    df = with_label(
        with_features(
            make_flat_df(
                spark, [*records, make_record(tenure=30, gender=None), *records[:5]]
            )
        )
    )
    # The model uses tenure only through a derived feature, which separates the classes perfectly.
    model = experiments.fit_on_attributes(df, ["tenure_bucket"])
    auc_drops = {
        row.attribute: row.auc_drop
        for row in permutation_importance({"model": model}, df).collect()
    }
    assert set(auc_drops) == set(ATTRIBUTES)
    assert auc_drops.pop("tenure") == pytest.approx(0.5, abs=0.08)
    assert set(auc_drops.values()) == {0.0}


def test_cross_validation_excludes_validation_fold_from_training(features):
    training_sizes = []

    def fit_spy(training):
        training_sizes.append(training.size)
        return LogisticModel.fit(training)

    trainers = SMALL_TRAINERS | {"logistic_regression": fit_spy}
    fold_metrics = experiments.cross_validate(features, trainers, folds=3).toPandas()
    logistic, forest = (
        metrics.sort_values("fold") for _, metrics in fold_metrics.groupby("model_name")
    )
    assert logistic.fold.tolist() == [1, 2, 3]
    assert set(fold_metrics.total_rows) == {features.count()}
    assert sorted(training_sizes) == sorted(logistic.total_rows - logistic.test_rows)
    assert logistic.test_churned.tolist() == forest.test_churned.tolist()
    assert forest.mean_roc_auc.tolist() == pytest.approx([forest.roc_auc.mean()] * 3)
