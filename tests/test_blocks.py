import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tenura.ml import experiments, logistic, logistic_fit, training
from tenura.ml.blocks import pack_design_matrix, pack_feature_rows
from tenura.ml.encoding import Encoding
from tenura.ml.logistic import LogisticModel
from tenura.ml.scaling import Scaling
from tenura.ml.training import TrainingSet
from tenura.queries.preparation import build_feature_table
from tenura.session import cached


def make_subscribers_df(spark, num_rows, plans=20):
    return spark.range(num_rows, numPartitions=1).selectExpr(
        "1e9 + id % 70 AS tenure",
        "0.1d AS fee",
        f"if(id % 11 > 0, string(id % {plans}), null) AS plan",
        "'b' AS region",
        "bigint(id % 9 < id % 7) AS label",
        "1d AS weight",
    )


def test_fit_caches_compact_blocks_and_repartitions_large_partition(spark, monkeypatch):
    df = make_subscribers_df(spark, 60_000)
    cached_dfs = []
    monkeypatch.setattr(training, "_MOST_ROWS_PER_TASK", 15_000)
    monkeypatch.setattr(
        logistic, "cached", lambda blocks: cached_dfs.append(blocks) or cached(blocks)
    )
    LogisticModel.fit(
        TrainingSet.of(df, Encoding.learn(df, ["tenure", "fee"], ["plan"]))
    )

    table = cached_dfs[0].withColumn("task", spark_partition_id()).toArrow()
    assert table.nbytes < 20 * 60_000
    assert np.bincount(table["task"]).max() <= len(table) / 3


def test_compare_class_weights_encodes_training_rows_once(
    spark, dirty_dir, monkeypatch
):
    cached_dfs = []
    monkeypatch.setattr(
        logistic, "cached", lambda blocks: cached_dfs.append(blocks) or cached(blocks)
    )
    comparison_df = experiments.compare_class_weights(
        build_feature_table(spark, dirty_dir)
    )

    assert len(cached_dfs) == 1
    assert sorted(row.weighting for row in comparison_df.collect()) == [
        "balanced",
        "plain",
    ]


@pytest.mark.parametrize("common_dummies", [128, 10])
def test_batched_fits_share_passes_and_match_standalone_fits(
    spark, monkeypatch, common_dummies
):
    df = make_subscribers_df(spark, 6_000)
    passes = []
    original_measure = logistic_fit._Layout.measure
    monkeypatch.setattr(logistic_fit, "COMMON_DUMMIES", common_dummies)
    monkeypatch.setattr(
        logistic_fit._Layout,
        "measure",
        lambda *args: passes.append(1) or original_measure(*args),
    )
    training_set = TrainingSet.of(df, Encoding.learn(df, ["tenure", "fee"], ["plan"]))
    batched_models = LogisticModel.fit_each(training_set, balanced=[False, True])
    batched_passes = len(passes)
    standalone_passes = []

    for model, balanced in zip(batched_models, [False, True], strict=True):
        passes.clear()
        standalone_model = LogisticModel.fit(training_set, balanced=balanced)
        standalone_passes.append(len(passes))
        assert model.coefficients == pytest.approx(
            standalone_model.coefficients, abs=1e-12
        )
        assert model.intercept == pytest.approx(standalone_model.intercept, abs=1e-12)
    assert batched_passes == max(standalone_passes)


@pytest.mark.parametrize("plans", [20, 300])
def test_block_scaling_matches_design_matrix_scaling(spark, plans):
    df = make_subscribers_df(spark, 6_000, plans)
    # Both `region` dummy variables are constant: one is always 1 and the other always 0.
    levels = {"plan": tuple(sorted(map(str, range(plans)))), "region": ("a", "b", "c")}
    encoding = Encoding(("tenure", "fee"), levels)
    vectors = encoding.encode(df)
    arrays = encoding.encode_as_array(df)
    expected = Scaling.learn(vectors, encoding)
    for blocks in (
        pack_feature_rows(df, encoding),
        pack_design_matrix(vectors, 2),
        pack_design_matrix(arrays, 2),
    ):
        scaling = Scaling.of_blocks(blocks, encoding)
        assert scaling.mean == pytest.approx(expected.mean, rel=1e-12, abs=0)
        assert scaling.deviation == pytest.approx(expected.deviation, rel=1e-8, abs=0)
