from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from tenura.ml import forest_scoring
from tenura.ml.encoding import Encoding
from tenura.ml.forest import ForestModel
from tenura.ml.training import TrainingSet
from tests.comparison import physical_plan


@pytest.mark.parametrize(("levels", "depth"), [(5, 0), (5, 6), (300, 4)])
def test_batch_scoring_matches_mllib_probabilities_exactly(
    spark, monkeypatch, levels, depth
):
    monkeypatch.setattr(forest_scoring, "_ANSWERS_AT_ONCE", 1000)
    df = spark.range(1500, numPartitions=2).selectExpr(
        "string(id) AS customer_id",
        "if(id % 13 = 0, null, id % 70) AS tenure",
        "if(id % 17 = 0, double('nan'), sin(id)) AS charge",
        f"CASE WHEN id >= 1400 THEN 'unseen' WHEN id % 11 > 0 THEN string(id % {levels}) END AS plan",
        "bigint(id % 70 < 20 OR id % 5 = 3 AND sin(id) > 0) AS label",
    )
    train_df = df.filter("plan IS DISTINCT FROM 'unseen'")
    encoding = Encoding.learn(train_df, ["tenure", "charge"], ["plan"])
    model = ForestModel.fit(
        TrainingSet.of(train_df, encoding), trees=7, max_depth=depth
    )

    assert physical_plan(model.score(df)).count("ArrowEvalPython") == 1
    scored_df = model.forest.transform(encoding.encode(model.score(df)))
    actual, expected = zip(
        *scored_df.select("score", vector_to_array("class_probabilities")[1]).collect(),
        strict=True,
    )
    assert len(actual) == 1500
    assert actual == expected


@pytest.mark.parametrize(("depth", "steps_by_row"), [(8, 0), (11, 3)])
def test_per_row_traversal_is_used_only_beyond_depth_eight(spark, depth, steps_by_row):
    df = spark.range(1003).selectExpr(
        "string(id) AS customer_id",
        "id % 70 AS tenure",
        "sin(id) AS charge",
        "bigint(hash(id) > 0) AS label",
    )
    encoding = Encoding(("tenure", "charge"), {})
    lookup_sizes = []
    model = ForestModel.fit(TrainingSet.of(df, encoding), trees=2, max_depth=depth)
    assert max(tree.depth for tree in model.forest.trees) == depth
    mllib_df = model.forest.transform(encoding.encode(df))
    columns = np.array(
        mllib_df.select(
            "tenure", "charge", vector_to_array("class_probabilities")[1]
        ).collect()
    ).T

    class ChildrenSpy(np.ndarray):
        def take(self, indices):
            lookup_sizes.append(len(indices))
            return self[indices]

        def __getitem__(self, indices):
            return np.asarray(self)[indices]

    spied_nodes = replace(model.nodes, children=model.nodes.children.view(ChildrenSpy))
    assert (
        spied_nodes.probabilities(
            columns[:2], np.empty((0, 1003)), np.arange(2)
        ).tolist()
        == columns[2].tolist()
    )
    assert lookup_sizes == [1003] * 2 * steps_by_row
