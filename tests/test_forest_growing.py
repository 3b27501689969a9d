from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import RandomForestClassifier

from tenura.ml import forest, forest_growing
from tenura.ml.encoding import Encoding
from tenura.ml.forest import ForestModel
from tenura.ml.training import TrainingSet


def make_training_set(spark, num_rows, levels=5):
    df = spark.range(num_rows, numPartitions=2).selectExpr(
        "string(id) AS customer_id",
        "xxhash64(id) AS split_draw",
        "if(id % 13 = 0, null, id % 70) AS tenure",
        "if(id % 17 = 0, double('nan'), sin(id)) AS charge",
        "0 AS unused",
        "3 AS constant",
        f"CASE WHEN id % 11 > 0 THEN string(id % {levels}) END AS plan",
        "bigint(id % 70 < 20 OR id % 5 = 3 AND sin(id) > 0 OR hash(id) % 7 = 0) AS label",
    )
    return TrainingSet.of(
        df, Encoding.learn(df, ["tenure", "charge", "unused", "constant"], ["plan"])
    )


def save_and_read_nodes(spark, model, model_dir):
    model.save(spark, str(model_dir))
    nodes = pq.read_table(model_dir / "forest" / "data").to_pylist()
    return sorted(nodes, key=lambda node: (node["treeID"], node["nodeData"]["id"]))


@pytest.mark.parametrize(
    ("levels", "settings", "megabytes_per_pass"),
    [
        (5, {"trees": 40, "max_depth": 8}, 1),
        (300, {"trees": 3, "max_depth": 10, "seed": -7}, 256),
        (5, {"trees": 1, "max_depth": 0, "seed": 2**40, "max_rows": 28_000}, 256),
    ],
)
def test_block_training_builds_same_trees_as_mllib(
    spark, monkeypatch, tmp_path, levels, settings, megabytes_per_pass
):
    classifier = partial(RandomForestClassifier, maxMemoryInMB=megabytes_per_pass)
    monkeypatch.setattr(forest, "RandomForestClassifier", classifier)
    training_set = make_training_set(spark, 30_000, levels)
    original_encode = Encoding.encode
    # Both trainers need the same row order. Checkpoint because Spark drops a sort below the high-cardinality lookup join.
    monkeypatch.setattr(
        Encoding,
        "encode",
        lambda encoding, df: original_encode(encoding, df.localCheckpoint()),
    )
    mllib_model = ForestModel.fit(training_set, **settings)

    monkeypatch.setattr(RandomForestClassifier, "fit", None)
    monkeypatch.setattr(forest, "_FEWEST_ROWS_IN_BLOCKS", 0)
    monkeypatch.setattr(
        forest_growing, "_COUNTS_PER_PASS", megabytes_per_pass * 2**20 // 8
    )
    monkeypatch.setattr(forest_growing, "_BLOCK_BYTES", 200_000)
    block_model = ForestModel.fit(training_set, **settings)
    assert save_and_read_nodes(
        spark, block_model, tmp_path / "ours"
    ) == save_and_read_nodes(spark, mllib_model, tmp_path / "theirs")
    assert block_model.importances.tolist() == mllib_model.importances.tolist()


def test_large_dataset_trains_on_all_rows_without_per_row_vectors(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        Encoding, "encode", lambda *_: pytest.fail("The rows were turned into vectors")
    )
    model = ForestModel.fit(make_training_set(spark, 120_000), trees=2, max_depth=1)
    roots = [
        node["nodeData"]
        for node in save_and_read_nodes(spark, model, tmp_path)
        if node["nodeData"]["id"] == 0
    ]
    assert [root["rawCount"] for root in roots] == pytest.approx(
        [120_000] * 2, rel=0.01
    )
