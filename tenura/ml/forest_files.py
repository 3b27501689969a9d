"""Serialize trained tree nodes in MLlib's random forest format so that any Spark application can load them."""

import json
import time

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct, when

from tenura.ml.forest_growing import gini
from tenura.sources.small_tables import create_small_df


def save_nodes(
    spark: SparkSession,
    folder: str,
    nodes: np.ndarray,
    classifier: RandomForestClassifier,
    num_features: int,
) -> None:
    """Write `nodes` and the parameters of `classifier` to a new folder as an MLlib random forest model."""
    params = {
        param.name: value for param, value in classifier.extractParamMap().items()
    }
    tree_params = {
        name: value
        for name, value in params.items()
        if hasattr(DecisionTreeClassifier, name)
    }

    def build_metadata(
        model_type: str, uid: str, param_map: dict[str, object], **extra: int
    ) -> str:
        provenance = {
            "timestamp": round(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": uid,
        }
        class_name = (
            f"org.apache.spark.ml.classification.{model_type}ClassificationModel"
        )
        return json.dumps(
            {
                "class": class_name,
                **provenance,
                "paramMap": param_map,
                "defaultParamMap": {},
                **extra,
            }
        )

    num_trees = classifier.getNumTrees()
    forest = build_metadata(
        "RandomForest",
        classifier.uid,
        params,
        numFeatures=num_features,
        numClasses=2,
        numTrees=num_trees,
    )
    trees = [
        (i, build_metadata("DecisionTree", f"{classifier.uid}_{i}", tree_params), 1.0)
        for i in range(num_trees)
    ]
    create_small_df(spark, [(forest,)], "value string").write.text(f"{folder}/metadata")
    create_small_df(spark, trees, "_1 int, _2 string, _3 double").write.parquet(
        f"{folder}/treesMetadata"
    )
    _node_table(spark, nodes).write.parquet(f"{folder}/data")


def _node_table(spark: SparkSession, nodes: np.ndarray) -> DataFrame:
    predictions = nodes["counts"].argmax(axis=1)
    left, node_ids = _prune_leaves(nodes["left"].copy(), nodes["level"], predictions)
    columns = {
        **{name: nodes[name] for name in ("tree", "feature", "threshold", "gain")},
        "number": node_ids,
        "prediction": predictions,
        "impurity": np.where(nodes["gain"] < 0, -1, gini(nodes["counts"])),
        "negatives": nodes["counts"][:, 0],
        "positives": nodes["counts"][:, 1],
        "left": np.where(left < 0, -1, node_ids[left]),
        "right": np.where(left < 0, -1, node_ids[left + 1]),
    }
    is_leaf = col("left") < 0
    split = struct(
        when(is_leaf, -1).otherwise(col("feature")).cast("int").alias("featureIndex"),
        when(is_leaf, array())
        .otherwise(array("threshold"))
        .alias("leftCategoriesOrThreshold"),
        lit(-1).alias("numCategories"),
    )
    node_data = struct(
        col("number").cast("int").alias("id"),
        col("prediction").cast("double").alias("prediction"),
        "impurity",
        array("negatives", "positives").alias("impurityStats"),
        (col("negatives") + col("positives")).cast("long").alias("rawCount"),
        when(is_leaf, -1.0).otherwise(col("gain")).alias("gain"),
        *(col(side).cast("int").alias(f"{side}Child") for side in ("left", "right")),
        split.alias("split"),
    )
    nodes_df = spark.createDataFrame(
        pa.table({name: values[node_ids >= 0] for name, values in columns.items()})
    )
    return nodes_df.coalesce(1).select(
        col("tree").cast("int").alias("treeID"), node_data.alias("nodeData")
    )


def _prune_leaves(
    left: np.ndarray, depths: np.ndarray, predictions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sibling leaves with the same prediction. Return left child indices and preorder IDs (-1 if pruned)."""
    subtree_sizes = np.ones(len(left), int)
    node_ids = np.where(depths == 0, 0, -1)
    for depth in reversed(range(depths.max())):
        parents = np.flatnonzero((depths == depth) & (left >= 0))
        left_children = left[parents]
        size = 1 + subtree_sizes[left_children] + subtree_sizes[left_children + 1]
        is_merged = (size == 3) & (
            predictions[left_children] == predictions[left_children + 1]
        )
        left[parents], subtree_sizes[parents] = np.where(
            is_merged, -1, left_children
        ), np.where(is_merged, 1, size)
    for depth in range(depths.max()):
        parents = np.flatnonzero((depths == depth) & (left >= 0))
        left_children = left[parents]
        node_ids[left_children] = node_ids[parents] + 1
        node_ids[left_children + 1] = (
            node_ids[left_children] + subtree_sizes[left_children]
        )
    return left, node_ids
