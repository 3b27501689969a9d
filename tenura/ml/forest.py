"""Random forest classifier trained on unscaled features."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from tenura.ml.encoding import FEATURES, BatchEncoder, Encoding
from tenura.ml.forest_files import save_nodes
from tenura.ml.forest_growing import grow_forest
from tenura.ml.forest_scoring import Trees
from tenura.ml.splitting import DRAW, SEED, with_random_draws
from tenura.ml.training import TrainingSet, repartition_if_small
from tenura.schema import KEY, LABEL, SCORE
from tenura.sources.filesystem import require_path
from tenura.sources.package import ship_package
from tenura.sources.scratch import temporary_folder

TREES = 200
MAX_DEPTH = 8

_CLASS_PROBABILITIES = "class_probabilities"
# Each task holds one bootstrap count per (row, tree) pair.
_CELLS_PER_TASK = 25_000_000
# Minimum parallelism for small training sets, provided each task gets enough rows.
_LEAST_TASKS = 8
_FEWEST_ROWS_PER_TASK = 8_000
# Fall back to MLlib's trainer for fewer rows or deeper trees, where blocks and per-node bitmaps aren't worth the cost.
_FEWEST_ROWS_IN_BLOCKS = 100_000
_MOST_LEVELS_IN_BLOCKS = 12


@dataclass(frozen=True)
class ForestModel:
    """A fitted MLlib random forest with its tree `nodes` and feature encoding."""

    encoding: Encoding
    forest: RandomForestClassificationModel
    nodes: Trees

    @classmethod
    def fit(
        cls,
        training_set: TrainingSet,
        trees: int = TREES,
        max_depth: int = MAX_DEPTH,
        seed: int = SEED,
        max_rows: int | None = None,
    ) -> "ForestModel":
        """Train trees on bootstrap samples, using Gini impurity and sqrt(feature count) candidates per split.

        Each level of depth adds a pass over the data and doubles the model size. All training rows are used
        unless `max_rows` limits training to a random sample of approximately that size.
        """
        classifier = RandomForestClassifier(
            featuresCol=FEATURES,
            labelCol=LABEL,
            probabilityCol=_CLASS_PROBABILITIES,
            predictionCol="",
            rawPredictionCol="",
            numTrees=trees,
            maxDepth=max_depth,
            impurity="gini",
            featureSubsetStrategy="sqrt",
            bootstrap=True,
            seed=seed,
            cacheNodeIds=True,
        )
        partitioned_df = _repartition_deterministically(training_set, trees, max_rows)
        spark = training_set.rows.sparkSession
        encoding = training_set.encoding
        num_rows = (
            training_set.size if max_rows is None else min(training_set.size, max_rows)
        )
        with temporary_folder(spark, "forest") as folder:
            if num_rows < _FEWEST_ROWS_IN_BLOCKS or max_depth > _MOST_LEVELS_IN_BLOCKS:
                # Don't cache the vectors: they would compete for memory with MLlib's own binned copy of the rows.
                forest = classifier.fit(
                    encoding.encode(partitioned_df).select(FEATURES, LABEL)
                )
                forest.write().session(spark).save(folder)
            else:
                trained_nodes = grow_forest(
                    partitioned_df, encoding, trees, max_depth, seed
                )
                save_nodes(
                    spark, folder, trained_nodes, classifier, len(encoding.features)
                )
                forest = (
                    RandomForestClassificationModel.read().session(spark).load(folder)
                )
            nodes = Trees.load(spark, folder, max_depth)
        # Copy the model to drop its training summary, which retains the Spark session and the training data's shuffle.
        return cls(encoding, forest.copy(), nodes)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ForestModel":
        require_path(spark, f"{folder}/forest", "train and save the model first")
        forest = (
            RandomForestClassificationModel.read()
            .session(spark)
            .load(f"{folder}/forest")
        )
        nodes = Trees.load(spark, f"{folder}/forest", forest.getMaxDepth())
        return cls(Encoding.load(spark, f"{folder}/encoding"), forest, nodes)

    def save(self, spark: SparkSession, folder: str) -> None:
        self.encoding.save(spark, f"{folder}/encoding")
        self.forest.write().session(spark).overwrite().save(f"{folder}/forest")

    @property
    def importances(self) -> np.ndarray:
        """Feature importances, as each feature's share of the total impurity decrease."""
        return self.forest.featureImportances.toArray()

    def score(self, rows: DataFrame) -> DataFrame:
        """Add a `score` column with the predicted churn probability."""
        encoder = BatchEncoder.of(self.encoding)
        nodes = self.nodes

        @arrow_udf("double")
        def forest_probability(*columns: pa.Array) -> pa.Array:
            return pa.array(
                nodes.probabilities(*encoder.encode(columns), encoder.inputs)
            )

        ship_package(rows.sparkSession)
        return repartition_if_small(rows).withColumn(
            SCORE, forest_probability(*self.encoding.input_columns())
        )


def _repartition_deterministically(
    training_set: TrainingSet, trees: int, max_rows: int | None
) -> DataFrame:
    """Partition and sort rows by their random draws, using a partition count that is independent of the cluster.

    MLlib samples by row position. A deterministic layout gives the same forest for any storage layout or cluster,
    lets lost partitions be recomputed identically, and ensures duplicate rows are sampled independently.
    """
    df, size = training_set.rows, training_set.size
    training_cols = [LABEL, *training_set.encoding.inputs]
    if DRAW not in df.columns:
        df = with_random_draws(df.select(KEY, *training_cols))
    if max_rows is not None and max_rows < size:
        df = df.filter(pmod(xxhash64(DRAW), lit(size)) < max_rows)
        size = max_rows
    tasks = max(
        min(_LEAST_TASKS, math.ceil(size / _FEWEST_ROWS_PER_TASK)),
        math.ceil(size * trees / _CELLS_PER_TASK),
    )
    return (
        df.select(DRAW, *training_cols)
        .repartition(tasks, DRAW)
        .sortWithinPartitions(DRAW)
    )
