"""Training data for model fitting, and helpers for choosing the number of tasks."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tenura.ml.encoding import Encoding
from tenura.ml.splitting import Holdout, require_both_labels
from tenura.schema import LABEL
from tenura.sources.filesystem import input_file_count

# A fit runs one task per core, or fewer or more tasks if the rows per task would fall outside these bounds.
_FEWEST_ROWS_PER_TASK = 8_000
_MOST_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class TrainingSet:
    """Labelled feature rows with their encoding and class counts."""

    rows: DataFrame
    encoding: Encoding
    negatives: int
    positives: int

    @classmethod
    def of(cls, labelled_df: DataFrame, encoding: Encoding) -> "TrainingSet":
        """Build a training set by counting labels. Raise if either class is missing, since training needs both."""
        negatives, positives = labelled_df.agg(
            *(count_if(col(LABEL) == label) for label in (0, 1))
        ).first()
        require_both_labels(negatives, positives, least=1)
        return cls(labelled_df, encoding, negatives, positives)

    @classmethod
    def held_in(cls, holdout: Holdout, encoding: Encoding) -> "TrainingSet":
        """Build a training set from a holdout's training split, reusing its class counts."""
        require_both_labels(*holdout.train_sizes, least=1)
        return cls(holdout.train, encoding, *holdout.train_sizes)

    @property
    def size(self) -> int:
        return self.negatives + self.positives

    @property
    def tasks(self) -> int:
        """Task count for fits whose result doesn't depend on the partitioning."""
        return fit_task_count(self.rows.sparkSession, self.size)


def fit_task_count(spark: SparkSession, size: int) -> int:
    """Return the task count for a pass over `size` rows. Above the core count, use a multiple of it for full waves."""
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(size / _MOST_ROWS_PER_TASK / cores)
    return max(min(cores * waves, math.ceil(size / _FEWEST_ROWS_PER_TASK)), 1)


def repartition_if_small(rows: DataFrame, max_tasks: float = math.inf) -> DataFrame:
    """Repartition a small table to parallelize expensive per-row work. Skip the shuffle if it has many input files."""
    tasks = min(rows.sparkSession.sparkContext.defaultParallelism, max_tasks)
    return (
        rows.repartition(tasks)
        if not rows.isStreaming and 0 < input_file_count(rows) < tasks
        else rows
    )
