"""Standardize features by mean and population standard deviation. MLlib's scaler uses the sample standard deviation."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, transform

from tenura.ml.blocks import unpack_blocks
from tenura.ml.encoding import FEATURES, Encoding
from tenura.sources.parquet_files import write_parquet
from tenura.sources.small_tables import create_small_df

_MERGE_PARTITIONS = 16
_SUMMARY_SCHEMA = (
    "line long, n long, total double, squares double, low double, high double"
)


@dataclass(frozen=True, eq=False)
class Scaling:
    """The mean and population standard deviation of each column of a design matrix."""

    mean: np.ndarray
    deviation: np.ndarray

    @classmethod
    def learn(cls, encoded_df: DataFrame, encoding: Encoding) -> "Scaling":
        """Compute scaling statistics from the `features` vector column in a single pass."""
        num_features = len(encoding.features)
        summary = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(
            col(FEATURES)
        )
        # Merge the per-task summaries in two stages, with the final merge on the driver.
        grouped = encoded_df.withColumn(
            "merger", spark_partition_id() % _MERGE_PARTITIONS
        ).groupBy("merger")
        partials = (
            [row for _, row in sorted(grouped.agg(summary).collect())]
            if num_features
            else []
        )
        if not partials:
            return cls(np.zeros(num_features), np.zeros(num_features))
        counts = np.array([row[0] for row in partials], float)
        means, variances, mins, maxes = (
            np.array([row[field].toArray() for row in partials])
            for field in range(1, 5)
        )
        mean = counts @ means / counts.sum()
        minimum = mins.min(axis=0)
        maximum = maxes.max(axis=0)
        stddev = np.sqrt(
            ((counts - 1) @ variances + counts @ (means - mean) ** 2) / counts.sum()
        )
        # Force zero deviation for constant columns, since scaling would amplify any rounding error.
        return cls(
            np.where(minimum < maximum, mean, minimum),
            np.where(minimum < maximum, stddev, 0.0),
        )

    @classmethod
    def of_blocks(cls, blocks_df: DataFrame, encoding: Encoding) -> "Scaling":
        """Compute the same statistics as `learn` from a DataFrame of packed blocks."""
        partials_df = blocks_df.mapInArrow(_summarize_blocks, _SUMMARY_SCHEMA)
        window, n = Window.partitionBy("line"), col("n")
        means_df = partials_df.withColumn(
            "mean", F.sum("total").over(window) / F.sum(n).over(window)
        )
        sum_sq = F.sum(col("squares") + n * (col("total") / n - col("mean")) ** 2)
        merged = (
            means_df.groupBy("line")
            .agg(F.sum(n), F.sum("total"), sum_sq, F.min("low"), F.max("high"))
            .toArrow()
        )
        stats = np.zeros((5, 1 + len(encoding.features)))
        stats[:, merged["line"].to_numpy()] = [
            column.to_numpy() for column in merged.columns[1:]
        ]

        # Dummy variables are stored sparsely, so account for their implicit zeros here.
        num_rows, (num_stored, total, sum_sq, minimum, maximum) = (
            max(stats[0, 0], 1),
            stats[:, 1:],
        )
        sum_sq = sum_sq + (total / np.maximum(num_stored, 1)) ** 2 * (
            num_stored * (num_rows - num_stored) / num_rows
        )
        varies = (minimum < maximum) | ((num_stored < num_rows) & (minimum != 0))
        return cls(
            np.where(varies, total / num_rows, minimum),
            np.where(varies, np.sqrt(sum_sq / num_rows), 0.0),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaling":
        stats = spark.read.parquet(path).toArrow().sort_by("feature_index")
        return cls(stats["mean"].to_numpy(), stats["deviation"].to_numpy())

    def save(self, spark: SparkSession, path: str, encoding: Encoding) -> None:
        """Write the statistics to Parquet, with one row per column of the design matrix."""
        stats = zip(
            encoding.features, self.mean, self.deviation, self.scale, strict=True
        )
        rows = [
            (index, feature.name, *values)
            for index, (feature, *values) in enumerate(stats)
        ]
        schema = "feature_index long, feature string, mean double, deviation double, scale double"
        write_parquet(create_small_df(spark, rows, schema), path)

    @property
    def scale(self) -> np.ndarray:
        """The divisor for each column: its standard deviation, or 1 if the column is constant."""
        return np.where(self.deviation > 0, self.deviation, 1.0)

    def standardized(self) -> Column:
        """Return the `features` vector, centred and scaled, as an array column."""
        mean, scale = lit(self.mean), lit(self.scale)
        return transform(
            vector_to_array(FEATURES),
            lambda value, index: (value - mean[index]) / scale[index],
        )


def _summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-block statistics of each feature's stored values. `line` 0 is the label and provides the row count."""
    for block in unpack_blocks(batches):
        dummies, counts = np.unique(block.features, return_counts=True)
        num_dense = 1 + len(block.numbers)
        ids = np.append(np.arange(num_dense), dummies.astype(int) + 1)
        n = np.append([len(block.label)] * num_dense, counts)
        values, offsets = (
            np.concatenate([block.label, block.numbers.ravel(), block.values]),
            np.cumsum(n) - n,
        )
        total, minimum, maximum = (
            ufunc.reduceat(values, offsets)
            for ufunc in (np.add, np.minimum, np.maximum)
        )
        sum_sq = np.add.reduceat(np.square(values - np.repeat(total / n, n)), offsets)
        yield pa.record_batch(
            {
                "line": ids,
                "n": n,
                "total": total,
                "squares": sum_sq,
                "low": minimum,
                "high": maximum,
            }
        )
