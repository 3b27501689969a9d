"""Feature encoding: impute missing numeric values with 0 and dummy-encode categorical columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    lit,
    nanvl,
    struct,
    to_json,
    unwrap_udt,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, NumericType, StringType

from tenura.errors import InvalidInputError
from tenura.functions.outcomes import churn_label
from tenura.operators.contingency import level_counts
from tenura.operators.joins import Subscribers
from tenura.operators.ordering import (
    with_bucketed_running_totals,
    materialize_range_buckets,
)
from tenura.schema import CATEGORICAL_ATTRIBUTES, CHURN, KEY, LABEL, SCORE, WEIGHT
from tenura.sources.parquet_files import write_parquet
from tenura.sources.small_tables import create_small_df

FEATURES = "features"

# Model input columns, in design matrix order.
NUMERIC_INPUTS = (
    "senior_citizen",
    "tenure",
    "monthly_charges",
    "total_charges",
    "num_services",
    "avg_charge_per_service",
    "charge_to_tenure_ratio",
    "is_month_to_month",
    "has_internet",
    "senior_and_alone",
)
TEXT_INPUTS = (
    *(name for name in CATEGORICAL_ATTRIBUTES if name not in NUMERIC_INPUTS),
    "tenure_bucket",
)

# Rows with more features use sparse vectors. This does not affect feature values or fitted models.
MAX_DENSE_FEATURES = 200
_LEVELS_IN_A_LITERAL = 8


def with_label(rows: DataFrame) -> DataFrame:
    return rows.withColumn(LABEL, churn_label())


def filled(name: str) -> Column:
    """Cast a numeric column to double, replacing null and NaN with 0."""
    return coalesce(nanvl(col(name).cast("double"), lit(0.0)), lit(0.0))


def model_inputs(features: DataFrame) -> tuple[list[str], list[str]]:
    """Return the numeric and categorical column names in schema order, excluding the key and target."""
    dtypes = {
        field.name: field.dataType
        for field in features.schema
        if field.name not in (KEY, CHURN)
    }
    numeric = [
        name
        for name, dtype in dtypes.items()
        if isinstance(dtype, NumericType | BooleanType)
    ]
    text = [name for name, dtype in dtypes.items() if isinstance(dtype, StringType)]
    reserved = (LABEL, SCORE, WEIGHT, FEATURES, "split", "fold")
    invalid = [
        name for name in dtypes if name in reserved or name not in (*numeric, *text)
    ]
    if invalid:
        raise InvalidInputError(
            f"Cannot learn from {invalid}: inputs are numbers or text, and not named {reserved}"
        )
    return numeric, text


def label_and_impute(
    features: DataFrame, numeric: Sequence[str] = NUMERIC_INPUTS
) -> DataFrame:
    """Return the key, binary label and numeric inputs, imputing missing values with 0."""
    return with_label(features).select(
        KEY, LABEL, *(filled(name).alias(name) for name in numeric)
    )


def vocabulary(
    subscribers: Subscribers,
    text: Sequence[str] = TEXT_INPUTS,
    start_index: int = len(NUMERIC_INPUTS),
) -> DataFrame:
    """Return each categorical level with its row count, dummy variable name and feature index.

    A column's first level in code point order is the baseline and has no dummy variable. Cardinality is not capped.
    """
    order_by = [array_position(lit(list(text)), col("column_name")), col("level")]
    levels_df = materialize_range_buckets(_levels(subscribers, text), [], order_by)
    baselines_df = levels_df.groupBy("column_name").agg(
        F.min("level").alias("baseline")
    )
    is_dummy = col("level") != col("baseline")
    # Safe to broadcast: one row per categorical column.
    joined_df = levels_df.join(broadcast(baselines_df), "column_name")
    return with_bucketed_running_totals(
        joined_df, [], order_by, {"dummy_no": is_dummy.cast("long")}
    ).select(
        "column_name",
        "level",
        "row_count",
        when(is_dummy, concat_ws("_", "column_name", "level")).alias("dummy_name"),
        when(is_dummy, col("dummy_no") + start_index - 1).alias("feature_index"),
    )


def first_seen_levels(
    rows: DataFrame, time_col: str, text: Sequence[str] = TEXT_INPUTS
) -> DataFrame:
    """Return the earliest time each categorical level appears, as (column_name, level, `time_col`)."""
    first_seen_df = (
        level_counts(rows, text, [time_col])
        .dropna()
        .groupBy("feature", "level")
        .agg(F.min(time_col))
    )
    return first_seen_df.toDF("column_name", "level", time_col)


def _levels(subscribers: Subscribers, text: Sequence[str]) -> DataFrame:
    return (
        level_counts(subscribers, text)
        .dropna()
        .toDF("column_name", "level", "row_count")
    )


class Feature(NamedTuple):
    """A design matrix column: either a numeric input or the dummy variable for one categorical level."""

    column: str
    level: str | None = None

    @property
    def name(self) -> str:
        return self.column if self.level is None else f"{self.column}_{self.level}"

    def value(self) -> Column:
        return (
            filled(self.column)
            if self.level is None
            else col(self.column).eqNullSafe(self.level).cast("double")
        )


@dataclass(frozen=True)
class Encoding:
    """Numeric column names and the sorted levels of each categorical column. Rows are encoded independently.

    The first level is the baseline. It encodes as all zeros, as do nulls and unseen levels.
    Like the model that uses it, an encoding holds one entry per level in memory.
    """

    numeric: tuple[str, ...]
    levels: Mapping[str, tuple[str, ...]]

    @classmethod
    def learn(
        cls,
        subscribers: Subscribers,
        numeric: Sequence[str] = NUMERIC_INPUTS,
        text: Sequence[str] = TEXT_INPUTS,
    ) -> "Encoding":
        if not text:
            return cls(tuple(numeric), {})
        return cls.from_vocabulary(_levels(subscribers, text), numeric, text)

    @classmethod
    def from_vocabulary(
        cls,
        vocab_df: DataFrame,
        numeric: Sequence[str] = NUMERIC_INPUTS,
        text: Sequence[str] = TEXT_INPUTS,
    ) -> "Encoding":
        """Build an encoding from a `vocabulary` table."""
        entries = vocab_df.select("column_name", "level").toArrow()
        levels_by_column = {
            name: entries.filter(pc.field("column_name") == name)["level"]
            for name in text
        }
        sorted_levels = {
            name: tuple(sorted(values.to_pylist()))
            for name, values in levels_by_column.items()
        }
        return cls(tuple(numeric), sorted_levels)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Encoding":
        inputs = sorted(spark.read.parquet(folder).collect())
        numeric = tuple(name for _, name, levels in inputs if levels is None)
        return cls(
            numeric,
            {name: tuple(levels) for _, name, levels in inputs if levels is not None},
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the encoding to Parquet, one row per input column."""
        inputs = [
            (position, name, self.levels.get(name))
            for position, name in enumerate(self.inputs)
        ]
        write_parquet(
            create_small_df(
                spark, inputs, "position int, column_name string, levels array<string>"
            ),
            folder,
        )

    @property
    def inputs(self) -> list[str]:
        return [*self.numeric, *self.levels]

    def input_columns(self) -> list[Column]:
        """Return the input columns in the order and types that `BatchEncoder` expects."""
        numeric_cols = [filled(name).alias(name) for name in self.numeric]
        return [*numeric_cols, *(col(name).cast("string") for name in self.levels)]

    @cached_property
    def features(self) -> list[Feature]:
        """The columns of the design matrix, in order."""
        dummies = [
            Feature(name, level)
            for name, levels in self.levels.items()
            for level in levels[1:]
        ]
        return [*map(Feature, self.numeric), *dummies]

    def feature_table(self, spark: SparkSession) -> DataFrame:
        """Return the design matrix column names as (feature_index, feature) rows."""
        indexed_names = enumerate(feature.name for feature in self.features)
        return create_small_df(
            spark, indexed_names, "feature_index long, feature string"
        )

    @property
    def is_wide(self) -> bool:
        """Whether the feature count is high enough to use sparse vectors."""
        return len(self.features) > MAX_DENSE_FEATURES

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add `features` as a vector column."""
        return (
            self._encode_sparse(rows)
            if self.is_wide
            else rows.withColumn(FEATURES, array_to_vector(self._values))
        )

    def encode_as_array(self, rows: DataFrame) -> DataFrame:
        """Add `features` as an array column."""
        return self.encode(rows).withColumn(
            FEATURES, vector_to_array(FEATURES) if self.is_wide else self._values
        )

    def design_matrix(self, features: DataFrame) -> DataFrame:
        """Return the key, label and encoded feature array for each row."""
        return self.encode_as_array(with_label(features)).select(KEY, LABEL, FEATURES)

    def with_weighted_sums(
        self, rows: DataFrame, weights: Mapping[str, np.ndarray]
    ) -> DataFrame:
        """Add a column per entry of `weights`: the dot product of those weights with the row's features."""
        if not self.is_wide:
            return rows.withColumns(
                {name: self._weighted_sum(coefs) for name, coefs in weights.items()}
            )
        result_df = self.encode(rows)
        for name, coefs in weights.items():
            scaler = ElementwiseProduct(
                scalingVec=Vectors.dense(coefs), inputCol=FEATURES, outputCol=name
            )
            dot_product = aggregate(
                unwrap_udt(name)["values"], lit(0.0), lambda acc, x: acc + x
            )
            result_df = scaler.transform(result_df).withColumn(name, dot_product)
        return result_df.drop(FEATURES)

    def unseen_levels(self) -> Column:
        """Count the unseen categorical levels in each row. These are encoded the same as the baseline."""
        unseen = (
            col(name).isNotNull() & ~col(name).isin(*levels)
            for name, levels in self.levels.items()
        )
        return sum((flag.cast("long") for flag in unseen), lit(0))

    @cached_property
    def _values(self) -> Column:
        return array(*(feature.value() for feature in self.features)).cast(
            "array<double>"
        )

    def _weighted_sum(self, weights: np.ndarray) -> Column:
        feature_weights = zip(self.features, weights.tolist(), strict=True)
        return sum(
            (feature.value() * weight for feature, weight in feature_weights if weight),
            lit(0.0),
        )

    def _encode_sparse(self, rows: DataFrame) -> DataFrame:
        """Build sparse vectors with one lookup per categorical column, so row cost is independent of cardinality."""
        joined_df = rows
        dummy_indices = []
        offset = len(self.numeric)
        for i, (name, levels) in enumerate(self.levels.items()):
            dummies = list(levels[1:])
            if len(dummies) <= _LEVELS_IN_A_LITERAL:
                position = array_position(lit(dummies).cast("array<string>"), col(name))
                dummy_indices.append(when(position > 0, position + offset - 1))
            else:
                # Broadcast the lookup table: it is part of the model, which every task needs in full.
                key = f"dummy_level_{i}"
                index = f"dummy_place_{i}"
                lookup = create_small_df(
                    rows.sparkSession,
                    enumerate(dummies, offset),
                    f"{index} long, {key} string",
                )
                joined_df = joined_df.join(
                    broadcast(lookup), col(name) == col(key), "left"
                )
                dummy_indices.append(col(index))
            offset += len(dummies)
        active_indices = array_compact(array(*dummy_indices).cast("array<int>"))
        indices = concat(lit(list(range(len(self.numeric)))), active_indices)
        values = concat(
            array(*map(filled, self.numeric)),
            array_repeat(lit(1.0), F.size(active_indices)),
        )
        return joined_df.select(
            *rows.columns, _sparse_vector(offset, indices, values).alias(FEATURES)
        )


class BatchEncoder(NamedTuple):
    """Applies an encoding to Arrow batches on executors without building a vector per row."""

    numeric: int
    dummy_levels: list[pa.Array]
    # Index of the source input column for each feature.
    inputs: np.ndarray

    @classmethod
    def of(cls, encoding: Encoding) -> "BatchEncoder":
        dummy_levels = [
            pa.array(levels[1:], pa.string()) for levels in encoding.levels.values()
        ]
        widths = np.array(
            [1] * len(encoding.numeric) + [len(levels) for levels in dummy_levels], int
        )
        return cls(
            len(encoding.numeric),
            dummy_levels,
            np.repeat(np.arange(len(widths)), widths),
        )

    def encode(self, columns: Sequence[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
        """Return the numeric values and active dummy feature indices (-1 if none), each shaped (inputs, rows).

        `columns` must start with the encoding's `input_columns`.
        """
        num_rows, offset = len(columns[0]), self.numeric
        values = np.empty((self.numeric, num_rows))
        indices = np.empty((len(self.dummy_levels), num_rows), np.int32)
        for out, column in zip(values, columns, strict=False):
            out[:] = column.to_numpy()
        for out, column, levels in zip(
            indices, columns[self.numeric :], self.dummy_levels, strict=False
        ):
            out[:] = (
                pc.add(pc.index_in(column, levels), offset).fill_null(-1).to_numpy()
            )
            offset += len(levels)
        return values, indices


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via JSON.

    MLlib has no column function for this, and VectorAssembler adds per-feature name metadata to every query plan.
    """
    fields = (
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    return from_json(to_json(array(struct(*fields))), ArrayType(VectorUDT()))[0]
