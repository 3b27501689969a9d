"""L2-penalized logistic regression on standardized features."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, exp, lit, zip_with

from tenura.ml.blocks import pack_design_matrix, pack_feature_rows
from tenura.ml.encoding import Encoding, Feature
from tenura.ml.logistic_fit import ClassWeighting, fit_by_newton
from tenura.ml.scaling import Scaling
from tenura.ml.training import TrainingSet, fit_task_count
from tenura.schema import SCORE, WEIGHT
from tenura.session import cached
from tenura.sources.filesystem import require_path
from tenura.sources.parquet_files import write_parquet
from tenura.sources.small_tables import create_small_df

INTERCEPT = "(intercept)"


@dataclass(frozen=True, eq=False)
class LogisticModel:
    """Coefficients per standardized feature, together with the encoding and scaling used to fit them.

    Scoring is a native column expression, so it runs in generated code in both batch and streaming queries.
    """

    encoding: Encoding
    scaling: Scaling
    coefficients: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        training: TrainingSet,
        penalty: float = 1.0,
        balanced: bool = False,
        max_iterations: int = 1000,
    ) -> "LogisticModel":
        """Minimize the summed log loss plus `penalty` times half the squared L2 norm; the intercept is not penalized.

        The penalty makes the minimum unique even if some features are identical. With `balanced`, both classes
        get equal total weight, which trades precision for recall of the minority class.
        """
        return cls.fit_each(training, [balanced], penalty, max_iterations)[0]

    @classmethod
    def fit_each(
        cls,
        training: TrainingSet,
        balanced: Sequence[bool],
        penalty: float = 1.0,
        max_iterations: int = 1000,
    ) -> list["LogisticModel"]:
        """Fit one model per entry of `balanced`. Rows are encoded and scaled once, and all fits share each pass."""
        half_size = training.size / 2
        balanced_weighting = ClassWeighting(
            1.0, half_size / training.negatives, half_size / training.positives
        )
        weightings = [
            (
                balanced_weighting
                if is_balanced
                else ClassWeighting(training.positives / training.negatives)
            )
            for is_balanced in balanced
        ]
        blocks_df = pack_feature_rows(
            training.rows.withColumn(WEIGHT, lit(1.0)), training.encoding
        )
        repartitioned_df = blocks_df.repartition(training.tasks)
        return cls._fit_blocks(
            repartitioned_df, training.encoding, weightings, penalty, max_iterations
        )

    @classmethod
    def fit_matrix(
        cls,
        matrix_df: DataFrame,
        encoding: Encoding,
        odds: float,
        penalty: float = 1.0,
        max_iterations: int = 1000,
    ) -> "LogisticModel":
        """Fit on encoded, labelled and weighted rows. `odds` is the ratio of label 1's total weight to label 0's."""
        num_partitions = fit_task_count(matrix_df.sparkSession, matrix_df.count())
        blocks_df = pack_design_matrix(matrix_df, len(encoding.numeric)).repartition(
            num_partitions
        )
        return cls._fit_blocks(
            blocks_df, encoding, [ClassWeighting(odds)], penalty, max_iterations
        )[0]

    @classmethod
    def _fit_blocks(
        cls,
        blocks_df: DataFrame,
        encoding: Encoding,
        weightings: Sequence[ClassWeighting],
        penalty: float,
        max_iterations: int,
    ) -> list["LogisticModel"]:
        with cached(blocks_df):
            scaling = Scaling.of_blocks(blocks_df, encoding)
            solutions = fit_by_newton(
                blocks_df,
                scaling,
                len(encoding.numeric),
                weightings,
                penalty,
                max_iterations,
            )
        return [
            cls(encoding, scaling, solution[:-1], float(solution[-1]))
            for solution in solutions
        ]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LogisticModel":
        require_path(spark, f"{folder}/coefficients", "train and save the model first")
        coefficients, intercept = spark.read.parquet(f"{folder}/coefficients").first()
        encoding = Encoding.load(spark, f"{folder}/encoding")
        scaling = Scaling.load(spark, f"{folder}/scaling")
        return cls(encoding, scaling, np.array(coefficients), intercept)

    def save(self, spark: SparkSession, folder: str) -> None:
        self.encoding.save(spark, f"{folder}/encoding")
        self.scaling.save(spark, f"{folder}/scaling", self.encoding)
        rows = [(self.coefficients.tolist(), self.intercept)]
        coefficients_df = create_small_df(
            spark, rows, "coefficients array<double>, intercept double"
        )
        write_parquet(coefficients_df, f"{folder}/coefficients")

    @property
    def importances(self) -> np.ndarray:
        """The signed coefficients, made comparable by standardization. Positive values increase churn probability."""
        return self.coefficients

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return each feature's coefficient, mean and scale, followed by a row for the intercept."""
        names = [feature.name for feature in self.encoding.features]
        rows = [
            *zip(
                names,
                self.coefficients,
                self.scaling.mean,
                self.scaling.scale,
                strict=True,
            )
        ]
        rows.append((INTERCEPT, self.intercept, None, None))
        return create_small_df(
            spark,
            rows,
            "feature string, coefficient double, feature_mean double, feature_scale double",
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add `score`, the probability of churn, to feature rows."""
        contributions_df = self.with_contributions(
            rows, {SCORE: self.encoding.features}
        )
        return contributions_df.withColumn(
            SCORE, 1 / (1 + exp(-(col(SCORE) + self.intercept)))
        )

    def probability(self, values: Column) -> Column:
        """Return the churn probability for a design matrix row given as an array column."""
        slopes = self.coefficients / self.scaling.scale
        terms = zip_with(values, lit(slopes), lambda value, slope: value * slope)
        baseline = lit(self.intercept - float(slopes @ self.scaling.mean))
        return 1 / (1 + exp(-aggregate(terms, baseline, lambda acc, term: acc + term)))

    def with_contributions(
        self, rows: DataFrame, groups: Mapping[str, Collection[Feature]]
    ) -> DataFrame:
        """Add a column per feature group with its log-odds contribution relative to the mean training row."""
        slopes = self.coefficients / self.scaling.scale
        weights = {}
        for name, group in groups.items():
            group_features = set(group)
            weights[name] = slopes * [
                feature in group_features for feature in self.encoding.features
            ]
        sums_df = self.encoding.with_weighted_sums(rows, weights)
        return sums_df.withColumns(
            {
                name: col(name) - float(w @ self.scaling.mean)
                for name, w in weights.items()
            }
        )
