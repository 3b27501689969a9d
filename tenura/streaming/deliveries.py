"""Streaming jobs that detect duplicate deliveries in the change feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from tenura.functions.dates import SECONDS_PER_DAY, seconds_between, utc_date
from tenura.functions.outcomes import DEFAULT_THRESHOLD
from tenura.ml.models import ChurnModel, with_predictions
from tenura.operators.changes import is_live
from tenura.operators.features import with_features
from tenura.operators.ingest import clean_records
from tenura.operators.joins import filter_by_keys
from tenura.schema import KEY
from tenura.sources.scratch import staged
from tenura.streaming.job import ReportJob, StreamJob
from tenura.streaming.tables import ChangeLog


class FeedHistory(StreamJob):
    """Cleans the feed and stores each change exactly once, regardless of late or duplicate deliveries."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._history = ChangeLog(spark, f"{self.root}/history")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return clean_records(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._history.add(batch_id, self._history.first_deliveries(batch_df))

    def result(self) -> DataFrame:
        return self._history.read()


class FeedScores(StreamJob):
    """Predicts churn probability for each inserted or updated record, storing one score per change."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        model: ChurnModel,
        threshold: float = DEFAULT_THRESHOLD,
    ):
        super().__init__(spark, root)
        self._model = model
        self._threshold = threshold
        self._scores = ChangeLog(spark, f"{self.root}/scores")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        scored_df = with_predictions(
            with_features(clean_records(stream_df.filter(is_live()))),
            self._model,
            self._threshold,
        )
        return scored_df.select(
            "change_id",
            KEY,
            "changed_at",
            "churn_probability",
            "predicted_churn",
            "received_at",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._scores.add(batch_id, self._scores.first_deliveries(batch_df))

    def result(self) -> DataFrame:
        return self._scores.read().drop("received_at")


class FeedAudit(ReportJob):
    """Counts rows and data quality issues per UTC received date. A row can fail multiple checks.

    The checks cover duplicate deliveries, rows received more than a day after the change, null keys,
    updates and deletes for unknown customers, and null total charges when tenure is positive.
    The customers table is reread for each batch because it may be reloaded while the job runs.
    """

    def __init__(
        self, spark: SparkSession, root: str, read_customers: Callable[[], DataFrame]
    ):
        super().__init__(spark, root, ["received_date"])
        self._read_customers = read_customers
        self._delivered = ChangeLog(spark, f"{self.root}/delivered")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return clean_records(stream_df).select(
            "change_id",
            "received_at",
            KEY,
            "op",
            utc_date(col("received_at")).alias("received_date"),
            (
                seconds_between(col("changed_at"), col("received_at")) > SECONDS_PER_DAY
            ).alias("is_late"),
            ((col("tenure") > 0) & col("total_charges").isNull()).alias("lacks_total"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by key and day so that a hot key cannot skew the join with the customers table.
        key_counts_df = batch_df.groupBy("received_date", KEY).agg(
            count("*").alias("row_count"),
            count_if("is_late").alias("late_rows"),
            count_if(col(KEY).isNull()).alias("null_keys"),
            count_if(col(KEY).isNotNull() & (col("op") != "insert")).alias(
                "should_be_known"
            ),
            count_if("lacks_total").alias("null_totals"),
        )
        new_changes_df = self._delivered.first_deliveries(
            batch_df.select("change_id", "received_at", "received_date")
        )
        with staged(key_counts_df, "daily-keys") as key_counts_df, staged(
            new_changes_df, "first-deliveries"
        ) as new_changes_df:
            # Write the report first: once the deliveries are logged, a retry would count them as duplicates.
            self._report.add(batch_id, self._audit(key_counts_df, new_changes_df))
            self._delivered.add(batch_id, new_changes_df)

    def _audit(self, key_counts_df: DataFrame, new_changes_df: DataFrame) -> DataFrame:
        """Return the batch's deltas to the daily counts. Duplicates are counted as all rows minus first deliveries."""
        batch_customers_df = filter_by_keys(self._read_customers(), key_counts_df)
        known_keys_df = batch_customers_df.groupBy(KEY).agg(lit(True).alias("is_known"))
        counts_df = key_counts_df.join(known_keys_df, KEY, "left").select(
            "received_date",
            "row_count",
            col("row_count").alias("repeated_rows"),
            "late_rows",
            "null_keys",
            when(col("is_known"), 0)
            .otherwise(col("should_be_known"))
            .alias("unknown_keys"),
            "null_totals",
        )
        adjustments_df = new_changes_df.select(
            "received_date", lit(-1).alias("repeated_rows")
        )
        return counts_df.unionByName(adjustments_df, allowMissingColumns=True)
