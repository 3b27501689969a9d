"""Base classes for resumable streaming jobs that keep their checkpoint and results under one directory."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenura.streaming.tables import MergedTable


class StreamJob(ABC):
    """Maintains a result table under `root`. A new job with the same root resumes from the checkpoint.

    Results are independent of arrival order, micro-batch boundaries and restarts.
    """

    # Table that defines the input stream's schema.
    input_table = "subscriber_feed"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '5 minutes'), or with `availableNow` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.prepare(stream_df).writeStream.option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        return writer.foreachBatch(self.process).trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply filters and projections that can be pushed down to the source."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one prepared micro-batch. Must be idempotent, including on retry after a partial failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""


class ReportJob(StreamJob):
    """Maintains a report of per-group sums, updated incrementally by each batch.

    The sums are stored alongside the derived metrics so that the next batch can add to them.
    """

    def __init__(self, spark: SparkSession, root: str, group_cols: Sequence[str]):
        super().__init__(spark, root)
        self._group = group_cols
        self._report = MergedTable(
            spark, f"{self.root}/report", self._add_up, snapshot_every=1
        )

    def result(self) -> DataFrame:
        return self._report.read()

    def _with_figures(self, totals_df: DataFrame) -> DataFrame:
        """Add the report's derived metrics, such as rates, means and rounded amounts."""
        return totals_df

    def _add_up(self, df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name) for name in df.columns if name not in self._group
        )
        return self._with_figures(df.groupBy(*self._group).agg(*sum_exprs))
