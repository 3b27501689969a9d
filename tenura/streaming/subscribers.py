"""Streaming jobs based on one effective change per subscriber, which late-arriving data may replace at any time."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tenura.functions.dates import utc_date
from tenura.functions.measures import LARGE_AMOUNT, money_struct, money_sum
from tenura.functions.outcomes import is_yes
from tenura.operators.changes import CHANGE_ORDER, is_live, latest_changes
from tenura.operators.ingest import clean_records
from tenura.operators.joins import filter_by_keys
from tenura.operators.ordering import deduplicate_by_key
from tenura.operators.reports import SEGMENT, churn_rate_pct, revenue_at_risk_columns
from tenura.schema import CHURN, KEY, RECORD_COLUMNS
from tenura.sources.scratch import staged
from tenura.streaming.job import ReportJob, StreamJob
from tenura.streaming.tables import MergedTable

# Number of micro-batches between full rewrites of a per-subscriber table.
SNAPSHOT_INTERVAL = 32


class CurrentSubscribers(StreamJob):
    """Maintain each subscriber's latest record. Deletes are kept as tombstones so older changes can't restore a key."""

    def __init__(
        self, spark: SparkSession, root: str, snapshot_every: int = SNAPSHOT_INTERVAL
    ):
        super().__init__(spark, root)
        self._latest = MergedTable(
            spark, f"{self.root}/latest", latest_changes, snapshot_every
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        value_cols = (name for name in RECORD_COLUMNS if name != KEY)
        return clean_records(stream_df.filter(col(KEY).isNotNull())).select(
            KEY, "change_id", "changed_at", *value_cols, "op"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._latest.add(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._latest.read().filter(is_live()).drop("op")


class _RetractingReportJob(ReportJob):
    """Incrementally maintain per-group sums over one effective change per key.

    Each batch looks up only its own keys, retracts the contribution of their previous effective changes and
    adds that of the new ones, so the report is never recomputed from all subscribers.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        group_cols: Sequence[str],
        snapshot_every: int,
    ):
        super().__init__(spark, root, group_cols)
        self._deciding = MergedTable(
            spark, f"{self.root}/deciding", self._decide, snapshot_every
        )

    @abstractmethod
    def _decide(self, changes_df: DataFrame) -> DataFrame:
        """Return the effective change for each key."""

    @abstractmethod
    def _sums(self) -> dict[str, Column]:
        """Return the report's aggregate expressions. They must be exact so retractions leave no residual error."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged(self._decide(batch_df), "arrivals") as incoming_df:
            # Update the report first: a retry needs the effective changes as they were before this batch.
            self._report.add(batch_id, self._corrections(incoming_df))
            self._deciding.add(batch_id, incoming_df)

    def _corrections(self, incoming_df: DataFrame) -> DataFrame:
        if not self._deciding.exists():
            return self._contributions(incoming_df)
        previous_df = self._decide(
            filter_by_keys(self._deciding.unmerged(), incoming_df)
        )
        updated_df = self._decide(previous_df.unionByName(incoming_df))
        retractions_df = self._contributions(previous_df).withColumns(
            {name: -col(name) for name in self._sums()}
        )
        return self._contributions(updated_df).unionByName(retractions_df)

    def _contributions(self, changes_df: DataFrame) -> DataFrame:
        agg_exprs = (expr.alias(name) for name, expr in self._sums().items())
        return changes_df.filter(is_live()).groupBy(*self._group).agg(*agg_exprs)


class ChurnBySegment(_RetractingReportJob):
    """Compute the churn rate per segment, counting each subscriber once in the segment of their latest record."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        segment: Sequence[str] = SEGMENT,
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ):
        super().__init__(spark, root, segment, snapshot_every)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(col(KEY).isNotNull()).select(
            KEY, *CHANGE_ORDER, "op", *self._group, CHURN
        )

    def _decide(self, changes_df: DataFrame) -> DataFrame:
        return latest_changes(changes_df)

    def _sums(self) -> dict[str, Column]:
        return {
            "total_customers": count("*"),
            "churned_customers": count_if(is_yes(CHURN)),
        }

    def _with_figures(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.filter(col("total_customers") > 0).select(
            "*", churn_rate_pct()
        )


class DailyRevenueAtRisk(_RetractingReportJob):
    """Aggregate newly churned subscribers and their lost revenue by UTC day and payment method.

    Each subscriber is counted once, at their earliest churn event, regardless of later changes. If that event
    arrives late, the loss is reattributed to its date.
    """

    def __init__(
        self, spark: SparkSession, root: str, snapshot_every: int = SNAPSHOT_INTERVAL
    ):
        super().__init__(spark, root, ("churn_date", "payment_method"), snapshot_every)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        churned_df = stream_df.filter(col(KEY).isNotNull() & is_yes(CHURN) & is_live())
        churn_date = utc_date(col("changed_at")).alias("churn_date")
        return churned_df.select(
            KEY, *CHANGE_ORDER, "op", churn_date, "payment_method", "monthly_charges"
        )

    def _decide(self, changes_df: DataFrame) -> DataFrame:
        return deduplicate_by_key(changes_df, CHANGE_ORDER, earliest=True)

    def _sums(self) -> dict[str, Column]:
        charge = col("monthly_charges")
        return {
            "churned_customers": count("*"),
            "charges": count(charge),
            "revenue": money_sum(charge)["exact"],
            "large_charges": count_if(F.abs(charge) >= LARGE_AMOUNT),
            "large_revenue": money_sum(charge)["large"],
        }

    def _with_figures(self, totals_df: DataFrame) -> DataFrame:
        # Retracting doubles can leave a rounding error, so reset the sum to zero once no large charges remain.
        large_revenue = when(col("large_charges") > 0, col("large_revenue")).otherwise(
            0.0
        )
        totals_df = totals_df.withColumn("large_revenue", large_revenue)
        revenue = money_struct(
            when(col("charges") > 0, col("revenue")), col("large_revenue")
        )
        return totals_df.filter(col("churned_customers") > 0).select(
            "*", *revenue_at_risk_columns(revenue)
        )

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .drop("charges", "revenue", "large_charges", "large_revenue")
        )
