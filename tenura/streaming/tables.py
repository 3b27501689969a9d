"""Parquet tables with exactly-once micro-batch writes.

After a restart, Structured Streaming replays the uncommitted micro-batch with the same batch ID. Each batch writes
to directories that a retry overwrites, and is committed only once its ID is recorded alongside the data.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tenura.errors import InvalidInputError, MissingInputError
from tenura.functions.dates import utc_week
from tenura.sources.filesystem import count_glob_matches, read_json, write_json
from tenura.sources.parquet_files import write_parquet
from tenura.sources.small_tables import collect_bounded

# Upper bound on the number of weeks in the years 1 to 9999.
_MAX_WEEKS = 522_000


class MicroBatchTable(ABC):
    """Base class for a table stored under `root` and written by a single stream."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._progress_path = f"{root}/_progress.json"

    def add(self, batch_id: int, rows: DataFrame) -> None:
        """Write and commit a micro-batch, skipping it if it is already committed."""
        progress = self._progress()
        last_batch_id = progress["batch_id"] if progress else -1
        if batch_id == last_batch_id:
            return
        if batch_id != last_batch_id + 1:
            raise InvalidInputError(
                f"{self._root} expects batch {last_batch_id + 1}, not {batch_id}: wrong stream checkpoint?"
            )
        schema = self._write(batch_id, rows)
        write_json(
            self._spark,
            self._progress_path,
            {"batch_id": batch_id, "schema": schema.toDDL()},
        )

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self._progress() is not None

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""

    @abstractmethod
    def _write(self, batch_id: int, rows: DataFrame) -> StructType:
        """Write a batch without modifying any files that `read` currently uses, and return the table's schema."""

    def _progress(self) -> dict | None:
        return read_json(self._spark, self._progress_path, default=None)

    def _finished(self) -> tuple[int, str]:
        progress = self._progress()
        if progress is None:
            raise MissingInputError(f"No batch has reached {self._root} yet")
        return progress["batch_id"], progress["schema"]


class ChangeLog(MicroBatchTable):
    """An append-only table with one row per change, also used to deduplicate redelivered changes.

    Rows require `change_id` and `received_at`. A change may be redelivered at any time, which rules out a
    watermark and would leave Spark's deduplication state unbounded. Duplicates keep the original `received_at`,
    so the table is partitioned by that week and lookups scan only the weeks present in the batch.
    """

    def first_deliveries(self, batch: DataFrame) -> DataFrame:
        """Deduplicate the batch and drop changes that are already in the table."""
        changes_df = batch.distinct()
        if not self.exists():
            return changes_df
        weeks_df = batch.select(utc_week(col("received_at")).cast("string")).distinct()
        paths = (
            f"{self._root}/received_week={week}"
            for (week,) in collect_bounded(weeks_df, _MAX_WEEKS, "weeks")
        )
        existing_df = self._read_folders(
            [path for path in paths if count_glob_matches(self._spark, path)]
        )
        return changes_df.join(existing_df, "change_id", "left_anti").select(
            *batch.columns
        )

    def read(self) -> DataFrame:
        return self._read_folders([self._root])

    def _read_folders(self, paths: Sequence[str]) -> DataFrame:
        last_batch_id, schema = self._finished()
        reader = self._spark.read.schema(
            f"{schema}, received_week date, batch long"
        ).option("basePath", self._root)
        return (
            reader.parquet(*paths)
            .filter(col("batch") <= last_batch_id)
            .drop("received_week", "batch")
        )

    def _write(self, batch_id: int, rows: DataFrame) -> StructType:
        output_df = rows.withColumns(
            {"received_week": utc_week(col("received_at")), "batch": lit(batch_id)}
        )
        # Rebalance to avoid small files: otherwise every task would write a file for every week.
        output_df = output_df.hint("rebalance", "received_week")
        # Dynamic partition overwrite replaces only this batch's partitions.
        writer = output_df.write.partitionBy("received_week", "batch").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._root, mode="overwrite")
        return rows.schema


class MergedTable(MicroBatchTable):
    """A merge-on-read table that applies `merge` to all rows ever added, e.g. latest row per key or sums per group.

    Pre-merging a subset of rows must not change the result. A batch normally writes only a delta, and reads merge
    the deltas with the latest snapshot. Every `snapshot_every`-th batch writes a new snapshot instead. Directories
    are reused after two snapshot cycles, so storage doesn't grow with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        merge: Callable[[DataFrame], DataFrame],
        snapshot_every: int,
    ):
        super().__init__(spark, root)
        self._merge = merge
        self._snapshot_every = snapshot_every

    def read(self) -> DataFrame:
        last_batch_id, _ = self._finished()
        return (
            self.unmerged()
            if self._is_snapshot(last_batch_id)
            else self._merge(self.unmerged())
        )

    def unmerged(self) -> DataFrame:
        """Read the latest snapshot and subsequent deltas, so callers can filter them before merging."""
        last_batch_id, schema = self._finished()
        batch_ids = range(
            last_batch_id - last_batch_id % self._snapshot_every, last_batch_id + 1
        )
        return self._spark.read.schema(schema).parquet(*map(self._folder, batch_ids))

    def _write(self, batch_id: int, rows: DataFrame) -> StructType:
        if batch_id > 0 and self._is_snapshot(batch_id):
            rows = rows.unionByName(self.unmerged().select(*rows.columns))
        return write_parquet(self._merge(rows), self._folder(batch_id)).schema

    def _is_snapshot(self, batch_id: int) -> bool:
        return batch_id % self._snapshot_every == 0

    def _folder(self, batch_id: int) -> str:
        return f"{self._root}/slot-{batch_id % (2 * self._snapshot_every)}-of-{2 * self._snapshot_every}"
