"""Intermediate results, kept in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tenura.errors import TenuraError
from tenura.sources.filesystem import resolve_hadoop_path
from tenura.sources.parquet_files import write_parquet

# Scratch directories allocated by this process and not yet deleted.
_own_folders: set[str] = set()
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def application_folder(spark: SparkSession) -> str:
    """Return this application's directory under the shared scratch root."""
    return (
        f"{_shared_root(spark).rstrip('/')}/tenura-{spark.sparkContext.applicationId}"
    )


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Allocate a unique scratch path that all executors can access."""
    folder = f"{application_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    _own_folders.add(folder)
    return folder


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to a scratch table and read it back, truncating the lineage.

    The table survives executor loss and gives the planner an accurate size. Joins broadcast it if it is
    under `spark.sql.autoBroadcastJoinThreshold`, and otherwise use a shuffle whose skewed partitions
    adaptive query execution can split.
    """
    folder = scratch_folder(rows.sparkSession, purpose)
    if (scope := _scope.get()) is not None:
        scope.callback(_delete_folder, rows.sparkSession, folder)
    return write_parquet(rows, folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables materialized in the block or decorated function on exit. Results must be saved before then."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def staged(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize `rows` in a staging table that is deleted on exit."""
    with temporary_folder(rows.sparkSession, purpose) as folder:
        yield write_parquet(rows, folder)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a scratch directory that is deleted on exit."""
    folder = scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        _delete_folder(spark, folder)


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete only the scratch directories this process created. Call after all results have been consumed."""
    for folder in list(_own_folders):
        _delete_folder(spark, folder)


def _delete_folder(spark: SparkSession, own_folder: str) -> None:
    _own_folders.remove(own_folder)
    fs, path = resolve_hadoop_path(spark, own_folder)
    fs.delete(path, True)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise TenuraError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tenura-"))
    return sc.getCheckpointDir()
