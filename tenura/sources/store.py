"""Output store shared by the batch pipeline phases.

Each phase writes plain Parquet and then commits its outputs to a small manifest. Only committed outputs are
readable, so an interrupted phase never exposes partial results. Each output alternates between two directories,
which lets a job read a table while writing its replacement and lets multiple tables be replaced atomically.
A store supports only one writer at a time.
"""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tenura.errors import MissingInputError
from tenura.session import map_concurrently
from tenura.sources.csv_files import write_csv
from tenura.sources.filesystem import (
    count_glob_matches,
    read_json,
    resolve_hadoop_path,
    write_json,
)
from tenura.sources.parquet_files import write_parquet

logger = logging.getLogger(__name__)

# Table directories written by this process.
_own_tables: set[str] = set()


@dataclass(frozen=True)
class Output:
    """A named artifact in the store and the phase that produces it."""

    name: str
    phase: str

    @property
    def folders(self) -> tuple[str, str]:
        return f"{self.name}/a", f"{self.name}/b"


class Store:
    """Manages committed outputs under `root`, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifest_path = f"{self.root}/_manifest.json"

    def manifest(self) -> dict[str, dict]:
        """Return the metadata for all committed outputs, keyed by name."""
        return read_json(self.spark, self._manifest_path, default={})

    def has(self, output: Output) -> bool:
        return output.name in self.manifest()

    def entry(self, output: Output) -> dict:
        """Return an output's manifest entry. Its `version` exceeds that of every output committed before it."""
        entry = self.manifest().get(output.name)
        if entry is None:
            raise MissingInputError(
                f"{self.root} has no finished {output.name}: run '{output.phase}' first"
            )
        return entry

    def location(self, output: Output) -> str:
        return f"{self.root}/{self.entry(output)['folder']}"

    def read(self, output: Output) -> DataFrame:
        """Read a committed table. The DataFrame is valid until its version is deleted or the table is replaced twice."""
        return self._table(self.entry(output))

    def create_views(self) -> list[str]:
        """Register each table as a temp view under the last segment of its name, and return the view names."""
        tables = {
            name.rpartition("/")[2]: entry
            for name, entry in self.manifest().items()
            if "schema" in entry
        }
        for name, entry in tables.items():
            self._table(entry).createOrReplaceTempView(name)
        return sorted(tables)

    @contextmanager
    def update(self) -> Iterator["Draft"]:
        """Yield a draft for staging outputs, and commit them atomically only if the block succeeds."""
        draft = Draft(self)
        yield draft
        self.publish(draft.entries)

    def publish(self, entries: Mapping[Output, dict | None]) -> None:
        """Commit entries to the manifest. A value of None removes the output's entry."""
        manifest = self.manifest()
        version = 1 + max((entry["version"] for entry in manifest.values()), default=0)
        for output, entry in entries.items():
            if entry is None:
                manifest.pop(output.name, None)
            else:
                manifest[output.name] = entry | {"version": version}
        write_json(self.spark, self._manifest_path, manifest)

    def discard_superseded(self, *outputs: Output) -> list[str]:
        """Delete superseded versions of the given tables if this process wrote them.

        Files from previous runs are never deleted. Their directories are logged and returned for manual review.
        """
        manifest, skipped_folders = self.manifest(), []
        for output in outputs:
            inactive_folders = set(output.folders) - {
                manifest.get(output.name, {}).get("folder")
            }
            for folder in sorted(f"{self.root}/{name}" for name in inactive_folders):
                if folder in _own_tables:
                    _own_tables.remove(folder)
                    fs, path = resolve_hadoop_path(self.spark, folder)
                    fs.delete(path, True)
                elif count_glob_matches(self.spark, folder):
                    logger.warning(
                        "%s holds a table of an earlier run that nothing reads; it can be removed",
                        folder,
                    )
                    skipped_folders.append(folder)
        return skipped_folders

    def _table(self, entry: dict) -> DataFrame:
        return self.spark.read.schema(entry["schema"]).parquet(
            f"{self.root}/{entry['folder']}"
        )


class Draft:
    """Tracks the uncommitted outputs of a single store update."""

    def __init__(self, store: Store):
        self._store = store
        self.entries: dict[Output, dict | None] = {}

    def folder(self, output: Output, **metadata: object) -> str:
        """Reserve the output's inactive directory and return its path. `metadata` is added to the manifest entry."""
        folder_a, folder_b = output.folders
        active_folder = self._store.manifest().get(output.name, {}).get("folder")
        return self._claim(
            output, folder_b if active_folder == folder_a else folder_a, **metadata
        )

    def write(self, output: Output, df: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame that reads the written files."""
        folder = self.folder(output)
        written_df = write_parquet(df, folder)
        _own_tables.add(folder)
        self.entries[output]["schema"] = df.schema.toDDL()
        return written_df

    def write_all(self, tables: Mapping[Output, DataFrame]) -> None:
        map_concurrently(
            self._store.spark, lambda output: self.write(output, tables[output]), tables
        )

    def export(self, output: Output, df: DataFrame) -> None:
        """Export CSV for external tools. They need a fixed path, so the previous export is unpublished first."""
        if self._store.has(output):
            self._store.publish({output: None})
        write_csv(df, self._claim(output, output.name))

    def withdraw(self, output: Output) -> None:
        """Mark the output for removal from the manifest when this update commits."""
        self.entries[output] = None

    def _claim(self, output: Output, folder: str, **metadata: object) -> str:
        self.entries[output] = {"folder": folder} | metadata
        return f"{self._store.root}/{folder}"
