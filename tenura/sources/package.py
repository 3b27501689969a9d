"""Distribute this package to executors for jobs whose tasks import it."""

import io
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable
from threading import Lock

from pyspark.sql import SparkSession

from tenura.sources.filesystem import write_bytes
from tenura.sources.scratch import application_folder

_shipped_app_ids: set[str] = set()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package once per application, so tasks can import it even if it isn't installed on the executors.

    The archive stays in shared storage so that executors that start later can still fetch it.
    """
    with _lock:
        if spark.sparkContext.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        archive_path = f"{application_folder(spark)}/tenura-tasks.zip"
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            _add_modules(archive, resources.files("tenura"), "tenura")
        write_bytes(spark, archive_path, buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path)
        _shipped_app_ids.add(spark.sparkContext.applicationId)


def _add_modules(
    archive: zipfile.ZipFile, package_dir: Traversable, prefix: str
) -> None:
    for entry in package_dir.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
