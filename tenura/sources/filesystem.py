"""File operations missing from the DataFrame API, built on Hadoop to work with any storage Spark can read."""

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tenura.errors import InvalidInputError, MissingInputError


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a path or glob pattern."""
    fs, path = resolve_hadoop_path(spark, pattern)
    return len(fs.globStatus(path) or ())


def require_path(
    spark: SparkSession, pattern: str, hint: str = "check the path"
) -> None:
    """Raise MissingInputError if nothing matches `pattern`."""
    if not count_glob_matches(spark, pattern):
        raise MissingInputError(f"No input found at {pattern}: {hint}")


def require_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise if `folder` holds anything other than Spark output, so a wrong path cannot overwrite unrelated files."""
    spark_file_count = count_glob_matches(
        spark, folder + "/{part-*,_*,.part-*,._*,.spark-*}"
    )
    if (
        is_file(spark, folder)
        or count_glob_matches(spark, folder + "/*") > spark_file_count
    ):
        raise InvalidInputError(
            f"{folder} holds files that are not an earlier output, and will not be replaced"
        )


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_hadoop_path(spark, location)
    return fs.isFile(path)


def input_file_count(df: DataFrame) -> int:
    """Count a DataFrame's input files without fetching each name from the JVM, as `inputFiles` does."""
    return len(df._jdf.inputFiles())


def read_json(spark: SparkSession, location: str, default: Any) -> Any:
    """Parse a small JSON file, or return `default` if it does not exist."""
    fs, path = resolve_hadoop_path(spark, location)
    return json.loads(read_bytes(spark, location)) if fs.exists(path) else default


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory."""
    fs, path = resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, location: str, content: Any) -> None:
    write_bytes(spark, location, json.dumps(content, indent=2, sort_keys=True).encode())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file to a temporary path and rename it, so readers never see a partial write."""
    fs, path = resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.pending")
    stream = fs.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()

    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        temp_path, path, options
    )


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for `location`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
