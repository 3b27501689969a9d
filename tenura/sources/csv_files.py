"""Read and write portable CSV exports, and read raw text files with line numbers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructType

from tenura.sources.filesystem import require_path, require_replaceable
from tenura.sources.scratch import materialize

# Use RFC 4180 quoting. By default, Spark escapes quotes with backslashes and trims values on write.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, folder: str) -> None:
    """Overwrite the CSV export in `folder`. Each part file has a header; nulls and empty strings are empty fields."""
    require_replaceable(rows.sparkSession, folder)
    rows.write.options(**_CSV_OPTIONS, emptyValue="").csv(folder, mode="overwrite")


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a CSV export, failing on any header or value that doesn't match `schema`."""
    require_path(spark, folder)
    # Without this option, the parser treats a NUL next to a quote as escaping the escape character and drops it.
    reader = spark.read.options(**_CSV_OPTIONS, charToEscapeQuoteEscaping='"')
    return reader.csv(
        folder, schema, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as (file_name, block_start, serial, line_text). Large files are split into blocks across tasks.

    Block boundaries depend on the executor count, so materialize the result before calling `with_line_numbers`.
    """
    require_path(spark, path)
    return _with_file_position(spark.read.text(path))


def read_first_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return each file's first line as (file_name, line_no, line_text), using only its first block."""
    require_path(spark, path)
    lines_df = _with_file_position(
        spark.read.text(path).filter(col("_metadata.file_block_start") == 0)
    )
    return lines_df.groupBy("file_name").agg(
        lit(1).alias("line_no"), min_by("line_text", "serial").alias("line_text")
    )


def with_line_numbers(lines_df: DataFrame, all_lines_df: DataFrame) -> DataFrame:
    """Add a 1-based, per-file `line_no` to `lines_df`, a subset of the materialized scan `all_lines_df`.

    Offsets from per-block line counts convert block positions to file positions without sorting the lines.
    """
    block_keys = ["file_name", "block_start"]
    blocks_df = all_lines_df.groupBy(*block_keys).agg(
        count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets_df = materialize(
        blocks_df.select(
            *block_keys, (last_line_no - col("last_serial")).alias("shift")
        ),
        "line-blocks",
    )
    return (
        lines_df.join(offsets_df, block_keys)
        .withColumn("line_no", expr("serial + shift"))
        .drop("shift")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as (file_name, line_no, line_text), numbering lines from 1 within each file."""
    lines_df = materialize(scan_lines(spark, path), "lines")
    return with_line_numbers(lines_df, lines_df).select(
        "file_name", "line_no", "line_text"
    )


def _with_file_position(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line_text"),
    )
