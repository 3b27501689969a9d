"""Batch and streaming Parquet I/O. Each input table is stored as `<name>.parquet` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tenura.schema import INPUT_SCHEMAS, TABLE_COLUMNS, require_columns
from tenura.session import map_concurrently
from tenura.sources.filesystem import is_file, require_path, require_replaceable


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under `data_dir`, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table without enforcing a schema."""
    require_path(spark, path)
    return spark.read.parquet(path)


def write_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite the table in `folder` and return a DataFrame that reads the written files."""
    require_replaceable(rows.sparkSession, folder)
    rows.write.parquet(folder, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema. Missing columns raise an error instead of being null-filled."""
    path = table_path(data_dir, table_name)
    schema = INPUT_SCHEMAS[table_name]
    require_path(
        spark,
        path,
        (
            "load the subscribers first"
            if table_name in TABLE_COLUMNS
            else "check the data folder"
        ),
    )
    df = spark.read.parquet(path)
    require_columns(df, schema.names, f"The table {table_name}")
    return df.to(schema)


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple input tables, listing their files and validating their columns concurrently."""
    return map_concurrently(
        spark, lambda table_name: read_table(spark, data_dir, table_name), table_names
    )


def read_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream existing and new Parquet files from `path` using the declared schema of `table_name`."""
    require_path(spark, path)
    if is_file(spark, path):
        # The file source requires a directory or glob, so convert a single file to a glob that matches only that file.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    # By default, Spark ignores files modified over a week before the newest one, which could skip backfills.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(INPUT_SCHEMAS[table_name]).parquet(path)
