"""Document keys and helpers for joining operator results back to an input table with arbitrary extra columns.

A document table has an integer `doc_id` and a string `text`. Operators work on narrow tables keyed by `doc`,
which distinguishes documents even when ids are null or duplicated, and join their results back at the end.
Results grow with the corpus, so they use a shuffle join rather than a broadcast.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

DOC = "doc"

# Maps a struct holding one result row to the output columns for its document.
ResultColumns = Callable[[Column], Mapping[str, Column]]


def document_key() -> Column:
    """Build a document's join key from its id and text hash. It is never null, and sorts by id with nulls first."""
    # Match the type the key has when read back from storage. A mismatch adds a cast and an extra shuffle to joins.
    return struct("doc_id", xxhash64("text")).cast("struct<doc_id:long,text_hash:long>")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def held_out(folds: int = 5) -> Column:
    """Check whether a document is in the holdout fold, which is assigned by id and must be excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % folds == 0


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def attach_results(
    docs: DataFrame, results: DataFrame, columns: ResultColumns
) -> DataFrame:
    """Left join `results` to `docs` and add or replace `columns(result)`. `result` is null for unmatched rows."""
    key_col = unique_column_name(docs, DOC)
    return _join_results(
        docs.withColumn(key_col, document_key()), key_col, results, columns, "left"
    )


def select_row_per_result(
    docs: DataFrame, results: DataFrame, columns: ResultColumns, *order_by: Column
) -> DataFrame:
    """Return one row of `docs` per result, with `columns(result)`. Among duplicates, keep the first by `order_by`."""
    key_col = unique_column_name(docs, DOC)
    rank_col = unique_column_name(docs, "copy")
    # The window and the join share one shuffle.
    row_number = F.row_number().over(
        Window.partitionBy(key_col).orderBy(*order_by, lit(0))
    )
    deduplicated = (
        docs.withColumn(key_col, document_key())
        .withColumn(rank_col, row_number)
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )
    return _join_results(deduplicated, key_col, results, columns, "inner")


def _join_results(
    keyed_docs: DataFrame,
    key_col: str,
    results: DataFrame,
    columns: ResultColumns,
    how: str,
) -> DataFrame:
    """Join results on a precomputed key column, so `text` is shuffled only if it is used downstream."""
    result_col = unique_column_name(keyed_docs, "result")
    joined = keyed_docs.join(
        results.select(struct("*").alias(result_col)).hint("merge"),
        col(key_col) == col(result_col)[DOC],
        how,
    )
    return joined.withColumns(dict(columns(col(result_col)))).drop(key_col, result_col)
