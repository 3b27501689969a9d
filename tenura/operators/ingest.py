"""Parse CSV lines into typed, cleaned subscriber records.

Branch office files may have reordered, extra or missing columns. Spark's CSV reader applies one schema to all
files by position, so this module parses each line against its own file's header instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    get,
    lit,
    lower,
    min_by,
    nullif,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, LongType

from tenura.functions.parsing import csv_fields, is_blank, parse_decimal, parse_integer
from tenura.schema import KEY, RAW_TYPES, RECORD_COLUMNS
from tenura.sources.scratch import materialize

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_PARSERS = {LongType(): parse_integer, DoubleType(): parse_decimal}


def parse_lines(lines_df: DataFrame, normalize_headers: bool = False) -> DataFrame:
    """Parse (file_name, line_no, line_text) rows, skipping headers and empty lines.

    Valid lines have a null `reason` and the 21 record columns. Invalid lines keep their text and have the reason
    'missing_columns' (the file's header lacks a record column) or 'malformed_line' (invalid quoting, or a field
    count that differs from the header's). Split the result with `accepted_records` and `rejected_lines`.

    With `normalize_headers`, matching ignores case and underscores: `MonthlyCharges` matches `monthly_charges`.
    """
    layouts_df = materialize(_file_layouts(lines_df, normalize_headers), "csv-layouts")
    non_empty_df = lines_df.filter(col("line_text") != "").join(
        layouts_df.drop("header"), "file_name"
    )
    return _validate_lines(
        non_empty_df.filter(col("line_no") > col("header_no")), "file_name", "line_no"
    )


def parse_unnumbered_lines(
    lines_df: DataFrame, headers_df: DataFrame, normalize_headers: bool = False
) -> DataFrame:
    """Parse unnumbered lines like `parse_lines`, given each file's header as a numbered line.

    All lines are kept with their position so they can still be counted. `is_empty` flags empty lines and
    `like_header` flags lines that match the header and so may not be records.
    """
    text = col("line_text")
    layouts_df = materialize(
        _file_layouts(headers_df, normalize_headers), "csv-layouts"
    )
    flags = (text == "").alias("is_empty"), (text == col("header")).alias("like_header")
    return _validate_lines(
        lines_df.join(layouts_df, "file_name"),
        *lines_df.drop("line_text").columns,
        *flags,
    )


def _validate_lines(lines_df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    reason = when(array_contains("positions", -1), "missing_columns").when(
        size("fields") != col("width"), "malformed_line"
    )
    ordered_fields = transform(
        "positions", lambda position: nullif(get("fields", position), lit(""))
    )
    validated_df = lines_df.withColumn("fields", csv_fields(col("line_text"))).select(
        *passthrough_cols,
        reason.alias("reason"),
        when(reason.isNotNull(), col("line_text")).alias("line_text"),
        ordered_fields.alias("record"),
    )
    return validated_df.withColumns(
        {name: _parse_field(index, name) for index, name in enumerate(RECORD_COLUMNS)}
    ).drop("record")


def accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the file name and raw record of each valid line. Empty fields and unparseable numbers are null."""
    return parsed_df.filter(col("reason").isNull()).select("file_name", *RECORD_COLUMNS)


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the file name, line number, rejection reason and original text of each invalid line."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line_text"
    )


def _file_layouts(lines_df: DataFrame, normalize_headers: bool) -> DataFrame:
    """Return each file's header, its line number and field count, and each record column's first index (or -1)."""

    def normalize(text: Column) -> Column:
        return lower(replace(text, lit("_"))) if normalize_headers else text

    header_no = F.min("line_no").alias("header_no")
    # Finding the header line numbers first lets the scan skip the text of nearly all other lines.
    max_header_no = (
        lines_df.groupBy("file_name").agg(header_no).agg(F.max("header_no")).scalar()
    )
    first_lines_df = lines_df.filter(col("line_no") <= max_header_no)
    headers_df = first_lines_df.groupBy("file_name").agg(
        header_no, min_by("line_text", "line_no").alias("header")
    )
    header_names = csv_fields(
        normalize(regexp_replace("header", rf"\A{_BYTE_ORDER_MARK}", ""))
    )
    positions = transform(
        lit(list(RECORD_COLUMNS)),
        lambda name: array_position("names", normalize(name)) - 1,
    )
    return headers_df.withColumn("names", header_names).select(
        *headers_df.columns,
        size("names").alias("width"),
        positions.cast("array<int>").alias("positions"),
    )


def _parse_field(index: int, name: str) -> Column:
    text = get("record", index)
    parse = _PARSERS.get(RAW_TYPES[name])
    return parse(text) if parse else text


def clean_records(records_df: DataFrame, column: str = "total_charges") -> DataFrame:
    """Parse total charges as a number, or null if blank or malformed. Other columns are unchanged."""
    return records_df.withColumn(column, parse_decimal(col(column)))


def total_charges_status(records_df: DataFrame) -> DataFrame:
    """Return each row's raw and parsed total charges, with a status of 'number', 'blank' or 'malformed'."""
    text = col("total_charges_text")
    status = (
        when(col("total_charges").isNotNull(), "number")
        .when(text.isNull() | is_blank(text), "blank")
        .otherwise("malformed")
    )
    cleaned_df = clean_records(
        records_df.withColumn("total_charges_text", col("total_charges"))
    )
    return cleaned_df.select(
        KEY, "tenure", text, "total_charges", status.alias("status")
    )
