"""Reading, cleaning, loading and exporting subscriber records."""

from pyspark.sql import DataFrame, SparkSession

from tenura.operators import ingest
from tenura.plans import loading, updating
from tenura.queries.common import (
    LATEST_CHANGES_SQL,
    cleaned_sql,
    parse_decimal_sql,
    create_temp_store,
    read_subscribers,
    union_tables_sql,
)
from tenura.schema import RECORD_COLUMNS, TABLE_COLUMNS
from tenura.sources.csv_files import read_csv, write_csv
from tenura.sources.parquet_files import read_table, table_path
from tenura.sources.scratch import scratch_folder

_CSV_FIELD = '"(?:[^"]|"")*"|[^,"][^,]*|'
_PARSED_LINES = f"""(
WITH lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           if(is_header AND starts_with(line_text, chr(65279)), line_text[2:], line_text) AS text
    FROM extract_lines),
split AS (
    SELECT *, CASE WHEN regexp_full_match(text || ',', '(?:(?:{_CSV_FIELD}),)*') THEN
        [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
         FOR field IN regexp_extract_all(text || ',', '({_CSV_FIELD}),', 1)] ELSE [] END AS fields
    FROM lines)
SELECT line.*, header.fields AS names,
       CASE WHEN NOT list_has_all(header.fields, {list(RECORD_COLUMNS)}) THEN 'missing_columns'
            WHEN len(line.fields) <> len(header.fields) THEN 'malformed_line' END AS reason
FROM split AS line JOIN split AS header ON header.file_name = line.file_name AND header.is_header
WHERE NOT line.is_header AND line.line_text <> '')"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV files with different layouts into one typed table, matching columns by header name."""
    return ingest.accepted_records(
        ingest.parse_lines(read_table(spark, data_dir, "extract_lines"))
    )


_FIELDS_BY_NAME = ", ".join(
    f"nullif(fields[list_position(names, '{name}')], '') AS {name}"
    for name in RECORD_COLUMNS
)
_INTEGER = "CASE WHEN regexp_full_match({0}, ' *[+-]?[0-9]+ *') THEN try_cast({0} AS BIGINT) END AS {0}"
CSV_SCAN_SQL = f"""
SELECT * REPLACE ({_INTEGER.format("senior_citizen")}, {_INTEGER.format("tenure")},
                  {parse_decimal_sql("monthly_charges")} AS monthly_charges)
FROM (SELECT file_name, {_FIELDS_BY_NAME} FROM {_PARSED_LINES} WHERE reason IS NULL)"""


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid CSV lines with their file name, line number and rejection reason."""
    parsed_df = ingest.parse_lines(read_table(spark, data_dir, "extract_lines"))
    with create_temp_store(spark).update() as txn:
        return txn.write(loading.REJECTED_LINES, ingest.rejected_lines(parsed_df))


CSV_REJECTS_SQL = f"SELECT file_name, line_no, reason, line_text FROM {_PARSED_LINES} WHERE reason IS NOT NULL"


def csv_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the extract as CSV and read it back. Values are preserved, except that empty strings become null."""
    extract_df = read_table(spark, data_dir, "subscriber_extract")
    export_dir = scratch_folder(spark, "export")
    write_csv(extract_df, export_dir)
    return read_csv(spark, export_dir, extract_df.schema)


CSV_EXPORT_ROUNDTRIP_SQL = f"""
SELECT {", ".join(f"CASE WHEN length({name}::VARCHAR) > 0 THEN {name} END AS {name}" for name in RECORD_COLUMNS)}
FROM subscriber_extract"""


def clean_total_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the extract's total charges as numbers, flagging blank and malformed values separately."""
    return ingest.total_charges_status(
        read_table(spark, data_dir, "subscriber_extract")
    )


CLEAN_TOTAL_CHARGES_SQL = f"""
SELECT *, CASE WHEN coalesce(trim(total_charges_text, ' '), '') = '' THEN 'blank'
               WHEN total_charges IS NULL THEN 'malformed' ELSE 'number' END AS status
FROM (SELECT customer_id, tenure, total_charges AS total_charges_text, {parse_decimal_sql("total_charges")} AS total_charges
      FROM subscriber_extract)"""


def load_subscriber_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into the subscriber tables, quarantine invalid lines, and return the stored rows."""
    store = create_temp_store(spark)
    loading.load(store, loading.Source(table_path(data_dir, "extract_lines"), "lines"))
    return loading.stored_tables(store).stacked()


LOAD_SUBSCRIBER_FILES_SQL = f"""
WITH records AS {cleaned_sql(f"({CSV_SCAN_SQL})")}
{union_tables_sql("records", "records", "records")}"""


def reload_from_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the subscriber tables, overwrite them with a full load of the extract, and return the stored rows."""
    store = create_temp_store(spark)
    loading.load_tables(store, read_subscribers(spark, data_dir))
    loading.load(
        store, loading.Source(table_path(data_dir, "subscriber_extract"), "extract")
    )
    return loading.stored_tables(store).stacked()


RELOAD_FROM_EXTRACT_SQL = f"""
WITH records AS {cleaned_sql("subscriber_extract")}
{union_tables_sql("records", "records", "records")}"""


def merge_feed_into_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the subscriber tables, apply the change feed's upserts and deletes, and return the merged tables."""
    store = create_temp_store(spark)
    loading.load_tables(store, read_subscribers(spark, data_dir))
    return updating.merge_feed(
        store, read_table(spark, data_dir, "subscriber_feed")
    ).stacked()


_MERGED = "(FROM {0} ANTI JOIN latest USING (customer_id) UNION ALL BY NAME FROM latest WHERE op <> 'delete')"
MERGE_FEED_INTO_TABLES_SQL = f"""
WITH latest AS {LATEST_CHANGES_SQL}
{union_tables_sql(*map(_MERGED.format, TABLE_COLUMNS))}"""
