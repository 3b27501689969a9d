"""Test data generators. All subscribers, notes and malformed lines are synthetic."""

import csv
import io
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tenura.operators.tables import SubscriberTables
from tenura.schema import (
    ADD_ONS,
    CLEAN_TYPES,
    INPUT_SCHEMAS,
    RECORD_COLUMNS,
    build_schema,
)
from tenura.sources.parquet_files import table_path
from tenura.sources.small_tables import create_small_df

LEVELS = {
    "gender": ["Female", "Male"],
    **dict.fromkeys(
        ["partner", "dependents", "phone_service", "paperless_billing", "churn"],
        ["No", "Yes"],
    ),
    "multiple_lines": ["No", "Yes", "No phone service"],
    "internet_service": ["DSL", "Fiber optic", "No"],
    **dict.fromkeys(ADD_ONS, ["No", "Yes", "No internet service"]),
    "contract": ["Month-to-month", "One year", "Two year"],
    "payment_method": ["Electronic check", "Mailed check"],
}
UNEXPECTED_LEVELS = [
    *("", " ", "yes", "Yes ", 'a,"b"\\\r\nc'),
    # The same letter in two Unicode normalization forms (NFC and NFD).
    *("\N{LATIN SMALL LETTER E WITH ACUTE}", "e\N{COMBINING ACUTE ACCENT}"),
    # These sort in opposite orders by code point and by UTF-16 code unit.
    *("\N{FULLWIDTH CENT SIGN}", "\N{CREDIT CARD}"),
]
TENURES = [-3, -1, 0, 0, 1, 12, 13, 24, 25, 48, 49, 72, 10**6]
CHARGES = [-14.5, -0.0, 0.0, 0.005, 1.005, 19.95, 19.95, 70.35, 70.35, 99.125, 612.45]
TOTALS_AS_TEXT = [
    "",
    " ",
    " 12.5 ",
    "+3.",
    "-.5",
    "1.2e3",
    "1e999",
    "1,207.40",
    "12d",
    "NaN",
    "１２",
    "7\n",
    "684.5",
]
SCORES = [
    math.nan,
    -0.1,
    1.2,
    -0.0,
    0.0,
    1.0,
    0.5,
    0.49996,
    0.12345,
    0.00015,
    0.07,
    0.29,
    0.57,
    0.58,
    0.3,
    0.7,
]
# Daylight saving ends on the next day in the tests' time zone.
START = datetime(2026, 4, 3, tzinfo=UTC)


def make_record(**values: object) -> dict:
    """Build a cleaned record from defaults, overriding the given columns."""
    categorical_defaults = {name: levels[0] for name, levels in LEVELS.items()}
    numeric_defaults = {
        "senior_citizen": 0,
        "tenure": 10,
        "monthly_charges": 50.0,
        "total_charges": 500.0,
    }
    return {"customer_id": "A"} | categorical_defaults | numeric_defaults | values


def make_flat_df(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    return create_small_df(
        spark,
        [[row[name] for name in RECORD_COLUMNS] for row in records],
        build_schema(CLEAN_TYPES),
    )


def make_normalized_tables(
    spark: SparkSession, records: Iterable[Mapping]
) -> SubscriberTables:
    return SubscriberTables.split(make_flat_df(spark, records))


def make_scored_df(
    spark: SparkSession, rows: Iterable[tuple[str, int, float]]
) -> DataFrame:
    return create_small_df(
        spark, rows, "model_name string, label long, score double"
    ).repartition(4)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted by repr for a deterministic order."""
    return sorted(map(tuple, df.collect()), key=repr)


def write_parquet(path: Path | str, name: str, rows: Sequence[Mapping]) -> None:
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[name])), path
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    for name, rows in tables.items():
        write_parquet(table_path(str(data_dir), name), name, rows)
    return str(data_dir)


def make_dirty_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all input tables with dirty data that satisfies only the real tables' data contracts."""
    rng = random.Random(seed)
    records = [_make_dirty_record(rng, f"K{i}") for i in range(150)]
    raw_records = [
        row | {"total_charges": _random_choice_or_null(rng, TOTALS_AS_TEXT)}
        for row in _corrupt_records(rng, records)
    ]
    return {
        "customers": _corrupt_records(rng, records),
        "services": _corrupt_records(rng, records),
        "billing": _corrupt_records(rng, records),
        "subscriber_extract": [*raw_records, dict.fromkeys(RECORD_COLUMNS)],
        "extract_lines": _make_csv_lines(rng, raw_records),
        "subscriber_feed": _make_change_feed(rng),
        "risk_scores": _make_score_log(rng),
        "allowed_levels": [
            {"column_name": name, "allowed_value": level}
            for name, levels in (
                LEVELS | {"tenure": ["1"], "no_such_column": ["x"]}
            ).items()
            for level in levels
        ],
    }


def _random_choice_or_null(rng: random.Random, values: Sequence) -> object:
    return None if rng.random() < 0.07 else rng.choice(values)


def _random_skewed_key(rng: random.Random) -> str | None:
    """Return a random key, skewed so that one hot key gets about a third of the rows."""
    return (
        "K1"
        if rng.random() < 1 / 3
        else _random_choice_or_null(
            rng, ["", "k2", *(f"K{i}" for i in range(100, 170))]
        )
    )


def _make_dirty_record(rng: random.Random, key: str | None) -> dict:
    categorical = {
        name: _random_choice_or_null(rng, levels) for name, levels in LEVELS.items()
    }
    unexpected = {
        name: rng.choice(UNEXPECTED_LEVELS)
        for name in ("contract", "payment_method")
        if rng.random() < 0.15
    }
    numeric = {
        "senior_citizen": _random_choice_or_null(rng, [0, 0, 1, 1, 2]),
        "tenure": _random_choice_or_null(rng, TENURES),
        "monthly_charges": _random_choice_or_null(rng, CHARGES),
        "total_charges": _random_choice_or_null(
            rng, [round(rng.uniform(-10, 8000), 2)]
        ),
    }
    return {"customer_id": key} | categorical | unexpected | numeric


def _corrupt_records(rng: random.Random, records: Sequence[dict]) -> list[dict]:
    """Randomly drop and duplicate records, then add some with conflicting, malformed or null keys."""
    sampled = [row for row in records if rng.random() > 0.08]
    keys = [
        None,
        None,
        "",
        "k2",
        "K2 ",
        "K1",
        "K1",
        "K1",
        *(row["customer_id"] for row in rng.sample(sampled, 8)),
    ]
    return [
        *sampled,
        *rng.sample(sampled, 10),
        *(_make_dirty_record(rng, key) for key in keys),
    ]


def _make_csv_lines(rng: random.Random, records: Sequence[dict]) -> list[dict]:
    def format_line(values: Iterable, quoting: int) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(values)
        return buffer.getvalue().replace("\r\n", "")

    layouts = {
        "plain.csv": ("", RECORD_COLUMNS, csv.QUOTE_MINIMAL),
        "marked.csv": ("\N{BYTE ORDER MARK}", sorted(RECORD_COLUMNS), csv.QUOTE_ALL),
        "extra.csv": ("", ("desk", *RECORD_COLUMNS, "gender"), csv.QUOTE_MINIMAL),
        "short.csv": ("", RECORD_COLUMNS[:-1], csv.QUOTE_MINIMAL),
    }
    files = {
        "header_only.csv": [",".join(RECORD_COLUMNS)],
        "no_header.csv": ["", "a,b"],
    }
    for file_name, (prefix, columns, quoting) in layouts.items():
        body = [
            format_line((row.get(name) for name in columns), quoting)
            for row in rng.sample(records, 30)
        ]
        malformed = [
            "",
            " ",
            "END",
            body[0][:25],
            body[1] + body[2],
            f'"x"{body[3]}',
            f'{body[4]},"open',
            f'x"{body[5]}',
        ]
        files[file_name] = [prefix + format_line(columns, quoting), *body, *malformed]
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, lines in files.items()
        for line_no, text in reversed(list(enumerate(lines, start=3)))
    ]


def _make_change_feed(rng: random.Random) -> list[dict]:
    changes = []
    for change_id in rng.sample(range(10_000), 300):
        op = rng.choice(["insert", "update", "update", "update", "delete"])
        key = _random_skewed_key(rng)
        changed_at = START + timedelta(hours=12 * rng.randrange(40))
        delay = rng.choice(
            [
                timedelta(0),
                timedelta(days=1),
                timedelta(days=1, microseconds=1),
                timedelta(days=30),
            ]
        )
        raw_values = {
            "total_charges": _random_choice_or_null(rng, TOTALS_AS_TEXT),
            "churn": _random_choice_or_null(rng, ["Yes", "No", "yes"]),
        }
        payload = (
            {"customer_id": key}
            if op == "delete"
            else _make_dirty_record(rng, key) | raw_values
        )
        timestamps = {"changed_at": changed_at, "received_at": changed_at + delay}
        changes.append({"change_id": change_id, "op": op} | timestamps | payload)
    changes_with_duplicates = changes + rng.choices(changes, k=60)
    return rng.sample(changes_with_duplicates, len(changes_with_duplicates))


def _make_score_log(rng: random.Random) -> list[dict]:
    log = [
        {
            "score_id": score_id,
            "customer_id": _random_skewed_key(rng),
            "model_name": rng.choice(["champion", "champion", "challenger", "legacy"]),
            "scored_at": START + timedelta(hours=11 * rng.randrange(6)),
            "score": _random_choice_or_null(
                rng, [*SCORES, *(rng.random() for _ in range(8))]
            ),
            "churn": _random_choice_or_null(rng, ["Yes", "No", "No", "yes"]),
        }
        for score_id in rng.sample(range(10_000), 700)
    ]
    single_score_row = log[0] | {
        "score_id": -1,
        "model_name": "one row",
        "score": 0.25,
        "churn": "No",
    }
    failed_model_row = log[0] | {
        "score_id": -2,
        "model_name": "broken",
        "score": math.nan,
    }
    pre_epoch_row = log[1] | {
        "score_id": -3,
        "scored_at": datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),
    }
    return [*log, single_score_row, failed_model_row, pre_epoch_row]
