"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tenura.sources.small_tables import create_small_df

EDGE_CASE_TEXTS = [
    *(None, "", " \t\n", "\0", "?!", "12 34", "a"),
    *("ΟΔΟΣ.Β İi ß ǅ", "e\N{COMBINING ACUTE ACCENT} \N{CREDIT CARD} 日本語"),
]
# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "doc",
    "Result",
    "copy",
    "prediction",
    "shared",
    "hashes",
    "size",
    "start",
    "label",
    "a.b",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame of (doc_id, text) rows with `CLASHING_COLUMNS` added."""
    return with_clashing_columns(
        create_small_df(
            spark, rows, "doc_id long, text string" + extra_schema
        ).repartition(3)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("own").alias(name) for name in CLASHING_COLUMNS))


def preserves_clashing_columns(rows: Iterable) -> bool:
    return all(row[name] == "own" for row in rows for name in CLASHING_COLUMNS)


def random_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi nu pe ra si tu ve zo"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def same_rows(actual: Iterable, expected: Iterable) -> bool:
    assert sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )
    return True


def find_consecutive_spans(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Return the maximal runs of consecutive positions as half-open [start, end) spans."""
    positions = set(positions)
    starts = sorted(position for position in positions if position - 1 not in positions)
    return list(
        zip(
            starts,
            sorted(
                position + 1 for position in positions if position + 1 not in positions
            ),
        )
    )
