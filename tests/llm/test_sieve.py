from functools import partial

import pytest

from tenura.llm.documents import DOC, document_key
from tenura.llm.sieve import SLOTS, sieve, exclude_documents
from tests.comparison import physical_plan
from tests.llm.corpora import documents, same_rows


@pytest.mark.parametrize(
    ("slots", "most_strays"), [(2000, 0.001), (200, 0.08), (1, 1.0)]
)
def test_no_false_negatives_and_bounded_false_positive_rate(spark, slots, most_strays):
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 50)
    candidates, non_matches = (
        part.toArrow()["id"].to_pylist()
        for part in sieve(df, keys_df.union(keys_df), "id", slots)
    )
    assert sorted(candidates + non_matches) == list(range(100_000)) and set(
        candidates
    ) >= set(range(0, 100_000, 50))
    assert len(candidates) - 2000 <= most_strays * 98_000


def test_preserves_columns_and_uses_broadcast_join(spark):
    df = spark.range(5).selectExpr("id", "'own' AS slot", "'own' AS Bits")
    candidates_df = sieve(df, spark.range(3, 4), "id").suspects
    assert [row.asDict() for row in candidates_df.collect()] == [
        {"id": 3, "slot": "own", "Bits": "own"}
    ]
    assert "BroadcastHashJoin" in physical_plan(candidates_df)


def test_empty_key_set_yields_no_candidates(spark):
    assert [part.count() for part in sieve(spark.range(100), spark.range(0), "id")] == [
        0,
        100,
    ]


@pytest.mark.parametrize(
    ("broadcast_keys", "slots"), [(1000, SLOTS), (0, SLOTS), (0, 1)]
)
def test_excludes_exactly_the_specified_documents(
    spark, monkeypatch, broadcast_keys, slots
):
    monkeypatch.setattr("tenura.llm.sieve.BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr("tenura.llm.sieve.sieve", partial(sieve, slots=slots))
    retained_rows = [
        (None, "a"),
        (1, None),
        (2, "b"),
        (2, "b"),
        *((doc_id, "stays") for doc_id in range(100)),
    ]
    excluded_rows = [
        (None, None),
        (2, "c"),
        (2, "c"),
        *((doc_id, "goes") for doc_id in range(100)),
    ]
    docs = documents(spark, retained_rows + excluded_rows)
    result_df = exclude_documents(
        docs, documents(spark, excluded_rows).select(document_key().alias(DOC))
    )
    assert result_df.columns == docs.columns and same_rows(
        result_df.select("doc_id", "text").collect(), retained_rows
    )
