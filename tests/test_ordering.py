import itertools
import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from tenura.operators.ordering import (
    RANGE_BUCKET,
    deduplicate_by_key,
    with_running_totals,
    materialize_range_buckets,
    get_top_n_rows,
    with_lag_and_lead,
    with_range_buckets,
)
from tenura.sources.small_tables import create_small_df
from tests.comparison import physical_plan
from tests.made_up import collect_sorted


def test_running_totals_span_buckets_and_preserve_null_group(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", "a", "a", "b", None]), position, rng.randint(-5, 9))
        for position in range(400)
    ]
    df = create_small_df(
        spark, rows, "group string, position long, amount long"
    ).repartition(5)

    expected = []
    for group in ("a", "b", None):
        group_rows = [row for row in reversed(rows) if row[0] == group]
        running_totals = list(itertools.accumulate(amount for *_, amount in group_rows))
        expected += [
            (*row, total, running_totals[-1])
            for row, total in zip(group_rows, running_totals, strict=True)
        ]
    totals_df = with_running_totals(
        df, ["group"], [desc("position")], {"so_far": col("amount")}
    )
    assert collect_sorted(totals_df) == sorted(expected, key=repr)


def test_identical_rows_are_split_across_buckets_and_numbered(spark):
    duplicates_df = spark.range(4000, numPartitions=8).select(
        lit("a").alias("group"), lit(1).alias("value")
    )
    bucket_sizes_df = (
        with_range_buckets(duplicates_df, ["group"], ["value"])
        .groupBy(RANGE_BUCKET)
        .count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[0] <= 4000 / 3
    numbered_df = with_running_totals(
        duplicates_df, ["group"], ["value"], {"place": lit(1)}
    )
    assert sorted(row.place for row in numbered_df.collect()) == list(range(1, 4001))


def test_large_group_is_split_into_more_buckets_than_partitions(spark):
    numbered_df = with_running_totals(
        spark.range(1_000_000), [], [desc("id")], {"place": lit(1)}
    )
    assert numbered_df.filter("id + place = place_total").count() == 1_000_000
    bucket_sizes_df = (
        with_range_buckets(spark.range(1_000_000), [], ["id"])
        .groupBy(RANGE_BUCKET)
        .count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[0] <= 2**16


def test_lag_and_lead_span_buckets_but_not_groups(spark):
    df = spark.range(60, numPartitions=3).select(
        "id", when(col("id") < 50, "a").alias("group")
    )
    result_df = with_lag_and_lead(
        materialize_range_buckets(df, ["group"], ["id"]), ["group"], ["id"], ["id"]
    )
    assert sorted(result_df.select("id", "previous.id", "next.id").collect()) == [
        (
            row_id,
            None if row_id in (0, 50) else row_id - 1,
            None if row_id in (49, 59) else row_id + 1,
        )
        for row_id in range(60)
    ]


def test_top_n_expands_rows_by_weight(spark):
    rows = [("a", 1, 2), ("a", 2, 10**12), ("a", 3, 1), (None, 4, 1)]
    df = create_small_df(
        spark, rows, "group string, value long, weight long"
    ).repartition(3)
    assert collect_sorted(get_top_n_rows(df, ["value"], 3)) == [
        ("a", 1, 1),
        ("a", 1, 2),
        ("a", 2, 3),
    ]

    top_per_group_df = get_top_n_rows(df, [desc("value")], 2, within=["group"])
    assert collect_sorted(top_per_group_df) == [("a", 2, 2), ("a", 3, 1), (None, 4, 1)]
    assert "WindowGroupLimit" in physical_plan(top_per_group_df)


def test_deduplicate_by_key_keeps_entire_row_including_nulls(spark):
    rows = [
        ("A", 1, 9, "first"),
        ("A", 2, 1, "middle"),
        ("A", 2, 2, None),
        (None, 5, 5, "keyless"),
    ]
    df = create_small_df(
        spark, rows, "customer_id string, day long, serial long, note string"
    )
    assert collect_sorted(deduplicate_by_key(df, ["day", "serial"])) == [
        ("A", 2, 2, None)
    ]
    assert collect_sorted(deduplicate_by_key(df, ["day", "serial"], earliest=True)) == [
        ("A", 1, 9, "first")
    ]
