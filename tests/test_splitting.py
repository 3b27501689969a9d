from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, explode, floor, format_string, lit

from tenura.errors import InvalidInputError
from tenura.ml import splitting
from tenura.ml.splitting import stratified_folds, stratified_split, with_random_draws
from tests.made_up import collect_sorted


def make_labelled_df(spark, negatives, positives, copies=1):
    """Build a labelled DataFrame with the given class counts and up to `copies` rows per customer ID."""
    key = format_string("%06d", floor(col("id") / copies)).alias("customer_id")
    return spark.range(negatives + positives).select(
        key, (col("id") < positives).cast("long").alias("label")
    )


@pytest.mark.parametrize(
    ("negatives", "positives", "copies", "test_sizes"),
    [
        (5174, 1869, 1, (1035, 374)),
        (5174, 1869, 10_000, (1035, 374)),
        (2, 2, 1, (0, 1)),
        (7, 0, 3, (2, 0)),
        (0, 0, 1, (0, 0)),
    ],
)
def test_split_sizes_are_exact(spark, negatives, positives, copies, test_sizes):
    df = make_labelled_df(spark, negatives, positives, copies)
    rows = collect_sorted(stratified_split(df))
    assert [row[:2] for row in rows] == collect_sorted(df)
    sizes = Counter(label for _, label, split in rows if split == "test")
    assert (sizes[0], sizes[1]) == test_sizes


def test_split_sizes_are_exact_when_subscriber_spans_split_boundary(spark):
    split_df = stratified_split(
        make_labelled_df(spark, 5174, 1869, copies=10_000), by_subscriber=True
    )
    assert collect_sorted(
        split_df.filter("split = 'test'").groupBy("label").count()
    ) == [(0, 1035), (1, 374)]


def test_split_depends_only_on_data_and_seed(spark):
    df = make_labelled_df(spark, 700, 300, copies=4).withColumn(
        "version", explode(lit([None, 1, 2]))
    )
    baseline = collect_sorted(stratified_split(df))
    assert baseline == collect_sorted(
        stratified_split(df.repartition(5).sortWithinPartitions(desc("version")))
    )
    assert baseline != collect_sorted(stratified_split(df, seed=7))


def test_hot_key_is_distributed_proportionally_across_splits_and_folds(
    spark, monkeypatch
):
    hot_key_df = spark.range(15**3).select(lit("repeated"), lit(0).cast("long"))
    df = make_labelled_df(spark, 5000, 2000).union(hot_key_df)
    rows = collect_sorted(stratified_split(df))
    test_counts = Counter(
        key == "repeated"
        for key, label, split in rows
        if split == "test" and label == 0
    )
    assert (test_counts[True] / 15**3, test_counts[False] / 5000) == pytest.approx(
        (0.2, 0.2), abs=0.02
    )
    fold_sizes = Counter(
        fold
        for key, _, fold in collect_sorted(stratified_folds(df))
        if key == "repeated"
    )
    assert list(fold_sizes.values()) == pytest.approx([15**3 / 5] * 5, rel=0.1)

    monkeypatch.setattr(splitting, "ROWS_PER_WINDOW", 100)
    assert collect_sorted(stratified_split(df.repartition(3))) == rows


def test_split_by_subscriber_samples_keys_uniformly_and_keeps_groups_together(spark):
    rows = collect_sorted(
        stratified_split(
            make_labelled_df(spark, 6000, 3000, copies=3), by_subscriber=True
        )
    )
    test_counts_by_prefix = Counter(
        key[:3] for key, _, split in rows if split == "test"
    )
    assert list(test_counts_by_prefix.values()) == pytest.approx([600] * 3, rel=0.2)
    splits_per_key = Counter(key for key, _, _ in set(rows))
    assert sum(count > 1 for count in splits_per_key.values()) <= 2


@pytest.mark.parametrize(
    ("negatives", "positives", "copies"),
    [(1003, 404, 1), (9, 7, 1), (5, 5, 1), (803, 204, 500)],
)
def test_fold_sizes_differ_by_at_most_one_row(spark, negatives, positives, copies):
    rows = collect_sorted(
        stratified_folds(make_labelled_df(spark, negatives, positives, copies))
    )
    for labels, total in (
        ({0, 1}, negatives + positives),
        ({1}, positives),
        ({0}, negatives),
    ):
        sizes = Counter(fold for _, label, fold in rows if label in labels)
        assert sorted(sizes) == [1, 2, 3, 4, 5]
        assert sizes.total() == total
        assert max(sizes.values()) - min(sizes.values()) <= 1


def test_stratified_folds_raises_when_class_has_fewer_rows_than_folds(spark):
    with pytest.raises(InvalidInputError, match="at least 5 churned"):
        stratified_folds(make_labelled_df(spark, 100, 4))


def test_random_draws_do_not_shuffle_rows_with_unique_keys(spark):
    key_expr = "CASE WHEN id >= 10 THEN string(id) WHEN id >= 4 THEN 'repeated' END AS customer_id"
    df = spark.range(500, numPartitions=1).selectExpr(
        key_expr, "id % 2 AS label", "id AS tenure"
    )
    draws_df = with_random_draws(df)
    assert [row.tenure for row in draws_df.collect() if row.tenure >= 10] == list(
        range(10, 500)
    )

    row_number = (
        "bigint(row_number() OVER (PARTITION BY customer_id, label ORDER BY tenure))"
    )
    assert collect_sorted(draws_df) == collect_sorted(
        df.selectExpr("*", f"xxhash64(xxhash64(42, customer_id, label), {row_number})")
    )
