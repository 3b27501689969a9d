"""Deterministic stratified splits with exact sizes, independent of row order and file layout.

Every row, including duplicates, gets its own seeded pseudo-random draw. Within each label, rows are split in draw order
at the requested sizes. There is no global sort: histograms of the draws' leading bits narrow each cut point down
to a single draw (radix selection).
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, when, xxhash64

from tenura.errors import InvalidInputError
from tenura.ml.encoding import with_label
from tenura.operators.ordering import with_running_totals
from tenura.schema import KEY, LABEL
from tenura.sources.scratch import materialize

SEED = 42
TEST_SHARE = 0.2
DRAW = "split_draw"

# Keys with up to this many rows are numbered in one task, and skewed keys by range bucket. The results are identical.
ROWS_PER_WINDOW = 100_000
_BITS_PER_PASS = 10

# Takes the row counts of classes 0 and 1 and returns, per class, the number of rows before each cut point.
CutRule = Callable[[int, int], Sequence[Sequence[int]]]


@dataclass(frozen=True)
class SplitSettings:
    """Settings for a train/test split.

    With `by_subscriber`, rows with the same key and label stay in the same set unless they straddle the cut point. This
    keeps duplicates of test rows from leaking into training, but a hot key can skew the two sets' distributions.
    """

    test_share: float = TEST_SHARE
    seed: int = SEED
    by_subscriber: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1:
            raise InvalidInputError(
                f"test_share must lie between 0 and 1, not {self.test_share}"
            )

    def test_sizes(self, negatives: int, positives: int) -> tuple[int, int]:
        """Return (negative, positive) test counts: `test_share` of rows, rounded up, stratified to the nearest row."""
        num_rows = negatives + positives
        test_size = math.ceil(Fraction(str(self.test_share)) * num_rows)
        test_positives = math.floor(
            Fraction(test_size * positives, max(num_rows, 1)) + Fraction(1, 2)
        )
        return test_size - test_positives, test_positives


@dataclass(frozen=True)
class Holdout:
    """A feature table and its `rows` with label, draw and split columns. Deterministic for a given `split`."""

    features: DataFrame
    split: SplitSettings
    rows: DataFrame
    train_sizes: tuple[int, int]

    @classmethod
    def of(
        cls, features: DataFrame, split: SplitSettings = SplitSettings()
    ) -> "Holdout":
        split_df, sizes = _with_split(with_label(features), split, least_per_label=2)
        negatives, positives = (
            size - num_test
            for size, num_test in zip(sizes, split.test_sizes(*sizes), strict=True)
        )
        return cls(features, split, split_df, (negatives, positives))

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(col("split") == "test")


def stratified_split(
    labelled_df: DataFrame,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    by_subscriber: bool = False,
) -> DataFrame:
    """Add a `split` column of 'test' or 'train', with per-label test counts from `SplitSettings.test_sizes`."""
    return _with_split(
        labelled_df, SplitSettings(test_share, seed, by_subscriber), least_per_label=0
    )[0].drop(DRAW)


def stratified_folds(
    labelled_df: DataFrame, folds: int = 5, seed: int = SEED, keep_draws: bool = False
) -> DataFrame:
    """Add a 1-based `fold` column. Fold sizes and per-label counts differ by at most one row."""
    if folds < 2:
        raise ValueError(f"folds must be at least 2, not {folds}")

    def get_even_cuts(num_rows: int) -> list[int]:
        return list(
            accumulate(
                num_rows // folds + (fold < num_rows % folds)
                for fold in range(folds - 1)
            )
        )

    def get_stratified_cuts(negatives: int, positives: int) -> list[list[int]]:
        total_cuts = get_even_cuts(negatives + positives)
        positive_cuts = get_even_cuts(positives)
        return [
            [
                cut - positive_cut
                for cut, positive_cut in zip(total_cuts, positive_cuts, strict=True)
            ],
            positive_cuts,
        ]

    bucketed_df, _ = _with_stratified_buckets(
        with_random_draws(labelled_df, seed), "fold", get_stratified_cuts, folds
    )
    folds_df = bucketed_df.withColumn("fold", col("fold") + 1)
    return folds_df if keep_draws else folds_df.drop(DRAW)


def with_random_draws(
    labelled_df: DataFrame, seed: int = SEED, by_subscriber: bool = False
) -> DataFrame:
    """Add a 64-bit pseudo-random draw, hashed from the key, the label and the row number within that key and label.

    Row numbers are ordered by row content, so the set of draws for a key doesn't depend on other columns.
    Only rows with duplicate keys are sorted and, as long as few keys are duplicated, only those rows are shuffled.
    """
    key_hash = xxhash64(lit(seed), KEY, LABEL)
    keyed_df = labelled_df.withColumn(DRAW, key_hash)
    columns = labelled_df.columns
    row_number = (
        F.row_number().over(Window.partitionBy(DRAW).orderBy(*columns)).cast("long")
    )
    duplicate_keys = materialize(
        keyed_df.groupBy(DRAW).count().filter(col("count") > 1), "repeated-keys"
    )
    is_hot_key = col("count") > ROWS_PER_WINDOW
    unique_df = keyed_df.join(duplicate_keys, DRAW, "left_anti").withColumn(
        "copy_no", lit(1).cast("long")
    )
    windowed_df = keyed_df.join(
        duplicate_keys.filter(~is_hot_key), DRAW, "left_semi"
    ).withColumn("copy_no", row_number)
    numbered_df = unique_df.unionByName(windowed_df)
    hot_keys = duplicate_keys.filter(is_hot_key).select(DRAW)
    if not hot_keys.isEmpty():
        hot_keys = materialize(hot_keys, "heavy-keys")
        hot_df = with_running_totals(
            keyed_df.join(hot_keys, DRAW, "left_semi"),
            [DRAW],
            columns,
            {"copy_no": lit(1)},
        )
        numbered_df = numbered_df.unionByName(hot_df.drop("copy_no_total"))
    draw = (
        shiftright(DRAW, 1) + col("copy_no")
        if by_subscriber
        else xxhash64(DRAW, "copy_no")
    )
    return numbered_df.select(*columns, draw.alias(DRAW))


def require_both_labels(negatives: int, positives: int, least: int) -> None:
    if min(negatives, positives) < least:
        raise InvalidInputError(
            f"Needs at least {least} churned and {least} retained row(s), but found {positives} and {negatives}"
        )


def _with_split(
    labelled_df: DataFrame, split: SplitSettings, least_per_label: int
) -> tuple[DataFrame, list[int]]:
    draws_df = with_random_draws(labelled_df, split.seed, split.by_subscriber)
    bucketed_df, sizes = _with_stratified_buckets(
        draws_df,
        "split",
        lambda *counts: [[n] for n in split.test_sizes(*counts)],
        least_per_label,
    )
    return (
        bucketed_df.withColumn(
            "split", when(col("split") == 0, "test").otherwise("train")
        ),
        sizes,
    )


class _Cut(NamedTuple):
    """A cut point for one label, located after `rows_before` of the `rows` whose draws have the bit prefix `prefix`."""

    label: int
    rows_before: int
    prefix: int | None = None
    rows: int | None = None

    def narrowed(self, histogram: Sequence[Row], added_bits: int) -> "_Cut":
        rows_before = self.rows_before
        for label, prefix, count in histogram:
            if label == self.label and self.prefix in (None, prefix >> added_bits):
                if rows_before <= count:
                    return _Cut(label, rows_before, prefix, count)
                rows_before -= count
        raise ValueError("A cut lies beyond the rows of its label")


def _with_stratified_buckets(
    draws_df: DataFrame, name: str, cut_rule: CutRule, least_per_label: int
) -> tuple[DataFrame, list[int]]:
    """Add a bucket index: the number of cut points before each row within its label. Also return both class sizes."""
    draws_df = materialize(draws_df, "draws")

    def collect_histogram(df: DataFrame, shift: int) -> list[Row]:
        return sorted(df.groupBy(LABEL, shiftright(DRAW, shift)).count().collect())

    # Each histogram has at most 2^_BITS_PER_PASS bins per label and cut point.
    shift = 64 - _BITS_PER_PASS
    histogram = collect_histogram(draws_df, shift)
    sizes = [
        sum(count for bin_label, _, count in histogram if bin_label == label)
        for label in (0, 1)
    ]
    require_both_labels(*sizes, least_per_label)
    requested_cuts = [
        _Cut(label, offset)
        for label, offsets in enumerate(cut_rule(*sizes))
        for offset in offsets
    ]
    cuts = [cut.narrowed(histogram, 0) for cut in requested_cuts if cut.rows_before]
    while cuts and shift:
        bits = (
            shift
            if max(cut.rows for cut in cuts) <= 2**_BITS_PER_PASS
            else min(shift, _BITS_PER_PASS)
        )
        candidates_df = draws_df.filter(
            shiftright(DRAW, shift).isin([cut.prefix for cut in cuts])
        )
        histogram = collect_histogram(candidates_df, shift - bits)
        cuts, shift = [cut.narrowed(histogram, bits) for cut in cuts], shift - bits

    after_cut_flags = [
        col(LABEL) == cut.label for cut in requested_cuts if not cut.rows_before
    ]
    after_cut_flags += [
        (col(LABEL) == cut.label) & (col(DRAW) > cut.prefix) for cut in cuts
    ]
    return (
        draws_df.withColumn(
            name, sum((flag.cast("long") for flag in after_cut_flags), lit(0))
        ),
        sizes,
    )
