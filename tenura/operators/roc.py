"""ROC curves and AUC: exact, approximate with bounds, or with a bootstrap confidence interval.

`scored` has a 0/1 `label`, a `score` within [0, 1] and optionally a `weight`. AUC is the fraction of
positive-negative pairs in which the positive scores higher, with ties counting as half. Pairs are never materialized:
rows are counted per distinct score, and the counts are aggregated over score ranges.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    percentile,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from tenura.functions.measures import WIDE_COUNT, sum_if, integer_divide
from tenura.functions.statistics import chi_square_p_value
from tenura.operators.ordering import (
    RANGE_BUCKET,
    with_bucketed_running_totals,
    with_running_totals,
    materialize_range_buckets,
    with_lag_and_lead,
    with_range_buckets,
)
from tenura.schema import KEY, LABEL, MODEL, SCORE, WEIGHT
from tenura.sources.scratch import materialize

BY_MODEL = (MODEL,)

# Maximum number of distinct scores per bootstrap block, and of blocks merged per window partition.
_BLOCK_SIZE = 8192


def count_labels_by_score(scored: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Return (by..., score, positives, negatives) for each distinct score."""
    return scored.groupBy(*by, SCORE).agg(*class_counts(scored))


def class_counts(scored: DataFrame) -> list[Column]:
    """Return the `positives` and `negatives` aggregate expressions for a scored table."""
    weight = col(WEIGHT) if WEIGHT in scored.columns else lit(1)
    return [
        sum_if(col(LABEL) == 1, weight).alias("positives"),
        sum_if(col(LABEL) == 0, weight).alias("negatives"),
    ]


def roc_auc(scored: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Return (by..., positives, negatives, roc_auc). The AUC is exact, or null if either class is absent."""
    return aggregate_with_auc(count_labels_by_score(scored, by), by)


def aggregate_with_auc(counts: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Sum the output of `count_labels_by_score` per group, including any extra columns, and add the exact `roc_auc`."""
    bucketed = with_range_buckets(counts, by, [SCORE]).withColumn(
        "points", _pair_count()
    )
    totals = _merge_score_ranges(
        _merge_score_ranges(bucketed, [*by, RANGE_BUCKET], SCORE), by, RANGE_BUCKET
    )
    return totals.withColumn("roc_auc", _auc_from_points(col("points"))).drop("points")


def _pair_count() -> Column:
    return col("positives").cast(WIDE_COUNT) * col("negatives")


def _auc_from_points(points: Column) -> Column:
    return try_divide(points.cast("double"), (2 * _pair_count()).cast("double"))


def _merge_score_ranges(
    ranges: DataFrame, by: Sequence[str], position: str
) -> DataFrame:
    """Merge each group's consecutive score ranges, ordered by ascending `position`, by summing their other columns.

    `points` is twice a range's Mann-Whitney U: 2 per pair where the positive scores higher and 1 per tie. Merging
    also counts the pairs between each positive and every negative in a lower range.
    """
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = coalesce(F.sum("negatives").over(preceding_window), lit(0))
    updated = ranges.withColumn(
        "points",
        col("points") + col("positives").cast(WIDE_COUNT) * (2 * negatives_below),
    )
    sum_cols = [name for name in ranges.columns if name not in (*by, position)]
    return updated.groupBy(*by).agg(*(F.sum(name).alias(name) for name in sum_cols))


def roc_curve(scored: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Return each group's ROC curve points, numbered from the origin (null threshold) to the lowest score.

    Intermediate points with equal incoming and outgoing steps are dropped, as they do not change the curve.
    """
    score_desc = [-col(SCORE)]
    step_cols = ["negatives", "positives"]
    is_corner = col("previous").isNull() | ~struct(*step_cols).eqNullSafe(col("next"))
    bucketed = materialize_range_buckets(
        count_labels_by_score(scored, by), by, score_desc
    )
    steps = with_lag_and_lead(bucketed, by, score_desc, step_cols).withColumn(
        "is_corner", is_corner
    )
    counts = {
        "false_positives": col("negatives"),
        "true_positives": col("positives"),
        "corner_no": col("is_corner").cast("long"),
    }
    corners = with_bucketed_running_totals(steps, by, score_desc, counts).filter(
        "is_corner"
    )
    # Explode the first corner into two rows to add the origin.
    point_indices = when(col("corner_no") == 1, lit([0, 1])).otherwise(
        array("corner_no")
    )
    points = corners.withColumn("point_no", explode(point_indices))
    is_after_origin = col("point_no") > 0
    false_positives = when(is_after_origin, col("false_positives")).otherwise(0)
    true_positives = when(is_after_origin, col("true_positives")).otherwise(0)
    return points.select(
        *by,
        "point_no",
        when(is_after_origin, col(SCORE)).alias("threshold"),
        false_positives.alias("false_positives"),
        true_positives.alias("true_positives"),
        try_divide(false_positives, "false_positives_total").alias("fpr"),
        try_divide(true_positives, "true_positives_total").alias("tpr"),
    )


def auc_difference_test(scored: DataFrame, first: str, second: str) -> DataFrame:
    """Run DeLong's paired test on the AUC of `first` minus that of `second`. Always returns one row.

    `scored` has one row per subscriber and model. Models scored on the same subscribers have correlated errors, so this
    detects differences that separate confidence intervals would miss. Each pair needs a single label, so subscribers
    with conflicting labels are excluded and reported in `excluded_count`.
    """
    key_window = Window.partitionBy(KEY)
    labels_match = (
        F.min(LABEL).over(key_window) == F.max(LABEL).over(key_window)
    ).alias("agree")
    pairs = materialize(
        scored.select(KEY, MODEL, SCORE, LABEL, labels_match), "paired-scores"
    )
    scored = pairs.filter("agree")
    n_excluded = pairs.agg(count_if(~col("agree") & (col(MODEL) == first))).scalar()
    counts = {"positives_up_to": col("positives"), "negatives_up_to": col("negatives")}
    fraction_below = {
        name: try_divide(col(f"{name}_up_to") - col(name) / 2, f"{name}_up_to_total")
        for name in ("positives", "negatives")
    }
    # A row's placement value is the fraction of the opposite class that it is ranked correctly against.
    placements = with_running_totals(
        count_labels_by_score(scored), BY_MODEL, [SCORE], counts
    ).select(
        MODEL,
        SCORE,
        fraction_below["negatives"].alias("if_positive"),
        (1 - fraction_below["positives"]).alias("if_negative"),
    )
    placement = when(col(LABEL) == 1, col("if_positive")).otherwise(col("if_negative"))
    first_placement, second_placement = (
        F.max(when(col(MODEL) == model, placement)) for model in (first, second)
    )
    joined = scored.join(materialize(placements, "placements"), [MODEL, SCORE])
    subscribers = joined.groupBy(KEY, LABEL).agg(
        first_placement.alias("a"), second_placement.alias("b")
    )

    class_diffs = [when(col(LABEL) == label, col("a") - col("b")) for label in (0, 1)]
    summary = subscribers.agg(
        count("*").alias("customer_count"),
        avg("a").alias(f"{first}_auc"),
        avg("b").alias(f"{second}_auc"),
        avg(col("a") - col("b")).alias("difference"),
        sqrt(
            sum(try_divide(var_samp(diff), count(diff)) for diff in class_diffs)
        ).alias("standard_error"),
    )
    z_score = try_divide("difference", "standard_error")
    return summary.withColumns(
        {
            "p_value": chi_square_p_value(z_score**2, lit(1)),
            "excluded_count": n_excluded,
        }
    )


def approx_roc_auc(
    scored: DataFrame,
    by: Sequence[str] = BY_MODEL,
    tolerance: float = 0.002,
    bins: int = 4096,
) -> DataFrame:
    """Estimate each group's AUC from a histogram, with guaranteed bounds within `tolerance` of the estimate.

    The only error comes from pairs in the same bin, whose order is unknown. Falls back to the exact AUC for
    groups whose scores are concentrated in so few bins that the error margin exceeds `tolerance`.
    """
    histogram = scored.groupBy(*by, floor(col(SCORE) * bins).alias("bin")).agg(
        *class_counts(scored), (F.min(SCORE) < F.max(SCORE)).alias("is_mixed")
    )
    uncertain_points = when(col("is_mixed"), _pair_count()).otherwise(0)
    bin_points = histogram.withColumns(
        {"points": _pair_count(), "open_points": uncertain_points}
    )
    estimates = _merge_score_ranges(bin_points.drop("is_mixed"), by, "bin").select(
        *by,
        "positives",
        "negatives",
        _auc_from_points(col("points")).alias("roc_auc"),
        _auc_from_points(col("open_points")).alias("margin"),
    )
    estimates = materialize(estimates, "auc-estimates")

    exceeds_tolerance = coalesce(col("margin") > tolerance, lit(False))
    group_key = struct(*by).alias("group")
    fallback_groups = estimates.filter(exceeds_tolerance).select(group_key)
    if not fallback_groups.isEmpty():
        exact_aucs = roc_auc(
            scored.select("*", group_key).join(fallback_groups, "group", "left_semi"),
            by,
        )
        estimates = estimates.filter(~exceeds_tolerance).unionByName(
            exact_aucs.withColumn("margin", lit(0.0))
        )

    auc, margin = col("roc_auc"), col("margin")
    return estimates.select(
        *by,
        "positives",
        "negatives",
        auc.alias("approx_auc"),
        (auc - margin).alias("auc_lower"),
        (auc + least(margin, 1 - auc)).alias("auc_upper"),
    )


def bootstrap_auc_interval(
    scored: DataFrame,
    by: Sequence[str] = BY_MODEL,
    resamples: int = 200,
    confidence: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Compute the exact AUC and a Poisson bootstrap percentile interval for each group that has both classes.

    Each row is sampled Poisson(1) times, so k tied rows are sampled Poisson(k) times and only the counts per
    score need resampling. Blocks are assigned by rank, so the draws don't depend on the partitioning.
    """
    ranked = with_running_totals(
        count_labels_by_score(scored, by), by, [SCORE], {"rank": lit(1)}
    )
    block_id = integer_divide(col("rank") - 1, lit(_BLOCK_SIZE)).alias("block")
    blocks = ranked.select(*by, block_id, SCORE, "positives", "negatives")
    key_schema = blocks.select(*by, "block").schema.toDDL()
    schema = (
        f"{key_schema}, resample long, positives long, negatives long, points double"
    )
    resampled = blocks.groupBy(*by, "block").applyInArrow(
        _make_block_resampler(resamples, seed), schema
    )

    ranges = resampled.withColumns(
        {
            "points": col("points").cast(WIDE_COUNT),
            "run": integer_divide(col("block"), lit(_BLOCK_SIZE)),
        }
    )
    merged = _merge_score_ranges(ranges, [*by, "resample", "run"], "block")
    aucs = _merge_score_ranges(merged, [*by, "resample"], "run").withColumn(
        "roc_auc", _auc_from_points(col("points"))
    )

    is_original = col("resample") == 0
    resampled_auc = when(~is_original, col("roc_auc"))
    intervals = aucs.groupBy(*by).agg(
        *(
            F.max(when(is_original, col(name))).alias(name)
            for name in ("positives", "negatives", "roc_auc")
        ),
        percentile(resampled_auc, (1 - confidence) / 2).alias("auc_low"),
        percentile(resampled_auc, (1 + confidence) / 2).alias("auc_high"),
    )
    return intervals.filter(col("roc_auc").isNotNull())


def _make_block_resampler(resamples: int, seed: int) -> Callable[[pa.Table], pa.Table]:
    """Build a function that maps a block's counts to its totals per resample. Resample 0 is the original data."""

    def resample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(SCORE)
        rng = np.random.default_rng([seed, block["block"][0].as_py()])
        positives, negatives = (
            np.vstack([counts, rng.poisson(counts, (resamples, len(counts)))])
            for counts in (block["positives"].to_numpy(), block["negatives"].to_numpy())
        )
        totals = {
            "resample": np.arange(resamples + 1),
            "positives": positives.sum(axis=1),
            "negatives": negatives.sum(axis=1),
            "points": (positives * (2.0 * negatives.cumsum(axis=1) - negatives)).sum(
                axis=1
            ),
        }
        keys = block.drop_columns([SCORE, "positives", "negatives"]).take(
            [0] * (resamples + 1)
        )
        return pa.table({name: keys[name] for name in keys.column_names} | totals)

    return resample_block
