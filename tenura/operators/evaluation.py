"""Evaluation metrics for churn classifiers.

`scored_df` has a 0/1 `label` and a `score` in [0, 1] from any model. All metrics are grouped by the `by`
columns. Unless a function says otherwise, a score strictly above the threshold predicts churn.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_and,
    col,
    desc,
    explode,
    greatest,
    lit,
    rint,
    row_number,
    sequence,
    try_divide,
    when,
)

from tenura.functions.measures import WIDE_COUNT, ratio_or_zero, integer_divide
from tenura.functions.outcomes import DEFAULT_THRESHOLD
from tenura.operators.ordering import with_running_totals
from tenura.operators.reshape import explode_rows
from tenura.operators.roc import (
    BY_MODEL,
    class_counts,
    count_labels_by_score,
    aggregate_with_auc,
)
from tenura.schema import LABEL, MODEL, SCORE

NEGATIVE_CLASS = "No Churn"
POSITIVE_CLASS = "Churn"
BINARY_METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")

# Count column for each (actual, predicted) cell of the confusion matrix.
_CONFUSION_CELLS = {
    (NEGATIVE_CLASS, NEGATIVE_CLASS): "true_negatives",
    (NEGATIVE_CLASS, POSITIVE_CLASS): "false_positives",
    (POSITIVE_CLASS, NEGATIVE_CLASS): "false_negatives",
    (POSITIVE_CLASS, POSITIVE_CLASS): "true_positives",
}
_OTHER_CLASS = {NEGATIVE_CLASS: POSITIVE_CLASS, POSITIVE_CLASS: NEGATIVE_CLASS}


def confusion_counts(
    scored_df: DataFrame,
    by: Sequence[str] = BY_MODEL,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Count true and false positives and negatives per group."""
    counts_df = scored_df.groupBy(*by, (col(SCORE) > threshold).alias("flagged")).agg(
        *class_counts(scored_df)
    )
    return counts_df.groupBy(*by).agg(
        *(
            F.sum(count).alias(name)
            for name, count in _confusion_cells(col("flagged")).items()
        )
    )


def measure(
    scored_df: DataFrame,
    by: Sequence[str] = BY_MODEL,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute all summary metrics per group in one scan. Metrics the caller does not select are pruned.

    Returns the four confusion counts, positives, negatives, row_count, churn_rate, mean_score, accuracy, exact
    roc_auc, and the churn class's precision, recall and f1 (each 0 if its denominator is zero).
    """
    row_count = col("positives") + col("negatives")
    additive_metrics = _confusion_cells(col(SCORE) > threshold) | {
        "score_sum": col(SCORE) * row_count
    }
    totals_df = aggregate_with_auc(
        count_labels_by_score(scored_df, by).withColumns(additive_metrics), by
    )
    derived_metrics = {
        "row_count": row_count,
        "churn_rate": col("positives") / row_count,
        "mean_score": col("score_sum") / row_count,
        "accuracy": _accuracy(),
    }
    return totals_df.withColumns(derived_metrics | _class_metrics(POSITIVE_CLASS)).drop(
        "score_sum"
    )


def binary_metrics(
    scored_df: DataFrame,
    by: Sequence[str] = BY_MODEL,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the row count, accuracy, precision, recall, F1 and ROC AUC per group."""
    return measure(scored_df, by, threshold).select(*by, "row_count", *BINARY_METRICS)


def model_comparison(scored_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return `binary_metrics` per model, marking the one with the highest ROC AUC as `selected`.

    Ties go to the model listed earlier in `models`. If any AUC is null, list order alone decides.
    """
    metrics_df = binary_metrics(scored_df.filter(col(MODEL).isin(*models)))
    model_position = array_position(lit(list(models)), col(MODEL))
    # The unpartitioned windows only process one row per model.
    all_have_auc = bool_and(col("roc_auc").isNotNull()).over(Window.partitionBy())
    candidates_df = metrics_df.withColumn("merit", when(all_have_auc, col("roc_auc")))
    rank = row_number().over(Window.orderBy(desc("merit"), model_position))
    return candidates_df.withColumn("selected", rank == 1).drop("merit")


def confusion_matrix(counts_df: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Unpivot `confusion_counts` into four rows per group, one per (actual, predicted) pair."""
    cells = (
        {"actual": lit(actual), "predicted": lit(predicted), "row_count": col(name)}
        for (actual, predicted), name in _CONFUSION_CELLS.items()
    )
    return counts_df.select(*by, explode_rows(cells))


def classification_report(
    counts_df: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Report per-class metrics, accuracy (in `f1`), and macro and weighted averages from `confusion_counts`."""
    neg_metrics = _class_metrics(NEGATIVE_CLASS)
    pos_metrics = _class_metrics(POSITIVE_CLASS)
    neg_support = _support(NEGATIVE_CLASS)
    pos_support = _support(POSITIVE_CLASS)
    total = neg_support + pos_support
    report_lines = {
        NEGATIVE_CLASS: (neg_metrics, neg_support),
        POSITIVE_CLASS: (pos_metrics, pos_support),
        "accuracy": (
            dict.fromkeys(pos_metrics, lit(None).cast("double")) | {"f1": _accuracy()},
            total,
        ),
        "macro avg": (
            {name: (neg_metrics[name] + pos_metrics[name]) / 2 for name in pos_metrics},
            total,
        ),
        "weighted avg": (
            {
                name: (
                    neg_metrics[name] * neg_support + pos_metrics[name] * pos_support
                )
                / total
                for name in pos_metrics
            },
            total,
        ),
    }
    rows = (
        {"report_line": lit(line), **metrics, "support": support}
        for line, (metrics, support) in report_lines.items()
    )
    return counts_df.select(*by, explode_rows(rows))


def class_breakdown(metrics_df: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Reshape the output of `measure` into one row per actual class, with its prediction counts and metrics."""
    class_rows = (
        {
            "actual": lit(actual),
            "support": _support(actual),
            "predicted_no": col(_CONFUSION_CELLS[actual, NEGATIVE_CLASS]),
            "predicted_yes": col(_CONFUSION_CELLS[actual, POSITIVE_CLASS]),
            **_class_metrics(actual),
        }
        for actual in (NEGATIVE_CLASS, POSITIVE_CLASS)
    )
    return metrics_df.select(*by, explode_rows(class_rows), "roc_auc")


def threshold_tuning(scored_df: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Evaluate each threshold from 1% to 99%, predicting churn for scores at or above it.

    `is_best` marks the threshold with the highest F1. Ties go to the lowest threshold.
    """
    # Floating-point error can push score * 100 across an integer, so compare the score with the threshold itself.
    nearest_pct = rint(col(SCORE) * 100).cast("long")
    max_threshold_pct = nearest_pct - (col(SCORE) < nearest_pct / 100).cast("long")
    histogram_df = scored_df.groupBy(*by, max_threshold_pct.alias("highest_met")).agg(
        *class_counts(scored_df)
    )
    cells = _confusion_cells(col("highest_met") >= col("threshold_pct"))
    count_cols = ("true_positives", "false_positives", "false_negatives")
    metrics_df = (
        histogram_df.withColumn(
            "threshold_pct", explode(sequence(lit(1).cast("long"), lit(99)))
        )
        .groupBy(*by, "threshold_pct")
        .agg(*(F.sum(cells[name]).alias(name) for name in count_cols))
        .withColumns(_class_metrics(POSITIVE_CLASS))
    )
    f1_numerator = 2 * col("true_positives")
    f1_sort_key = _ratio_sort_key(
        f1_numerator, f1_numerator + col("false_positives") + col("false_negatives")
    )
    rank = row_number().over(
        Window.partitionBy(*by).orderBy(f1_sort_key.desc(), "threshold_pct")
    )
    return metrics_df.withColumn("is_best", rank == 1)


def _ratio_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build a 36-decimal sort key for a ratio of counts. Unlike a double, it distinguishes all unequal ratios."""
    scale = 10**18
    denominator = greatest(denominator, lit(1))
    scaled = numerator.cast(WIDE_COUNT) * scale
    return array(
        integer_divide(scaled, denominator),
        integer_divide(scaled % denominator * scale, denominator),
    )


def lift_by_decile(
    scored_df: DataFrame, by: Sequence[str] = BY_MODEL, tie_break: str = "score_id"
) -> DataFrame:
    """Compute churn counts, lift and cumulative gain per score decile, highest scores first.

    `lift` is the decile's churn rate divided by the group's. `cumulative_capture` is the fraction of all churners
    in this decile and the preceding ones.
    """
    projected_df = scored_df.select(*by, SCORE, tie_break, LABEL)
    ranked_df = with_running_totals(
        projected_df, by, [desc(SCORE), tie_break], {"place": lit(1)}
    )
    decile = 1 + integer_divide(10 * (col("place") - 1), col("place_total"))
    deciles_df = ranked_df.groupBy(*by, decile.alias("decile")).agg(
        F.count("*").alias("row_count"),
        F.sum(LABEL).alias("churned"),
        F.min(SCORE).alias("min_score"),
    )
    group_window = Window.partitionBy(*by)
    total_churned = F.sum("churned").over(group_window)
    overall_rate = total_churned / F.sum("row_count").over(group_window)
    return deciles_df.withColumns(
        {
            "lift": try_divide(col("churned") / col("row_count"), overall_rate),
            "cumulative_capture": try_divide(
                F.sum("churned").over(group_window.orderBy("decile")), total_churned
            ),
        }
    )


def _confusion_cells(predicts_churn: Column) -> dict[str, Column]:
    """Map a row's `positives` and `negatives` counts to confusion matrix cells."""
    predicted_pos = predicts_churn.cast("long")
    predicted_neg = (~predicts_churn).cast("long")
    return {
        "true_positives": col("positives") * predicted_pos,
        "false_positives": col("negatives") * predicted_pos,
        "false_negatives": col("positives") * predicted_neg,
        "true_negatives": col("negatives") * predicted_neg,
    }


def _support(actual: str) -> Column:
    return col(_CONFUSION_CELLS[actual, NEGATIVE_CLASS]) + col(
        _CONFUSION_CELLS[actual, POSITIVE_CLASS]
    )


def _accuracy() -> Column:
    correct_count = col("true_positives") + col("true_negatives")
    return correct_count / (_support(NEGATIVE_CLASS) + _support(POSITIVE_CLASS))


def _class_metrics(class_name: str) -> dict[str, Column]:
    correct_count = col(_CONFUSION_CELLS[class_name, class_name])
    predicted_count = correct_count + col(
        _CONFUSION_CELLS[_OTHER_CLASS[class_name], class_name]
    )
    return {
        "precision": ratio_or_zero(correct_count, predicted_count),
        "recall": ratio_or_zero(correct_count, _support(class_name)),
        "f1": ratio_or_zero(2 * correct_count, predicted_count + _support(class_name)),
    }
