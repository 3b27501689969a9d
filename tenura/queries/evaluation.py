"""Queries that evaluate external models from the score log."""

from pyspark.sql import DataFrame, SparkSession

from tenura.ml.recalibration import recalibrate
from tenura.operators import calibration, evaluation, roc, score_log
from tenura.queries.common import VALID_SCORES_SQL, read_scores, tail_probability_sql
from tenura.schema import MODEL
from tenura.sources.parquet_files import read_table, read_tables


def _class_metrics_sql(tp: str, fp: str, fn: str) -> str:
    return f"""coalesce({tp} / nullif({tp} + {fp}, 0), 0) AS precision,
       coalesce({tp} / nullif({tp} + {fn}, 0), 0) AS recall,
       coalesce(2 * {tp} / nullif(2 * {tp} + {fp} + {fn}, 0), 0) AS f1"""


def _binary_metrics_sql(
    scored: str = VALID_SCORES_SQL, group_by: str = "model_name"
) -> str:
    """Build SQL for binary metrics. ROC AUC uses the positives' sum of mid-ranks, as in the Mann-Whitney U test."""
    return f"""(
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
              + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mid_rank
    FROM {scored}),
counts AS (
    SELECT {group_by}, count(*) AS row_count, avg(label) AS churn_rate, avg(score) AS mean_score, sum(label) AS positives,
           count(*) FILTER (label = 1 AND score > 0.5) AS tp, count(*) FILTER (label = 0 AND score > 0.5) AS fp,
           count(*) FILTER (label = 1 AND score <= 0.5) AS fn, count(*) FILTER (label = 0 AND score <= 0.5) AS tn,
           sum(label * mid_rank) AS rank_sum
    FROM ranked GROUP BY {group_by})
SELECT *, (tp + tn) / row_count AS accuracy, {_class_metrics_sql("tp", "fp", "fn")},
       (rank_sum - positives * (positives + 1) / 2) / nullif(positives * (row_count - positives), 0) AS roc_auc
FROM counts)"""


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy, precision, recall, F1 and exact ROC AUC."""
    return evaluation.binary_metrics(read_scores(spark, data_dir))


BINARY_METRICS_SQL = f"SELECT model_name, row_count, accuracy, precision, recall, f1, roc_auc FROM {_binary_metrics_sql()}"


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by actual and predicted class."""
    return evaluation.confusion_matrix(
        evaluation.confusion_counts(read_scores(spark, data_dir))
    )


CONFUSION_MATRIX_SQL = f"""
SELECT model_name, unnest(['Churn', 'Churn', 'No Churn', 'No Churn']) AS actual,
       unnest(['Churn', 'No Churn', 'Churn', 'No Churn']) AS predicted, unnest([tp, fn, fp, tn]) AS row_count
FROM {_binary_metrics_sql()}"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per model and class, plus accuracy and macro and weighted averages."""
    return evaluation.classification_report(
        evaluation.confusion_counts(read_scores(spark, data_dir))
    )


CLASSIFICATION_REPORT_SQL = f"""
WITH measures AS {_binary_metrics_sql()},
classes AS (
    SELECT model_name, 'Churn' AS report_line, precision, recall, f1, tp + fn AS support FROM measures
    UNION ALL SELECT model_name, 'No Churn', {_class_metrics_sql("tn", "fn", "fp")}, tn + fp FROM measures)
SELECT * FROM classes
UNION ALL SELECT model_name, 'accuracy', NULL, NULL, accuracy, row_count FROM measures
UNION ALL SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
          FROM classes GROUP BY model_name
UNION ALL SELECT model_name, 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
                 weighted_avg(f1, support), sum(support)::BIGINT
          FROM classes GROUP BY model_name"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, dropping redundant points."""
    return roc.roc_curve(read_scores(spark, data_dir))


ROC_CURVE_SQL = f"""
WITH steps AS (SELECT model_name, score, sum(1 - label) AS fp, sum(label) AS tp FROM {VALID_SCORES_SQL} GROUP BY ALL),
points AS (
    SELECT model_name, score AS threshold, (sum(fp) OVER falling)::BIGINT AS false_positives,
           (sum(tp) OVER falling)::BIGINT AS true_positives
    FROM steps WINDOW falling AS (PARTITION BY model_name ORDER BY score DESC)
    QUALIFY row_number() OVER falling = 1 OR [fp, tp] IS DISTINCT FROM lead([fp, tp]) OVER falling
    UNION ALL SELECT DISTINCT model_name, NULL, 0, 0 FROM steps)
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY threshold DESC NULLS FIRST) - 1 AS point_no,
       threshold, false_positives, true_positives,
       false_positives / nullif(max(false_positives) OVER (PARTITION BY model_name), 0) AS fpr,
       true_positives / nullif(max(true_positives) OVER (PARTITION BY model_name), 0) AS tpr
FROM points"""


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare champion and challenger on subscribers scored by both, and select the model with the higher ROC AUC."""
    models = (score_log.CHAMPION, score_log.CHALLENGER)
    common_scores = score_log.get_common_latest_scores(
        read_table(spark, data_dir, "risk_scores"), models
    )
    return evaluation.model_comparison(common_scores, models).withColumnRenamed(
        "row_count", "customer_count"
    )


_SHARED_SCORES = f"""(
FROM (FROM {VALID_SCORES_SQL} WHERE model_name IN ('champion', 'challenger') AND customer_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY model_name, customer_id ORDER BY scored_at DESC, score_id DESC) = 1)
QUALIFY count(*) OVER (PARTITION BY customer_id) = 2)"""
MODEL_COMPARISON_SQL = f"""
SELECT model_name, row_count AS customer_count, accuracy, precision, recall, f1, roc_auc,
       model_name = if(max(roc_auc) FILTER (model_name = 'challenger') OVER ()
                       > max(roc_auc) FILTER (model_name = 'champion') OVER (), 'challenger', 'champion') AS selected
FROM {_binary_metrics_sql(_SHARED_SCORES)}"""


def auc_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run DeLong's test on the ROC AUC difference between champion and challenger, on subscribers scored by both."""
    models = (score_log.CHAMPION, score_log.CHALLENGER)
    common_scores = score_log.get_common_latest_scores(
        read_table(spark, data_dir, "risk_scores"), models
    )
    return roc.auc_difference_test(common_scores, *models)


AUC_DIFFERENCE_TEST_SQL = f"""
WITH placed AS (
    SELECT *, rank() OVER (model ORDER BY score) + count(*) OVER (PARTITION BY model_name, score) / 2
              - rank() OVER (class ORDER BY score) - count(*) OVER (PARTITION BY model_name, label, score) / 2 AS below,
           abs(1 - label - below / nullif(count(*) OVER model - count(*) OVER class, 0)) AS placement
    FROM (FROM {_SHARED_SCORES} QUALIFY count(*) OVER (PARTITION BY customer_id, label) = 2)
    WINDOW model AS (PARTITION BY model_name), class AS (PARTITION BY model_name, label)),
pairs AS (
    SELECT a.label, a.placement AS champion, b.placement AS challenger, champion - challenger AS gap
    FROM placed AS a JOIN placed AS b USING (customer_id)
    WHERE a.model_name = 'champion' AND b.model_name = 'challenger'),
summary AS (
    SELECT count(*) AS customer_count, avg(champion) FILTER (label = 1) AS champion_auc,
           avg(challenger) FILTER (label = 1) AS challenger_auc, champion_auc - challenger_auc AS difference,
           sqrt(var_samp(gap) FILTER (label = 1) / sum(label) + var_samp(gap) FILTER (label = 0) / sum(1 - label))
               AS standard_error
    FROM pairs)
SELECT *, {tail_probability_sql("ln(2 / pi()) / 2 - {x} ** 2 / 2", "abs(difference) / nullif(standard_error, 0)")} AS p_value,
       (SELECT count(DISTINCT customer_id) FROM {_SHARED_SCORES}) - customer_count AS excluded_count
FROM summary"""


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's recall and ROC AUC per contract type, to find segments where it underperforms."""
    scores, customers = read_tables(spark, data_dir, "risk_scores", "customers")
    metrics = evaluation.measure(
        score_log.join_scores_with_segments(scores, customers, ["contract"]),
        [MODEL, "contract"],
    )
    return metrics.select(
        MODEL, "contract", "row_count", "churn_rate", "mean_score", "recall", "roc_auc"
    )


METRICS_BY_SEGMENT_SQL = f"""
SELECT model_name, contract, row_count, churn_rate, mean_score, recall, roc_auc
FROM {_binary_metrics_sql(f"{VALID_SCORES_SQL} JOIN customers USING (customer_id)", "model_name, contract")}"""


def threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at thresholds in 1% steps, and flag each model's best threshold by F1."""
    return evaluation.threshold_tuning(read_scores(spark, data_dir))


THRESHOLD_TUNING_SQL = f"""
WITH counts AS (
    SELECT model_name, threshold_pct, count(*) FILTER (label = 1 AND score >= threshold_pct / 100) AS true_positives,
           count(*) FILTER (label = 0 AND score >= threshold_pct / 100) AS false_positives,
           count(*) FILTER (label = 1 AND score < threshold_pct / 100) AS false_negatives
    FROM (SELECT model_name, label, score, unnest(range(1, 100)) AS threshold_pct FROM {VALID_SCORES_SQL}) GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold_pct) = 1 AS is_best
FROM (SELECT *, {_class_metrics_sql("true_positives", "false_positives", "false_negatives")} FROM counts)"""


def lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's lift and cumulative churner capture rate by score decile, for campaign targeting."""
    return evaluation.lift_by_decile(read_scores(spark, data_dir))


LIFT_BY_DECILE_SQL = f"""
WITH ranked AS (
    SELECT *, 1 + 10 * (row_number() OVER (model ORDER BY score DESC, score_id) - 1) // count(*) OVER model AS decile,
           nullif(avg(label) OVER model, 0) AS overall_rate, nullif(sum(label) OVER model, 0) AS positives
    FROM {VALID_SCORES_SQL} WINDOW model AS (PARTITION BY model_name))
SELECT model_name, decile, count(*) AS row_count, sum(label)::BIGINT AS churned, min(score) AS min_score,
       avg(label) / overall_rate AS lift,
       sum(sum(label)) OVER (PARTITION BY model_name ORDER BY decile) / positives AS cumulative_capture
FROM ranked GROUP BY model_name, decile, overall_rate, positives"""


def calibration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's mean predicted probability with the observed churn rate."""
    return calibration.calibration_check(read_scores(spark, data_dir))


CALIBRATION_CHECK_SQL = f"""
SELECT model_name, count(*) AS row_count, avg(score) AS mean_score, avg(label) AS churn_rate,
       avg(score - label) AS gap, avg((score - label) ** 2) AS brier_score
FROM {VALID_SCORES_SQL} GROUP BY model_name"""


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed churn per score bin, to show where each model over- or underpredicts."""
    return calibration.calibration_bins(read_scores(spark, data_dir))


CALIBRATION_BINS_SQL = f"""
SELECT model_name, if(score = 1, 9, floor(10 * score))::BIGINT AS score_bin, count(*) AS row_count,
       sum(label)::BIGINT AS churned, avg(score) AS mean_score, avg(label) AS churn_rate
FROM {VALID_SCORES_SQL} GROUP BY model_name, score_bin"""


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a slope and intercept per model to recalibrate its probabilities without retraining."""
    return recalibrate(read_scores(spark, data_dir))


def bootstrap_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each model's ROC AUC, to separate real differences from sampling noise."""
    return roc.bootstrap_auc_interval(read_scores(spark, data_dir))
