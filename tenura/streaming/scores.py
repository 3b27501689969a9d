"""Model monitoring metrics computed from the score log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from tenura.functions.dates import utc_date
from tenura.functions.outcomes import DEFAULT_THRESHOLD, is_probability, is_yes
from tenura.schema import CHURN, MODEL, SCORE
from tenura.streaming.job import ReportJob


class RiskKpis(ReportJob):
    """Tracks failures per model and UTC day, plus mean score and predicted and actual churn for valid scores."""

    input_table = "risk_scores"

    def __init__(
        self, spark: SparkSession, root: str, threshold: float = DEFAULT_THRESHOLD
    ):
        super().__init__(spark, root, (MODEL, "score_date"))
        self._threshold = threshold

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_score = when(is_probability(col(SCORE)), col(SCORE))
        return stream_df.select(
            MODEL,
            utc_date(col("scored_at")).alias("score_date"),
            valid_score.alias(SCORE),
            CHURN,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        score = col(SCORE)
        totals_df = batch_df.groupBy(*self._group).agg(
            count(score).alias("scored_rows"),
            count_if(score.isNull()).alias("failed_rows"),
            F.sum(score).alias("score_sum"),
            count_if(score >= self._threshold).alias("predicted_churners"),
            count_if(score.isNotNull() & is_yes(CHURN)).alias("churners"),
        )
        self._report.add(batch_id, totals_df)

    def _with_figures(self, totals_df: DataFrame) -> DataFrame:
        numerators = {"avg_score": "score_sum", "churn_rate": "churners"}
        return totals_df.withColumns(
            {
                name: try_divide(sum_col, "scored_rows")
                for name, sum_col in numerators.items()
            }
        )

    def result(self) -> DataFrame:
        metric_cols = (
            "scored_rows",
            "failed_rows",
            "avg_score",
            "predicted_churners",
            "churn_rate",
        )
        return super().result().select(*self._group, *metric_cols)
