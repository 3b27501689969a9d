"""KPIs, chart data and ranked lists for the retention dashboard.

`scored` is either the denormalized table written by the export phase, or the stored tables combined with external
scores by `filter_scored_subscribers`.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, grouping_id, lit, try_divide

from tenura.functions.measures import MONTHS_PER_YEAR, money_sum, sum_if, to_double
from tenura.functions.outcomes import is_yes
from tenura.operators.features import tenure_bucket
from tenura.operators.joins import Subscribers, weighted_rows
from tenura.operators.ordering import get_top_n_rows
from tenura.operators.tables import SubscriberTables
from tenura.schema import CHURN, KEY, WEIGHT

PROBABILITY = "churn_probability"
SLICERS = ("tenure_bucket", "internet_service", "payment_method")

_LISTED_COLUMNS = (KEY, "tenure", "monthly_charges", "contract")


def filter_scored_subscribers(
    tables: SubscriberTables, scores: DataFrame
) -> Subscribers:
    """Return the tables whose join gives the subscribers in `scores` (e.g. from `score_log.get_latest_scores`)."""
    return [
        tables.customers.withColumn("tenure_bucket", tenure_bucket()),
        tables.services,
        tables.billing,
        scores,
    ]


def apply_slicers(
    scored: Subscribers, **filters: Collection[str | None]
) -> Subscribers:
    """Filter by slicer values, e.g. `apply_slicers(scored, tenure_bucket=["0-1yr"])`. Include None to match nulls."""
    tables = [scored] if isinstance(scored, DataFrame) else list(scored)
    for name, values in filters.items():
        table_idx = next(
            (index for index, table in enumerate(tables) if name in table.columns), None
        )
        if table_idx is None:
            raise ValueError(f"There is no column {name} to slice by")
        tables[table_idx] = tables[table_idx].filter(
            col(name).isin(*values) | (col(name).isNull() & (None in values))
        )
    return tables[0] if isinstance(scored, DataFrame) else tables


def risk_kpis(scored: Subscribers) -> DataFrame:
    """Return exactly one row of KPIs: subscriber count, mean churn probability and predicted churner count."""
    return _risk_totals(scored, []).select(*_risk_kpi_columns())


def risk_by_segment(
    scored: Subscribers, group_cols: Sequence[str] = ("contract",)
) -> DataFrame:
    """Return the KPIs per segment, with each segment's share of all predicted churners."""
    # The unpartitioned window only processes one row per segment.
    share = try_divide(
        "predicted_churners", F.sum("predicted_churners").over(Window.partitionBy())
    )
    return _risk_totals(scored, group_cols).select(
        *group_cols, *_risk_kpi_columns(), share.alias("share_of_predicted")
    )


def risk_slices(
    scored: Subscribers, dimensions: Sequence[str] = (*SLICERS, "contract")
) -> DataFrame:
    """Precompute the KPIs for every slicer combination, so that the dashboard only has to look them up.

    `all_mask` has a bit set for each dimension rolled up to "all", with the last dimension as the lowest bit. This
    distinguishes "all" from a null value. The cube runs on totals at the finest grain, not on subscriber rows.
    """
    totals_df = _risk_totals(scored, dimensions)
    sums = (
        F.sum(name).alias(name) for name in totals_df.columns if name not in dimensions
    )
    cube_df = totals_df.cube(*dimensions).agg(grouping_id().alias("all_mask"), *sums)
    return cube_df.select("all_mask", *dimensions, *_risk_kpi_columns())


def top_at_risk(
    scored: Subscribers, limit: int = 100, within: Sequence[str] = ()
) -> DataFrame:
    """Return the subscribers most likely to churn, overall or per group of the `within` columns."""
    display_cols = [name for name in _LISTED_COLUMNS if name not in within]
    df = weighted_rows(scored, [*within, *display_cols, PROBABILITY])
    top_df = get_top_n_rows(df, [desc(PROBABILITY), *display_cols], limit, within)
    return top_df.select(
        *within, col("place").alias("risk_rank"), *display_cols, PROBABILITY
    )


def expected_revenue_at_risk(
    scored: Subscribers,
    group_cols: Sequence[str] = ("contract", "payment_method"),
    probability: str = PROBABILITY,
) -> DataFrame:
    """Return revenue from active subscribers and the expected loss to churn, per group."""
    active_df = weighted_rows(
        scored, [*group_cols, CHURN, probability], ["monthly_charges"]
    ).filter(~is_yes(CHURN))
    charges = col("monthly_charges")["total"]
    expected_loss = F.sum(charges * col(probability))
    return active_df.groupBy(*group_cols).agg(
        F.sum(WEIGHT).alias("customer_count"),
        to_double(money_sum(charges)).alias("monthly_revenue"),
        expected_loss.alias("expected_monthly_loss"),
        (expected_loss * MONTHS_PER_YEAR).alias("expected_annual_loss"),
    )


def _risk_totals(scored: Subscribers, group_cols: Sequence[str]) -> DataFrame:
    return (
        weighted_rows(scored, [*group_cols, PROBABILITY, "predicted_churn"])
        .groupBy(*group_cols)
        .agg(
            coalesce(F.sum(WEIGHT), lit(0)).alias("customer_count"),
            F.sum(col(PROBABILITY) * col(WEIGHT)).alias("probability_sum"),
            sum_if(is_yes("predicted_churn"), WEIGHT).alias("predicted_churners"),
        )
    )


def _risk_kpi_columns() -> list[Column]:
    avg_probability = try_divide("probability_sum", "customer_count")
    return [
        col("customer_count"),
        avg_probability.alias("avg_churn_probability"),
        col("predicted_churners"),
    ]
