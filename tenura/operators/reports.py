"""Business reports on churn and revenue by subscriber segment.

`subscribers` is a flat table or the stored tables to join (see `joins.Subscribers`). Every table is included in the
join even if the report uses none of its columns. All reports treat null as a separate group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    desc_nulls_last,
    get,
    lit,
    product,
    struct,
    try_divide,
    when,
)

from tenura.functions.measures import (
    MONTHS_PER_YEAR,
    money_struct,
    money_sum,
    percent,
    sum_if,
    round_to_cents,
    to_double,
)
from tenura.functions.outcomes import is_yes
from tenura.operators.features import num_services
from tenura.operators.joins import Subscribers, join_on_key, weighted_rows
from tenura.operators.ordering import with_running_totals, get_top_n_rows
from tenura.operators.tables import SubscriberTables
from tenura.schema import ADD_ONS, CHURN, KEY, WEIGHT
from tenura.sources.scratch import materialize

CHARGE = "monthly_charges"
SEGMENT = ("contract", "internet_service")

# Inclusive upper bound of each cohort in months. Longer and null tenures fall into the open-ended cohort.
TENURE_COHORTS = {"0-12 months": 12, "13-24 months": 24, "25-48 months": 48}
OPEN_ENDED_COHORT = "49+ months"


def churn_overview(
    customers: DataFrame, billing: DataFrame, joined: Subscribers | None = None
) -> DataFrame:
    """Aggregate billed subscriber counts and monthly revenue by churn status.

    Percentages are relative to all customers, billed or not, so they may not add up to 100. Pass `joined` to reuse
    an existing join of the two tables.
    """
    total_customers = customers.select(count("*")).scalar()
    by_status = weighted_rows(
        [customers, billing] if joined is None else joined, [CHURN], [CHARGE]
    ).groupBy(CHURN)
    totals = by_status.agg(
        F.sum(WEIGHT).alias("customer_count"), _revenue().alias("revenue")
    )
    return totals.select(
        CHURN,
        "customer_count",
        percent(col("customer_count"), total_customers).alias("pct_of_total"),
        round_to_cents(col("revenue")).alias("total_monthly_revenue"),
    )


def churn_by_segment(
    subscribers: Subscribers, segment: Sequence[str] = SEGMENT
) -> DataFrame:
    """Compute the churn rate per segment, sorted highest first."""
    counts = (
        weighted_rows(subscribers, [*segment, CHURN])
        .groupBy(*segment)
        .agg(*_churn_counts())
    )
    return counts.select("*", churn_rate_pct()).orderBy(
        desc("churn_rate_pct"), *segment
    )


def churn_by_cohort(customers: DataFrame) -> DataFrame:
    """Compute the churn rate per tenure cohort, sorted by ascending tenure."""
    cohort_cases = (
        when(col("tenure") <= max_tenure, i)
        for i, max_tenure in enumerate(TENURE_COHORTS.values())
    )
    counts = customers.groupBy(
        coalesce(*cohort_cases, lit(len(TENURE_COHORTS))).alias("position")
    ).agg(count("*").alias("total_customers"), count_if(is_yes(CHURN)).alias("churned"))
    cohort_name = get(lit([*TENURE_COHORTS, OPEN_ENDED_COHORT]), "position")
    return counts.orderBy("position").select(
        cohort_name.alias("tenure_cohort"),
        "total_customers",
        "churned",
        churn_rate_pct("churned"),
    )


def churn_by_addon_bundle(tables: SubscriberTables) -> DataFrame:
    """Compute the churn rate and mean monthly charge for each combination of internet service and add-ons."""
    add_ons = concat_ws("+", *(when(is_yes(name), name) for name in ADD_ONS))
    services = tables.services.withColumns(
        {
            "bundle": when(add_ons == "", "none").otherwise(add_ons),
            "num_services": num_services(),
        }
    )
    group_cols = ["internet_service", "bundle", "num_services"]
    weighted_df = weighted_rows(
        tables._replace(services=services), [*group_cols, CHURN], [CHARGE]
    )
    mean_charge = try_divide(F.sum(col(CHARGE)["total"]), F.sum(col(CHARGE)["n"]))
    counts = weighted_df.groupBy(*group_cols).agg(
        *_churn_counts(), mean_charge.alias("avg_monthly_charges")
    )
    return counts.select(
        *group_cols,
        "total_customers",
        "churned_customers",
        churn_rate_pct(),
        "avg_monthly_charges"
    )


def charge_rank(
    subscribers: Subscribers, limit: int = 30, per_contract: bool = False
) -> DataFrame:
    """Return the first `limit` subscribers by contract type and descending charge, ranked within each type.

    The limit is global, or per contract type if `per_contract` is set. Any subscriber who outranks a selected
    row is also selected, so ranks can be computed after applying the limit.
    """
    sort_cols = ["contract", desc_nulls_last(CHARGE), KEY]
    weighted_df = weighted_rows(subscribers, [KEY, "contract", CHARGE])
    top_df = get_top_n_rows(
        weighted_df, sort_cols, limit, within=["contract"] if per_contract else []
    )
    rank = F.rank().over(
        Window.partitionBy("contract").orderBy(desc_nulls_last(CHARGE))
    )
    return top_df.select(
        KEY, "contract", CHARGE, rank.cast("long").alias("charge_rank_in_contract")
    ).orderBy(*sort_cols)


def charge_rank_all(customers: DataFrame, billing: DataFrame) -> DataFrame:
    """Rank all subscribers by monthly charge within their contract type, and add each type's subscriber count.

    Ties share a rank and leave a gap; null charges sort last. Ranks are computed once per distinct price and
    joined back to the subscribers.
    """
    charges = materialize(
        join_on_key([customers.select(KEY, "contract"), billing.select(KEY, CHARGE)]),
        "charges",
    )
    prices = charges.groupBy("contract", CHARGE).agg(count("*").alias("tied"))
    cumulative = with_running_totals(
        prices, ["contract"], [desc_nulls_last(CHARGE)], {"at_or_above": col("tied")}
    )
    # A struct join key makes the join null-safe.
    join_key = struct("contract", CHARGE).alias("price")
    ranks = cumulative.select(
        join_key,
        (col("at_or_above") - col("tied") + 1).alias("charge_rank_in_contract"),
        col("at_or_above_total").alias("contract_size"),
    )
    return (
        charges.select("*", join_key)
        .join(materialize(ranks, "price-ranks"), "price")
        .drop("price")
    )


def cumulative_revenue(subscribers: Subscribers) -> DataFrame:
    """Compute the running total of monthly revenue ordered by tenure, nulls first."""
    by_tenure = weighted_rows(subscribers, ["tenure"], [CHARGE]).groupBy("tenure")
    totals = by_tenure.agg(
        F.sum(WEIGHT).alias("customers_at_this_tenure"), _revenue().alias("revenue")
    )
    # An unpartitioned window is safe: there is one row per tenure month, regardless of subscriber count.
    window = Window.orderBy("tenure")
    running_total = to_double(
        money_struct(
            F.sum("revenue.exact").over(window), F.sum("revenue.large").over(window)
        )
    )
    return (
        totals.withColumn("cumulative_monthly_revenue", running_total)
        .drop("revenue")
        .orderBy("tenure")
    )


def revenue_at_risk(
    subscribers: Subscribers, by: Sequence[str] = ("payment_method",)
) -> DataFrame:
    """Compute the monthly and annualized revenue of churned subscribers per group, sorted highest first."""
    churned = weighted_rows(subscribers, [*by, CHURN], [CHARGE]).filter(
        col(CHURN) == "Yes"
    )
    totals = churned.groupBy(*by).agg(
        F.sum(WEIGHT).alias("churned_customers"), *revenue_at_risk_columns(_revenue())
    )
    return totals.orderBy(desc("monthly_revenue_at_risk"), *by)


def tenure_survival(
    customers: DataFrame, by: Sequence[str] = ("contract",)
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for each group.

    Tenure is the event time for churned subscribers and the right-censoring time for all others. Null and negative
    tenures are uninformative and are excluded.
    """
    tenure_counts = (
        customers.filter(col("tenure") >= 0)
        .groupBy(*by, "tenure")
        .agg(count("*").alias("observed"), count_if(is_yes(CHURN)).alias("churned"))
    )
    # Partitions stay small in both windows: one row per tenure month.
    window = Window.partitionBy(*by)
    return (
        tenure_counts.withColumn(
            "at_risk", F.sum("observed").over(window.orderBy(desc("tenure")))
        )
        .withColumn("hazard", col("churned") / col("at_risk"))
        .withColumn(
            "survival", product(1 - col("hazard")).over(window.orderBy("tenure"))
        )
        .select(*by, "tenure", "at_risk", "churned", "hazard", "survival")
    )


def churn_rate_pct(churned_col: str = "churned_customers") -> Column:
    """Return the churn rate column as a percentage of `total_customers`."""
    return percent(col(churned_col), col("total_customers")).alias("churn_rate_pct")


def revenue_at_risk_columns(monthly_revenue: Column) -> list[Column]:
    """Return the monthly and annualized revenue-at-risk columns. Revenue is annualized before rounding."""
    return [
        round_to_cents(monthly_revenue).alias("monthly_revenue_at_risk"),
        round_to_cents(monthly_revenue, MONTHS_PER_YEAR).alias(
            "annualized_revenue_at_risk"
        ),
    ]


def _churn_counts() -> list[Column]:
    return [
        F.sum(WEIGHT).alias("total_customers"),
        sum_if(is_yes(CHURN), WEIGHT).alias("churned_customers"),
    ]


def _revenue() -> Column:
    return money_sum(col(CHARGE)["total"])
