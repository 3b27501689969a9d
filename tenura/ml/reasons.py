"""Explain logistic regression churn predictions with reason codes that a retention agent can act on.

The model's log-odds are additive, so each feature's contribution to a score is exact. However, collinear features
split their effect arbitrarily and are only meaningful when summed. Contributions are therefore aggregated by
source attribute.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, posexplode, sort_array, struct

from tenura.functions.outcomes import DEFAULT_THRESHOLD, is_yes
from tenura.ml.encoding import Feature
from tenura.ml.logistic import LogisticModel
from tenura.ml.models import with_predictions
from tenura.schema import ADD_ONS, KEY

# Maps derived model inputs to their source attribute. Total charges are mostly a proxy for tenure.
_SOURCE_OF_INPUT = {
    "tenure_bucket": "tenure",
    "total_charges": "tenure",
    "avg_charge_per_service": "monthly_charges",
    "charge_to_tenure_ratio": "monthly_charges",
    "is_month_to_month": "contract",
    "has_internet": "internet_service",
    "senior_and_alone": "senior_citizen",
}
# Categorical levels that only indicate that the parent service is absent.
_SOURCE_OF_LEVEL = {
    "No internet service": "internet_service",
    "No phone service": "phone_service",
}


def source_attribute(feature: Feature) -> str:
    """Return the source attribute that a feature's contribution is assigned to."""
    return _SOURCE_OF_LEVEL.get(feature.level) or _SOURCE_OF_INPUT.get(
        feature.column, feature.column
    )


def _service_count_contributions(model: LogisticModel) -> dict[str, Column]:
    """Return each add-on's log-odds contribution through `num_services`, the count of add-ons."""
    features = model.encoding.features
    count_feature = Feature("num_services")
    if count_feature not in features:
        return {}
    means = dict(zip(features, model.scaling.mean.tolist(), strict=True))
    slope = float(
        (model.coefficients / model.scaling.scale)[features.index(count_feature)]
    )
    rates = {
        name: means[dummy]
        for name in ADD_ONS
        if (dummy := Feature(name, "Yes")) in means
    }
    # Split the remainder of the mean count evenly among add-ons without a "Yes" dummy variable.
    default_rate = (means[count_feature] - sum(rates.values())) / max(
        len(ADD_ONS) - len(rates), 1
    )
    return {
        name: slope * (is_yes(name).cast("double") - rates.get(name, default_rate))
        for name in ADD_ONS
    }


def risk_reasons(
    features_df: DataFrame,
    model: LogisticModel,
    reasons: int = 3,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the top risk attributes for each predicted churner, by descending contribution. Requires no shuffle.

    `log_odds_added` is relative to the average training subscriber, and `odds_ratio` is the corresponding
    multiplier on the odds of churn. Attributes that lower the risk are excluded.
    """
    features_by_attribute = defaultdict(list)
    for feature in model.encoding.features:
        features_by_attribute[source_attribute(feature)].append(feature)
    features_by_attribute.pop("num_services", None)
    contributions = {
        attribute: col(f"from_{attribute}") for attribute in features_by_attribute
    }
    for add_on, count_contribution in _service_count_contributions(model).items():
        contributions[add_on] = contributions.get(add_on, 0) + count_contribution
    reason_structs = (
        struct(
            log_odds.alias("log_odds_added"),
            lit(attribute).alias("attribute"),
            col(attribute).cast("string").alias("attribute_value"),
        )
        for attribute, log_odds in contributions.items()
    )
    top_reasons = F.slice(sort_array(array(*reason_structs), asc=False), 1, reasons)
    churners_df = with_predictions(features_df, model, threshold).filter(
        is_yes("predicted_churn")
    )
    return (
        model.with_contributions(
            churners_df,
            {f"from_{name}": group for name, group in features_by_attribute.items()},
        )
        .select(
            KEY,
            "churn_probability",
            posexplode(top_reasons).alias("position", "reason"),
        )
        .filter(col("reason.log_odds_added") > 0)
        .select(
            KEY,
            "churn_probability",
            (col("position") + 1).cast("long").alias("reason_rank"),
            "reason.attribute",
            "reason.attribute_value",
            "reason.log_odds_added",
            exp("reason.log_odds_added").alias("odds_ratio"),
        )
    )
