"""The seven features derived from a subscriber record. All are row-level expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from tenura.functions.outcomes import is_yes
from tenura.schema import ADD_ONS

DERIVED_NUMERIC = ("avg_charge_per_service", "charge_to_tenure_ratio")
DERIVED_CATEGORICAL = (
    "tenure_bucket",
    "num_services",
    "is_month_to_month",
    "has_internet",
    "senior_and_alone",
)

# Input columns required to derive the features.
SOURCE_COLUMNS = (
    *(
        "senior_citizen",
        "partner",
        "dependents",
        "tenure",
        "contract",
        "internet_service",
    ),
    *(*ADD_ONS, "monthly_charges", "total_charges"),
)

# Inclusive lower bound of each tenure bucket, in months.
TENURE_BUCKETS = {"0-1yr": 0, "1-2yr": 13, "2-4yr": 25, "4yr+": 49}


def tenure_bucket(
    tenure_col: str = "tenure", buckets: Mapping[str, int] = TENURE_BUCKETS
) -> Column:
    """Return the tenure bucket label, or null if tenure is null or below the first bucket."""
    return coalesce(
        *(
            when(col(tenure_col) >= lower_bound, label)
            for label, lower_bound in reversed(buckets.items())
        )
    )


def num_services(add_on_cols: Sequence[str] = ADD_ONS) -> Column:
    """Count the subscriber's add-on services."""
    return sum(is_yes(name).cast("long") for name in add_on_cols)


def avg_charge_per_service(
    charge_col: str = "monthly_charges", add_on_cols: Sequence[str] = ADD_ONS
) -> Column:
    """Return the monthly charge per service, counting the add-ons and the base service."""
    return col(charge_col) / (num_services(add_on_cols) + 1)


def charge_to_tenure_ratio(
    total_col: str = "total_charges", tenure_col: str = "tenure"
) -> Column:
    """Return total charges per month of tenure, or null if tenure is not positive."""
    return when(col(tenure_col) > 0, col(total_col) / col(tenure_col))


def is_month_to_month(contract_col: str = "contract") -> Column:
    """Return 1 for a month-to-month contract, otherwise 0."""
    return col(contract_col).eqNullSafe("Month-to-month").cast("long")


def has_internet(service_col: str = "internet_service") -> Column:
    """Return 0 if the internet service is 'No', otherwise 1 (including for null)."""
    return (~col(service_col).eqNullSafe("No")).cast("long")


def senior_and_alone(
    senior_col: str = "senior_citizen",
    partner_col: str = "partner",
    dependents_col: str = "dependents",
) -> Column:
    """Return 1 for a senior citizen with no partner or dependents, otherwise 0 (including for nulls)."""
    is_alone = col(partner_col).eqNullSafe("No") & col(dependents_col).eqNullSafe("No")
    return (col(senior_col).eqNullSafe(1) & is_alone).cast("long")


def with_features(records_df: DataFrame) -> DataFrame:
    """Add all seven features to cleaned records in a single projection."""
    return records_df.withColumns(
        {
            "tenure_bucket": tenure_bucket(),
            "num_services": num_services(),
            "avg_charge_per_service": avg_charge_per_service(),
            "charge_to_tenure_ratio": charge_to_tenure_ratio(),
            "is_month_to_month": is_month_to_month(),
            "has_internet": has_internet(),
            "senior_and_alone": senior_and_alone(),
        }
    )
