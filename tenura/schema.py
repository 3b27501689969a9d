"""Column names and schema definitions for the subscriber data."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tenura.errors import InvalidInputError

KEY = "customer_id"
CHURN = "churn"
MODEL = "model_name"
# 1 if the subscriber churned, otherwise 0.
LABEL = "label"
# Unrounded churn probability predicted by a model.
SCORE = "score"
# Frequency weight: the number of records a row represents.
WEIGHT = "weight"

ADD_ONS = (
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)

# Columns of the denormalized subscriber record, in CSV order.
RECORD_COLUMNS = (
    KEY,
    "gender",
    "senior_citizen",
    "partner",
    "dependents",
    "tenure",
    "phone_service",
    "multiple_lines",
    "internet_service",
    *ADD_ONS,
    "contract",
    "paperless_billing",
    "payment_method",
    "monthly_charges",
    "total_charges",
    CHURN,
)

# Columns of the three tables that a record is normalized into.
TABLE_COLUMNS = {
    "customers": (
        KEY,
        "gender",
        "senior_citizen",
        "partner",
        "dependents",
        "tenure",
        "contract",
        "paperless_billing",
        "payment_method",
        CHURN,
    ),
    "services": (KEY, "phone_service", "multiple_lines", "internet_service", *ADD_ONS),
    "billing": (KEY, "monthly_charges", "total_charges"),
}

# All subscriber columns except the key and target, in the column order of the joined tables.
ATTRIBUTES = tuple(
    name
    for columns in TABLE_COLUMNS.values()
    for name in columns
    if name not in (KEY, CHURN)
)
NUMERIC_ATTRIBUTES = ("tenure", "monthly_charges", "total_charges")
CATEGORICAL_ATTRIBUTES = tuple(
    name for name in ATTRIBUTES if name not in NUMERIC_ATTRIBUTES
)


def build_schema(column_types: Mapping[str, DataType]) -> StructType:
    """Build a schema of nullable columns, preserving the mapping's order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# total_charges is a string in raw records and is cast to double during cleaning.
RAW_TYPES = dict.fromkeys(RECORD_COLUMNS, StringType()) | {
    "senior_citizen": LongType(),
    "tenure": LongType(),
    "monthly_charges": DoubleType(),
}
CLEAN_TYPES = RAW_TYPES | {"total_charges": DoubleType()}
CHANGE_TYPES = {
    "change_id": LongType(),
    "op": StringType(),
    "changed_at": TimestampType(),
    "received_at": TimestampType(),
}

INPUT_SCHEMAS = {
    **{
        table: build_schema({name: CLEAN_TYPES[name] for name in columns})
        for table, columns in TABLE_COLUMNS.items()
    },
    "subscriber_extract": build_schema(RAW_TYPES),
    "subscriber_feed": build_schema(CHANGE_TYPES | RAW_TYPES),
    "extract_lines": build_schema(
        {"file_name": StringType(), "line_no": LongType(), "line_text": StringType()}
    ),
    "allowed_levels": build_schema(
        {"column_name": StringType(), "allowed_value": StringType()}
    ),
    "risk_scores": build_schema(
        {
            "score_id": LongType(),
            KEY: StringType(),
            MODEL: StringType(),
            "scored_at": TimestampType(),
            SCORE: DoubleType(),
            CHURN: StringType(),
        }
    ),
}


def require_columns(
    df: DataFrame, required_columns: Iterable[str], description: str
) -> None:
    """Raise InvalidInputError if `df` lacks any required columns, listing all that are missing."""
    present = set(df.columns)
    missing = [name for name in required_columns if name not in present]
    if missing:
        raise InvalidInputError(
            f"{description} lacks the column(s) {', '.join(missing)}"
        )
