import pytest

from tenura.operators.features import with_features
from tenura.schema import ADD_ONS, RECORD_COLUMNS
from tests.comparison import physical_plan
from tests.made_up import make_flat_df, make_record

TENURE_EDGES = {
    -1: None,
    0: "0-1yr",
    12: "0-1yr",
    13: "1-2yr",
    24: "1-2yr",
    25: "2-4yr",
    48: "2-4yr",
    49: "4yr+",
}

# Maps each feature to (overrides for the default record, expected value) pairs.
CASES = {
    "tenure_bucket": [
        ({"tenure": tenure}, bucket)
        for tenure, bucket in (TENURE_EDGES | {None: None}).items()
    ],
    "num_services": [
        (dict.fromkeys(ADD_ONS, "Yes"), 6),
        (dict.fromkeys(ADD_ONS, "No internet service"), 0),
        ({"online_backup": "Yes", "tech_support": None, "streaming_tv": "yes"}, 1),
    ],
    "avg_charge_per_service": [
        (
            {"monthly_charges": 70.0, "online_security": "Yes", "online_backup": "Yes"},
            70 / 3,
        ),
        ({"monthly_charges": 90.0}, 90.0),
        ({"monthly_charges": None}, None),
    ],
    "charge_to_tenure_ratio": [
        ({"tenure": 15, "total_charges": 750.0}, 50.0),
        ({"tenure": 0}, None),
        ({"tenure": -2}, None),
        ({"total_charges": None}, None),
    ],
    "is_month_to_month": [
        ({}, 1),
        *(
            ({"contract": contract}, 0)
            for contract in ("One year", "month-to-month", None)
        ),
    ],
    "has_internet": [
        ({}, 1),
        ({"internet_service": "No"}, 0),
        ({"internet_service": None}, 1),
    ],
    "senior_and_alone": [
        ({"senior_citizen": 1}, 1),
        ({"senior_citizen": 1, "partner": "Yes"}, 0),
        ({"senior_citizen": 1, "dependents": None}, 0),
        ({"senior_citizen": None}, 0),
    ],
}


@pytest.mark.parametrize("feature", CASES)
def test_feature_values(spark, feature):
    features_df = with_features(
        make_flat_df(
            spark, [make_record(**overrides) for overrides, _ in CASES[feature]]
        )
    )
    assert [row[feature] for row in features_df.collect()] == [
        expected for _, expected in CASES[feature]
    ]


def test_features_are_appended_in_order_without_a_shuffle(spark):
    features_df = with_features(make_flat_df(spark, [make_record()]))
    assert features_df.columns == [*RECORD_COLUMNS, *CASES]
    assert "Exchange" not in physical_plan(features_df)
