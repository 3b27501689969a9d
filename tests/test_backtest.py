from pyspark.sql.functions import col, lit, make_date

from tenura.ml import encoding
from tenura.ml.encoding import NUMERIC_INPUTS, with_label
from tenura.ml.experiments import backtest
from tenura.operators.contingency import level_counts
from tenura.operators.features import with_features
from tests.made_up import make_flat_df, make_record


def test_counts_levels_once_and_encodes_only_levels_from_prior_months(
    spark, monkeypatch
):
    contracts = [
        (1, "b"),
        (1, None),
        (2, "a"),
        (2, "b"),
        (3, "c"),
        (3, "d"),
        (3, "a"),
        (4, "e"),
    ]
    records = [
        make_record(contract=contract, monthly_charges=float(month))
        for month, contract in contracts
    ]
    month = make_date(lit(2024), col("monthly_charges").cast("int"), lit(1))
    snapshots = with_label(with_features(make_flat_df(spark, records))).withColumn(
        "snapshot_date", month
    )
    calls = []
    monkeypatch.setattr(
        encoding,
        "level_counts",
        lambda *args: calls.append(args) or level_counts(*args),
    )

    results = sorted(backtest(snapshots).collect())
    assert [row.feature_count - len(NUMERIC_INPUTS) for row in results] == [0, 1, 3]
    assert len(calls) == 1
