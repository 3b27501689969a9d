import csv
import logging
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tenura.errors import InvalidInputError, MissingInputError
from tenura.plans import modelling, reporting, runner, updating
from tenura.queries.common import read_subscribers
from tenura.queries.loading import MERGE_FEED_INTO_TABLES_SQL
from tenura.queries.preparation import REFRESH_FEATURE_TABLE_SQL
from tenura.sources.parquet_files import read_table
from tests.made_up import make_normalized_tables, make_record, collect_sorted


class SimulatedCrash(BaseException):
    """Raised to simulate an application crash."""


def stop(*_):
    raise SimulatedCrash


def test_reports_succeed_with_extreme_charges(spark, store):
    charges = {"A": 1e30, "B": -1e30, "C": 0.25}
    records = [
        make_record(customer_id=key, churn="Yes", monthly_charges=charge)
        for key, charge in charges.items()
    ]
    records.append(make_record(customer_id="D", monthly_charges=1e30))
    status_df = reporting.run_report_pack(store, make_normalized_tables(spark, records))
    assert [row.status for row in status_df.collect()] == ["ok"] * 7
    assert collect_sorted(store.read(reporting.REPORT_PACK[0].output)) == [
        ("No", 1, 25.0, 1e30),
        ("Yes", 3, 75.0, 0.25),
    ]


@pytest.mark.parametrize(
    ("phase", "needs"),
    [
        ("load", "run"),
        ("reports", "load"),
        ("significance", "load"),
        ("features", "load"),
        ("train", "features"),
        ("evaluate", "train"),
        ("export", "features"),
    ],
)
def test_missing_input_error_names_prerequisite_phase(store, phase, needs):
    with pytest.raises(MissingInputError, match=f"run '{needs}' first"):
        runner.run_phase(store, phase)


def test_failed_report_is_recorded_and_unpublished_without_blocking_others(
    spark, store
):
    tables = make_normalized_tables(
        spark, [make_record(), make_record(customer_id="B", tenure=30)]
    )
    cohort_report = reporting.REPORT_PACK[2]
    valid_report = reporting.Report(
        "tenures", lambda tables: tables.customers, "tenure"
    )
    reporting.run_report_pack(store, tables, [valid_report])
    assert store.has(valid_report.output)

    failing_report = valid_report._replace(
        build=lambda tables: tables.customers.select("no_such_column")
    )
    status_df = reporting.run_report_pack(
        store, tables, [failing_report, cohort_report]
    )
    assert collect_sorted(status_df) == [
        (1, "tenures", "failed", None, None),
        (2, "churn_by_cohort", "ok", 2, 2),
    ]
    assert not store.has(valid_report.output)


def test_refresh_rejects_feature_table_with_extra_columns(spark, store, dirty_dir):
    modelling.build_features(
        store,
        make_normalized_tables(spark, [make_record()]),
        csv_copy=False,
        extra={"own": lit(1)},
    )
    with pytest.raises(InvalidInputError, match="anew.*own"):
        updating.refresh_features(
            store, read_table(spark, dirty_dir, "subscriber_feed")
        )


def test_significance_export_is_single_file_sorted_by_descending_effect_size(
    spark, store, dirty_dir
):
    summary_df = reporting.export_significance(
        store, read_subscribers(spark, dirty_dir)
    )
    (export_path,) = Path(store.location(reporting.SIGNIFICANCE_EXPORT)).glob("*.csv")
    with export_path.open(newline="") as file:
        records = list(csv.DictReader(file))
    assert list(records[0]) == summary_df.columns
    effect_sizes = [row.effect_size for row in summary_df.collect()]
    assert [float(record["effect_size"]) for record in records] == sorted(
        effect_sizes, reverse=True
    )
