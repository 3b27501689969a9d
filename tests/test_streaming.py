"""Streaming jobs match their batch results despite out-of-order input, micro-batching and restarts."""

import os
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tenura.errors import InvalidInputError, MissingInputError
from tenura.ml.experiments import fit_on_attributes
from tenura.ml.models import with_predictions
from tenura.operators.features import with_features
from tenura.operators.ingest import clean_records
from tenura.queries import streams
from tenura.sources.filesystem import write_json
from tenura.sources.parquet_files import read_stream, read_table
from tenura.streaming import tables
from tenura.streaming.deliveries import FeedAudit, FeedHistory, FeedScores
from tenura.streaming.scores import RiskKpis
from tenura.streaming.subscribers import (
    ChurnBySegment,
    CurrentSubscribers,
    DailyRevenueAtRisk,
)
from tests.comparison import assert_matches_sql
from tests.concurrency import run_cases_concurrently
from tests.made_up import (
    START,
    make_dirty_tables,
    make_record,
    collect_sorted,
    write_parquet,
)

REFERENCE_SQL = {
    "history": streams.STREAM_LOAD_FEED_SQL,
    "current": streams.STREAM_CURRENT_SUBSCRIBERS_SQL,
    "segments": streams.STREAM_CHURN_BY_SEGMENT_SQL,
    "revenue": streams.STREAM_DAILY_REVENUE_AT_RISK_SQL,
    "audit": streams.STREAM_QUALITY_AUDIT_SQL,
    "kpis": streams.STREAM_RISK_KPIS_SQL,
}


def run_with_restarts(spark, base_dir, job_factory):
    """Run a job over four input files, one of them empty, restarting it after each file and each injected failure.

    Each file's mtime is 30 days before the previous one's, simulating a backfill copied with timestamps preserved.
    """
    job_dir = str(base_dir / "job")
    input_dir = base_dir / "arrivals"
    table_name = job_factory(spark, job_dir).input_table
    rows = make_dirty_tables()[table_name]
    failure_count = 0
    input_dir.mkdir(parents=True)
    for index, batch_rows in enumerate([rows[0::3], rows[1::3], [], rows[2::3]]):
        write_parquet(input_dir / f"{index}.parquet", table_name, batch_rows)
        os.utime(
            input_dir / f"{index}.parquet",
            ((START - timedelta(days=30 * index)).timestamp(),) * 2,
        )
        while True:
            try:
                result_df = job_factory(spark, job_dir).catch_up(
                    read_stream(spark, str(input_dir), table_name)
                )
                break
            except StreamingQueryException as error:
                assert "stopped by the test" in str(error)
                failure_count += 1
    assert failure_count >= 2
    return result_df


@pytest.fixture(scope="module")
def changes(spark, dirty_dir):
    return with_features(
        clean_records(
            read_table(spark, dirty_dir, "subscriber_feed").filter("op <> 'delete'")
        )
    )


@pytest.fixture(scope="module")
def model(changes):
    return fit_on_attributes(changes, ["tenure_bucket", "contract", "total_charges"])


@pytest.fixture(scope="module")
def interrupted(spark, dirty_dir, model, tmp_path_factory):
    """Return each job's outcome with failures injected just before and after each commit of its second batch."""
    job_factories = {
        "history": FeedHistory,
        "current": partial(CurrentSubscribers, snapshot_every=2),
        "segments": partial(ChurnBySegment, snapshot_every=2),
        "revenue": DailyRevenueAtRisk,
        "audit": partial(
            FeedAudit, read_customers=lambda: read_table(spark, dirty_dir, "customers")
        ),
        "scores": partial(FeedScores, model=model),
        "kpis": RiskKpis,
    }
    base_dir = tmp_path_factory.mktemp("streams")
    triggered_failpoints = set()

    def fail_once(batch_id, *failpoint):
        if batch_id == 1 and failpoint not in triggered_failpoints:
            triggered_failpoints.add(failpoint)
            raise RuntimeError("stopped by the test")

    def write_json_with_failures(session, location, progress):
        fail_once(progress["batch_id"], location, "before")
        write_json(session, location, progress)
        fail_once(progress["batch_id"], location, "after")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tables, "write_json", write_json_with_failures)
        return run_cases_concurrently(
            lambda name: run_with_restarts(spark, base_dir / name, job_factories[name]),
            job_factories,
        )


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql_after_restarts(interrupted, dirty_dir, job):
    assert_matches_sql(interrupted[job].result(), REFERENCE_SQL[job], dirty_dir)


def test_scoring_is_exactly_once_and_matches_batch(interrupted, changes, model):
    scores_df = interrupted["scores"].result()
    assert collect_sorted(scores_df) == collect_sorted(
        with_predictions(changes, model).select(scores_df.columns).distinct()
    )


def test_running_job_updates_report_on_late_data(spark, tmp_path):
    def ingest_change(change_id, days_ago):
        changed_at = START - timedelta(days=days_ago)
        change = {
            "change_id": change_id,
            "op": "update",
            "changed_at": changed_at,
            "received_at": START,
        }
        write_parquet(
            tmp_path / "pending",
            "subscriber_feed",
            [change | make_record(churn="Yes", total_charges="500")],
        )
        (tmp_path / "pending").rename(input_dir / f"{change_id}.parquet")
        # The first call may return based on a directory listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        return changed_at.date()

    input_dir = tmp_path / "arrivals"
    job = DailyRevenueAtRisk(spark, str(tmp_path / "job"))
    input_dir.mkdir()
    query = job.start(
        read_stream(spark, str(input_dir), job.input_table), every="100 milliseconds"
    )
    try:
        for change_id, days_ago in ((1, 0), (2, 20)):
            churn_date = ingest_change(change_id, days_ago)
            assert collect_sorted(job.result()) == [
                (churn_date, "Electronic check", 1, 50.0, 600.0)
            ]
    finally:
        query.stop()


def test_large_charge_is_summed_and_retracted_without_precision_loss(spark, tmp_path):
    def process_and_get_totals(batch_id, *churn_events):
        changes = [
            {
                "change_id": change_id,
                "op": "update",
                "changed_at": START,
                "received_at": START,
            }
            | make_record(
                customer_id=customer_id,
                churn="Yes",
                monthly_charges=charge,
                total_charges="",
            )
            for change_id, customer_id, charge in churn_events
        ]
        write_parquet(tmp_path / f"{batch_id}.parquet", "subscriber_feed", changes)
        job.process(
            job.prepare(spark.read.parquet(str(tmp_path / f"{batch_id}.parquet"))),
            batch_id,
        )
        return job.result().first()[2:]

    job = DailyRevenueAtRisk(spark, str(tmp_path / "job"))
    assert process_and_get_totals(0, (2, "A", 1e30), (3, "B", 0.25)) == (
        2,
        1e30,
        12 * 1e30,
    )
    assert process_and_get_totals(1, (1, "A", 1.0)) == (2, 1.25, 15.0)


def test_merged_table_reuses_directories(spark, tmp_path):
    table = tables.MergedTable(
        spark,
        str(tmp_path),
        lambda df: df.agg(F.sum("id").alias("id")),
        snapshot_every=2,
    )
    with pytest.raises(MissingInputError):
        table.read()
    for batch_id in range(7):
        table.add(batch_id, spark.range(batch_id, batch_id + 1))
        assert table.read().collect() == [(sum(range(batch_id + 1)),)]
    assert len([path for path in Path(tmp_path).iterdir() if path.is_dir()]) == 4

    with pytest.raises(InvalidInputError, match="expects batch 7"):
        table.add(0, spark.range(1))
