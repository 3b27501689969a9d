"""Subscriber retention analytics: load, report, test, train, evaluate and score."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from tenura.errors import TenuraError
from tenura.ml import experiments
from tenura.ml.models import MODEL_TYPES
from tenura.plans import (
    dashboards,
    loading,
    modelling,
    promotion,
    reporting,
    runner,
    updating,
)
from tenura.queries.catalog import QUERIES
from tenura.session import build_session
from tenura.sources.parquet_files import read_parquet, read_stream
from tenura.sources.scratch import cleanup_scratch
from tenura.sources.store import Store
from tenura.streaming.deliveries import FeedAudit, FeedHistory, FeedScores
from tenura.streaming.job import StreamJob
from tenura.streaming.scores import RiskKpis
from tenura.streaming.subscribers import (
    ChurnBySegment,
    CurrentSubscribers,
    DailyRevenueAtRisk,
)

logger = logging.getLogger("tenura")

# Each streaming job, made from the store and the job's own folder in it.
STREAM_JOBS: dict[str, Callable[[Store, str], StreamJob]] = {
    "history": lambda store, root: FeedHistory(store.spark, root),
    "current_subscribers": lambda store, root: CurrentSubscribers(store.spark, root),
    "churn_by_segment": lambda store, root: ChurnBySegment(store.spark, root),
    "daily_revenue_at_risk": lambda store, root: DailyRevenueAtRisk(store.spark, root),
    "quality_audit": lambda store, root: FeedAudit(
        store.spark, root, lambda: loading.stored_tables(store).customers
    ),
    "scores": lambda store, root: FeedScores(
        store.spark, root, modelling.load_model(store)
    ),
    "risk_kpis": lambda store, root: RiskKpis(store.spark, root),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status. A caller who brings a session keeps its scratch tables."""
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    session = spark or build_session()
    try:
        arguments.command(session, arguments)
    except TenuraError as error:
        logger.error("%s", error)
        return 1
    finally:
        if spark is None:
            cleanup_scratch(session)
    return 0


def run(spark: SparkSession, arguments: Namespace) -> None:
    """Start a new run on the input, replacing the outputs of the last."""
    source = loading.Source(arguments.input, arguments.format, arguments.loose_headers)
    runner.begin_run(
        Store(spark, arguments.store),
        source,
        runner.Settings(**_settings_overrides(arguments)),
    )
    resume(spark, arguments)


def resume(spark: SparkSession, arguments: Namespace) -> None:
    """Run the phases whose outputs are missing or out of date, with the settings of the run."""
    store = Store(spark, arguments.store)
    _raise_on_failed_reports(store, runner.resume(store, arguments.phases))


def phase(spark: SparkSession, arguments: Namespace) -> None:
    """Run one phase again from what the earlier ones stored."""
    store = Store(spark, arguments.store)
    runner.run_phase(store, arguments.name, **_settings_overrides(arguments))
    _raise_on_failed_reports(store, [arguments.name])


def status(spark: SparkSession, arguments: Namespace) -> None:
    """Show which phases are still to run, and where each finished output is."""
    store = Store(spark, arguments.store)
    print("Phases to run:", ", ".join(runner.pending_phases(store)) or "none")
    for name, entry in store.manifest().items():
        if "folder" in entry:
            print(f"{name:36} {store.root}/{entry['folder']}")


def validate(spark: SparkSession, arguments: Namespace) -> None:
    """Check a Parquet extract before loading it, and store its accepted and its quarantined rows."""
    extract = read_parquet(spark, arguments.input)
    dictionary = read_parquet(spark, arguments.dictionary)
    violations = loading.validate_extract(
        Store(spark, arguments.store), extract, dictionary
    )
    violations.groupBy("rule_name", "column_name").count().orderBy(
        "rule_name", "column_name"
    ).show(100, truncate=False)


def merge(spark: SparkSession, arguments: Namespace) -> None:
    """Apply a Parquet change feed to the stored tables, and to the feature table if that is up to date."""
    store = Store(spark, arguments.store)
    feed = read_parquet(spark, arguments.input)
    has_current_features = "features" not in runner.pending_phases(store)
    updating.merge_feed(store, feed, arguments.defer)
    if has_current_features and not arguments.defer:
        updating.refresh_features(store, feed)


def score(spark: SparkSession, arguments: Namespace) -> None:
    """Score a Parquet extract with a saved model."""
    extract = read_parquet(spark, arguments.input)
    settings = runner.Settings(**_settings_overrides(arguments))
    modelling.score_extract(
        Store(spark, arguments.store),
        extract,
        settings.threshold,
        settings.scoring_model,
    )


def promote(spark: SparkSession, arguments: Namespace) -> None:
    """Retrain on the feature table, put the best model in service and export its scores."""
    store = Store(spark, arguments.store)
    settings = runner.Settings(**_settings_overrides(arguments))
    promotion.retrain_and_promote(
        store, settings.trainers, settings.split, settings.threshold
    )
    store.read(promotion.COMPARISON).show()


def backtest(spark: SparkSession, arguments: Namespace) -> None:
    """Store monthly snapshots from a Parquet change feed, and test each month on a model of the months before."""
    snapshots = modelling.build_snapshots(
        Store(spark, arguments.store), read_parquet(spark, arguments.input)
    )
    experiments.backtest(snapshots).show(1000)


def dashboard(spark: SparkSession, arguments: Namespace) -> None:
    """Precompute the dashboard's figures and lists from the exported scores."""
    store = Store(spark, arguments.store)
    dashboards.publish_dashboard(store)
    store.read(dashboards.RISK_BY_CONTRACT).show(truncate=60)


def stream(spark: SparkSession, arguments: Namespace) -> None:
    """Start or resume a streaming job on a folder of Parquet files."""
    store = Store(spark, arguments.store)
    job = STREAM_JOBS[arguments.name](store, f"{store.root}/streams/{arguments.name}")
    running = job.start(
        read_stream(spark, arguments.input, job.input_table), arguments.every
    )
    try:
        running.awaitTermination()
    finally:
        running.stop()
    job.result().show()


def sql(spark: SparkSession, arguments: Namespace) -> None:
    """Run a Spark SQL statement over the stored tables and reports."""
    store = Store(spark, arguments.store)
    if "customers" in store.create_views():
        for name, table in loading.stored_tables(store)._asdict().items():
            table.createOrReplaceTempView(name)
    spark.sql(arguments.statement).show(arguments.rows, truncate=60)


def query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    result = QUERIES[arguments.name](spark, arguments.input)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=60)


def _settings_overrides(arguments: Namespace) -> dict[str, object]:
    values = {
        field.name: getattr(arguments, field.name, None)
        for field in fields(runner.Settings)
    }
    return {name: value for name, value in values.items() if value is not None}


def _raise_on_failed_reports(store: Store, phases_run: Sequence[str]) -> None:
    """A failed report doesn't stop a run, but must not pass for success either."""
    failed = [
        report.name for report in reporting.REPORT_PACK if not store.has(report.output)
    ]
    if "reports" in phases_run and failed:
        raise TenuraError(f"These reports failed: {', '.join(failed)}")


def _parser() -> argparse.ArgumentParser:
    store, source, scoring, training, phases, display = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    store.add_argument("--store", required=True, help="folder that holds all outputs")
    source.add_argument(
        "--input", required=True, help="file, folder or pattern to read"
    )
    scoring.add_argument(
        "--threshold", type=float, help="probability from which churn is predicted"
    )
    models = [*MODEL_TYPES, modelling.SERVING_MODEL_NAME]
    scoring.add_argument(
        "--model", dest="scoring_model", choices=models, help="model to score with"
    )
    training.add_argument("--trees", type=int, help="size of the forest")
    training.add_argument("--max-depth", type=int, help="depth of the forest's trees")
    training.add_argument(
        "--test-share", type=float, help="share of the rows to hold out"
    )
    training.add_argument(
        "--seed", type=int, help="seed that chooses the held-out rows"
    )
    phases.add_argument(
        "--phases",
        nargs="+",
        choices=runner.PHASES,
        default=list(runner.PHASES),
        help="run no others",
    )
    display.add_argument("--rows", type=int, default=20, help="rows to show")

    parser = argparse.ArgumentParser(prog="tenura", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(command)
        added = commands.add_parser(
            command.__name__, parents=options, help=summary, description=summary
        )
        added.set_defaults(command=command)
        return added

    run_parser = add(run, store, source, phases, training, scoring)
    run_parser.add_argument(
        "--format",
        choices=loading.INPUT_FORMATS,
        default="csv",
        help=loading.Source.__doc__,
    )
    run_parser.add_argument(
        "--loose-headers",
        action="store_true",
        help="ignore case and underscores in CSV headers",
    )
    add(resume, store, phases)
    add(phase, store, training, scoring).add_argument("name", choices=runner.PHASES)
    add(status, store)
    add(validate, store, source).add_argument(
        "--dictionary", required=True, help="Parquet table of allowed levels"
    )
    add(merge, store, source).add_argument(
        "--defer", action="store_true", help="record changes, rewrite no table"
    )
    add(score, store, source, scoring)
    add(promote, store, training).add_argument(
        "--threshold", type=float, help="probability that predicts churn"
    )
    add(backtest, store, source)
    add(dashboard, store)
    stream_parser = add(stream, store, source)
    stream_parser.add_argument("name", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    add(sql, store, display).add_argument("statement")
    query_parser = add(query, source, display)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    query_parser.add_argument(
        "--output", help="new folder to write the whole result to as Parquet"
    )
    return parser
