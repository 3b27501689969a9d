"""Jobs that publish the business reports and the significance summary."""

import logging
from collections.abc import Callable, Sequence
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tenura.operators import quality, reports
from tenura.operators.joins import weighted_rows
from tenura.operators.significance import significance_summary
from tenura.operators.tables import SubscriberTables
from tenura.schema import CHURN, KEY
from tenura.session import map_concurrently
from tenura.sources.scratch import materialize, scratch_scope
from tenura.sources.small_tables import create_small_df
from tenura.sources.store import Draft, Output, Store

logger = logging.getLogger(__name__)

REPORT_STATUS = Output("reports/status", "reports")
SIGNIFICANCE = Output("reports/significance_summary", "significance")
SIGNIFICANCE_EXPORT = Output("exports/significance_summary", "significance")


class Report(NamedTuple):
    """A report definition. Consumers can sum `control_column` as a control total to verify completeness."""

    name: str
    build: Callable[[SubscriberTables], DataFrame]
    control_column: str

    @property
    def output(self) -> Output:
        return Output(f"reports/{self.name}", "reports")


class _LazyJoinedTables(SubscriberTables):
    """The stored tables, of which customers and billing are joined by the first report that needs them, for all."""

    def __init__(self, *_: DataFrame):
        self._lock, self._billed = Lock(), None

    @property
    def billed(self) -> DataFrame:
        with self._lock:
            if self._billed is None:
                columns = [
                    KEY,
                    CHURN,
                    "contract",
                    "tenure",
                    "payment_method",
                    reports.CHARGE,
                ]
                self._billed = materialize(
                    weighted_rows(super().billed, columns), "billed"
                )
        return self._billed


def _build_overview(tables: SubscriberTables) -> DataFrame:
    return reports.churn_overview(tables.customers, tables.billing, tables.billed)


REPORT_PACK = (
    Report("churn_overview", _build_overview, "customer_count"),
    Report("churn_by_segment", reports.churn_by_segment, "total_customers"),
    Report(
        "churn_by_cohort",
        lambda tables: reports.churn_by_cohort(tables.customers),
        "total_customers",
    ),
    Report(
        "charge_rank",
        lambda tables: reports.charge_rank(tables.billed),
        "charge_rank_in_contract",
    ),
    Report(
        "cumulative_revenue",
        lambda tables: reports.cumulative_revenue(tables.billed),
        "customers_at_this_tenure",
    ),
    Report(
        "revenue_at_risk",
        lambda tables: reports.revenue_at_risk(tables.billed),
        "churned_customers",
    ),
    Report("quality_audit", quality.quality_audit, "violation_count"),
)


@scratch_scope()
def run_report_pack(
    store: Store, tables: SubscriberTables, pack: Sequence[Report] = REPORT_PACK
) -> DataFrame:
    """Build and write the reports concurrently, and return each report's status, row count and control total.

    A failed report doesn't stop the others. Its previous output is unpublished so consumers don't read stale data.
    """
    tables = _LazyJoinedTables(*tables)
    with store.update() as draft:
        results = map_concurrently(
            store.spark, lambda report: _write_report(draft, report, tables), pack
        )
        rows = [
            (report_no, *result) for report_no, result in enumerate(results, start=1)
        ]
        schema = "report_no long, report string, status string, row_count long, control_total long"
        return draft.write(REPORT_STATUS, create_small_df(store.spark, rows, schema))


def _write_report(
    draft: Draft, report: Report, tables: SubscriberTables
) -> tuple[str, str, int | None, int | None]:
    try:
        report_df = draft.write(report.output, report.build(tables))
        row_count, control_total = report_df.agg(
            count("*"), F.sum(report.control_column)
        ).first()
    except Exception:
        logger.exception("The report %s failed", report.name)
        draft.withdraw(report.output)
        return report.name, "failed", None, None
    logger.info("%s: %d rows", report.output.name, row_count)
    return report.name, "ok", row_count, control_total or 0


@scratch_scope()
def export_significance(store: Store, tables: SubscriberTables) -> DataFrame:
    """Test each attribute for association with churn, write and export the ranking, and log it by significance."""
    test_results = significance_summary(tables)
    # Safe to collect: there is only one row per attribute.
    rows = test_results.collect()
    summary = create_small_df(store.spark, rows, test_results.schema)
    with store.update() as draft:
        draft.write(SIGNIFICANCE, summary)
        draft.export(SIGNIFICANCE_EXPORT, summary)

    for heading, significant in (("Significant", True), ("Not significant", False)):
        group = (row for row in rows if row.significant == significant)
        listing = ", ".join(
            f"{row.feature} ({row.effect_size}, {row.effect_magnitude})"
            for row in group
        )
        logger.info("%s, by effect size: %s", heading, listing or "none")
    return store.read(SIGNIFICANCE)
