"""Precompute dashboard datasets for tools that cannot load the full scored table."""

from tenura.operators import dashboard
from tenura.plans.modelling import DASHBOARD_SCORES
from tenura.sources.store import Output, Store

RISK_SLICES = Output("dashboard/risk_slices", "dashboard")
RISK_BY_CONTRACT = Output("dashboard/risk_by_contract", "dashboard")
TOP_AT_RISK = Output("dashboard/top_at_risk", "dashboard")
EXPECTED_REVENUE = Output("dashboard/expected_revenue_at_risk", "dashboard")


def publish_dashboard(store: Store, limit_per_slice: int = 100) -> None:
    """Write metrics per slicer selection, risk by contract, top at-risk subscribers and expected revenue at risk.

    The top subscribers are stored per slicer combination, so the top N of any broader selection is a subset of them.
    """
    scored = store.read(DASHBOARD_SCORES)
    with store.update() as transaction:
        transaction.write_all(
            {
                RISK_SLICES: dashboard.risk_slices(scored),
                RISK_BY_CONTRACT: dashboard.risk_by_segment(scored),
                TOP_AT_RISK: dashboard.top_at_risk(
                    scored, limit_per_slice, dashboard.SLICERS
                ),
                EXPECTED_REVENUE: dashboard.expected_revenue_at_risk(scored),
            }
        )
