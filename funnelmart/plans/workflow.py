"""End-to-end workflow: load delivered files, build the marts and run data-quality checks."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from funnelmart.plans.refresh import Parameters, refresh_marts
from funnelmart.quality.checks import Check, CheckReport, run_checks
from funnelmart.quality.suite import DECLARED_CHECKS, make_model_resolver
from funnelmart.sinks.warehouse import Warehouse
from funnelmart.sources.catalog import Sources
from funnelmart.sources.csv_lines import load_lines
from funnelmart.threads import run_concurrently


def check_warehouse(
    sources: Sources,
    warehouse: Warehouse,
    checks: Sequence[Check] = DECLARED_CHECKS,
    only: Collection[str] | None = None,
) -> CheckReport:
    """Run checks on the sources, their staging models and the stored marts."""
    return run_checks(make_model_resolver(sources, warehouse), checks, only)


def load_build_and_check(
    lines_by_feed: Mapping[str, DataFrame],
    warehouse: Warehouse,
    parameters: Parameters = Parameters(),
) -> CheckReport:
    """Load delivered CSV lines, publish the marts built from them, and run the declared checks.

    Checks run after publishing, so failures are reported but do not block it. Each step
    overwrites its own output, so an interrupted run can be recovered by rerunning it.
    """

    def load_feed(feed: str) -> None:
        load_lines(lines_by_feed[feed], feed, warehouse)

    run_concurrently(warehouse.spark, load_feed, lines_by_feed)
    sources = Sources.in_warehouse(warehouse)
    refresh_marts(sources, warehouse, parameters)
    return check_warehouse(sources, warehouse)
