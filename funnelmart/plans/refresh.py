"""The main job: stage the sources and publish the marts."""

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from funnelmart.domain import LOOKBACK_MONTHS, REPORTING_START
from funnelmart.functions.numbers import sum_money
from funnelmart.incremental.trend import TREND, refresh_trend
from funnelmart.marts.accounts import top_accounts
from funnelmart.marts.budget import budget_vs_actual
from funnelmart.marts.campaigns import efficient_campaigns
from funnelmart.marts.channels import top_channels
from funnelmart.marts.engagement import TREND_LAYOUT, engagement_trend
from funnelmart.operators.unions import with_labels, union_all
from funnelmart.sinks.table import Layout, Table
from funnelmart.sinks.warehouse import MART, Warehouse
from funnelmart.sources.catalog import Sources
from funnelmart.staging.models import Staging
from funnelmart.threads import run_concurrently

FULL_TREND = "account_engagement_trend_no_incremental"


@dataclass(frozen=True)
class Parameters:
    """Configuration for a refresh run.

    Attributes:
        run_date: The as-of date for the channel ranking; None means today.
        start_date: The first date included in the account ranking.
        lookback_months: The incremental trend's lookback window for late-arriving events.
        full_refresh: Whether to rebuild the incremental trend from all events.
        guard_lookback: Whether to prevent events dated after the run date from advancing the
            incremental trend's cutoff.
    """

    run_date: date | None = None
    start_date: date = REPORTING_START
    lookback_months: int = LOOKBACK_MONTHS
    full_refresh: bool = False
    guard_lookback: bool = False


@dataclass(frozen=True)
class Mart:
    """A mart definition: its staging inputs, write function, control total column and layout."""

    inputs: tuple[str, ...]
    write: Callable[[Table, Staging, Parameters], None]
    control_column: str
    layout: Layout = Layout()


def _write_top_channels(table: Table, staged: Staging, parameters: Parameters) -> None:
    table.replace(top_channels(staged.events, staged.campaigns, parameters.run_date))


def _write_trend(table: Table, staged: Staging, parameters: Parameters) -> None:
    refresh_trend(
        staged.events,
        table,
        months=parameters.lookback_months,
        run_date=(
            (parameters.run_date or date.today()) if parameters.guard_lookback else None
        ),
        full_refresh=parameters.full_refresh,
    )


def _write_full_trend(table: Table, staged: Staging, _: Parameters) -> None:
    table.replace(engagement_trend(staged.events))


def _write_efficient_campaigns(table: Table, staged: Staging, _: Parameters) -> None:
    table.replace(efficient_campaigns(staged.events, staged.campaigns))


def _write_top_accounts(table: Table, staged: Staging, parameters: Parameters) -> None:
    table.replace(top_accounts(staged.events, staged.accounts, parameters.start_date))


def _write_budget_vs_actual(table: Table, staged: Staging, _: Parameters) -> None:
    table.replace(budget_vs_actual(staged.campaigns, staged.ad_spend))


MARTS = {
    "top_channels_per_client": Mart(
        ("stage_events", "stage_campaigns"),
        _write_top_channels,
        "total_revenue_influenced",
    ),
    TREND: Mart(("stage_events",), _write_trend, "total_events", TREND_LAYOUT),
    FULL_TREND: Mart(("stage_events",), _write_full_trend, "total_events"),
    "efficient_campaigns": Mart(
        ("stage_events", "stage_campaigns"),
        _write_efficient_campaigns,
        "meetings_booked",
    ),
    "top_accounts": Mart(
        ("stage_events", "stage_accounts"),
        _write_top_accounts,
        "total_revenue_influenced",
    ),
    "budget_vs_actual": Mart(
        ("stage_campaigns", "stage_ad_spend"),
        _write_budget_vs_actual,
        "total_actual_spend",
    ),
}

# Not every deployment receives spend exports, so the budget mart is built only on request.
CORE_MARTS = tuple(
    name for name, mart in MARTS.items() if "stage_ad_spend" not in mart.inputs
)


def refresh_marts(
    sources: Sources,
    warehouse: Warehouse,
    parameters: Parameters = Parameters(),
    only: Collection[str] = CORE_MARTS,
) -> list[str]:
    """Publish the required staging views, then the selected marts, and return the mart names.

    Other marts are left unchanged, and unused sources are not read. Every table is either fully
    written or completed on the next run, so an interrupted run can be safely retried.
    """
    unknown = [name for name in only if name not in MARTS]
    if unknown:
        raise ValueError(
            f"There are no marts named {unknown}; choose from {list(MARTS)}."
        )
    tables = {name: warehouse.table(MART, name, MARTS[name].layout) for name in only}
    staged = Staging(sources)
    for model in sorted({model for name in tables for model in MARTS[name].inputs}):
        staged.publish(model)

    # On a full build both trend marts have identical rows, so one is copied from the other.
    should_copy_trend = {TREND, FULL_TREND} <= tables.keys() and (
        parameters.full_refresh or not tables[TREND].exists()
    )

    def publish_mart(name: str) -> None:
        MARTS[name].write(tables[name], staged, parameters)
        published_df = tables[name].publish()
        if should_copy_trend and name == FULL_TREND:
            tables[TREND].replace(published_df)
            tables[TREND].publish()

    marts_to_compute = [
        name for name in tables if not (should_copy_trend and name == TREND)
    ]
    run_concurrently(warehouse.spark, publish_mart, marts_to_compute)
    return list(tables)


def control_totals(
    warehouse: Warehouse, marts: Iterable[str] = CORE_MARTS
) -> DataFrame:
    """Return each stored mart's row count and control total, for reconciling runs."""
    return union_all(
        with_labels(
            warehouse.table(MART, name)
            .snapshot()
            .agg(
                count("*").alias("row_count"),
                sum_money(MARTS[name].control_column).alias("control_total"),
            ),
            mart=name,
        )
        for name in marts
    )
