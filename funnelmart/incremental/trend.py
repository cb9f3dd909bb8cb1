"""Incremental refresh of the engagement trend over a lookback window.

Each run recomputes the latest stored month, the months just before it and anything newer, to pick
up late-arriving events. Older arrivals need :func:`backfill_trend` or a full refresh. The
watermark is derived from the table itself, so reruns and restarts are idempotent.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    lag,
    lit,
    max_by,
    min_by,
)

from funnelmart.domain import ACCOUNT_KEY, LOOKBACK_MONTHS
from funnelmart.functions.dates import shift_month
from funnelmart.marts.engagement import (
    TREND_KEY,
    TREND_LAYOUT,
    engagement_trend,
    monthly_events,
    with_change,
    with_previous_month,
)
from funnelmart.operators import filters
from funnelmart.operators.joins import find_unmatched
from funnelmart.operators.peers import group_window
from funnelmart.operators.sieve import prefilter_by_keys
from funnelmart.sinks import keyed
from funnelmart.sinks.table import Table
from funnelmart.sinks.warehouse import MART, Warehouse

TREND = "account_engagement_trend"

# Fallback cutoff for a table that exists but has no dated rows.
EARLIEST_CUTOFF = date(1900, 1, 1)


def trend_table(warehouse: Warehouse, name: str = TREND) -> Table:
    """Return a trend table, partitioned by month and clustered by client and account."""
    return warehouse.table(MART, name, TREND_LAYOUT)


def lookback_window(
    stored: DataFrame, months: int = LOOKBACK_MONTHS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the trend's ``latest_month`` and resulting ``cutoff_month``, optionally per group."""
    cutoff = coalesce(add_months("latest_month", -months), lit(EARLIEST_CUTOFF))
    watermarks = stored.groupBy(*by).agg(F.max("event_month").alias("latest_month"))
    return watermarks.withColumn("cutoff_month", cutoff)


def lookback_cutoff(stored: DataFrame, months: int = LOOKBACK_MONTHS) -> date:
    """Return the first date to recompute, as a literal that can prune the events scan."""
    return lookback_window(stored, months).first()["cutoff_month"]


def lookback_batch(
    events: DataFrame,
    stored: DataFrame,
    cutoff: date,
    *,
    carry_previous: bool = True,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Compute trend rows, with any extra ``measures``, for events on or after the cutoff.

    An account's previous active month can be arbitrarily far before the cutoff, so it comes from
    the stored trend; old events are never read. With ``carry_previous=False`` each account's first
    recomputed month has no previous value, for compatibility with tables maintained that way.
    """
    counts = monthly_events(filters.filter_since(events, cutoff), *measures)
    if not carry_previous:
        return with_change(with_previous_month(counts))
    recent = stored.filter(col("event_month") >= cutoff)
    history = recent.unionByName(
        _carry_forward_counts(counts, stored, cutoff), allowMissingColumns=True
    )
    return (
        _merge_counts(counts, history)
        .filter("recounted")
        .drop("recounted", "stored_previous")
    )


def refresh_trend(
    events: DataFrame,
    table: Table,
    *,
    months: int = LOOKBACK_MONTHS,
    carry_previous: bool = True,
    measures: Sequence[Column] = (),
    run_date: date | None = None,
    full_refresh: bool = False,
) -> None:
    """Refresh the trend incrementally, or in full if it is missing or ``full_refresh`` is set.

    See :func:`lookback_batch` for ``carry_previous`` and ``measures``. If the measures have changed
    since the last run, the table schema evolves to match.

    A single far-future event would become the watermark and push the cutoff past all real arrivals.
    Pass ``run_date`` to ignore later months when computing the cutoff.
    """
    if full_refresh or not table.exists():
        table.replace(engagement_trend(events, *measures))
        return
    stored = table.read()
    stored_to_date = (
        stored if run_date is None else stored.filter(col("event_month") <= run_date)
    )
    cutoff = lookback_cutoff(stored_to_date, months)
    batch = lookback_batch(
        events, stored, cutoff, carry_previous=carry_previous, measures=measures
    )
    keyed.upsert(table, batch, TREND_KEY)


def merge_trend(
    events: DataFrame, table: Table, months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Merge recomputed rows into an existing trend and return each with its old count and action."""
    stored = table.read()
    batch = lookback_batch(events, stored, lookback_cutoff(stored, months))
    return keyed.merge(table, batch, TREND_KEY).select(
        *batch.columns, col("old.total_events").alias("old_total_events"), "action"
    )


def backfill_trend(
    events: DataFrame, table: Table, first_month: date, last_month: date
) -> None:
    """Recompute a range of months and update the later rows whose lag values depend on them."""
    first_day = shift_month(first_month, 0)
    end_exclusive = shift_month(last_month, 1)
    if first_day >= end_exclusive:
        raise ValueError(
            f"The range from {first_month} to {last_month} holds no month."
        )
    counts = monthly_events(
        filters.filter_before(filters.filter_since(events, first_day), end_exclusive)
    )
    history = prefilter_by_keys(table.read(), counts, ACCOUNT_KEY)
    keyed.upsert(table, restated_rows(counts, history), TREND_KEY)


def rebuild_months(
    events: DataFrame, table: Table, first_month: date, recompute_history: bool = False
) -> None:
    """Recompute and overwrite the monthly partitions from ``first_month`` onward.

    Unlike an upsert, this removes the rows of accounts whose events were deleted. Months with no
    remaining events are left untouched. Previous-month values come from the table, unless
    ``recompute_history`` is set, which matches a full refresh but scans the entire event history.
    """
    first_day = shift_month(first_month, 0)
    if recompute_history:
        batch = engagement_trend(filters.filter_dated(events)).filter(
            col("event_month") >= first_day
        )
    else:
        batch = recounted_months(events, table.read(), first_day)
    table.rewrite_partitions(batch)


def recounted_months(
    events: DataFrame, stored: DataFrame, first_day: date
) -> DataFrame:
    """Recompute the trend from a month's first day, seeding the lag from earlier stored months."""
    counts = monthly_events(filters.filter_since(events, first_day))
    with_lag = with_previous_month(
        counts.unionByName(_carry_forward_counts(counts, stored, first_day))
    )
    return with_change(with_lag).filter(col("event_month") >= first_day)


def restated_rows(counts: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows to upsert: the new monthly counts and any rows whose lag value changed."""
    previous_changed = ~col("prev_month_events").eqNullSafe(col("stored_previous"))
    updates = _merge_counts(counts, stored).filter(col("recounted") | previous_changed)
    return updates.drop("recounted", "stored_previous")


def _carry_forward_counts(
    counts: DataFrame, stored: DataFrame, cutoff: date
) -> DataFrame:
    """Carry each recomputed account's last pre-cutoff count forward to the month before the cutoff.

    An account's first stored row on or after the cutoff already holds that count. Older rows pass
    the scan filter only for accounts without one, such as those returning after inactivity.
    """
    month = col("event_month")
    month_before_cutoff = lit(shift_month(cutoff, -1)).alias("event_month")
    known_counts = (
        stored.filter(month >= cutoff)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            month_before_cutoff,
            min_by("prev_month_events", month).cast("long").alias("total_events"),
        )
        .filter(col("total_events").isNotNull())
    )
    unmatched_accounts = find_unmatched(counts, known_counts, ACCOUNT_KEY)
    older_counts = prefilter_by_keys(
        stored.filter(month < cutoff).select(known_counts.columns),
        unmatched_accounts,
        ACCOUNT_KEY,
    )
    latest_count = max_by("total_events", month).alias("total_events")
    return (
        known_counts.unionByName(older_counts)
        .groupBy(*ACCOUNT_KEY)
        .agg(month_before_cutoff, latest_count)
    )


def _merge_counts(counts: DataFrame, stored: DataFrame) -> DataFrame:
    """Replace stored counts with new ones and recompute the lag columns in a single shuffle."""
    history = stored.select(
        *TREND_KEY,
        "total_events",
        col("prev_month_events").alias("stored_previous"),
        lit(False).alias("recounted"),
    )
    combined = counts.withColumn("recounted", lit(True)).unionByName(
        history, allowMissingColumns=True
    )
    account_window = group_window(ACCOUNT_KEY).orderBy(
        asc_nulls_last("event_month"), desc("recounted")
    )
    follows_recount = lag("recounted", default=False).over(account_window)
    is_same_month = (
        lag("event_month").over(account_window).eqNullSafe(col("event_month"))
    )
    deduplicated = combined.withColumn(
        "replaced", follows_recount & is_same_month
    ).filter(~col("replaced"))
    return with_change(with_previous_month(deduplicated.drop("replaced")))
