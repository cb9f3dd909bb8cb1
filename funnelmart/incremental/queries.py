"""Queries that replay incremental runs over a directory of Parquet sources.

Events include their load timestamp, so a refresh strategy can be tested on historical data before
it is used in production. Each replay simulates an initial load as of an earlier date, in a new
warehouse under the shared checkpoint directory, and then runs again on all events.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession

from funnelmart.domain import REPORTING_DATE
from funnelmart.functions.casts import conform_to_schema
from funnelmart.functions.dates import month_start, shift_month
from funnelmart.functions.events import conversion_revenue, is_conversion
from funnelmart.functions.numbers import as_double, count_where, sum_money
from funnelmart.incremental import audit, latest_events, trend
from funnelmart.incremental.spend import DailySpend
from funnelmart.marts.engagement import TREND_KEY, monthly_events
from funnelmart.operators import filters
from funnelmart.schemas import SPEND_DELIVERIES
from funnelmart.sinks import Table, Warehouse, keyed
from funnelmart.sources.catalog import Sources
from funnelmart.sources.queries import ad_spend_exports, raw_events
from funnelmart.staging import stage_arrivals, stage_events

FIRST_RUN = date(2026, 2, 15)
LATE_EXPORT_MONTH = date(2026, 1, 1)


def trend_incremental(
    spark: SparkSession, data_dir: str, first_run: date = FIRST_RUN
) -> DataFrame:
    """Refresh the trend, carrying each account's previous-month count across the cutoff."""
    events_df, table = _simulate_first_run(spark, data_dir, first_run)
    trend.refresh_trend(events_df, table)
    return table.publish()


def trend_incremental_windowed(
    spark: SparkSession, data_dir: str, first_run: date = FIRST_RUN
) -> DataFrame:
    """Refresh the trend, resetting previous-month values at the cutoff."""
    events_df, table = _simulate_first_run(spark, data_dir, first_run)
    trend.refresh_trend(events_df, table, carry_previous=False)
    return table.publish()


def trend_guarded_lookback(
    spark: SparkSession,
    data_dir: str,
    first_run: date = date(2026, 1, 24),
    second_run: date = date(2026, 1, 31),
    run_date: date = REPORTING_DATE,
) -> DataFrame:
    """Refresh the trend twice, preventing events dated after each run from moving its cutoff."""
    events_df, table = _simulate_first_run(spark, data_dir, first_run)
    second_run_df = filters.filter_loaded_before(
        raw_events(spark, data_dir), second_run + timedelta(days=1)
    )
    trend.refresh_trend(stage_events(second_run_df), table, run_date=second_run)
    trend.refresh_trend(events_df, table, run_date=run_date)
    return table.publish()


def trend_merge(
    spark: SparkSession, data_dir: str, first_run: date = FIRST_RUN
) -> DataFrame:
    """Merge into the trend and return the inserted, updated and unchanged rows."""
    events_df, table = _simulate_first_run(spark, data_dir, first_run)
    return trend.merge_trend(events_df, table)


def trend_schema_sync(
    spark: SparkSession, data_dir: str, first_run: date = FIRST_RUN
) -> DataFrame:
    """Refresh the trend, replacing the month-over-month change with a conversion count.

    The batch also casts the previous-month count to double. The whole table adopts its columns.
    """
    events_df, table = _simulate_first_run(spark, data_dir, first_run)
    stored_df = table.read()
    conversions = count_where(is_conversion()).alias("conversion_events")
    cutoff = trend.lookback_cutoff(stored_df)
    batch_df = trend.lookback_batch(
        events_df, stored_df, cutoff, measures=[conversions]
    ).select(
        *TREND_KEY,
        "total_events",
        as_double("prev_month_events").alias("prev_month_events"),
        "conversion_events",
    )
    keyed.upsert(table, batch_df, TREND_KEY)
    return table.publish()


def trend_with_revenue(
    spark: SparkSession, data_dir: str, first_run: date = FIRST_RUN
) -> DataFrame:
    """Refresh the trend, adding a revenue column that is null for older rows."""
    events_df, table = _simulate_first_run(spark, data_dir, first_run)
    revenue = sum_money(conversion_revenue()).alias("conversion_revenue")
    trend.refresh_trend(events_df, table, measures=[revenue])
    return table.publish()


def trend_rebuilt_months(
    spark: SparkSession, data_dir: str, first_run: date = FIRST_RUN
) -> DataFrame:
    """Refresh the trend by overwriting partitions from the first run's month onward."""
    events_df, table = _simulate_first_run(spark, data_dir, first_run)
    trend.rebuild_months(events_df, table, first_run.replace(day=1))
    return table.publish()


def trend_backfill(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2025, 1, 1),
    last_month: date = date(2025, 9, 1),
    first_run: date = FIRST_RUN,
) -> DataFrame:
    """Backfill a range of months in the trend and update the later rows that depend on them."""
    events_df, table = _simulate_first_run(spark, data_dir, first_run)
    trend.backfill_trend(events_df, table, first_month, last_month)
    return table.publish()


def trend_drift_audit(
    spark: SparkSession, data_dir: str, first_run: date = FIRST_RUN
) -> DataFrame:
    """Return the differences between the incrementally refreshed trend and a full refresh."""
    events_df, table = _simulate_first_run(spark, data_dir, first_run)
    trend.refresh_trend(events_df, table)
    return audit.trend_drift(table.read(), events_df)


def lookback_events(
    spark: SparkSession, data_dir: str, first_run: date = FIRST_RUN
) -> DataFrame:
    """Return the events in the second run's lookback window."""
    events_df, table = _simulate_first_run(spark, data_dir, first_run)
    return filters.filter_since(events_df, trend.lookback_cutoff(table.read()))


def next_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month of a trend built from all events, and its next refresh cutoff."""
    return trend.lookback_window(
        monthly_events(stage_events(raw_events(spark, data_dir)))
    )


def client_lookbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next refresh cutoff computed separately for each client.

    The latest cutoff applies globally, so one client's future-dated events shorten every lookback.
    """
    monthly_df = monthly_events(stage_events(raw_events(spark, data_dir)))
    return trend.lookback_window(monthly_df, by=["client_id"])


def stored_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full trend, partitioned by month and clustered by account, and read it back."""
    table = trend.trend_table(Warehouse.scratch(spark))
    trend.refresh_trend(stage_events(raw_events(spark, data_dir)), table)
    return table.publish()


def trend_partitioned_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, client and event counts for each monthly partition of the stored trend."""
    return audit.summarise_months(stored_trend(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each client's events by arrival delay in calendar months."""
    return audit.late_arrival_profile(stage_arrivals(raw_events(spark, data_dir)))


def upsert_latest_events(
    spark: SparkSession, data_dir: str, first_run: date = FIRST_RUN
) -> DataFrame:
    """Upsert events in two batches split at ``first_run`` and return the latest version of each."""
    raw_df = raw_events(spark, data_dir)
    table = latest_events.latest_events_table(Warehouse.scratch(spark))
    for batch_df in (
        filters.filter_loaded_before(raw_df, first_run),
        filters.filter_loaded_since(raw_df, first_run),
    ):
        latest_events.upsert_latest_events(stage_arrivals(batch_df), table)
    return table.publish().drop(latest_events.PARTITION_COLUMN)


def daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net spend per campaign and day from a full load, partitioned by month."""
    return _run_spend_loads(spark, ad_spend_exports(spark, data_dir)).result()


def daily_spend_with_late_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh net daily spend, detecting late and new exports in the full input."""
    exports_df = ad_spend_exports(spark, data_dir)
    return _run_spend_loads(
        spark, exports_df.filter(_is_on_time()), exports_df
    ).result()


def daily_spend_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net daily spend after three loads: on-time exports, the rest, and all redeliveries."""
    exports_df = ad_spend_exports(spark, data_dir)
    on_time = _is_on_time()
    batches = (
        exports_df.filter(on_time),
        exports_df.filter(~on_time),
        _read_redeliveries(spark, data_dir),
    )
    return _run_spend_loads(spark, *batches).result()


def spend_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days added, changed, removed or unchanged by redeliveries, with prior amounts."""
    job = _run_spend_loads(spark, ad_spend_exports(spark, data_dir))
    return job.merge(_read_redeliveries(spark, data_dir))


def _is_on_time() -> Column:
    """Match exports from closed months, excluding the month the agency delivered late."""
    month = month_start("export_date")
    return (month < shift_month(REPORTING_DATE, 0)) & (month != LATE_EXPORT_MONTH)


def _read_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_to_schema(
        Sources.in_folder(spark, data_dir).table("ad_spend_redeliveries"),
        SPEND_DELIVERIES,
    )


def _run_spend_loads(spark: SparkSession, *batches: DataFrame) -> DailySpend:
    job = DailySpend(Warehouse.scratch(spark))
    for batch_df in batches:
        job.refresh(batch_df)
    return job


def _simulate_first_run(
    spark: SparkSession, data_dir: str, run_date: date
) -> tuple[DataFrame, Table]:
    """Return all staged events and a trend table built from those loaded before ``run_date``."""
    raw_df = raw_events(spark, data_dir)
    table = trend.trend_table(Warehouse.scratch(spark))
    trend.refresh_trend(
        stage_events(filters.filter_loaded_before(raw_df, run_date)), table
    )
    return stage_events(raw_df), table
