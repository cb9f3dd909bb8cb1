"""Audit the incremental trend for drift and lookback window coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from funnelmart.domain import LOOKBACK_MONTHS
from funnelmart.functions.events import months_late
from funnelmart.functions.numbers import ratio
from funnelmart.marts.engagement import TREND_KEY, engagement_trend
from funnelmart.operators.peers import time_ordered_window


def trend_drift(stored_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return the keys where the stored trend differs from a full refresh.

    ``drift`` is ``missing`` if the key is not stored, ``stale`` if it no longer has events,
    ``count`` if its event count differs, and ``previous`` if only the prior month's count differs.
    """
    combined_df = _prefix_trend_columns(stored_df, "stored").unionByName(
        _prefix_trend_columns(engagement_trend(events_df), "full"),
        allowMissingColumns=True,
    )
    metric_cols = ("stored_events", "full_events", "stored_prev", "full_prev")
    stored_events, full_events, stored_prev, full_prev = map(col, metric_cols)
    drift = (
        when(stored_events.isNull(), "missing")
        .when(full_events.isNull(), "stale")
        .when(stored_events != full_events, "count")
        .when(~stored_prev.eqNullSafe(full_prev), "previous")
    )
    return (
        combined_df.groupBy(*TREND_KEY)
        .agg(*(F.max(name).alias(name) for name in metric_cols))
        .select(*TREND_KEY, drift.alias("drift"), *metric_cols)
        .filter(col("drift").isNotNull())
    )


def late_arrival_profile(
    arrivals_df: DataFrame, lookback_months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Count each client's events by arrival delay in calendar months.

    ``cumulative_share`` is the share of dated events covered by a lookback of that length.
    """
    delay = col("months_late")
    dated_event_count = F.sum(when(delay.isNotNull(), col("event_count")))
    cumulative_share = ratio(
        dated_event_count.over(time_ordered_window(["client_id"], "months_late")),
        dated_event_count.over(Window.partitionBy("client_id")),
    )
    return (
        arrivals_df.groupBy("client_id", months_late().alias("months_late"))
        .agg(count("*").alias("event_count"))
        .withColumn("cumulative_share", when(delay.isNotNull(), cumulative_share))
        .withColumn("beyond_lookback", delay > lookback_months)
    )


def summarise_months(trend_df: DataFrame) -> DataFrame:
    """Return the row count, distinct client count and event total for each month of a trend."""
    return trend_df.groupBy("event_month").agg(
        count("*").alias("row_count"),
        count_distinct("client_id").alias("client_count"),
        F.sum("total_events").alias("total_events"),
    )


def _prefix_trend_columns(trend_df: DataFrame, prefix: str) -> DataFrame:
    return trend_df.select(
        *TREND_KEY,
        col("total_events").alias(f"{prefix}_events"),
        col("prev_month_events").alias(f"{prefix}_prev"),
    )
