"""Streaming jobs that maintain event counts and revenue rankings."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from funnelmart.domain import ACCOUNT_KEY, CHANNEL_KEY, LOOKBACK_MONTHS
from funnelmart.functions.dates import month_start
from funnelmart.functions.events import conversion_revenue, is_conversion, months_late
from funnelmart.functions.numbers import count_where, sum_money
from funnelmart.incremental.trend import restated_rows
from funnelmart.marts import channels
from funnelmart.marts.engagement import TREND_KEY, engagement_trend, monthly_events
from funnelmart.operators import filters
from funnelmart.operators.joins import null_safe_join
from funnelmart.scratch import workspace
from funnelmart.sinks import keyed
from funnelmart.sinks.table import Layout
from funnelmart.sinks.warehouse import MART, QUARANTINE, STATE, Warehouse
from funnelmart.staging import stage_arrivals, stage_events
from funnelmart.streaming.job import (
    BATCH_PARTITIONED_LAYOUT,
    StreamJob,
    append_batch,
    read_rows_before_batch,
    make_versioned_layout,
)


class EngagementTrend(StreamJob):
    """Maintains a monthly trend that matches a full refresh, no matter how late events arrive.

    A batch writes new versions only of the rows its events affect, and of the row following each.
    The job uses its own table, because a scheduled refresh would double-count events.
    """

    name = "engagement_trend"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.table = warehouse.table(
            MART, "live_engagement_trend", make_versioned_layout(*TREND_KEY)
        )

    def prepare(self, raw: DataFrame) -> DataFrame:
        return stage_events(raw).select(*ACCOUNT_KEY, "event_date")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            append_batch(self.table, engagement_trend(batch), batch_id)
            return
        with workspace(self.warehouse.spark, "batch") as scratch:
            batch_counts = scratch.written(monthly_events(batch))
            history = scratch.written(
                read_rows_before_batch(self.table, batch_id, batch_counts, ACCOUNT_KEY)
            )
            previous_counts = history.select(
                *TREND_KEY, col("total_events").alias("before")
            )
            total = col("total_events") + coalesce("before", lit(0))
            updated_counts = null_safe_join(
                batch_counts, previous_counts, TREND_KEY, "left"
            ).select(*TREND_KEY, total.alias("total_events"))
            append_batch(self.table, restated_rows(updated_counts, history), batch_id)

    def result(self) -> DataFrame:
        return self.table.publish()


class DailyEngagement(StreamJob):
    """Maintains daily totals per client and quarantines events arriving after the lookback window.

    Lateness is based on each row's own arrival time, so batch boundaries cannot affect the totals.
    """

    name = "daily_engagement"
    KEY = ("client_id", "event_date", "event_month")

    def __init__(self, warehouse: Warehouse, lookback_months: int = LOOKBACK_MONTHS):
        super().__init__(warehouse)
        self.lookback_months = lookback_months
        self.table = warehouse.table(MART, "daily_engagement", Layout(("event_month",)))
        self.late_events = warehouse.table(
            QUARANTINE, "late_events", BATCH_PARTITIONED_LAYOUT
        )

    def prepare(self, raw: DataFrame) -> DataFrame:
        return filters.filter_dated(stage_arrivals(raw))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_late = months_late() > self.lookback_months
        daily_groups = batch.withColumn(
            "event_month", month_start("event_date")
        ).groupBy(*self.KEY)
        totals = daily_groups.agg(
            count_where(~is_late).alias("event_count"),
            count_where(~is_late & is_conversion()).alias("conversions"),
            sum_money(when(~is_late, conversion_revenue())).alias("conversion_revenue"),
            count_where(is_late).alias("late_events"),
        )
        append_batch(self.late_events, batch.filter(is_late), batch_id)
        keyed.accumulate(self.table, totals, keyed.sum_by_key(self.KEY), batch_id)

    def result(self) -> DataFrame:
        return self.table.publish().drop("event_month")


class TopChannels(StreamJob):
    """Republishes each client's top three channels after every batch.

    Revenue is stored per channel and day. Without a fixed ``run_date`` the window slides with the
    current date, and expired days are dropped from both the state and the ranking.
    """

    name = "top_channels"
    static_inputs = ("stage_campaigns",)

    def __init__(
        self, warehouse: Warehouse, campaigns: DataFrame, run_date: date | None = None
    ):
        super().__init__(warehouse)
        self.campaigns = campaigns
        self.run_date = run_date
        self.daily_revenue = warehouse.table(STATE, "daily_channel_revenue")
        self.ranking = warehouse.table(MART, "live_top_channels")

    def prepare(self, raw: DataFrame) -> DataFrame:
        conversions = channels.recent_conversions(stage_events(raw), self.run_date)
        return conversions.select(
            "client_id", "campaign_id", "event_date", "revenue_influenced"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch_revenue = channels.channel_revenue(
            batch, self.campaigns, by=("client_id", "event_date")
        )
        keyed.accumulate(
            self.daily_revenue, batch_revenue, self._still_recent, batch_id
        )
        revenue = keyed.sum_by_key(CHANNEL_KEY)(
            self.daily_revenue.read().drop("event_date")
        )
        self.ranking.replace(channels.select_top_channels(revenue))

    def result(self) -> DataFrame:
        return self.ranking.publish()

    def _still_recent(self, daily_revenue: DataFrame) -> DataFrame:
        recent_revenue = filters.filter_trailing_days(
            daily_revenue, run_date=self.run_date
        )
        return keyed.sum_by_key([*CHANNEL_KEY, "event_date"])(recent_revenue)
