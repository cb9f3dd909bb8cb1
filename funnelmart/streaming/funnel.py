"""Streaming jobs that track account-level funnel progress and handle out-of-order events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    date_add,
    datediff,
    explode,
    expr,
    last_day,
    lit,
    sequence,
    struct,
    when,
)

from funnelmart.domain import ACCOUNT_KEY, CLICK, CONVERSIONS, FUNNEL
from funnelmart.functions.dates import month_start
from funnelmart.functions.events import is_conversion, is_type
from funnelmart.functions.numbers import count_where
from funnelmart.operators import filters
from funnelmart.operators.peers import day_range_window
from funnelmart.sinks import keyed
from funnelmart.sinks.table import Layout
from funnelmart.sinks.warehouse import MART, STATE, Warehouse
from funnelmart.staging import stage_events
from funnelmart.streaming.job import (
    BATCH_ID,
    StreamJob,
    append_batch,
    merge_batch,
    make_versioned_layout,
)

TOUCHPOINT_KEY = (*ACCOUNT_KEY, "campaign_id")


class AccountStage(StreamJob):
    """Tracks each account's highest funnel stage, that stage's date and campaign, and its activity.

    Each event maps to a partial account summary, and summaries can be merged in any order. A batch
    writes new row versions only for the accounts it contains.
    """

    name = "account_stage"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.table = warehouse.table(
            MART, "account_stage", make_versioned_layout(*ACCOUNT_KEY)
        )

    def prepare(self, raw: DataFrame) -> DataFrame:
        events = filters.filter_dated(stage_events(raw)).filter(
            col("event_type").isin(*FUNNEL)
        )
        return events.select(
            *ACCOUNT_KEY,
            col("event_type").alias("stage"),
            col("event_date").alias("stage_date"),
            col("campaign_id").alias("stage_campaign_id"),
            col("event_date").alias("last_event_date"),
            lit(1).cast("long").alias("event_count"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        merge_batch(self.table, batch, self._combine, batch_id)

    def result(self) -> DataFrame:
        return self.table.publish()

    def _combine(self, summaries: DataFrame) -> DataFrame:
        stage_columns = ("stage", "stage_date", "stage_campaign_id")
        descending_stage_rank = -array_position(lit(list(FUNNEL)), col("stage"))
        return (
            summaries.groupBy(*ACCOUNT_KEY)
            .agg(
                F.min(struct(descending_stage_rank, *stage_columns)).alias("reached"),
                F.max("last_event_date").alias("last_event_date"),
                F.sum("event_count").alias("event_count"),
            )
            .select(
                *ACCOUNT_KEY,
                *(f"reached.{name}" for name in stage_columns),
                "last_event_date",
                "event_count",
            )
        )


class ClickToConversion(StreamJob):
    """Matches each day's conversions with the account's recent clicks on the same campaign.

    Clicks and conversions are aggregated by day rather than joined row by row. Each batch appends
    its daily counts, then recomputes matches for the affected touchpoints and months, so clicks
    and conversions can arrive in any order.
    """

    name = "click_to_conversion"

    def __init__(self, warehouse: Warehouse, window_days: int = 30):
        super().__init__(warehouse)
        self.window_days = window_days
        self.tallies = warehouse.table(
            STATE, "daily_touches", Layout(("month", BATCH_ID))
        )
        self.table = warehouse.table(
            MART, self.name, make_versioned_layout(*TOUCHPOINT_KEY, "conversion_date")
        )

    def prepare(self, raw: DataFrame) -> DataFrame:
        events = filters.filter_dated(stage_events(raw)).select(
            *TOUCHPOINT_KEY, "event_date", "event_type"
        )
        return events.filter(col("event_type").isin(CLICK, *CONVERSIONS))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        daily_counts = batch.groupBy(
            *TOUCHPOINT_KEY, "event_date", month_start("event_date").alias("month")
        ).agg(
            count_where(is_type(CLICK)).alias("clicks"),
            count_where(is_conversion()).alias("conversions"),
        )
        append_batch(self.tallies, daily_counts, batch_id)
        append_batch(self.table, self._matches(batch_id).drop("month"), batch_id)

    def result(self) -> DataFrame:
        return self.table.publish()

    def _matches(self, batch_id: int) -> DataFrame:
        """Recompute matches for every conversion that the batch's daily counts can affect."""
        all_counts = self.tallies.read()
        if batch_id == 0:
            return self._match(all_counts)
        batch_counts = all_counts.filter(col(BATCH_ID) == batch_id)
        # New events affect conversions up to window_days later, and recomputing those needs older clicks.
        affected_months = _expand_months(
            batch_counts.select("month").distinct(), 0, self.window_days
        )
        lookback_filter = self.tallies.partitions_of(
            _expand_months(affected_months, -self.window_days, 0)
        )
        relevant_counts = (
            all_counts.filter(lookback_filter)
            .join(batch_counts, list(TOUCHPOINT_KEY), "left_semi")
            .drop(BATCH_ID)
        )
        daily_counts = keyed.sum_by_key([*TOUCHPOINT_KEY, "event_date", "month"])(
            relevant_counts
        )
        return self._match(daily_counts).filter(
            self.tallies.partitions_of(affected_months)
        )

    def _match(self, daily_counts: DataFrame) -> DataFrame:
        lookback_window = day_range_window(
            TOUCHPOINT_KEY, "event_date", -self.window_days, 0
        )
        click_date = when(col("clicks") > 0, col("event_date"))
        return (
            daily_counts.select(
                *TOUCHPOINT_KEY,
                col("event_date").alias("conversion_date"),
                "conversions",
                F.sum("clicks").over(lookback_window).alias("matched_clicks"),
                F.max(click_date).over(lookback_window).alias("last_click_date"),
                "month",
            )
            .filter((col("conversions") > 0) & (col("matched_clicks") > 0))
            .withColumn(
                "days_since_click", datediff("conversion_date", "last_click_date")
            )
        )


def _expand_months(
    months: DataFrame, start_offset_days: int, end_offset_days: int
) -> DataFrame:
    """Offset each month's first and last day, and return the months that the range overlaps."""
    start_month = month_start(date_add("month", start_offset_days))
    end_date = date_add(last_day("month"), end_offset_days)
    month_sequence = sequence(start_month, end_date, expr("INTERVAL 1 MONTH"))
    return months.select(explode(month_sequence).alias("month"))
