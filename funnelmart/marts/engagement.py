"""Month-over-month trends in event volume per account."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from funnelmart.domain import ACCOUNT_KEY
from funnelmart.functions.dates import month_start, calendar_months_between, shift_month
from funnelmart.functions.numbers import count_where, sum_money
from funnelmart.operators import filters
from funnelmart.operators.peers import time_ordered_window, with_lag
from funnelmart.sinks.table import Layout

TREND_KEY = (*ACCOUNT_KEY, "event_month")
TREND_LAYOUT = Layout(partition_by=("event_month",), cluster_by=ACCOUNT_KEY)


def monthly_events(events: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate event counts and any extra measures by account and month.

    Undated events are grouped under a null month.
    """
    return events.groupBy(
        *ACCOUNT_KEY, month_start("event_date").alias("event_month")
    ).agg(count("*").alias("total_events"), *measures)


def with_previous_month(monthly_df: DataFrame) -> DataFrame:
    """Add ``prev_month_events``, the event count of the account's previous active month."""
    return with_lag(
        monthly_df, ACCOUNT_KEY, "event_month", "total_events", "prev_month_events"
    )


def with_change(monthly_df: DataFrame) -> DataFrame:
    """Add ``mom_change``, computed as ``total_events`` minus ``prev_month_events``."""
    return monthly_df.withColumn(
        "mom_change", col("total_events") - col("prev_month_events")
    )


def engagement_trend(events: DataFrame, *measures: Column) -> DataFrame:
    """Compare each active month with the account's previous active month, regardless of gaps."""
    return with_change(with_previous_month(monthly_events(events, *measures)))


def calendar_trend(events: DataFrame) -> DataFrame:
    """Compare each of an account's active months with the preceding calendar month.

    An inactive month counts as zero. The comparison is null for an account's first month and for
    its undated events.
    """
    window = time_ordered_window(ACCOUNT_KEY, "event_month")
    month_gap = calendar_months_between(lag("event_month").over(window), "event_month")
    prev_count = when(col("gap") == 1, col("prev_month_events")).when(col("gap") > 1, 0)
    lagged_df = with_previous_month(monthly_events(events)).withColumn("gap", month_gap)
    return with_change(
        lagged_df.withColumn("prev_month_events", prev_count).drop("gap")
    )


def dense_trend(events: DataFrame, start_date: date, run_date: date) -> DataFrame:
    """Return zero-filled monthly counts from an account's first event in the period to run date.

    ``moving_avg`` covers three months, and ``idle_months`` counts months since the last active
    one. Gaps are filled by exploding each active month, which avoids joining a calendar table.
    """
    window = time_ordered_window(ACCOUNT_KEY, "event_month")
    next_active = coalesce(
        lead("event_month").over(window), lit(shift_month(run_date, 1))
    )
    filled_df = (
        monthly_events(
            filters.filter_through(filters.filter_since(events, start_date), run_date)
        )
        .withColumn("span", calendar_months_between("event_month", next_active))
        .withColumn("idle_months", explode(sequence(lit(0), col("span") - 1)))
        .withColumns(
            {
                "event_month": add_months("event_month", "idle_months"),
                "total_events": when(col("idle_months") > 0, 0).otherwise(
                    col("total_events")
                ),
            }
        )
    )
    return with_change(with_previous_month(filled_df)).select(
        *TREND_KEY,
        "total_events",
        "mom_change",
        avg("total_events").over(window.rowsBetween(-2, 0)).alias("moving_avg"),
        "idle_months",
    )


def account_momentum(events: DataFrame, run_date: date) -> DataFrame:
    """Return momentum and revenue for accounts active in the three months up to the run date."""
    count_names = ("first_month_events", "second_month_events", "third_month_events")
    count_exprs = [
        count_where(
            month_start("event_date") == lit(shift_month(run_date, offset))
        ).alias(name)
        for offset, name in enumerate(count_names, start=-2)
    ]
    first, second, third = map(col, count_names)
    momentum = (
        when((first < second) & (second < third), "accelerating")
        .when((first >= second) & (second >= third) & (third < first), "dropping_off")
        .otherwise("mixed")
    )
    return (
        filters.filter_through(events, run_date)
        .groupBy(*ACCOUNT_KEY)
        .agg(*count_exprs, sum_money("revenue_influenced").alias("revenue_to_date"))
        .filter(first + second + third > 0)
        .select(
            *ACCOUNT_KEY, *count_names, momentum.alias("momentum"), "revenue_to_date"
        )
    )
