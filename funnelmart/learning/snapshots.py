"""Point-in-time account features and forward-looking labels, computed at the start of each month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    last_day,
    least,
    lit,
    when,
)

from funnelmart.domain import ACCOUNT_KEY, CAMPAIGN_KEY
from funnelmart.functions.dates import calendar_months_between, shift_month
from funnelmart.functions.events import funnel_counts
from funnelmart.functions.numbers import count_where, sum_where
from funnelmart.marts.engagement import monthly_events
from funnelmart.operators import filters
from funnelmart.operators.joins import null_safe_join
from funnelmart.operators.spreading import reduce_by_key
from funnelmart.staging.dimensions import get_campaign_plans, get_target_accounts


def past_month_starts(cutoff: date, count: int, every: int = 1) -> list[date]:
    """Return the cutoff (a month start) and ``count`` earlier ones, ``every`` months apart."""
    if cutoff.day != 1:
        raise ValueError(f"The cutoff must be the first day of a month, not {cutoff}.")
    return [shift_month(cutoff, -i * every) for i in range(count + 1)]


def with_as_of_dates(df: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Repeat each row for every date in a short list, adding the date as ``as_of``."""
    return df.withColumn("as_of", explode(lit(list(as_of_dates))))


def days_running(window_start: Column, window_end: Column) -> Column:
    """Count the days a campaign is active in ``[window_start, window_end)``."""
    overlap_end = least(date_add("end_date", 1), window_end)
    overlap_days = datediff(overlap_end, greatest("start_date", window_start))
    return when(col("start_date") <= col("end_date"), greatest(overlap_days, lit(0)))


def account_snapshots(
    events: DataFrame,
    accounts: DataFrame,
    campaigns: DataFrame,
    as_of_dates: Sequence[date],
    horizon_months: int,
) -> DataFrame:
    """Build one row per ``as_of`` date and account active in the preceding twelve months.

    The ``next_`` columns are labels over the horizon starting at ``as_of``; all other columns use
    only earlier events. Events on or after the latest date are excluded, so its labels are zero.
    """
    prior_events = filters.filter_before(events, max(as_of_dates))
    history = reduce_by_key(
        prior_events,
        ACCOUNT_KEY,
        lambda df: _account_activity_counts(df, as_of_dates, horizon_months),
    )
    enriched = history.join(get_target_accounts(accounts), list(ACCOUNT_KEY), "left")
    outlook = _campaign_outlook(campaigns, as_of_dates, horizon_months)
    return null_safe_join(enriched, outlook, ["client_id", "as_of"], "left")


def _account_activity_counts(
    events: DataFrame, as_of_dates: Sequence[date], horizon_months: int
) -> DataFrame:
    """Aggregate each account's activity before and after each ``as_of`` date."""
    in_last_week = datediff(last_day("event_date"), "event_date") < 7
    monthly_counts = monthly_events(
        events,
        *funnel_counts(),
        count_where(in_last_week).alias("closing_week_events"),
        F.max("event_date").alias("last_date"),
    )
    age = col("age")
    is_past = age >= 1
    in_horizon = age.between(1 - horizon_months, 0)
    return (
        with_as_of_dates(monthly_counts, as_of_dates)
        .withColumn("age", calendar_months_between("event_month", "as_of"))
        .groupBy(*ACCOUNT_KEY, "as_of")
        .agg(
            sum_where(age == 1, "total_events").alias("events_1m"),
            sum_where(age.between(1, 3), "total_events").alias("events_3m"),
            sum_where(age.between(1, 12), "total_events").alias("events_12m"),
            sum_where(age == 1, "closing_week_events").alias("events_7d"),
            sum_where(is_past, "total_events").alias("events_ever"),
            sum_where(is_past, "click_events").alias("clicks_ever"),
            sum_where(is_past, "form_fills").alias("forms_ever"),
            sum_where(is_past, "meetings").alias("meetings_ever"),
            count_where(age.between(1, 12)).alias("active_months"),
            F.max(age).alias("months_known"),
            datediff("as_of", F.max(when(is_past, col("last_date")))).alias(
                "days_silent"
            ),
            sum_where(in_horizon, "total_events").alias("next_events"),
            sum_where(in_horizon, "meetings").alias("next_meetings"),
        )
        .filter(col("events_12m") > 0)
    )


def _campaign_outlook(
    campaigns: DataFrame, as_of_dates: Sequence[date], horizon_months: int
) -> DataFrame:
    """Compute each client's mean active campaign count over the horizon and the prior 3 months."""

    def avg_active_campaigns(start_offset: int, end_offset: int) -> Column:
        window_start = add_months("as_of", start_offset)
        window_end = add_months("as_of", end_offset)
        return F.sum(
            days_running(window_start, window_end) / datediff(window_end, window_start)
        )

    return (
        with_as_of_dates(get_campaign_plans(campaigns, CAMPAIGN_KEY), as_of_dates)
        .groupBy("client_id", "as_of")
        .agg(
            avg_active_campaigns(0, horizon_months).alias("campaigns_ahead"),
            avg_active_campaigns(-3, 0).alias("campaigns_lately"),
        )
    )
