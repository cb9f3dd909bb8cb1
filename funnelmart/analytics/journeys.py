"""Account journey analytics: funnels, cohort retention, sessionization and conversion paths.

Events are pre-aggregated by day or month before an account's history is sorted, so the work per
account is bounded by the date range rather than the event count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    floor,
    lag,
    lit,
    median,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from funnelmart.domain import ACCOUNT_KEY, CLICK, FORM_FILL, FUNNEL, IMPRESSION, MEETING
from funnelmart.functions.dates import month_start, calendar_months_between
from funnelmart.functions.events import conversion_revenue, date_if_type, is_conversion
from funnelmart.functions.numbers import count_where, ratio, sum_money
from funnelmart.operators import filters
from funnelmart.operators.peers import group_window, time_ordered_window
from funnelmart.operators.reuse import repartition_for_reuse
from funnelmart.staging.dimensions import EVENT_CHANNELS, with_channel


def funnel_progress(events: DataFrame) -> DataFrame:
    """Return the date each funnel step was first reached, for every account with an impression.

    A step counts only if it occurs on or after the date of the previous step.
    """
    steps = {"click_date": CLICK, "form_date": FORM_FILL, "meeting_date": MEETING}
    step_dates = (
        filters.filter_dated(events)
        .filter(col("event_type").isin(*FUNNEL))
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.min(date_if_type(IMPRESSION)).alias("impression_date"),
            *(
                collect_set(date_if_type(step)).alias(name)
                for name, step in steps.items()
            ),
        )
        .filter(col("impression_date").isNotNull())
    )
    date_cols = ["impression_date", *steps]
    for previous_col, step_col in zip(date_cols, steps):
        step_dates = step_dates.withColumn(
            step_col, _first_on_or_after(step_col, previous_col)
        )
    return step_dates.withColumns(
        {
            "steps_reached": size(array_compact(array(*date_cols))),
            "days_to_meeting": datediff("meeting_date", "impression_date"),
        }
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute monthly account retention per client, with cohorts based on first active month."""
    months = filters.filter_dated(events).select(
        *ACCOUNT_KEY, month_start("event_date").alias("month")
    )
    cohort_key = ("client_id", "cohort_month")
    return (
        months.distinct()
        .withColumn("cohort_month", F.min("month").over(group_window(ACCOUNT_KEY)))
        .groupBy(
            *cohort_key,
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(count("*").alias("active_accounts"))
        # Every account is active in its cohort's first month, so the maximum is the cohort size.
        .withColumn(
            "cohort_accounts", F.max("active_accounts").over(group_window(cohort_key))
        )
        .withColumn("retention", ratio("active_accounts", "cohort_accounts"))
    )


def buying_journeys(events: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Sessionize each account's events into journeys, splitting on gaps over ``max_gap_days``.

    Dates are grouped into buckets too short to contain such a gap, so a bucket never spans two
    journeys and only the buckets need to be sorted.
    """
    date_bucket = floor(unix_date("event_date") / (max_gap_days + 1)).alias("block")
    touches = (
        filters.filter_dated(events)
        .groupBy(*ACCOUNT_KEY, date_bucket, "campaign_id")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            count("*").alias("events"),
            count_where(is_conversion()).alias("conversions"),
            F.sum(conversion_revenue()).alias("revenue"),
        )
    )
    account_bucket_key = ["account_id", "client_id", "block"]
    touches = repartition_for_reuse(touches, account_bucket_key)
    date_bounds = F.min("first_date").alias("first_date"), F.max("last_date").alias(
        "last_date"
    )
    bucket_window = time_ordered_window(ACCOUNT_KEY, "block")
    is_new_journey = (
        datediff("first_date", lag("last_date").over(bucket_window)) > max_gap_days
    )
    journey_no = (count_where(col("resumes")).over(bucket_window) + 1).cast("int")
    bucket_journeys = (
        touches.groupBy(*ACCOUNT_KEY, "block")
        .agg(*date_bounds)
        .withColumn("resumes", is_new_journey)
        .select(*ACCOUNT_KEY, "block", journey_no.alias("journey_no"))
    )
    return (
        touches.join(bucket_journeys, account_bucket_key, "left")
        .groupBy(*ACCOUNT_KEY, "journey_no")
        .agg(
            *date_bounds,
            F.sum("events").alias("event_count"),
            count_distinct("campaign_id").alias("campaign_count"),
            F.sum("conversions").alias("conversions"),
            sum_money("revenue").alias("conversion_revenue"),
        )
    )


def paths_to_meeting(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute the account count and median days to first meeting per client and channel path.

    Channels are ordered by first touch. Durations are whole days, so the exact median keeps only
    one counter per distinct duration.
    """
    first_touches = (
        struct(
            F.min(when(col("channel") == channel, col("event_date"))).alias("day"),
            lit(channel).alias("channel"),
        )
        for channel in EVENT_CHANNELS
    )
    accounts = (
        with_channel(filters.filter_dated(events), campaigns)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            array(*first_touches).alias("first_seen"),
            F.min("event_date").alias("first_date"),
            F.min(date_if_type(MEETING)).alias("meeting_date"),
        )
        .filter(col("meeting_date").isNotNull())
    )
    steps = sort_array(
        F.filter("first_seen", lambda touch: touch.day <= col("meeting_date"))
    )
    channel_path = array_join(steps.channel, ">").alias("channel_path")
    return accounts.groupBy("client_id", channel_path).agg(
        count("*").alias("account_count"),
        median(datediff("meeting_date", "first_date")).alias("median_days"),
    )


def _first_on_or_after(dates_col: str, min_date_col: str) -> Column:
    return array_min(F.filter(dates_col, lambda day: day >= col(min_date_col)))
