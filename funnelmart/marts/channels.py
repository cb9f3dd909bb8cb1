"""Per-client channel revenue, ranking and return-on-spend marts."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    date_add,
    explode,
    last_day,
    lit,
    when,
)

from funnelmart.domain import CHANNEL_KEY, TRAILING_DAYS
from funnelmart.functions.dates import month_start
from funnelmart.functions.events import is_meeting
from funnelmart.functions.numbers import count_where, ratio, sum_money
from funnelmart.operators import filters
from funnelmart.operators.ranking import descending_order, top_k
from funnelmart.staging.dimensions import get_campaign_owners

REVENUE_COLUMN = "total_revenue_influenced"


def channel_revenue(
    events: DataFrame, campaigns: DataFrame, by: Sequence[str] = ("client_id",)
) -> DataFrame:
    """Sum revenue per ``by`` group and channel. The total is null if no event has revenue.

    An event counts once per matching campaign row, or once under a null channel if unmatched.
    Both sides are pre-aggregated, so neither a skewed campaign id nor duplicate campaign rows
    increase the size of the join.
    """
    per_campaign = events.groupBy(*by, "campaign_id").agg(
        F.sum("revenue_influenced").alias("revenue")
    )
    channels = campaigns.groupBy("campaign_id", "channel").agg(
        count("*").alias("copies")
    )
    return (
        per_campaign.join(channels, "campaign_id", "left")
        .groupBy(*by, "channel")
        .agg(F.sum(col("revenue") * coalesce("copies", lit(1))).alias(REVENUE_COLUMN))
    )


def select_top_channels(
    revenue: DataFrame, by: Sequence[str] = ("client_id",), k: int = 3
) -> DataFrame:
    """Return the channels ranked in the top ``k`` of each group. Tied channels share a rank."""
    return top_k(
        revenue, by, descending_order(REVENUE_COLUMN), k, "channel_rank", ties=True
    )


def recent_conversions(
    events: DataFrame, run_date: date | None = None, window_days: int = TRAILING_DAYS
) -> DataFrame:
    """Return conversions in the trailing ranking window as of ``run_date`` (default: today)."""
    return filters.filter_conversions(
        filters.filter_trailing_days(events, window_days, run_date)
    )


def top_channels(
    events: DataFrame,
    campaigns: DataFrame,
    run_date: date | None = None,
    window_days: int = TRAILING_DAYS,
    k: int = 3,
) -> DataFrame:
    """Return each client's top ``k`` channels by recent conversion revenue, plus any ties."""
    conversions = recent_conversions(events, run_date, window_days)
    return select_top_channels(channel_revenue(conversions, campaigns), k=k)


def top_channels_history(
    events: DataFrame,
    campaigns: DataFrame,
    start_date: date,
    end_date: date,
    window_days: int = TRAILING_DAYS,
    k: int = 3,
) -> DataFrame:
    """Rank channels as of every month end in a date range, in a single pass over the events.

    Each conversion is exploded to the few month ends whose trailing window contains it.
    """
    in_range = filters.filter_through(
        filters.filter_since(events, start_date - timedelta(window_days)), end_date
    )
    max_as_of = date_add("event_date", window_days)
    month_ends = array(
        *(
            last_day(add_months("event_date", offset))
            for offset in range(window_days // 28 + 1)
        )
    )
    windowed_conversions = (
        filters.filter_conversions(in_range)
        .withColumn("as_of", explode(month_ends))
        .filter(
            (col("as_of") <= max_as_of) & col("as_of").between(start_date, end_date)
        )
    )
    by = ("as_of", "client_id")
    return select_top_channels(
        channel_revenue(windowed_conversions, campaigns, by), by, k
    )


def channel_return_on_spend(
    events: DataFrame, campaigns: DataFrame, ad_spend: DataFrame
) -> DataFrame:
    """Compare monthly revenue and meetings with actual spend, by the campaign's client and channel.

    Rows with a null date or an unknown campaign are excluded.
    """
    conversions = filters.filter_conversions(events).select(
        "campaign_id",
        col("event_date").alias("day"),
        "revenue_influenced",
        is_meeting().alias("is_meeting"),
    )
    spend = ad_spend.withColumnRenamed("spend_date", "day")
    per_campaign = (
        conversions.unionByName(spend, allowMissingColumns=True)
        .filter(col("day").isNotNull())
        .groupBy("campaign_id", month_start("day").alias("activity_month"))
        .agg(
            F.sum("actual_spend").alias("spend"),
            F.sum("revenue_influenced").alias("revenue"),
            count_where(col("is_meeting")).alias("meetings"),
        )
    )
    return (
        per_campaign.join(get_campaign_owners(campaigns), "campaign_id")
        .groupBy(*CHANNEL_KEY, "activity_month")
        .agg(
            sum_money("spend").alias("spend"),
            sum_money("revenue").alias("revenue"),
            F.sum("meetings").alias("meetings"),
        )
        .withColumn(
            "return_on_spend", when(col("spend") > 0, ratio("revenue", "spend"))
        )
        .withColumn("spend_per_meeting", ratio("spend", "meetings"))
    )
