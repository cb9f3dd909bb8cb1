"""Intermediate mart results, built from a directory of Parquet sources.

Use these to trace a reported figure through its input rows and each transformation step. They call
the same code as the marts.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, count, date_add, datediff

from funnelmart.domain import (
    ACCOUNT_KEY,
    CAMPAIGN_KEY,
    LOOKBACK_MONTHS,
    REPORTING_DATE,
    REPORTING_START,
    TRAILING_DAYS,
)
from funnelmart.functions.dates import date_or_today, month_start
from funnelmart.functions.events import conversion_revenue, is_conversion
from funnelmart.functions.numbers import count_where, ratio, sum_money
from funnelmart.marts import accounts, campaigns, channels, engagement
from funnelmart.operators import filters
from funnelmart.operators.joins import lookup
from funnelmart.operators.peers import with_lag
from funnelmart.operators.ranking import descending_order, with_rank, top_k
from funnelmart.schemas import EVENTS, id_columns
from funnelmart.sources.queries import raw_events
from funnelmart.staging.models import Staging


def identified_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmodified raw events that pass staging's non-null ID filter."""
    return filters.drop_null_keys(raw_events(spark, data_dir), id_columns(EVENTS))


def meeting_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booked-meeting events used to calculate campaign efficiency."""
    return filters.meetings(_read_staged_events(spark, data_dir))


def conversion_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with a conversion type that counts towards channel revenue."""
    return filters.filter_conversions(_read_staged_events(spark, data_dir))


def recent_events(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DATE
) -> DataFrame:
    """Return events that pass the lookback filter for channel revenue."""
    return filters.filter_trailing_days(
        _read_staged_events(spark, data_dir), run_date=run_date
    )


def reported_events(
    spark: SparkSession, data_dir: str, start_date: date = REPORTING_START
) -> DataFrame:
    """Return events in the account ranking's reporting period."""
    return filters.filter_since(_read_staged_events(spark, data_dir), start_date)


def event_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each event to its account and month in the engagement trend."""
    month = month_start("event_date").alias("event_month")
    return _read_staged_events(spark, data_dir).select(
        "event_id", *ACCOUNT_KEY, "event_date", month
    )


def conversion_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last run date on which each conversion counts towards the channel ranking."""
    expiry_date = date_add("event_date", TRAILING_DAYS).alias("counts_until")
    return conversion_events(spark, data_dir).select(
        "event_id", "event_date", expiry_date
    )


def recount_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trend row with the last watermark month at which a refresh recomputes it."""
    deadline = add_months("event_month", LOOKBACK_MONTHS)
    return monthly_events(spark, data_dir).withColumn("recounted_until", deadline)


def event_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to the channel of every matching campaign row, or null if unmatched."""
    staging = Staging.in_folder(spark, data_dir)
    df = lookup(
        staging.events,
        staging.campaigns.select("campaign_id", "channel"),
        ["campaign_id"],
    )
    return df.select(*EVENTS.names, "channel")


def event_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to every matching account row, taking ``client_id`` from the account."""
    staging = Staging.in_folder(spark, data_dir)
    df = lookup(
        staging.events.drop("client_id"), staging.accounts, ["account_id"], "inner"
    )
    return df.select(*EVENTS.names, *accounts.LABEL_COLUMNS)


def channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time conversion revenue per client and channel."""
    staging = Staging.in_folder(spark, data_dir)
    return channels.channel_revenue(
        filters.filter_conversions(staging.events), staging.campaigns
    )


def channel_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all of each client's channels by all-time conversion revenue."""
    order = descending_order(channels.REVENUE_COLUMN)
    return with_rank(
        channel_revenue(spark, data_dir),
        ["client_id"],
        order,
        "channel_rank",
        ties=True,
    )


def all_time_top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's top channels without the 90-day lookback filter."""
    return channels.select_top_channels(channel_revenue(spark, data_dir))


def monthly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per account and month."""
    return engagement.monthly_events(_read_staged_events(spark, data_dir))


def previous_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trend row with the previous active month and that month's event count."""
    counts_df = engagement.with_previous_month(monthly_events(spark, data_dir))
    return with_lag(counts_df, ACCOUNT_KEY, "event_month", "event_month", "prev_month")


def client_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the engagement trend aggregated to client level."""
    month = month_start("event_date").alias("event_month")
    grouped = _read_staged_events(spark, data_dir).groupBy("client_id", month)
    counts_df = grouped.agg(count("*").alias("total_events"))
    return engagement.with_change(
        with_lag(
            counts_df, ["client_id"], "event_month", "total_events", "prev_month_events"
        )
    )


def campaign_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign row's budget and planned duration in days."""
    days = (datediff("end_date", "start_date") + 1).alias("period_days")
    staging = Staging.in_folder(spark, data_dir)
    return staging.campaigns.select(
        *CAMPAIGN_KEY, "campaign_name", "channel", "budget", days
    )


def campaign_days_left(
    spark: SparkSession, data_dir: str, run_date: date | None = REPORTING_DATE
) -> DataFrame:
    """Return the days from the run date (today if None) to each campaign's end date."""
    as_of = date_or_today(run_date)
    days_left = datediff("end_date", as_of).alias("days_left")
    staging = Staging.in_folder(spark, data_dir)
    return staging.campaigns.select(*CAMPAIGN_KEY, as_of.alias("as_of"), days_left)


def campaign_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count booked meetings per reporting client and campaign."""
    return campaigns.meeting_counts(_read_staged_events(spark, data_dir))


def booked_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join meeting counts to their matching campaign rows."""
    staging = Staging.in_folder(spark, data_dir)
    return campaigns.join_campaigns(
        campaigns.meeting_counts(staging.events), staging.campaigns
    )


def meeting_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's budget per meeting, without the peer average."""
    staging = Staging.in_folder(spark, data_dir)
    return campaigns.meeting_costs(staging.events, staging.campaigns)


def market_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's cost per meeting with the channel average across all clients."""
    staging = Staging.in_folder(spark, data_dir)
    return campaigns.efficient_campaigns(
        staging.events, staging.campaigns, peers=["channel"]
    )


def account_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time revenue and event counts for each known account."""
    staging = Staging.in_folder(spark, data_dir)
    return accounts.account_revenue(staging.events, staging.accounts)


def account_league_table(
    spark: SparkSession, data_dir: str, start_date: date = REPORTING_START
) -> DataFrame:
    """Return the full account ranking, without the top-ten limit."""
    staging = Staging.in_folder(spark, data_dir)
    return accounts.account_league_table(staging.events, staging.accounts, start_date)


def all_time_top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's top ten accounts without the start date filter."""
    revenue_df = account_revenue(spark, data_dir)
    return top_k(
        revenue_df,
        ["client_id"],
        accounts.account_order(),
        10,
        "account_rank",
        ties=False,
    )


def revenue_per_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's average revenue per conversion.

    Unlike ``revenue_per_event``, this excludes non-conversion events such as impressions.
    """
    return (
        _read_staged_events(spark, data_dir)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            sum_money(conversion_revenue()).alias("revenue"),
            count_where(is_conversion()).alias("conversions"),
        )
        .withColumn("revenue_per_conversion", ratio("revenue", "conversions"))
    )


def _read_staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Staging.in_folder(spark, data_dir).events
