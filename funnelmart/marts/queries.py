"""Entry points that build each mart from a directory of Parquet sources.

Functions that accept a ``warehouse`` overwrite their table in it and return the stored rows. If it
is omitted, they write to a new warehouse in the shared checkpoint directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelmart.domain import REPORTING_DATE, REPORTING_START
from funnelmart.marts import accounts, budget, campaigns, channels, engagement, events
from funnelmart.sinks.warehouse import MART, Warehouse
from funnelmart.sources.catalog import Sources
from funnelmart.staging.models import Staging


def top_channels_per_client(
    spark: SparkSession,
    data_dir: str,
    run_date: date = REPORTING_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return each client's top three channels by conversion revenue with a 90-day lookback."""
    staging = Staging.in_folder(spark, data_dir)
    df = channels.top_channels(staging.events, staging.campaigns, run_date)
    return _store_mart("top_channels_per_client", df, warehouse)


def account_engagement_trend(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fully refresh monthly event counts per account and the change from its prior active month."""
    df = engagement.engagement_trend(Staging.in_folder(spark, data_dir).events)
    return _store_mart("account_engagement_trend_no_incremental", df, warehouse)


def efficient_campaigns(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare each campaign's cost per meeting with the average for its client and channel."""
    staging = Staging.in_folder(spark, data_dir)
    df = campaigns.efficient_campaigns(staging.events, staging.campaigns)
    return _store_mart("efficient_campaigns", df, warehouse)


def top_accounts(
    spark: SparkSession,
    data_dir: str,
    start_date: date = REPORTING_START,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return each client's top ten accounts by influenced revenue since the start date."""
    staging = Staging.in_folder(spark, data_dir)
    df = accounts.top_accounts(staging.events, staging.accounts, start_date)
    return _store_mart("top_accounts", df, warehouse)


def budget_vs_actual(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare each campaign's total spend with its budget."""
    staging = Staging.in_folder(spark, data_dir)
    df = budget.budget_vs_actual(staging.campaigns, staging.ad_spend)
    return _store_mart("budget_vs_actual", df, warehouse)


def campaign_spend(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Sum agency-billed spend per campaign ID, including IDs with no matching campaign record."""
    df = budget.campaign_spend(Staging.in_folder(spark, data_dir).ad_spend)
    return _store_mart("campaign_spend", df, warehouse)


def enriched_events(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store staged events with their campaign and account attributes, partitioned by month."""
    staging = Staging.in_folder(spark, data_dir)
    stored_df = events.publish_enriched_events(
        staging.events,
        staging.campaigns,
        staging.accounts,
        warehouse or Warehouse.scratch(spark),
    )
    return stored_df.drop("event_month")


def top_channels_history(
    spark: SparkSession,
    data_dir: str,
    start_date: date = REPORTING_START,
    run_date: date = REPORTING_DATE,
) -> DataFrame:
    """Return each client's top three channels as of every month end in the period."""
    staging = Staging.in_folder(spark, data_dir)
    return channels.top_channels_history(
        staging.events, staging.campaigns, start_date, run_date
    )


def channel_return_on_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue and meetings with spend, per client and channel."""
    staging = Staging.in_folder(spark, data_dir)
    return channels.channel_return_on_spend(
        staging.events, staging.campaigns, staging.ad_spend
    )


def engagement_trend_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly event counts per account and the change from the previous calendar month."""
    return engagement.calendar_trend(Staging.in_folder(spark, data_dir).events)


def engagement_trend_dense(
    spark: SparkSession,
    data_dir: str,
    start_date: date = REPORTING_START,
    run_date: date = REPORTING_DATE,
) -> DataFrame:
    """Return a gap-filled monthly series per account, with a three-month moving average."""
    return engagement.dense_trend(
        Staging.in_folder(spark, data_dir).events, start_date, run_date
    )


def account_momentum(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DATE
) -> DataFrame:
    """Classify recently active accounts as accelerating, dropping off or mixed."""
    return engagement.account_momentum(
        Staging.in_folder(spark, data_dir).events, run_date
    )


def outperforming_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaigns with a cost per meeting below the average for their client and channel."""
    staging = Staging.in_folder(spark, data_dir)
    return campaigns.outperforming_campaigns(staging.events, staging.campaigns)


def channel_cost_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each client's cost per meeting against all clients in the same channel."""
    staging = Staging.in_folder(spark, data_dir)
    return campaigns.channel_cost_benchmark(staging.events, staging.campaigns)


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's funnel metrics, from impressions to meetings."""
    return campaigns.campaign_funnel(Staging.in_folder(spark, data_dir).events)


def budget_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's cumulative spend by day with its linearly paced budget."""
    staging = Staging.in_folder(spark, data_dir)
    return budget.budget_pacing(staging.campaigns, staging.ad_spend)


def top_accounts_global(
    spark: SparkSession, data_dir: str, start_date: date = REPORTING_START
) -> DataFrame:
    """Return the top ten accounts by revenue across all clients, using the raw tables."""
    sources = Sources.in_folder(spark, data_dir)
    raw_events = sources.table("raw_events")
    raw_accounts = sources.table("raw_accounts")
    return accounts.top_accounts_global(raw_events, raw_accounts, start_date)


def revenue_concentration(
    spark: SparkSession, data_dir: str, start_date: date = REPORTING_START
) -> DataFrame:
    """Measure how concentrated each client's revenue is in its top accounts."""
    return accounts.revenue_concentration(
        Staging.in_folder(spark, data_dir).events, start_date
    )


def segment_coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count engaged and converted target accounts by industry and size, with subtotals."""
    staging = Staging.in_folder(spark, data_dir)
    return accounts.segment_coverage(staging.events, staging.accounts)


def _store_mart(name: str, df: DataFrame, warehouse: Warehouse | None) -> DataFrame:
    return (warehouse or Warehouse.scratch(df.sparkSession)).store(MART, name, df)
