"""Entry points that run each streaming job over the available Parquet files in a source directory.

Reuse the same ``warehouse`` to process only the files added since the last run. If it is omitted,
the job starts from scratch in the shared checkpoint directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelmart.domain import REPORTING_DATE
from funnelmart.sinks.warehouse import Warehouse
from funnelmart.sources.catalog import source_path
from funnelmart.staging.models import Staging
from funnelmart.streaming.budget import BudgetOverruns
from funnelmart.streaming.engagement import (
    DailyEngagement,
    EngagementTrend,
    TopChannels,
)
from funnelmart.streaming.funnel import AccountStage, ClickToConversion
from funnelmart.streaming.ingest import DistinctEvents, QualityMonitor, StageEvents


def stream_engagement_trend(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update and return the monthly engagement trend, including late-arriving events."""
    job = EngagementTrend(warehouse or Warehouse.scratch(spark))
    return job.catch_up(source_path(data_dir, "raw_events"))


def stream_stage_events(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return every ingested event, labeled as staged or as quarantined for a missing ID."""
    job = StageEvents(warehouse or Warehouse.scratch(spark))
    return job.catch_up(source_path(data_dir, "raw_events"))


def stream_distinct_events(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return all staged event versions with exact duplicates removed."""
    job = DistinctEvents(warehouse or Warehouse.scratch(spark))
    return job.catch_up(source_path(data_dir, "raw_events"))


def stream_daily_engagement(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return daily events and revenue per client, counting events past the lookback separately."""
    job = DailyEngagement(warehouse or Warehouse.scratch(spark))
    return job.catch_up(source_path(data_dir, "raw_events"))


def stream_top_channels(
    spark: SparkSession,
    data_dir: str,
    run_date: date = REPORTING_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return each client's current top three channels by 90-day conversion revenue."""
    campaigns = Staging.in_folder(spark, data_dir).campaigns
    job = TopChannels(warehouse or Warehouse.scratch(spark), campaigns, run_date)
    return job.catch_up(source_path(data_dir, "raw_events"))


def stream_budget_overruns(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return one alert for each campaign whose cumulative spend has exceeded its budget."""
    campaigns = Staging.in_folder(spark, data_dir).campaigns
    job = BudgetOverruns(warehouse or Warehouse.scratch(spark), campaigns)
    return job.catch_up(source_path(data_dir, "raw_ad_spend"))


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return event counts and data quality violation counts by load date."""
    staging = Staging.in_folder(spark, data_dir)
    job = QualityMonitor(
        warehouse or Warehouse.scratch(spark), staging.campaigns, staging.accounts
    )
    return job.catch_up(source_path(data_dir, "raw_events"))


def stream_click_to_conversion(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Match conversions to the account's clicks on the same campaign within a 30-day lookback."""
    job = ClickToConversion(warehouse or Warehouse.scratch(spark))
    return job.catch_up(source_path(data_dir, "raw_events"))


def stream_account_stage(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each account's highest funnel stage and latest activity."""
    job = AccountStage(warehouse or Warehouse.scratch(spark))
    return job.catch_up(source_path(data_dir, "raw_events"))
