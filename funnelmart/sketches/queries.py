"""Entry points for approximate queries over a directory of Parquet sources."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelmart.domain import REPORTING_DATE, REPORTING_START
from funnelmart.sinks.warehouse import STATE, Warehouse
from funnelmart.sketches import distributions, reach
from funnelmart.staging.models import Staging


def approx_account_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accounts reached per client, by channel and month and in total."""
    staging = Staging.in_folder(spark, data_dir)
    return reach.account_reach(staging.events, staging.campaigns)


def approx_rolling_reach(
    spark: SparkSession,
    data_dir: str,
    start_date: date = REPORTING_START,
    run_date: date = REPORTING_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Store daily summaries per client, then estimate rolling 90-day reach from them alone."""
    summaries_df = reach.daily_reach_summaries(
        Staging.in_folder(spark, data_dir).events
    )
    stored_df = (warehouse or Warehouse.scratch(spark)).store(
        STATE, "daily_reach", summaries_df
    )
    return reach.rolling_reach(stored_df, start_date, run_date)


def approx_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate audience intersection and union sizes for each pair of a client's channels."""
    staging = Staging.in_folder(spark, data_dir)
    return reach.channel_overlap(staging.events, staging.campaigns)


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue quantiles per client and conversion type."""
    return distributions.revenue_quantiles(Staging.in_folder(spark, data_dir).events)


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that produce about 2% or more of their client's events."""
    return distributions.heavy_hitter_accounts(
        Staging.in_folder(spark, data_dir).events
    )
