"""Entry points that run each analysis on a directory of Parquet sources."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelmart.analytics import attribution, audiences, journeys, lift, spend
from funnelmart.domain import REPORTING_DATE
from funnelmart.staging.models import Staging


def account_funnel_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's progress through the ordered funnel and its days to a meeting."""
    return journeys.funnel_progress(Staging.in_folder(spark, data_dir).events)


def account_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by month for each monthly account cohort."""
    return journeys.cohort_retention(Staging.in_folder(spark, data_dir).events)


def buying_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's events, splitting on inactivity gaps of more than 30 days."""
    return journeys.buying_journeys(Staging.in_folder(spark, data_dir).events)


def paths_to_meeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel paths that lead to a first meeting, with their median durations."""
    staged = Staging.in_folder(spark, data_dir)
    return journeys.paths_to_meeting(staged.events, staged.campaigns)


def multi_touch_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue to campaigns using a linear multi-touch model with a 90-day lookback."""
    return attribution.multi_touch_attribution(
        Staging.in_folder(spark, data_dir).events
    )


def channel_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's probability of booking a meeting with and without each channel."""
    staged = Staging.in_folder(spark, data_dir)
    return attribution.channel_removal_effect(staged.events, staged.campaigns)


def campaign_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's top three campaigns by audience overlap, within the same client."""
    staged = Staging.in_folder(spark, data_dir)
    return audiences.campaign_audience_overlap(staged.events, staged.campaigns)


def company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve account ids to companies and count the clients targeting each company."""
    return audiences.company_groups(Staging.in_folder(spark, data_dir).accounts)


def spend_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a response curve of conversions against spend for each client and channel."""
    staged = Staging.in_folder(spark, data_dir)
    return spend.spend_response_curves(staged.events, staged.campaigns, staged.ad_spend)


def budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate each client's spend across channels to maximize expected meetings."""
    staged = Staging.in_folder(spark, data_dir)
    curves = spend.channel_curves(staged.events, staged.campaigns, staged.ad_spend)
    return spend.reallocate_budget(curves)


def campaign_lift(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DATE
) -> DataFrame:
    """Estimate each campaign's incremental meetings relative to matched control accounts."""
    staged = Staging.in_folder(spark, data_dir)
    return lift.campaign_lift(
        staged.events, staged.campaigns, staged.accounts, run_date
    )
