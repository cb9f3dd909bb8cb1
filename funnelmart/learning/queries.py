"""Backtests of each model over a directory of Parquet sources.

Each model is trained on data before its cutoff, and its predictions are returned alongside the
actual outcomes.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from funnelmart.domain import ACCOUNT_KEY, REPORTING_DATE
from funnelmart.functions.dates import shift_month
from funnelmart.learning import engagement, recommendations, revenue, segments
from funnelmart.operators import filters
from funnelmart.staging.models import Staging

LAST_MONTH = shift_month(REPORTING_DATE, 0)
LAST_QUARTER = shift_month(REPORTING_DATE, -2)


def meeting_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER
) -> DataFrame:
    """Return each recently engaged account's booking probability and outcome for the quarter."""
    staged = Staging.in_folder(spark, data_dir)
    events = staged.events
    scores = engagement.meeting_propensity(
        events, staged.accounts, staged.campaigns, cutoff
    )
    with_actuals = _with_outcome(
        scores, filters.meetings(events), ACCOUNT_KEY, cutoff, months=3
    )
    return with_actuals.select(*scores.columns, (col("outcome") > 0).alias("booked"))


def engagement_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_MONTH
) -> DataFrame:
    """Return each recently engaged account's forecast and actual event counts for the month."""
    staged = Staging.in_folder(spark, data_dir)
    events = staged.events
    forecast = engagement.engagement_forecast(
        events, staged.accounts, staged.campaigns, cutoff
    )
    with_actuals = _with_outcome(forecast, events, ACCOUNT_KEY, cutoff, months=1)
    return with_actuals.withColumnRenamed("outcome", "actual_events")


def conversion_revenue_estimate(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER
) -> DataFrame:
    """Return each holdout conversion's predicted revenue and its reported revenue, if any."""
    staged = Staging.in_folder(spark, data_dir)
    estimates = revenue.estimate_revenue(
        staged.events, staged.accounts, staged.campaigns, cutoff
    )
    return estimates.select(
        "event_id",
        *ACCOUNT_KEY,
        "event_type",
        "revenue_influenced",
        "predicted_revenue"
    )


def next_best_campaign(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_MONTH
) -> DataFrame:
    """Return each engaged account's recommended campaign and whether it responded that month."""
    staged = Staging.in_folder(spark, data_dir)
    events = staged.events
    recommended = recommendations.next_best_campaign(events, staged.campaigns, cutoff)
    with_actuals = _with_outcome(
        recommended, events, (*ACCOUNT_KEY, "campaign_id"), cutoff, months=1
    )
    return with_actuals.select(
        *recommended.columns, (col("outcome") > 0).alias("engaged")
    )


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's funnel counts and assign it to one of five engagement segments."""
    return segments.account_segments(Staging.in_folder(spark, data_dir).events)


def _with_outcome(
    predictions: DataFrame,
    events: DataFrame,
    join_keys: tuple[str, ...],
    cutoff: date,
    months: int,
) -> DataFrame:
    """Add ``outcome``: the event count per key over the ``months`` starting at the cutoff."""
    holdout = filters.filter_before(
        filters.filter_since(events, cutoff), shift_month(cutoff, months)
    )
    counts = holdout.groupBy(*join_keys).agg(count("*").alias("outcome"))
    return predictions.join(counts, list(join_keys), "left").fillna({"outcome": 0})
