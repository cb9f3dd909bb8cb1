"""Marts comparing planned campaign budgets with actual spend."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, least, lit, when

from funnelmart.domain import CAMPAIGN_KEY
from funnelmart.functions.numbers import as_double, money_or_zero, ratio, sum_money
from funnelmart.operators.joins import null_safe_join
from funnelmart.operators.peers import time_ordered_window
from funnelmart.staging.dimensions import get_campaign_plans


def campaign_spend(ad_spend: DataFrame) -> DataFrame:
    """Return all-time spend per campaign id, including credits."""
    return ad_spend.groupBy("campaign_id").agg(F.sum("actual_spend").alias("spend"))


def budget_vs_actual(campaigns: DataFrame, ad_spend: DataFrame) -> DataFrame:
    """Return every campaign row with its total spend and budget variance.

    Missing spend defaults to zero, and spend equal to the budget counts as under budget.
    Variance and status are null when the budget is null.
    """
    spend = money_or_zero("spend")
    variance = col("budget") - spend
    return null_safe_join(
        campaigns, campaign_spend(ad_spend), ["campaign_id"], "left"
    ).select(
        *CAMPAIGN_KEY,
        "campaign_name",
        "channel",
        "budget",
        spend.alias("total_actual_spend"),
        variance.alias("variance"),
        ratio(variance * 100, "budget").alias("variance_pct"),
        when(variance < 0, "over_budget")
        .when(variance >= 0, "under_budget")
        .alias("status"),
    )


def budget_pacing(campaigns: DataFrame, ad_spend: DataFrame) -> DataFrame:
    """Compare each campaign's cumulative daily spend with its linearly prorated budget.

    A ``pace`` above 1 means that spend is ahead of plan. Planned spend and pace are null for
    campaigns without a budget or a valid date range.
    """
    daily_spend = (
        ad_spend.filter(col("spend_date").isNotNull())
        .groupBy("campaign_id", "spend_date")
        .agg(sum_money("actual_spend").alias("daily_spend"))
        .withColumn(
            "cumulative_spend",
            F.sum("daily_spend").over(
                time_ordered_window(["campaign_id"], "spend_date")
            ),
        )
    )
    period_days = datediff("end_date", "start_date") + 1
    elapsed_days = greatest(datediff("spend_date", "start_date") + 1, lit(0))
    planned_spend = when(
        period_days > 0,
        as_double("budget") * ratio(least(elapsed_days, period_days), period_days),
    )
    return daily_spend.join(get_campaign_plans(campaigns), "campaign_id").select(
        *daily_spend.columns,
        planned_spend.alias("planned_spend"),
        when(planned_spend > 0, ratio("cumulative_spend", planned_spend)).alias("pace"),
    )
