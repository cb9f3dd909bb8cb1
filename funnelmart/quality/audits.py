"""Cross-table audits for issues that column-level checks cannot detect.

Events and spend are aggregated before each join to avoid skew from hot campaign or account keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from funnelmart import schemas
from funnelmart.functions.casts import conform_to_schema
from funnelmart.functions.events import first_missing_id
from funnelmart.functions.numbers import sum_money, sum_where
from funnelmart.operators.unions import with_labels, union_all
from funnelmart.staging.dimensions import get_campaign_plans


def find_cross_tenant_references(
    events: DataFrame, campaigns: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Summarize events that reference a campaign or account owned only by other clients.

    The marts join on the id alone, so these events mix two clients' metrics.
    """
    return union_all(
        with_labels(
            _count_cross_tenant_references(events, parent_df, column),
            column_name=column,
        )
        for column, parent_df in (("campaign_id", campaigns), ("account_id", accounts))
    )


def find_out_of_period_activity(
    events: DataFrame, campaigns: DataFrame, ad_spend: DataFrame
) -> DataFrame:
    """Find campaigns with events or spend outside their date range. A null bound is open-ended."""
    activity = events.select(
        "campaign_id", col("event_date").alias("day"), lit(1).alias("events")
    ).unionByName(
        ad_spend.withColumnRenamed("spend_date", "day").withColumn(
            "spend_rows", lit(1)
        ),
        allowMissingColumns=True,
    )
    daily_activity = activity.groupBy("campaign_id", "day").agg(
        *(F.sum(name).alias(name) for name in ("events", "spend_rows", "actual_spend"))
    )
    is_early = when(col("day") < col("start_date"), True).when(
        col("day") > col("end_date"), False
    )
    return (
        daily_activity.join(get_campaign_plans(campaigns), "campaign_id")
        .filter(is_early.isNotNull())
        .groupBy("campaign_id")
        .agg(
            sum_where(is_early, "events").alias("early_events"),
            sum_where(~is_early, "events").alias("late_events"),
            coalesce(F.sum("spend_rows"), lit(0)).alias("outside_spend_rows"),
            sum_money("actual_spend").alias("outside_spend"),
        )
    )


def reconcile_revenue(raw_events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Reconcile each client's revenue between the source and the join with campaigns.

    In every row, joined revenue equals raw revenue minus revenue dropped in staging, plus revenue
    duplicated by join fan-out. Unmatched revenue is the part of joined revenue that has no matching
    campaign and therefore no channel.
    """
    campaign_totals = (
        conform_to_schema(raw_events, schemas.EVENTS)
        .groupBy(
            "client_id", "campaign_id", first_missing_id().isNotNull().alias("dropped")
        )
        .agg(count("*").alias("events"), F.sum("revenue_influenced").alias("revenue"))
    )
    campaign_row_counts = campaigns.groupBy("campaign_id").agg(
        count("*").alias("copies")
    )
    is_dropped = col("dropped")
    revenue = col("revenue")
    match_count = col("copies")
    staged_revenue = when(~is_dropped, revenue)
    return (
        campaign_totals.join(campaign_row_counts, "campaign_id", "left")
        .groupBy("client_id")
        .agg(
            F.sum("events").alias("raw_rows"),
            sum_where(is_dropped, "events").alias("dropped_rows"),
            sum_money(revenue).alias("raw_revenue"),
            sum_money(when(is_dropped, revenue)).alias("dropped_revenue"),
            sum_money(when(match_count.isNull(), staged_revenue)).alias(
                "unmatched_revenue"
            ),
            sum_money(staged_revenue * (match_count - 1)).alias("duplicated_revenue"),
            sum_money(staged_revenue * coalesce(match_count, lit(1))).alias(
                "joined_revenue"
            ),
        )
    )


def _count_cross_tenant_references(
    events: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    group_keys = [join_key, "client_id"]
    references = events.select(
        *group_keys, "revenue_influenced", lit(False).alias("owns")
    )
    ownership = parent_df.select(*group_keys, lit(True).alias("owns"))
    unowned_references = (
        references.unionByName(ownership, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.max("owns").alias("owns"),
            count("*").alias("events"),
            F.sum("revenue_influenced").alias("revenue"),
        )
        .filter(~col("owns"))
    )
    owners = parent_df.groupBy(join_key).agg(
        F.min("client_id").alias("owner_client_id")
    )
    return (
        unowned_references.join(owners, join_key)
        .groupBy("client_id", "owner_client_id")
        .agg(
            F.sum("events").alias("event_count"),
            count("*").alias("id_count"),
            F.sum("revenue").alias("revenue"),
        )
    )
