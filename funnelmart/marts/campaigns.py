"""Campaign cost-per-meeting, peer benchmark and funnel marts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct

from funnelmart.domain import CAMPAIGN_KEY, CHANNEL_KEY, FUNNEL
from funnelmart.functions.events import FUNNEL_COUNTS, conversion_revenue, funnel_counts
from funnelmart.functions.numbers import count_where, ratio
from funnelmart.operators import filters
from funnelmart.operators.joins import null_safe_join, find_unmatched
from funnelmart.operators.peers import with_group_totals
from funnelmart.operators.running import exact_median
from funnelmart.scratch import checkpointed

COST_COLUMN = "cost_per_meeting"
PEER_COST_COLUMN = "avg_cost_per_meeting_for_channel"

# Floating-point error can shift the mean of identical costs, which must not count as a saving.
RELATIVE_TOLERANCE = 1e-9


def meeting_counts(events: DataFrame) -> DataFrame:
    """Count all-time meetings per reporting client and campaign."""
    meetings = filters.meetings(events)
    return meetings.groupBy(*CAMPAIGN_KEY).agg(count("*").alias("meetings_booked"))


def join_campaigns(counts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Join each meeting count to every matching campaign row.

    Client and campaign ids come from the campaign row, so unmatched counts are kept with
    null ids for the data quality checks to detect.
    """
    meetings = counts.drop("client_id")
    campaign_details = campaigns.select(
        *CAMPAIGN_KEY, "campaign_name", "channel", "budget"
    )
    # Unlike an outer join, an inner join can split partitions skewed by duplicate campaign ids.
    matched = null_safe_join(campaign_details, meetings, ["campaign_id"])
    unmatched = find_unmatched(meetings, campaigns, ["campaign_id"]).select(
        "meetings_booked"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def meeting_costs(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute budget per booked meeting for every campaign with at least one meeting."""
    campaign_meetings = join_campaigns(meeting_counts(events), campaigns)
    return campaign_meetings.withColumn(COST_COLUMN, ratio("budget", "meetings_booked"))


def efficient_campaigns(
    events: DataFrame, campaigns: DataFrame, peers: Sequence[str] = CHANNEL_KEY
) -> DataFrame:
    """Return each campaign's cost per meeting with the unweighted mean of its peer group.

    The group includes the campaign itself and defaults to the same client and channel. Pass
    ``("channel",)`` as ``peers`` to compare across all clients.
    """
    costs = meeting_costs(events, campaigns)
    budgeted_costs = costs.filter(col("budget").isNotNull())
    peer_means = budgeted_costs.groupBy(*peers).agg(
        avg(COST_COLUMN).alias(PEER_COST_COLUMN)
    )
    return null_safe_join(costs, peer_means, peers, "left")


def outperforming_campaigns(
    events: DataFrame, campaigns: DataFrame, peers: Sequence[str] = CHANNEL_KEY
) -> DataFrame:
    """Return campaigns whose cost per meeting is below their peer group's mean."""
    saving = col(PEER_COST_COLUMN) - col(COST_COLUMN)
    benchmarks = efficient_campaigns(events, campaigns, peers)
    return benchmarks.filter(saving > F.abs(PEER_COST_COLUMN) * RELATIVE_TOLERANCE)


def channel_cost_benchmark(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compare each client's mean cost per meeting with the channel-wide mean and median."""
    non_null_costs = meeting_costs(events, campaigns).filter(
        col(COST_COLUMN).isNotNull()
    )
    costs = checkpointed(non_null_costs.select(*CHANNEL_KEY, COST_COLUMN))
    per_client = costs.groupBy(*CHANNEL_KEY).agg(
        count("*").alias("campaign_rows"), F.sum(COST_COLUMN).alias("cost_sum")
    )
    benchmarks = with_group_totals(
        per_client,
        ["channel"],
        ratio(F.sum("cost_sum"), F.sum("campaign_rows")).alias("channel_avg_cost"),
        count("*").alias("channel_clients"),
    )
    medians = exact_median(costs, ["channel"], COST_COLUMN, "channel_median_cost")
    return null_safe_join(benchmarks, medians, ["channel"], "left").select(
        *CHANNEL_KEY,
        "campaign_rows",
        ratio("cost_sum", "campaign_rows").alias("client_avg_cost"),
        "channel_avg_cost",
        "channel_median_cost",
        "channel_clients",
    )


def campaign_funnel(events: DataFrame) -> DataFrame:
    """Compute funnel step counts, step conversion rates, exact reach and revenue per campaign."""
    funnel_event_count = count_where(col("event_type").isin(*FUNNEL))
    return (
        events.groupBy(*CAMPAIGN_KEY)
        .agg(
            *funnel_counts(),
            (count("*") - funnel_event_count).alias("other_events"),
            count_distinct("account_id").alias("accounts_reached"),
            F.sum(conversion_revenue()).alias("conversion_revenue"),
        )
        .select(
            *CAMPAIGN_KEY,
            *FUNNEL_COUNTS,
            "other_events",
            "accounts_reached",
            ratio("click_events", "impressions").alias("click_rate"),
            ratio("form_fills", "click_events").alias("form_rate"),
            ratio("meetings", "form_fills").alias("meeting_rate"),
            "conversion_revenue",
        )
    )
