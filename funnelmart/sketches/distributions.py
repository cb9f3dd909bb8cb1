"""Approximate revenue quantiles and heavy-hitter accounts per client."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    when,
)

from funnelmart.operators import filters
from funnelmart.operators.joins import lookup
from funnelmart.scratch import checkpointed

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000

# With this many counters per reportable account, the frequent-items sketch keeps the error in an
# account's event count below a tenth of the reporting threshold.
COUNTERS_PER_ACCOUNT = 40


def revenue_quantiles(events_df: DataFrame) -> DataFrame:
    """Compute min, max and approximate quantiles of revenue per client and conversion type.

    Each estimate is a value from the input. The sketch stores only doubles, so a second pass
    recovers the exact decimal for each estimate.
    """
    revenue = col("revenue_influenced")
    group_keys = ["client_id", "event_type"]
    revenue_df = (
        filters.filter_conversions(events_df)
        .filter(revenue.isNotNull())
        .select(*group_keys, revenue)
    )
    revenue_double = revenue.cast("double")
    approx_quantiles = percentile_approx(
        revenue_double, list(QUANTILES.values()), RANK_ACCURACY
    )
    estimates_df = checkpointed(
        revenue_df.groupBy(*group_keys).agg(approx_quantiles.alias("estimates"))
    )
    decimal_quantiles = (
        F.min(when(revenue_double == col("estimates")[i], revenue)).alias(name)
        for i, name in enumerate(QUANTILES)
    )
    return (
        lookup(revenue_df, estimates_df, group_keys)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("value_count"),
            F.min(revenue).alias("min_revenue"),
            *decimal_quantiles,
            F.max(revenue).alias("max_revenue"),
        )
    )


def heavy_hitter_accounts(events_df: DataFrame, share: float = 0.02) -> DataFrame:
    """Find accounts with a large share of their client's events, without shuffling by account.

    Accounts with at least ``share`` of the events are always reported, and accounts with less than
    ``share / 2`` never are.
    """
    threshold = 0.75 * share
    max_accounts = int(1 / threshold) + 1
    frequent_items = call_function(
        "approx_top_k",
        col("account_id"),
        lit(max_accounts),
        lit(max_accounts * COUNTERS_PER_ACCOUNT),
    )
    estimates = inline("frequent").alias("account_id", "approx_events")
    return (
        events_df.groupBy("client_id")
        .agg(frequent_items.alias("frequent"), count("*").alias("client_events"))
        .select("client_id", estimates, "client_events")
        .filter(col("approx_events") >= col("client_events") * threshold)
    )
