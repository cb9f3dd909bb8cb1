"""Approximate counts of distinct accounts reached per client."""

from datetime import date, timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lead,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    try_element_at,
    when,
    xxhash64,
)

from funnelmart.domain import CHANNEL_KEY, TRAILING_DAYS
from funnelmart.functions.dates import month_start
from funnelmart.operators import filters
from funnelmart.operators.rollups import rollup
from funnelmart.staging.dimensions import EVENT_CHANNELS, with_channel

# Sketches have 2 ** 14 slots, for a standard error below 1%. Small sets are counted exactly.
HLL_LG_CONFIG_K = 14


def account_reach(events_df: DataFrame, campaigns_df: DataFrame) -> DataFrame:
    """Estimate distinct accounts by client, channel and month, with deduplicated subtotals.

    Subtotals merge the HyperLogLog sketches of the finest grain, so events are read only once.
    """
    monthly_df = (
        with_channel(filters.filter_dated(events_df), campaigns_df)
        .groupBy(*CHANNEL_KEY, month_start("event_date").alias("event_month"))
        .agg(*_sketch_aggregates())
    )
    levels = {"client": "client_id", "channel": "channel", "month": "event_month"}
    return rollup(monthly_df, levels, *_estimate_aggregates())


def daily_reach_summaries(events_df: DataFrame) -> DataFrame:
    """Compute ``event_count`` and an HLL sketch of ``accounts`` per client and day."""
    return (
        filters.filter_dated(events_df)
        .groupBy("client_id", "event_date")
        .agg(*_sketch_aggregates())
    )


def rolling_reach(
    summaries_df: DataFrame,
    start_date: date,
    end_date: date,
    lookback_days: int = TRAILING_DAYS,
) -> DataFrame:
    """Compute rolling event counts and approximate distinct accounts per client and day.

    Each window covers its as-of date and the preceding ``lookback_days``. Dates are split into
    window-sized blocks, so every window is a prefix (head) of one block plus a suffix of the
    previous block. Prefixes and suffixes are cumulative merges of the daily summaries, which takes
    four merges per day instead of one for every day in the window.
    """
    window_size = lookback_days + 1
    origin_date = start_date - timedelta(lookback_days)
    day_index = datediff("event_date", lit(origin_date))
    block_index = floor(day_index / window_size)
    offset = day_index % window_size
    # Prefixes accumulate forward from a block's first day, and suffixes backward from its last.
    directions = array(
        struct(lit(True).alias("is_head"), offset.alias("step")),
        struct(lit(False).alias("is_head"), (lookback_days - offset).alias("step")),
    )
    blocks_df = filters.filter_through(
        filters.filter_since(summaries_df, origin_date), end_date
    ).select(
        "client_id",
        block_index.alias("block"),
        inline(directions),
        "event_count",
        "accounts",
    )

    cumulative_window = Window.partitionBy("client_id", "block", "is_head").orderBy(
        "step"
    )
    end_step = when(col("is_head"), window_size).otherwise(lookback_days)
    cumulative_df = blocks_df.withColumns(
        {
            "event_count": F.sum("event_count").over(cumulative_window),
            "accounts": hll_union_agg("accounts").over(cumulative_window),
            "next_step": coalesce(lead("step").over(cumulative_window), end_step),
        }
    )

    # Forward-fill the cumulative values across days with no events.
    filled_df = cumulative_df.filter(col("step") < col("next_step")).withColumn(
        "step", explode(sequence("step", col("next_step") - 1))
    )
    window_end = when(col("is_head"), col("step")).otherwise(
        2 * lookback_days - col("step")
    )
    as_of = date_add(
        lit(origin_date), (col("block") * window_size + window_end).cast("int")
    )
    return (
        filled_df.withColumn("as_of", as_of)
        .filter(col("as_of").between(start_date, end_date))
        .groupBy("client_id", "as_of")
        .agg(*_estimate_aggregates())
    )


def channel_overlap(events_df: DataFrame, campaigns_df: DataFrame) -> DataFrame:
    """Estimate audience intersection and union sizes for each pair of a client's channels.

    Uses Theta sketches because they support intersection. There are six channel values, so each
    client has at most 15 pairs.
    """
    audiences_df = (
        with_channel(events_df, campaigns_df)
        .groupBy(*CHANNEL_KEY)
        .agg(theta_sketch_agg(_account_hash(), HLL_LG_CONFIG_K).alias("audience"))
        .groupBy("client_id")
        .agg(
            map_from_entries(collect_list(struct("channel", "audience"))).alias(
                "audiences"
            )
        )
    )
    channel_pairs = array(
        *(
            struct(lit(a).alias("channel_a"), lit(b).alias("channel_b"))
            for a, b in combinations(EVENT_CHANNELS, 2)
        )
    )
    sketch_a, sketch_b = (
        try_element_at("audiences", name) for name in ("channel_a", "channel_b")
    )
    intersection_size = theta_sketch_estimate(theta_intersection(sketch_a, sketch_b))
    union_size = theta_sketch_estimate(theta_union(sketch_a, sketch_b, HLL_LG_CONFIG_K))
    return (
        audiences_df.select("*", inline(channel_pairs))
        .filter(sketch_a.isNotNull() & sketch_b.isNotNull())
        .select(
            "client_id",
            "channel_a",
            "channel_b",
            least(intersection_size, union_size).alias("approx_both"),
            union_size.alias("approx_either"),
        )
    )


def _account_hash() -> Column:
    """Hash the account ID, because sketches skip empty strings but an empty ID is valid."""
    return xxhash64("account_id")


def _sketch_aggregates() -> list[Column]:
    account_sketch = hll_sketch_agg(_account_hash(), HLL_LG_CONFIG_K)
    return [count("*").alias("event_count"), account_sketch.alias("accounts")]


def _estimate_aggregates() -> list[Column]:
    approx_accounts = hll_sketch_estimate(hll_union_agg("accounts"))
    return [
        F.sum("event_count").alias("event_count"),
        approx_accounts.alias("approx_accounts"),
    ]
