"""Conversion attribution by campaign and channel."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lag,
    lead,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from funnelmart.domain import ACCOUNT_KEY, CAMPAIGN_KEY, MEETING, TRAILING_DAYS
from funnelmart.functions.events import conversion_revenue, date_if_type
from funnelmart.functions.numbers import ratio, sum_money
from funnelmart.operators import filters
from funnelmart.operators.peers import day_range_window, group_window
from funnelmart.operators.reuse import repartition_for_reuse
from funnelmart.staging.dimensions import EVENT_CHANNELS, with_channel

START, WON, LOST = "start", "won", "lost"
STATES = (*EVENT_CHANNELS, START, WON, LOST)


def multi_touch_attribution(
    events: DataFrame, lookback_days: int = TRAILING_DAYS
) -> DataFrame:
    """Compute each campaign's direct conversion revenue and linear multi-touch attribution.

    A conversion's revenue is split evenly across the account's events from ``lookback_days`` before
    it through the conversion date. Two windows over daily account totals avoid joining conversions
    to touches: a lookback window divides each day's revenue by the eligible touches, and a
    lookahead window sums the shares attributed to each day.
    """
    revenue = when(col("revenue_influenced") > 0, conversion_revenue())
    account_day_key = ["account_id", "client_id", "event_date"]
    touches = (
        filters.filter_dated(events)
        .groupBy(*account_day_key, "campaign_id")
        .agg(count("*").alias("touches"), F.sum(revenue).alias("revenue"))
    )
    touches = repartition_for_reuse(touches, account_day_key)
    lookback_window = day_range_window(ACCOUNT_KEY, "event_date", -lookback_days, 0)
    lookahead_window = day_range_window(ACCOUNT_KEY, "event_date", 0, lookback_days)
    daily_credits = (
        touches.groupBy(*account_day_key)
        .agg(F.sum("touches").alias("touches"), F.sum("revenue").alias("revenue"))
        .withColumn("part", ratio("revenue", F.sum("touches").over(lookback_window)))
        .select(
            *account_day_key,
            F.sum("part").over(lookahead_window).alias("credit_per_touch")
        )
        .filter(col("credit_per_touch").isNotNull())
    )
    return (
        touches.join(daily_credits, account_day_key)
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            sum_money("revenue").alias("direct_revenue"),
            F.sum(col("touches") * col("credit_per_touch")).alias("credited_revenue"),
        )
    )


def channel_transitions(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Count state transitions in account paths, per client.

    A path begins at ``start``, visits each day's distinct channels up to the account's first
    meeting, and ends in ``won`` or ``lost``. It has at most six steps per calendar day.
    """
    path_window = group_window(ACCOUNT_KEY).orderBy("event_date", "channel")
    full_path_window = path_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    won_on = col("won_on")
    paths = (
        with_channel(filters.filter_dated(events), campaigns)
        .groupBy(*ACCOUNT_KEY, "event_date", "channel")
        .agg(F.min(date_if_type(MEETING)).alias("won_on"))
        .withColumn("won_on", F.min(won_on).over(full_path_window))
        .filter(won_on.isNull() | (col("event_date") <= won_on))
        .select(
            "client_id",
            lag("channel", default=START).over(path_window).alias("before"),
            "channel",
            lead("channel").over(path_window).isNull().alias("is_last"),
            when(won_on.isNull(), LOST).otherwise(WON).alias("ending"),
        )
    )
    final_transition = when(col("is_last"), _step("channel", "ending"))
    return (
        paths.select(
            "client_id", inline(array(_step("before", "channel"), final_transition))
        )
        .filter(col("source").isNotNull())
        .groupBy("client_id", "source", "target")
        .agg(count("*").alias("steps"))
    )


def channel_removal_effect(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute each client's Markov chain meeting probability with and without each channel.

    A client's chain has nine states regardless of account count, so it is solved in a single row.
    """
    flat_index = _state_index(col("source")) * len(STATES) + _state_index(col("target"))
    chains = (
        channel_transitions(events, campaigns)
        .groupBy("client_id")
        .agg(
            map_from_entries(collect_list(struct(flat_index, "steps"))).alias("steps"),
            collect_set(when(col("source") != START, col("source"))).alias("channels"),
        )
    )
    counts = col("steps")
    channel_index = _state_index(col("channel"))
    return (
        chains.withColumn("win_probability", _win_probability(counts, removed=lit(-1)))
        .select(
            "client_id", explode("channels").alias("channel"), "win_probability", counts
        )
        .withColumn(
            "win_probability_without", _win_probability(counts, removed=channel_index)
        )
        .drop("steps")
    )


def _step(source: str, target: str) -> Column:
    return struct(col(source).alias("source"), col(target).alias("target"))


def _state_index(state: Column) -> Column:
    return (array_position(lit(list(STATES)), state) - 1).cast("int")


def _win_probability(counts: Column, removed: Column) -> Column:
    """Return the probability of reaching ``won`` from ``start``, avoiding state index ``removed``.

    Uses state elimination on the transition counts: each remaining channel's incoming weight is
    redistributed over its outgoing transitions. The reduced ``start`` row then gives the absorption
    probabilities. There is no subtraction, so an unreachable ``won`` state yields exactly zero.
    """
    states = lit(list(range(len(STATES))))
    weights = transform(
        states,
        lambda i: transform(
            states,
            lambda j: coalesce(try_element_at(counts, i * len(STATES) + j), lit(0.0)),
        ),
    )

    def eliminate_state(matrix: Column, k: Column) -> Column:
        def mask_state(row: Column) -> Column:
            return transform(row, lambda weight, j: when(j == k, 0.0).otherwise(weight))

        def redistribute_weight(row: Column) -> Column:
            outgoing = mask_state(matrix[k])
            increments = aggregate(
                outgoing,
                lit(0.0),
                _add,
                lambda total: transform(
                    outgoing, lambda weight: row[k] * weight / total
                ),
            )
            return when(
                row[k] > 0, zip_with(mask_state(row), increments, _add)
            ).otherwise(row)

        return transform(matrix, redistribute_weight)

    remaining_channels = array_remove(lit(list(range(len(EVENT_CHANNELS)))), removed)
    start = STATES.index(START)
    won = STATES.index(WON)
    return aggregate(
        remaining_channels,
        weights,
        eliminate_state,
        lambda matrix: matrix[start][won] / aggregate(matrix[start], lit(0.0), _add),
    )


def _add(one: Column, other: Column) -> Column:
    return one + other
