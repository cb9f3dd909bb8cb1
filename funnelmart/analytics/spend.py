"""Spend response curves and budget optimization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    regr_intercept,
    regr_r2,
    regr_slope,
    regr_sxx,
    regr_sxy,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from funnelmart.domain import CHANNEL_KEY, CHANNELS, OTHER_CHANNEL
from funnelmart.functions.events import is_meeting
from funnelmart.functions.numbers import as_double, count_where
from funnelmart.marts.budget import campaign_spend
from funnelmart.operators import filters
from funnelmart.operators.peers import with_group_totals
from funnelmart.staging.dimensions import get_campaign_owners

# Elasticities are clamped to this range so that spend has positive but diminishing returns.
ELASTICITY_BOUNDS = (0.1, 0.9)

# The estimate falls back to this prior when campaign spend has no variance.
PRIOR_ELASTICITY = 0.5

# Shrinkage strength: the sum of squared deviations in log spend at which data and prior have
# equal weight.
PRIOR_STRENGTH = 10.0


def campaign_results(
    events: DataFrame, campaigns: DataFrame, ad_spend: DataFrame
) -> DataFrame:
    """Return client, channel, conversions and meetings per known campaign with positive spend."""
    conversion_counts = (
        filters.filter_conversions(events)
        .groupBy("campaign_id")
        .agg(
            count("*").alias("conversions"), count_where(is_meeting()).alias("meetings")
        )
    )
    return (
        get_campaign_owners(campaigns)
        .join(campaign_spend(ad_spend).filter(col("spend") > 0), "campaign_id")
        .join(conversion_counts, "campaign_id", "left")
        .fillna(0, ["conversions", "meetings"])
    )


def spend_response_curves(
    events: DataFrame, campaigns: DataFrame, ad_spend: DataFrame
) -> DataFrame:
    """Fit an OLS regression of ln(1 + conversions) on ln(spend) per client and channel.

    Each campaign is one observation. Groups with fewer than three campaigns, or with constant spend
    or conversions, are dropped.
    """
    y, x = _log_conversions_and_spend()
    has_variance = (F.min("spend") < F.max("spend")) & (
        F.min("conversions") < F.max("conversions")
    )
    return (
        campaign_results(events, campaigns, ad_spend)
        .groupBy(*CHANNEL_KEY)
        .agg(
            count("*").alias("campaign_count"),
            regr_slope(y, x).alias("elasticity"),
            regr_intercept(y, x).alias("intercept"),
            regr_r2(y, x).alias("r_squared"),
            has_variance.alias("varied"),
        )
        .filter(col("varied") & (col("campaign_count") >= 3))
        .drop("varied")
    )


def channel_curves(
    events: DataFrame, campaigns: DataFrame, ad_spend: DataFrame
) -> DataFrame:
    """Return each client's spend, meetings and estimated elasticity for the five known channels.

    A client has few campaigns per channel, so its slope is shrunk toward the channel's pooled slope
    across clients. The slope is fitted on conversions, which are less sparse than meetings. Null
    and unknown channels map to ``other``, which has a null elasticity and so is never reallocated.
    """
    y, x = _log_conversions_and_spend()
    is_known = col("channel").isin(*CHANNELS)
    client_stats = (
        campaign_results(events, campaigns, ad_spend)
        .withColumn("channel", when(is_known, col("channel")).otherwise(OTHER_CHANNEL))
        .groupBy(*CHANNEL_KEY)
        .agg(
            as_double(F.sum("spend")).alias("current_spend"),
            F.sum("meetings").alias("current_meetings"),
            regr_sxy(y, x).alias("sxy"),
            regr_sxx(y, x).alias("sxx"),
        )
    )
    pooled_slope = _shrunk_slope(F.sum("sxy"), F.sum("sxx"), lit(PRIOR_ELASTICITY))
    slope = _shrunk_slope(col("sxy"), col("sxx"), col("market"))
    lower_bound, upper_bound = map(lit, ELASTICITY_BOUNDS)
    return with_group_totals(
        client_stats, ["channel"], pooled_slope.alias("market")
    ).select(
        *CHANNEL_KEY,
        "current_spend",
        "current_meetings",
        when(is_known, least(greatest(slope, lower_bound), upper_bound)).alias(
            "elasticity"
        ),
    )


def reallocate_budget(
    curves: DataFrame, max_change: float = 0.5, steps: int = 200
) -> DataFrame:
    """Reallocate each client's fixed total spend across channels to maximize expected meetings.

    ``curves`` is the output of :func:`channel_curves`: meetings scale as ``spend ** elasticity``.
    Each greedy iteration transfers one budget unit (``1 / steps`` of the total) from the channel
    with the smallest marginal loss to the one with the largest marginal gain, if the net gain is
    positive. With diminishing returns, this converges to the optimum at that granularity. Each
    channel's relative change in spend is capped at ``max_change``, because the curves are
    unreliable far from the observed spend.
    """
    if not 0 <= max_change <= 1:
        raise ValueError("A channel's spend can change by a share between 0 and 1.")
    fields = ("channel", "current_spend", "current_meetings", "elasticity")
    client_curves = curves.groupBy("client_id").agg(
        sort_array(collect_list(struct(*fields))).alias("curves"),
        (F.sum("current_spend") / steps).alias("part"),
        lit(max_change).alias("max_change"),
    )
    initial = _plan_next_transfer(array_repeat(lit(0), size("curves")))
    final = aggregate(
        sequence(lit(1), lit(steps)), initial, lambda plan, _: _step(plan)
    )
    per_channel = inline(arrays_zip("curves", final.moved)).alias("curve", "parts")
    curve, delta = col("curve"), col("parts")
    return client_curves.select("client_id", "part", per_channel).select(
        "client_id",
        "curve.*",
        _adjusted_spend(curve, delta).alias("proposed_spend"),
        _projected_meetings(curve, delta).alias("expected_meetings"),
    )


def _adjusted_spend(curve: Column, delta: Column) -> Column:
    return greatest(curve.current_spend + delta * col("part"), lit(0.0))


def _projected_meetings(curve: Column, delta: Column) -> Column:
    spend_ratio = _adjusted_spend(curve, delta) / curve.current_spend
    return curve.current_meetings * F.pow(
        spend_ratio, coalesce(curve.elasticity, lit(0.0))
    )


def _plan_next_transfer(deltas: Column) -> Column:
    """Build a plan struct with ``deltas`` and the best source and target for the next transfer.

    ``deltas`` holds each channel's net change so far, in budget units.
    """

    def find_best_candidate(direction: int) -> Column:
        def score_candidate(delta: Column, index: Column) -> Column:
            curve = col("curves")[index]
            new_delta = delta + direction
            gain = _projected_meetings(curve, new_delta) - _projected_meetings(
                curve, delta
            )
            feasible = F.abs(new_delta) * col("part") <= curve.current_spend * col(
                "max_change"
            )
            feasible &= curve.elasticity.isNotNull()
            return when(feasible, struct(gain.alias("gain"), index.alias("position")))

        return array_max(transform(deltas, score_candidate))

    return struct(
        deltas.alias("moved"),
        find_best_candidate(-1).alias("giver"),
        find_best_candidate(1).alias("taker"),
    )


def _step(plan: Column) -> Column:
    """Apply the next transfer if its net gain is positive; otherwise return the plan unchanged."""

    def update_delta(delta: Column, index: Column) -> Column:
        is_source = index == plan.giver.position
        is_target = index == plan.taker.position
        return delta + is_target.cast("int") - is_source.cast("int")

    has_gain = plan.giver.gain + plan.taker.gain > 0
    return when(
        has_gain, _plan_next_transfer(transform(plan.moved, update_delta))
    ).otherwise(plan)


def _log_conversions_and_spend() -> tuple[Column, Column]:
    return log1p("conversions"), log(as_double("spend"))


def _shrunk_slope(sxy: Column, sxx: Column, prior: Column) -> Column:
    return (sxy + prior * PRIOR_STRENGTH) / (sxx + PRIOR_STRENGTH)
