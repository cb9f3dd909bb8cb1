"""Next-best-campaign recommendations for engaged accounts.

An active campaign's score for an account is its predicted account acquisition rate times the
account's affinity for its channel. To avoid joining accounts to all their candidates, each client's
campaigns are ranked once per channel. Only an account's top unseen campaign in each channel can be
its best overall, so only those are compared.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    inline,
    lit,
    log,
    log1p,
    struct,
    when,
)

from funnelmart.domain import ACCOUNT_KEY, CAMPAIGN_KEY, CHANNEL_KEY
from funnelmart.functions.dates import month_start, calendar_months_between
from funnelmart.functions.numbers import ratio, sum_where
from funnelmart.learning.fitting import Features, fit_linear
from funnelmart.learning.snapshots import (
    with_as_of_dates,
    days_running,
    past_month_starts,
)
from funnelmart.operators import filters
from funnelmart.operators.joins import null_safe_join, lookup
from funnelmart.operators.peers import group_window, with_group_totals
from funnelmart.operators.ranking import descending_order
from funnelmart.operators.running import running_totals
from funnelmart.scratch import workspace, written
from funnelmart.staging.dimensions import (
    EVENT_CHANNELS,
    get_campaign_plans,
    with_channel,
)

FEATURE_COLUMNS = ("days_ahead", "days_seen", "last_rate", "daily_budget", "saturation")

# Pseudocounts added to both observed and expected counts to smooth small samples. They apply to the
# accounts a campaign acquired last month and the campaigns an account has seen in a channel.
ACQUISITION_PRIOR = 3
AFFINITY_PRIOR = 10


def next_best_campaign(
    events: DataFrame, campaigns: DataFrame, cutoff: date, months: int = 12
) -> DataFrame:
    """Recommend one campaign for the cutoff month to each account with events before the cutoff.

    Candidates are the client's campaigns that are active on the cutoff and not in the account's
    history. Accounts with no candidates are omitted. The model trains on the ``months`` before the
    cutoff.
    """
    snapshot_dates = past_month_starts(cutoff, months)
    with workspace(events.sparkSession, "contacts") as scratch:
        contacts = scratch.written(
            _first_contacts(filters.filter_before(events, cutoff), campaigns)
        )
        snapshots = scratch.written(
            _campaign_snapshots(contacts, campaigns, snapshot_dates)
        )
        campaign_features = scratch.written(
            _with_centered_features(snapshots.filter(col("open_accounts") > 0))
        )
        ranking = scratch.written(_rank_campaigns(campaign_features, cutoff))
        return written(_best_unseen_campaign(contacts, ranking), "recommendations")


def _best_unseen_campaign(contacts: DataFrame, ranking: DataFrame) -> DataFrame:
    """Return each account's top-scoring unseen campaign and its number of candidates."""
    ranked_contacts = lookup(
        contacts, ranking.select(*CAMPAIGN_KEY, "place"), CAMPAIGN_KEY
    )
    affinities = _with_channel_affinity(_best_unseen_ranks(ranked_contacts), contacts)
    top_candidates = null_safe_join(affinities, ranking, [*CHANNEL_KEY, "place"])
    score = struct(col("prediction") + col("liking"), "campaign_id")
    return top_candidates.groupBy(*ACCOUNT_KEY).agg(
        F.sum(col("place_total") - col("met")).alias("candidate_count"),
        F.max(score).campaign_id.alias("campaign_id"),
    )


def _first_contacts(history: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return each account's first-touch month, per campaign and across all campaigns."""
    contacts = (
        with_channel(history, campaigns)
        .groupBy(*ACCOUNT_KEY, "campaign_id", "channel")
        .agg(month_start(F.min("event_date")).alias("met_in"))
    )
    return with_group_totals(
        contacts, ACCOUNT_KEY, F.min("met_in").alias("known_since")
    )


def _campaign_snapshots(
    contacts: DataFrame, campaigns: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Snapshot the campaigns active on each date, with prior reach and subsequent acquisitions."""
    is_active = col("as_of").between(col("start_date"), col("end_date"))
    plans = get_campaign_plans(
        with_as_of_dates(campaigns, snapshot_dates).filter(is_active),
        [*CAMPAIGN_KEY, "as_of"],
    )
    active_campaigns = with_channel(plans, campaigns)
    was_known = (col("known_since") < col("met_in")).alias("was_known")
    months_since_contact = calendar_months_between("met_in", "as_of")
    reach = (
        with_as_of_dates(
            contacts.groupBy(*CAMPAIGN_KEY, "met_in", was_known).count(), snapshot_dates
        )
        .groupBy(*CAMPAIGN_KEY, "as_of")
        .agg(
            sum_where(months_since_contact >= 1, "count").alias("reached"),
            sum_where(months_since_contact == 1, "count").alias("won_last_month"),
            sum_where((months_since_contact == 0) & col("was_known"), "count").alias(
                "won_next_month"
            ),
        )
    )
    cohort_sizes = contacts.groupBy("client_id", "known_since").agg(
        count_distinct("account_id").alias("count")
    )
    engaged_counts = (
        with_as_of_dates(cohort_sizes, snapshot_dates)
        .groupBy("client_id", "as_of")
        .agg(sum_where(col("known_since") < col("as_of"), "count").alias("engaged"))
    )
    with_reach = active_campaigns.join(reach, [*CAMPAIGN_KEY, "as_of"], "left").fillna(
        0, reach.columns[3:]
    )
    return null_safe_join(
        with_reach, engaged_counts, ["client_id", "as_of"]
    ).withColumn("open_accounts", col("engaged") - col("reached"))


def _rank_campaigns(campaign_features: DataFrame, cutoff: date) -> DataFrame:
    """Score campaigns active on the cutoff and rank them per client and channel as ``place``."""
    predict = fit_linear(
        campaign_features.filter(col("as_of") < cutoff),
        Features(
            {name: col(name) for name in FEATURE_COLUMNS}, categorical=["channel"]
        ),
        col("next_rate"),
        penalty=0.01,
        fallback=col("last_rate"),
        weight=log1p("open_accounts"),
    )
    scored = predict(campaign_features.filter(col("as_of") == cutoff))
    scores = scored.select(*CHANNEL_KEY, "campaign_id", "prediction")
    order = descending_order("prediction", "campaign_id")
    return running_totals(scores, CHANNEL_KEY, order, {"place": lit(1)})


def _with_centered_features(snapshots: DataFrame) -> DataFrame:
    """Add ``FEATURE_COLUMNS`` and ``next_rate``, mean-centered over each client's active campaigns.

    Only the ranking within a client matters, so centering removes effects its campaigns share.
    """
    group_keys = ("client_id", "as_of")
    as_of = col("as_of")
    acquired = col("won_last_month")
    days_seen = days_running(add_months(as_of, -1), as_of)
    exposure = days_seen * (col("open_accounts") + acquired)
    with_baseline = with_group_totals(
        snapshots, group_keys, ratio(F.sum(acquired), F.sum(exposure)).alias("usual")
    )
    expressions = {
        "days_ahead": log(days_running(as_of, add_months(as_of, 1))),
        "days_seen": days_seen,
        "last_rate": log(
            (acquired + ACQUISITION_PRIOR)
            / (exposure * col("usual") + ACQUISITION_PRIOR)
        ),
        "daily_budget": log(ratio("budget", datediff("end_date", "start_date") + 1)),
        "saturation": ratio("reached", "engaged"),
        "next_rate": log((col("won_next_month") + 0.5) / (col("open_accounts") + 1)),
    }
    means = (avg(name).alias(f"mean_{name}") for name in expressions)
    centered = {name: col(name) - col(f"mean_{name}") for name in expressions}
    with_means = with_group_totals(
        with_baseline.withColumns(expressions), group_keys, *means
    )
    return with_means.withColumns(centered).fillna(0, list(expressions))


def _best_unseen_ranks(ranked_contacts: DataFrame) -> DataFrame:
    """Find the best unseen rank (``place``) per account and channel.

    Also counts all campaigns seen (``contacts``) and ranked campaigns seen (``met``). The best
    unseen rank is either 1 or directly follows a seen rank, so only those ranks are checked.
    """

    def build_rank_entry(channel: Column, rank: Column, contact_count: int) -> Column:
        entry = struct(channel, rank, lit(contact_count))
        return entry.cast("struct<channel: string, place: bigint, contacts: int>")

    channel, rank = col("channel"), col("place")
    seen_and_next_ranks = array(
        build_rank_entry(channel, rank, 1), build_rank_entry(channel, rank + 1, 0)
    )
    top_ranks = array(
        *(build_rank_entry(lit(name), lit(1), 0) for name in EVENT_CHANNELS)
    )
    accounts = ranked_contacts.select(*ACCOUNT_KEY).distinct()
    is_seen = col("contacts") > 0
    return (
        ranked_contacts.select(*ACCOUNT_KEY, inline(seen_and_next_ranks))
        .unionByName(accounts.select(*ACCOUNT_KEY, inline(top_ranks)))
        .groupBy(*ACCOUNT_KEY, "channel", "place")
        .agg(F.sum("contacts").alias("contacts"))
        .groupBy(*ACCOUNT_KEY, "channel")
        .agg(
            F.min(when(~is_seen, rank)).alias("place"),
            count(when(is_seen, rank)).alias("met"),
            F.sum("contacts").alias("contacts"),
        )
    )


def _with_channel_affinity(
    account_channels: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Add ``liking``: the smoothed log lift of an account's channel share over its client's."""
    share = col("count") / F.sum("count").over(group_window(["client_id"]))
    baseline_shares = (
        contacts.groupBy(*CHANNEL_KEY)
        .count()
        .select(*CHANNEL_KEY, share.alias("share"))
    )
    with_totals = account_channels.withColumn(
        "all", F.sum("contacts").over(group_window(ACCOUNT_KEY))
    )
    expected = col("all") * coalesce("share", lit(0.0))
    affinity = log((col("contacts") + AFFINITY_PRIOR) / (expected + AFFINITY_PRIOR))
    return null_safe_join(with_totals, baseline_shares, CHANNEL_KEY, "left").withColumn(
        "liking", affinity
    )
