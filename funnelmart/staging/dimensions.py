"""Campaign and account dimensions, deduplicated by key so that joins do not fan out fact rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from funnelmart.domain import ACCOUNT_KEY, CHANNELS, OTHER_CHANNEL
from funnelmart.functions.accounts import size_band
from funnelmart.operators.joins import lookup
from funnelmart.operators.ranking import top_k

# All channels that with_channel can assign to an event, in alphabetical order.
EVENT_CHANNELS = tuple(sorted((*CHANNELS, OTHER_CHANNEL)))


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, ordered by ``attributes`` ascending with nulls last."""
    order_by = [asc_nulls_last(name) for name in attributes]
    return top_k(df, keys, order_by, 1, "_version", ties=False).select(
        *keys, *attributes
    )


def get_campaign_owners(campaigns: DataFrame) -> DataFrame:
    """Return the client and channel that each campaign's spend and results are attributed to."""
    return deduplicate_by_key(campaigns, ["campaign_id"], ["client_id", "channel"])


def get_campaign_plans(
    campaigns: DataFrame, keys: Sequence[str] = ("campaign_id",)
) -> DataFrame:
    """Return each campaign's maximum budget, earliest start date and latest end date."""
    return campaigns.groupBy(*keys).agg(
        F.max("budget").alias("budget"),
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
    )


def get_known_channels(campaigns: DataFrame) -> DataFrame:
    """Return the alphabetically first known channel for each campaign that has one."""
    with_known_channel = campaigns.filter(col("channel").isin(*CHANNELS))
    return with_known_channel.groupBy("campaign_id").agg(
        F.min("channel").alias("channel")
    )


def with_channel(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add exactly one channel to each event: its campaign's known channel, or 'other'."""
    enriched = lookup(events, get_known_channels(campaigns), ["campaign_id"])
    return enriched.fillna({"channel": OTHER_CHANNEL})


def get_target_accounts(accounts: DataFrame) -> DataFrame:
    """Return each client's target accounts with min industry, max employee count and size band."""
    return (
        accounts.groupBy(*ACCOUNT_KEY)
        .agg(
            F.min("industry").alias("industry"),
            F.max("employee_count").alias("employee_count"),
        )
        .withColumn("size_band", size_band(col("employee_count")))
    )
