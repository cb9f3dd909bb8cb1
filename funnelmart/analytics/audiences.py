"""Campaign audience overlap and account entity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct

from funnelmart.domain import ACCOUNT_KEY, CAMPAIGN_KEY
from funnelmart.functions.accounts import normalize_company_name
from funnelmart.operators.components import connected_components
from funnelmart.operators.joins import lookup
from funnelmart.operators.peers import with_group_totals
from funnelmart.operators.reuse import with_pushdown_barrier
from funnelmart.operators.similarity import most_similar


def campaign_audience_overlap(
    events: DataFrame, campaigns: DataFrame, k: int = 3
) -> DataFrame:
    """Return each campaign's top ``k`` campaigns by audience overlap, within the same client.

    ``overlap`` is the Jaccard similarity of the two account sets. Events are counted only if the
    campaign belongs to the event's client.
    """
    valid_keys = campaigns.select(*CAMPAIGN_KEY).distinct()
    reached = lookup(
        events.select(*CAMPAIGN_KEY, "account_id"), valid_keys, CAMPAIGN_KEY, "inner"
    )
    audiences = reached.withColumnsRenamed(
        {"campaign_id": "id", "account_id": "element"}
    )
    return most_similar(audiences, ["client_id"], k).select(
        "client_id",
        col("id").alias("campaign_id"),
        col("rank").cast("int").alias("overlap_rank"),
        col("other_id").alias("other_campaign_id"),
        col("shared").alias("shared_accounts"),
        col("similarity").alias("overlap"),
    )


def company_groups(accounts: DataFrame) -> DataFrame:
    """Group account ids across clients into connected components linked by normalized name.

    Each id gets an edge to the minimum id with the same name instead of to every other match, so
    the edge count stays linear even for very common names.
    """
    names = (
        with_pushdown_barrier(
            accounts, name=normalize_company_name(col("account_name"))
        )
        .select("account_id", "name")
        .filter(col("name").isNotNull())
        .distinct()
    )
    edges = with_group_totals(
        names, ["name"], F.min("account_id").alias("least_id")
    ).drop("name")
    components = connected_components(edges).toDF("account_id", "group_id")
    members = (
        accounts.select(*ACCOUNT_KEY)
        .distinct()
        .join(components, "account_id", "left")
        .withColumn("group_id", coalesce("group_id", "account_id"))
    )
    members_with_counts = with_group_totals(
        members,
        ["group_id"],
        count_distinct("account_id").alias("group_size"),
        count_distinct("client_id").alias("group_clients"),
    )
    return members_with_counts.drop("client_id").distinct()
