"""The denormalized event table that analysts query."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from funnelmart.domain import ACCOUNT_KEY, CAMPAIGN_KEY
from funnelmart.functions.dates import month_start
from funnelmart.operators.cells import join_dimensions
from funnelmart.sinks.table import Layout
from funnelmart.sinks.warehouse import MART, Warehouse
from funnelmart.staging.dimensions import deduplicate_by_key

CAMPAIGN_ATTRIBUTES = ("channel", "campaign_name")
ACCOUNT_ATTRIBUTES = ("account_name", "industry", "employee_count")
_BUCKETS = 32


def enrich_events(
    events: DataFrame, campaigns: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Add campaign and account attributes from the same client, keeping one row per event.

    Events are shuffled once, before the dimension joins, and the output is clustered by month.
    """
    dimensions = [
        (
            _prepare_dimension(
                accounts, ACCOUNT_KEY, ACCOUNT_ATTRIBUTES, "account_found"
            ),
            ACCOUNT_KEY,
        ),
        (
            _prepare_dimension(
                campaigns, CAMPAIGN_KEY, CAMPAIGN_ATTRIBUTES, "campaign_found"
            ),
            CAMPAIGN_KEY,
        ),
    ]
    bucket_exprs = [pmod(xxhash64(key), lit(_BUCKETS)) for key in ACCOUNT_KEY]
    enriched_df = join_dimensions(
        events, dimensions, [month_start("event_date"), *bucket_exprs]
    )
    attributes = (*CAMPAIGN_ATTRIBUTES, *ACCOUNT_ATTRIBUTES)
    match_flags = ["campaign_found", "account_found"]
    return enriched_df.select(*events.columns, *attributes, *match_flags).fillna(
        False, match_flags
    )


def publish_enriched_events(
    events: DataFrame, campaigns: DataFrame, accounts: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite ``mart_enriched_events``, partitioned by ``event_month``, and return its rows."""
    enriched_df = enrich_events(events, campaigns, accounts)
    output_df = enriched_df.withColumn("event_month", month_start("event_date"))
    layout = Layout(("event_month",), rebalance=False)
    return warehouse.store(MART, "enriched_events", output_df, layout)


def _prepare_dimension(
    df: DataFrame, keys: Sequence[str], attributes: Sequence[str], match_flag: str
) -> DataFrame:
    return deduplicate_by_key(df, keys, attributes).withColumn(match_flag, lit(True))
