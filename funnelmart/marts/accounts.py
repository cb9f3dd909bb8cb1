"""Account revenue, ranking and segment coverage marts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.types import StructType

from funnelmart import schemas
from funnelmart.domain import ACCOUNT_KEY, REPORTING_START
from funnelmart.functions.casts import conform_to_schema
from funnelmart.functions.events import conversion_revenue, is_conversion
from funnelmart.functions.numbers import count_where, ratio, sum_money
from funnelmart.operators import filters
from funnelmart.operators.ranking import descending_order, top_k
from funnelmart.operators.rollups import rollup
from funnelmart.operators.running import median_from_positions, running_totals
from funnelmart.staging.dimensions import get_target_accounts

REVENUE_COLUMN = "total_revenue_influenced"
LABEL_COLUMNS = ("account_name", "industry")
COVERAGE_LEVELS = {
    "client": "client_id",
    "industry": "industry",
    "size_band": "size_band",
}


def account_order(revenue_col: str = REVENUE_COLUMN) -> list[Column]:
    """Return a descending revenue sort order, with id and labels as deterministic tiebreakers."""
    return descending_order(revenue_col, "account_id", *LABEL_COLUMNS)


def account_revenue(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate revenue and event counts per known account and the client that targets it.

    An event counts once per matching account row. The denominator of ``revenue_per_event``
    includes all event types. Revenue is null rather than zero for an account that has none.
    """
    versions = accounts.groupBy(*ACCOUNT_KEY, *LABEL_COLUMNS).agg(
        count("*").alias("copies")
    )
    return (
        _aggregate_by_account(events)
        .join(versions, "account_id")
        .select(
            *ACCOUNT_KEY, *LABEL_COLUMNS, *_fanout_totals(col("copies"), REVENUE_COLUMN)
        )
    )


def top_accounts(
    events: DataFrame,
    accounts: DataFrame,
    start_date: date = REPORTING_START,
    k: int = 10,
) -> DataFrame:
    """Return each client's top ``k`` accounts by influenced revenue since ``start_date``."""
    revenue = account_revenue(filters.filter_since(events, start_date), accounts)
    return top_k(revenue, ["client_id"], account_order(), k, "account_rank", ties=False)


def account_league_table(
    events: DataFrame, accounts: DataFrame, start_date: date = REPORTING_START
) -> DataFrame:
    """Rank all of each client's accounts in the same order as :func:`top_accounts`."""
    revenue = account_revenue(filters.filter_since(events, start_date), accounts)
    ranked = running_totals(
        revenue, ["client_id"], account_order(), {"account_rank": lit(1)}
    )
    return ranked.select(*revenue.columns, "account_rank")


def top_accounts_global(
    raw_events: DataFrame,
    raw_accounts: DataFrame,
    start_date: date = REPORTING_START,
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` accounts by revenue across all clients, using the raw tables.

    Invalid rows are not filtered out, so unknown accounts and null account ids are also ranked.
    """
    required_cols = ("account_id", "event_date", "revenue_influenced")
    events = conform_to_schema(
        raw_events, StructType([schemas.EVENTS[name] for name in required_cols])
    )
    versions = raw_accounts.groupBy("account_id", *LABEL_COLUMNS).agg(
        count("*").alias("copies")
    )
    totals = _fanout_totals(coalesce("copies", lit(1)), "total_revenue")
    return (
        _aggregate_by_account(filters.filter_since(events, start_date))
        .join(versions, "account_id", "left")
        .select("account_id", *LABEL_COLUMNS, *totals)
        .orderBy(*account_order("total_revenue"))
        .limit(k)
    )


def revenue_concentration(
    events: DataFrame, start_date: date = REPORTING_START
) -> DataFrame:
    """Measure each client's revenue concentration in its top accounts since ``start_date``.

    Only accounts with positive total revenue are included. All metrics are exact, even when a
    client's accounts span multiple partitions.
    """
    positive_revenue = (
        filters.filter_since(events, start_date)
        .filter(col("revenue_influenced").isNotNull())
        .groupBy(*ACCOUNT_KEY)
        .agg(F.sum("revenue_influenced").alias("revenue"))
        .filter(col("revenue") > 0)
    )
    ranked = running_totals(
        positive_revenue,
        ["client_id"],
        descending_order("revenue", "account_id"),
        {"place": lit(1), "earned": col("revenue")},
    )
    rank = col("place")
    total = col("earned_total")
    return ranked.groupBy("client_id").agg(
        count("*").alias("revenue_accounts"),
        F.sum("revenue").alias("total_revenue"),
        ratio(F.sum(when(rank <= 10, col("revenue"))), F.sum("revenue")).alias(
            "top10_share"
        ),
        F.min(when(col("earned") * 100 >= total * 80, rank)).alias(
            "accounts_for_80_pct"
        ),
        median_from_positions("revenue", rank, rank, col("place_total")).alias(
            "median_account_revenue"
        ),
    )


def segment_coverage(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count engaged and converted target accounts by client, industry and size, with subtotals.

    ``rollup_level`` distinguishes a subtotal row from a row with an unknown industry.
    """
    activity = events.groupBy(*ACCOUNT_KEY).agg(
        count_where(is_conversion()).alias("conversions"),
        F.sum(conversion_revenue()).alias("conversion_revenue"),
    )
    segments = (
        get_target_accounts(accounts)
        .join(activity, list(ACCOUNT_KEY), "left")
        .groupBy(*COVERAGE_LEVELS.values())
        .agg(
            count("*").alias("targets"),
            count("conversions").alias("engaged"),
            count_where(col("conversions") > 0).alias("converted"),
            F.sum("conversion_revenue").alias("conversion_revenue"),
        )
    )
    return rollup(
        segments,
        COVERAGE_LEVELS,
        *(F.sum(name).alias(name) for name in ("targets", "engaged", "converted")),
        sum_money("conversion_revenue").alias("conversion_revenue"),
        grand_total="all",
    )


def _aggregate_by_account(events: DataFrame) -> DataFrame:
    return events.groupBy("account_id").agg(
        F.sum("revenue_influenced").alias("revenue"), count("*").alias("events")
    )


def _fanout_totals(row_count: Column, revenue_col: str) -> list[Column]:
    """Scale totals to reproduce the fan-out of joining events to duplicate account rows."""
    revenue = col("revenue") * row_count
    event_count = col("events") * row_count
    return [
        revenue.alias(revenue_col),
        event_count.alias("total_events"),
        ratio(revenue, event_count).alias("revenue_per_event"),
    ]
