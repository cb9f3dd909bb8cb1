"""Test the physical plan properties that determine whether a job scales to large, skewed data."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, count, when

from funnelmart.analytics import attribution, journeys
from funnelmart.domain import REPORTING_DATE
from funnelmart.incremental import trend
from funnelmart.marts import accounts, campaigns, channels
from funnelmart.operators.joins import lookup
from funnelmart.operators.peers import with_group_totals
from funnelmart.operators.sieve import prefilter_by_keys
from funnelmart.schemas import EVENTS
from funnelmart.sources.csv_lines import parse_lines
from funnelmart.staging import Staging
from tests.support.faults import LARGE_DATA_CONF, configured


@pytest.fixture
def staged(spark, sample_dir):
    with configured(
        spark, {**LARGE_DATA_CONF, "spark.sql.maxMetadataStringLength": "2000"}
    ):
        yield Staging.in_folder(spark, sample_dir)


def get_executed_plan(df) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def find_table_scans(plan: str, table_name: str) -> list[str]:
    return [
        line for line in plan.splitlines() if "FileScan" in line and table_name in line
    ]


def test_top_channels_pushes_down_filters_and_prunes_columns(staged):
    plan = get_executed_plan(
        channels.top_channels(staged.events, staged.campaigns, REPORTING_DATE)
    )
    (events_scan,), (campaigns_scan,) = find_table_scans(
        plan, "raw_events"
    ), find_table_scans(plan, "raw_campaigns")
    assert (
        "GreaterThanOrEqual(event_date,2025-12-31)" in events_scan
        and "In(event_type" in events_scan
    )
    assert "loaded_at" not in events_scan and "campaign_name" not in campaigns_scan


def test_top_accounts_applies_window_group_limit_before_shuffle(staged):
    plan = get_executed_plan(accounts.top_accounts(staged.events, staged.accounts))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


@pytest.mark.parametrize(
    "build",
    [
        lambda s: channels.top_channels(s.events, s.campaigns, REPORTING_DATE),
        lambda s: campaigns.efficient_campaigns(s.events, s.campaigns),
        lambda s: campaigns.outperforming_campaigns(s.events, s.campaigns),
        lambda s: accounts.top_accounts(s.events, s.accounts),
        lambda s: attribution.multi_touch_attribution(s.events),
        lambda s: journeys.buying_journeys(s.events),
    ],
    ids=["channels", "efficiency", "outperformers", "accounts", "credit", "journeys"],
)
def test_events_are_scanned_once_and_partially_aggregated_before_shuffle(staged, build):
    plan = get_executed_plan(build(staged))
    (scan,) = find_table_scans(plan, "raw_events")
    first_stage = plan[: plan.index(scan)].rsplit("Exchange", 1)[1]
    assert "partial_" in first_stage and "Join" not in first_stage
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_refresh_pushes_down_date_filter_and_month_query_prunes_partitions(
    staged, warehouse
):
    table = trend.trend_table(warehouse)
    trend.refresh_trend(staged.events, table)
    batch_df = trend.lookback_batch(staged.events, table.read(), date(2026, 2, 1))
    scans = find_table_scans(get_executed_plan(batch_df), "raw_events")
    assert scans and all(
        "GreaterThanOrEqual(event_date,2026-02-01)" in scan for scan in scans
    )

    month_df = table.read().filter(col("event_month") == date(2025, 6, 1))
    assert re.search(
        r"PartitionFilters: \[[^]]*2025-06-01", get_executed_plan(month_df)
    )


@pytest.mark.parametrize("recount", [trend.lookback_batch, trend.recounted_months])
def test_inactive_account_history_is_filtered_before_shuffle(
    staged, warehouse, recount
):
    table = trend.trend_table(warehouse)
    trend.refresh_trend(staged.events, table)
    plan = get_executed_plan(recount(staged.events, table.read(), date(2026, 2, 1)))

    for events_scan in find_table_scans(plan, "raw_events"):
        assert "GreaterThanOrEqual(event_date,2026-02-01)" in events_scan
    (history_scan,) = [
        scan
        for scan in find_table_scans(plan, trend.TREND)
        if ">= 2026-02-01" not in scan
    ]
    pre_shuffle_plan = plan[: plan.index(history_scan)].rsplit(
        "Exchange hashpartitioning", 1
    )[1]
    assert re.search(r"BroadcastHashJoin \[word", pre_shuffle_plan)


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = prefilter_by_keys(spark.range(200_000), spark.range(1000), ["id"])
    assert (
        filtered_df.filter("id < 1000").count() == 1000 and filtered_df.count() < 1050
    )


def test_lookup_broadcasts_dimension_only_within_size_limit(spark, staged):
    def get_lookup_plan(broadcast_limit):
        return get_executed_plan(
            lookup(
                staged.ad_spend,
                staged.campaigns,
                ["campaign_id"],
                "left",
                broadcast_limit,
            )
        )

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "SortMergeJoin" not in get_lookup_plan(10_000_000)
        assert re.search(
            r"SortMergeJoin \[campaign_id#\d+, _salt", get_lookup_plan(10_000)
        )


def test_with_group_totals_uses_skew_join_for_hot_key(spark, staged):
    skewed_df = spark.range(0, 90_000, numPartitions=16).withColumn(
        "group", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            with_group_totals(skewed_df, ["group"], count("*"))
        )


def test_filter_on_parsed_lines_does_not_repeat_parsing(staged):
    parsed_df = parse_lines(staged.sources.table("event_csv_lines"), EVENTS)
    assert (
        get_executed_plan(parsed_df.filter("outcome = 'loaded'")).count(
            "regexp_extract_all"
        )
        == 1
    )
