"""Test the marts on small inputs with hand-calculated expected results."""

from datetime import UTC, datetime, timedelta

import pytest

from funnelmart.marts.accounts import revenue_concentration, top_accounts
from funnelmart.marts.budget import budget_pacing, budget_vs_actual
from funnelmart.marts.campaigns import efficient_campaigns, outperforming_campaigns
from funnelmart.marts.channels import top_channels, top_channels_history
from funnelmart.marts.engagement import calendar_trend, dense_trend, engagement_trend
from funnelmart.marts.events import enrich_events, publish_enriched_events
from funnelmart.sinks.warehouse import MART
from funnelmart.staging import Staging
from tests.support.compare import assert_rows_equal
from tests.support.examples import RUN_DATE, make_example_sources
from tests.support.faults import list_data_files
from tests.support.rows import accounts, ad_spend, campaigns, day, events


@pytest.fixture(scope="module")
def example(spark):
    return Staging(make_example_sources(spark))


def make_meeting(revenue, **overrides):
    return dict(event_type="meeting_booked", revenue_influenced=revenue, **overrides)


def test_top_channels_keeps_ties_and_unknown_campaigns(example):
    assert_rows_equal(
        top_channels(example.events, example.campaigns, RUN_DATE),
        [
            ("c1", "linkedin", 500, 1),
            ("c1", "google", 300, 2),
            ("c1", "email", 200, 3),
            ("c1", "display", 200, 3),
            ("c2", "linkedin", 80, 1),
            ("c2", None, 50, 2),
        ],
    )


def test_top_channels_skips_rank_after_tie(spark):
    revenue_by_channel = {"email": 9, "google": 9, "content": 5, "display": 4}
    ranking_df = top_channels(
        events(
            spark,
            *(
                make_meeting(amount, campaign_id=channel)
                for channel, amount in revenue_by_channel.items()
            ),
        ),
        campaigns(
            spark,
            *(
                dict(campaign_id=channel, channel=channel)
                for channel in revenue_by_channel
            ),
        ),
        RUN_DATE,
    )
    assert_rows_equal(
        ranking_df,
        [("c1", "email", 9, 1), ("c1", "google", 9, 1), ("c1", "content", 5, 3)],
    )


def test_top_channels_counts_event_once_per_matching_campaign_row(spark):
    duplicate_campaigns_df = campaigns(
        spark, {}, {}, dict(channel="google", client_id="c2")
    )
    assert_rows_equal(
        top_channels(events(spark, make_meeting(10)), duplicate_campaigns_df, RUN_DATE),
        [("c1", "email", 20, 1), ("c1", "google", 10, 2)],
    )


def test_top_channels_defaults_to_today_and_includes_future_events(spark):
    today = datetime.now(UTC).date()
    events_df = events(
        spark,
        *(
            make_meeting(abs(n), event_date=today + timedelta(n))
            for n in (-100, -80, 5)
        ),
    )
    assert_rows_equal(
        top_channels(events_df, campaigns(spark, {})), [("c1", "email", 85, 1)]
    )


def test_conversion_can_appear_in_four_month_end_snapshots(spark):
    history_df = top_channels_history(
        events(spark, make_meeting(1, event_date="2025-12-31")),
        campaigns(spark, {}),
        day("2025-11-01"),
        day("2026-06-30"),
    )
    month_ends = ["2025-12-31", "2026-01-31", "2026-02-28", "2026-03-31"]
    assert_rows_equal(
        history_df.select("as_of"), [(day(month_end),) for month_end in month_ends]
    )


def test_engagement_trend_compares_with_previous_active_month(example):
    assert_rows_equal(
        engagement_trend(example.events).filter("account_id IN ('a1', 'a2')"),
        [
            ("c1", "a1", day("2025-11-01"), 1, None, None),
            ("c1", "a1", day("2025-12-01"), 2, 1, 1),
            ("c1", "a1", day("2026-01-01"), 1, 2, -1),
            ("c1", "a1", day("2026-03-01"), 1, 1, 0),
            ("c1", "a2", day("2026-03-01"), 2, None, None),
            ("c2", "a2", day("2026-03-01"), 1, None, None),
        ],
    )


def test_trend_variants_differ_on_inactive_months_and_null_dates(spark):
    dates = ["2026-01-05", "2026-01-31", "2026-03-01", None]
    events_df = events(spark, *(dict(event_date=event_date) for event_date in dates))
    january, february, march = (day(f"2026-0{n}-01") for n in (1, 2, 3))
    id_columns = ("client_id", "account_id")
    assert_rows_equal(
        engagement_trend(events_df).drop(*id_columns),
        [(january, 2, None, None), (march, 1, 2, -1), (None, 1, 1, 0)],
    )
    assert_rows_equal(
        calendar_trend(events_df).drop(*id_columns),
        [(january, 2, None, None), (march, 1, 0, 1), (None, 1, None, None)],
    )
    assert_rows_equal(
        dense_trend(events_df, day("2024-01-01"), RUN_DATE).drop(*id_columns),
        [(january, 2, None, 2.0, 0), (february, 0, -2, 1.0, 1), (march, 1, 1, 1.0, 0)],
    )


def test_efficient_campaigns(example):
    assert_rows_equal(
        efficient_campaigns(example.events, example.campaigns).drop("campaign_name"),
        [
            ("c1", "k1", "linkedin", 900, 2, 450.0, 350.0),
            ("c1", "k2", "linkedin", 300, 1, 300.0, 350.0),
            ("c1", "k2", "linkedin", 300, 1, 300.0, 350.0),
            ("c1", "k5", "display", 0, 1, 0.0, 0.0),
            ("c2", "k6", "linkedin", 1000, 1, 1000.0, 1000.0),
            (None, None, None, None, 1, None, None),
        ],
    )


def test_outperforming_campaigns_depend_on_peer_group(example):
    default_peers_df = outperforming_campaigns(example.events, example.campaigns)
    channel_peers_df = outperforming_campaigns(
        example.events, example.campaigns, peers=["channel"]
    )
    assert_rows_equal(default_peers_df.select("campaign_id"), [("k2",), ("k2",)])
    assert_rows_equal(
        channel_peers_df.select("campaign_id"), [("k1",), ("k2",), ("k2",)]
    )


def test_equal_cost_campaigns_do_not_outperform_peer_mean(spark):
    ids = [f"k{n}" for n in range(3)]
    meetings_df = events(
        spark, *(make_meeting(1, campaign_id=campaign_id) for campaign_id in ids)
    )
    campaigns_df = campaigns(
        spark, *(dict(campaign_id=campaign_id, budget=0.1) for campaign_id in ids)
    )
    assert outperforming_campaigns(meetings_df, campaigns_df).isEmpty()


def test_top_accounts_ranks_within_owning_client(example):
    assert_rows_equal(
        top_accounts(example.events, example.accounts).drop("account_name", "industry"),
        [
            ("c1", "a1", 1800, 5, 360.0, 1),
            ("c1", "a2", 410, 3, 410 / 3, 2),
            ("c2", "a3", 50, 1, 50.0, 1),
            ("c2", "a4", None, 1, None, 2),
        ],
    )


def test_top_accounts_breaks_ties_by_lowest_account_id(spark):
    ids = [f"a{n:02}" for n in range(12)]
    ranking_df = top_accounts(
        events(
            spark,
            *(make_meeting(5, account_id=account_id) for account_id in reversed(ids)),
        ),
        accounts(spark, *(dict(account_id=account_id) for account_id in ids)),
    )
    assert_rows_equal(
        ranking_df.select("account_rank", "account_id"),
        list(enumerate(ids[:10], start=1)),
    )


def test_revenue_concentration_80_percent_threshold_is_inclusive(spark):
    events_df = events(
        spark, *(make_meeting(n, account_id=f"a{n}") for n in (50, 30, 15, 5, -20))
    )
    assert_rows_equal(revenue_concentration(events_df), [("c1", 4, 100, 1.0, 2, 22.5)])


def test_budget_vs_actual(spark):
    budgets = {"over": 100, "exact": 100, "idle": 100, "free": 0, "open": None}
    spend_rows = [
        ("over", 150),
        ("over", -25),
        ("exact", 100),
        ("free", 5),
        ("open", 5),
        ("stray", 9),
    ]
    comparison_df = budget_vs_actual(
        campaigns(
            spark,
            *(dict(campaign_id=k, budget=budget) for k, budget in budgets.items()),
        ),
        ad_spend(
            spark,
            *(dict(campaign_id=k, actual_spend=amount) for k, amount in spend_rows),
        ),
    )
    assert_rows_equal(
        comparison_df.drop("client_id", "campaign_name", "channel", "budget"),
        [
            ("over", 125, -25, -25.0, "over_budget"),
            ("exact", 100, 0, 0.0, "under_budget"),
            ("idle", 0, 100, 100.0, "under_budget"),
            ("free", 5, -5, None, "over_budget"),
            ("open", 5, None, None, None),
        ],
    )


def test_planned_spend_is_clamped_between_zero_and_budget(spark):
    campaigns_df = campaigns(
        spark, dict(budget=100, start_date="2026-03-02", end_date="2026-03-05")
    )
    spend_df = ad_spend(
        spark, *(dict(spend_date=f"2026-03-0{n}", actual_spend=10) for n in (1, 2, 9))
    )
    assert_rows_equal(
        budget_pacing(campaigns_df, spend_df).select(
            "cumulative_spend", "planned_spend", "pace"
        ),
        [(10, 0.0, None), (20, 25.0, 0.8), (30, 100.0, 0.3)],
    )


def test_enrichment_does_not_duplicate_events_or_join_across_tenants(spark):
    enriched_df = enrich_events(
        events(spark, {}, dict(client_id="c2")),
        campaigns(
            spark, dict(channel=None, campaign_name="A"), dict(campaign_name="B")
        ),
        accounts(spark, dict(client_id="c2", employee_count=9), dict(client_id="c2")),
    )
    columns = (
        "client_id",
        "campaign_name",
        "campaign_found",
        "employee_count",
        "account_found",
    )
    assert_rows_equal(
        enriched_df.select(*columns),
        [("c1", "B", True, None, False), ("c2", None, False, 9, True)],
    )


def test_enriched_events_are_partitioned_by_month_including_null_dates(
    spark, warehouse
):
    events_df = events(spark, {}, dict(event_date=None))
    published_df = publish_enriched_events(
        events_df, campaigns(spark), accounts(spark), warehouse
    )
    assert_rows_equal(
        published_df.select("event_month"), [(day("2026-03-01"),), (None,)]
    )
    assert list_data_files(
        warehouse.table(MART, "enriched_events"), "event_month=2026-03-01"
    )
