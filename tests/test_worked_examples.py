"""Test reports against hand-calculated results, with a row on each side of each boundary."""

from funnelmart.analytics import journeys
from funnelmart.marts.accounts import segment_coverage, top_accounts_global
from funnelmart.marts.campaigns import campaign_funnel
from funnelmart.marts.channels import channel_return_on_spend
from funnelmart.marts.engagement import account_momentum
from tests.support.compare import assert_rows_equal
from tests.support.rows import accounts, ad_spend, campaigns, day, events

SEEN = "impression"
CLICK = "click"
FORM = "form_fill"
MEETING = "meeting_booked"


def make_event(
    account_id, event_date, event_type=CLICK, revenue=None, **overrides
) -> dict:
    return dict(
        account_id=account_id,
        event_date=event_date,
        event_type=event_type,
        revenue_influenced=revenue,
        **overrides,
    )


def test_momentum_trend_requires_strict_increase_or_monotonic_decline(spark):
    monthly_counts = {
        "up": (0, 1, 2),
        "level": (1, 1, 2),
        "down": (2, 2, 1),
        "flat": (1, 1, 1),
    }
    monthly_counts |= {"gone": (1, 0, 0), "dip": (2, 0, 1)}
    dates = ("2026-01-01", "2026-02-28", "2026-03-31")
    events_df = events(
        spark,
        *(
            make_event(account_id, date)
            for account_id in monthly_counts
            for date, n in zip(dates, monthly_counts[account_id])
            for _ in range(n)
        ),
        make_event("up", "2025-12-31", revenue=7),
        make_event("up", "2026-04-01", revenue=100),
        make_event("up", None, revenue=100),
        make_event("earlier", "2025-12-31"),
    )
    assert_rows_equal(
        account_momentum(events_df, day("2026-03-31")).drop("client_id"),
        [
            ("up", 0, 1, 2, "accelerating", 7),
            ("level", 1, 1, 2, "mixed", 0),
            ("down", 2, 2, 1, "dropping_off", 0),
            ("flat", 1, 1, 1, "mixed", 0),
            ("gone", 1, 0, 0, "dropping_off", 0),
            ("dip", 2, 0, 1, "mixed", 0),
        ],
    )


def test_funnel_progress_requires_ordered_steps_and_allows_same_day(spark):
    march_1, march_2, march_9 = (day(f"2026-03-0{n}") for n in (1, 2, 9))
    events_df = events(
        spark,
        *(
            make_event("at_once", march_1, event_type, campaign_id=event_type)
            for event_type in (SEEN, CLICK, FORM, MEETING)
        ),
        *(
            make_event("again", date, event_type)
            for date in (march_1, march_9)
            for event_type in (CLICK, FORM, MEETING)
        ),
        *[make_event("again", march_2, SEEN)] * 2,
        *(
            make_event("skips", march_1, event_type)
            for event_type in (SEEN, FORM, MEETING)
        ),
        make_event("skips", None, CLICK),
        make_event("unseen", march_1, CLICK),
        make_event("unseen", None, SEEN),
    )
    assert_rows_equal(
        journeys.funnel_progress(events_df).drop("client_id"),
        [
            ("at_once", march_1, march_1, march_1, march_1, 4, 0),
            ("again", march_2, march_9, march_9, march_9, 4, 7),
            ("skips", march_1, None, None, None, 1, None),
        ],
    )


def test_cohort_retention_groups_by_calendar_month_and_omits_inactive_months(spark):
    events_df = events(
        spark,
        *(
            make_event("a", date)
            for date in ("2025-12-31", "2026-01-01", "2026-01-02", "2026-03-01")
        ),
        *(make_event("b", date) for date in ("2025-12-01", None)),
        make_event("c", "2026-01-31"),
        make_event("a", "2026-01-01", client_id="c2"),
        make_event("undated", None),
    )
    december = day("2025-12-01")
    january = day("2026-01-01")
    assert_rows_equal(
        journeys.cohort_retention(events_df),
        [
            ("c1", december, 0, 2, 2, 1.0),
            ("c1", december, 1, 1, 2, 0.5),
            ("c1", december, 3, 1, 2, 0.5),
            ("c1", january, 0, 1, 1, 1.0),
            ("c2", january, 0, 1, 1, 1.0),
        ],
    )


def test_path_ends_on_first_meeting_date(spark):
    campaign_channels = [
        ("g", "google"),
        ("e", "linkedin"),
        ("e", "email"),
        ("d", "display"),
        ("t", "tv"),
    ]
    events_df = events(
        spark,
        make_event("a", "2026-03-01", campaign_id="g"),
        make_event("a", "2026-03-03", campaign_id="g"),
        make_event("a", "2026-03-04", MEETING, campaign_id="e"),
        make_event("a", "2026-03-05", MEETING, campaign_id="d"),
        make_event("b", "2026-03-01", campaign_id="g"),
        make_event("b", "2026-03-11", MEETING, campaign_id="e"),
        *(
            make_event("c", "2026-03-02", MEETING, campaign_id=campaign_id)
            for campaign_id in ("t", "unknown", "d")
        ),
        make_event("undated", None, MEETING),
        make_event("undated", "2026-03-01"),
    )
    campaigns_df = campaigns(
        spark,
        *(
            dict(campaign_id=campaign_id, channel=channel)
            for campaign_id, channel in campaign_channels
        ),
    )
    assert_rows_equal(
        journeys.paths_to_meeting(events_df, campaigns_df),
        [("c1", "google>email", 2, 6.5), ("c1", "display>other", 1, 0.0)],
    )


def test_coverage_size_bands_end_at_99_and_999_and_roll_up_to_each_level(spark):
    account_rows = [
        dict(account_id=str(n), employee_count=n) for n in (0, 1, 99, 100, 999, 1000)
    ]
    accounts_df = accounts(
        spark,
        *(row | dict(industry="Media") for row in account_rows),
        dict(account_id="1000", employee_count=5, industry="Retail"),
        dict(account_id="blank"),
    )
    events_df = events(
        spark,
        *[make_event("1", None, FORM, 10)] * 2,
        make_event("99", None, CLICK, 500),
        make_event("100", None, MEETING),
        make_event("999", None, MEETING, 500, client_id="c2"),
    )
    assert_rows_equal(
        segment_coverage(events_df, accounts_df),
        [
            ("size_band", "c1", "Media", "unknown", 1, 0, 0, 0),
            ("size_band", "c1", "Media", "small", 2, 2, 1, 20),
            ("size_band", "c1", "Media", "medium", 2, 1, 1, 0),
            ("size_band", "c1", "Media", "large", 1, 0, 0, 0),
            ("size_band", "c1", None, "unknown", 1, 0, 0, 0),
            ("industry", "c1", "Media", None, 6, 3, 2, 20),
            ("industry", "c1", None, None, 1, 0, 0, 0),
            ("client", "c1", None, None, 7, 3, 2, 20),
            ("all", None, None, None, 7, 3, 2, 20),
        ],
    )


def test_return_on_spend_requires_positive_spend_and_avoids_double_counting(spark):
    campaigns_df = campaigns(
        spark, dict(channel=None), {}, dict(client_id="c2", channel="content")
    )
    daily_spend = [
        ("2026-01-31", 40),
        ("2026-01-01", 10),
        ("2026-02-01", -5),
        (None, 99),
    ]
    spend_df = ad_spend(
        spark,
        *(dict(spend_date=date, actual_spend=amount) for date, amount in daily_spend),
        dict(campaign_id="unknown", actual_spend=99),
    )
    events_df = events(
        spark,
        make_event("a", "2026-01-09", MEETING, 70, client_id="c9"),
        make_event("a", "2026-01-09", MEETING),
        make_event("a", "2026-01-09", FORM, 30),
        make_event("a", "2026-03-01", MEETING, 8),
        make_event("a", "2026-04-01", CLICK, 99),
        make_event("a", None, MEETING, 99),
    )
    assert_rows_equal(
        channel_return_on_spend(events_df, campaigns_df, spend_df),
        [
            ("c1", "email", day("2026-01-01"), 50, 100, 2, 2.0, 25.0),
            ("c1", "email", day("2026-02-01"), -5, 0, 0, None, None),
            ("c1", "email", day("2026-03-01"), 0, 8, 1, None, 0.0),
        ],
    )


def test_funnel_rates_may_exceed_one_and_are_null_for_zero_denominator(spark):
    events_df = events(
        spark,
        make_event("a", None, SEEN),
        *[make_event("a", None, CLICK, 99)] * 2,
        make_event("b", None, MEETING, 5),
        make_event("c", None, None),
        make_event("c", None, "CLICK"),
        make_event("a", None, FORM, campaign_id="k2"),
    )
    assert_rows_equal(
        campaign_funnel(events_df),
        [
            ("c1", "k1", 1, 2, 0, 1, 2, 3, 2.0, 0.0, None, 5),
            ("c1", "k2", 0, 0, 1, 0, 0, 1, None, None, 0.0, None),
        ],
    )


def test_global_ranking_includes_unmatched_accounts_and_breaks_ties_by_id(spark):
    events_df = events(
        spark,
        make_event(None, "2024-01-01", revenue=50, client_id=None),
        make_event(None, "2024-01-01"),
        make_event("twice", "2024-01-01", revenue=10),
        make_event("too_early", "2023-12-31", revenue=999),
        make_event("a_null", "2024-01-01"),
        *(make_event(f"tie{n}", "2024-01-01", revenue=1) for n in range(9)),
    )
    accounts_df = accounts(
        spark, *[dict(account_id="twice")] * 2, dict(account_id=None)
    )
    assert_rows_equal(
        top_accounts_global(events_df, accounts_df),
        [
            (None, None, None, 50, 2, 25.0),
            ("twice", "Firm", None, 20, 2, 10.0),
            *((f"tie{n}", None, None, 1, 1, 1.0) for n in range(8)),
        ],
    )
