"""Check analytics with no SQL equivalent against brute-force results or known synthetic effects."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from funnelmart.analytics import attribution, journeys, queries, spend
from funnelmart.analytics.audiences import company_groups
from funnelmart.analytics.lift import campaign_lift
from funnelmart.staging.sql import EVENTS_WITH_CHANNEL
from tests.support.compare import assert_rows_equal
from tests.support.rows import accounts, ad_spend, campaigns, day, events, make_df
from tests.support.scoring import query_staging

CURVES_SCHEMA = """
client_id string, channel string, current_spend double, current_meetings bigint, elasticity double
"""


def make_meeting(event_date, **overrides):
    return dict(event_type="meeting_booked", event_date=event_date, **overrides)


def compute_conversion_probability(
    transitions: Counter, removed_channel: str | None
) -> float:
    states = sorted({source for source, _ in transitions} - {removed_channel})
    out_counts = np.array(
        [
            sum(n for (source, _), n in transitions.items() if source == s)
            for s in states
        ]
    )
    transition_matrix = (
        np.array([[transitions[a, b] for b in states] for a in states])
        / out_counts[:, None]
    )
    direct_win_probs = (
        np.array([transitions[state, "won"] for state in states]) / out_counts
    )
    return np.linalg.solve(np.eye(len(states)) - transition_matrix, direct_win_probs)[
        states.index("start")
    ]


def test_removal_effect_matches_markov_chain_solution_per_client(spark, data_dir):
    dated_events = query_staging(
        data_dir, f"FROM ({EVENTS_WITH_CHANNEL}) WHERE event_date IS NOT NULL"
    )
    expected = []
    for client, client_events in dated_events.groupby("client_id"):
        transitions = Counter()
        for _, account in client_events.groupby("account_id"):
            conversion_date = min(
                account.event_date[account.event_type == "meeting_booked"], default=None
            )
            touchpoints = sorted(set(zip(account.event_date, account.channel)))
            path = [
                channel
                for dt, channel in touchpoints
                if not conversion_date or dt <= conversion_date
            ]
            transitions.update(
                itertools.pairwise(
                    ["start", *path, "won" if conversion_date else "lost"]
                )
            )
        for channel in {source for source, _ in transitions} - {"start"}:
            probabilities = (
                compute_conversion_probability(transitions, removed)
                for removed in (None, channel)
            )
            expected.append((client, channel, *probabilities))
    assert_rows_equal(queries.channel_removal_effect(spark, data_dir), expected)


def test_unreachable_conversion_has_exactly_zero_probability(spark):
    events_df = events(
        spark,
        {},
        make_meeting("2026-03-09"),
        dict(account_id="a2"),
        dict(client_id="c2"),
    )
    effects_df = attribution.channel_removal_effect(
        events_df, campaigns(spark, {})
    ).orderBy("client_id")
    converting, non_converting = effects_df.collect()
    assert converting.win_probability == pytest.approx(0.5)
    assert converting.win_probability_without == non_converting.win_probability == 0.0


def test_attribution_lookback_window_is_exactly_ninety_days(spark):
    events_df = events(
        spark,
        dict(campaign_id="too_early", event_date="2025-12-30"),
        *[dict(campaign_id="assist", event_date="2025-12-31")] * 2,
        make_meeting("2026-03-31", revenue_influenced=90),
        dict(campaign_id="too_late", event_date="2026-04-01"),
    )
    attribution_df = attribution.multi_touch_attribution(events_df)
    assert_rows_equal(
        attribution_df, [("c1", "assist", 0, 60.0), ("c1", "k1", 90, 30.0)]
    )


def test_new_journey_starts_only_when_gap_exceeds_thirty_days(spark):
    dates = ("2026-01-01", "2026-01-31", "2026-03-03")
    events_df = events(spark, *(dict(event_date=dt) for dt in dates))
    assert_rows_equal(
        journeys.buying_journeys(events_df).select(
            "journey_no", "last_date", "event_count"
        ),
        [(1, day("2026-01-31"), 2), (2, day("2026-03-03"), 1)],
    )


def test_company_groups_match_names_transitively_and_ignore_blanks(spark):
    names = [
        *[
            ("a3", "Firm  One\n"),
            ("a2", "firm one"),
            ("a2", "Firm Two"),
            ("a1", " FIRM\tTWO"),
        ],
        *[("b1", " "), ("b2", ""), ("b3", None), ("d1", "Ärzte"), ("d2", "ärzte")],
    ]
    accounts_df = accounts(
        spark, *(dict(account_id=i, account_name=n, client_id=i) for i, n in names)
    )
    linked_rows = [(account_id, "a1", 3, 3) for account_id in ("a1", "a2", "a3")]
    singleton_rows = [
        (account_id, account_id, 1, 1) for account_id in ("b1", "b2", "b3", "d1", "d2")
    ]
    assert_rows_equal(company_groups(accounts_df), linked_rows + singleton_rows)


def test_reallocation_matches_brute_force_optimum(spark):
    rng, steps = random.Random(5), 40
    curves_by_client = {
        f"c{n}": [
            (rng.uniform(10, 100), rng.choice([0, 3, 10, 40]), rng.uniform(0.1, 0.9))
            for _ in range(n % 3 + 1)
        ]
        for n in range(18)
    }
    rows = [
        (c, f"channel{i}", *curve)
        for c, curves in curves_by_client.items()
        for i, curve in enumerate(curves)
    ]
    allocations = spend.reallocate_budget(
        make_df(spark, CURVES_SCHEMA, rows), steps=steps
    ).toPandas()

    for client, allocation in allocations.groupby("client_id"):
        client_curves = curves_by_client.pop(client)
        step_size = sum(amount for amount, _, _ in client_curves) / steps
        step_limits = [int(amount / 2 / step_size) for amount, _, _ in client_curves]
        step_ranges = [range(-limit, limit + 1) for limit in step_limits]
        max_meetings = max(
            sum(
                m * (1 + n * step_size / s) ** e
                for (s, m, e), n in zip(client_curves, deltas)
            )
            for deltas in itertools.product(*step_ranges)
            if sum(deltas) == 0
        )
        assert allocation.expected_meetings.sum() == pytest.approx(max_meetings)
    assert not curves_by_client


def test_reallocation_preserves_client_spend_and_never_reduces_meetings(
    spark, data_dir
):
    allocations = queries.budget_reallocation(spark, data_dir).toPandas()
    totals = allocations.groupby("client_id").sum()
    assert np.allclose(totals.proposed_spend, totals.current_spend)
    assert (totals.expected_meetings >= totals.current_meetings - 1e-9).all()
    assert totals.expected_meetings.sum() > totals.current_meetings.sum()
    assert (
        (allocations.proposed_spend / allocations.current_spend)
        .between(0.5 - 1e-9, 1.5 + 1e-9)
        .all()
    )


def test_channel_curves_recover_known_elasticity(spark):
    meeting_counts = {f"k{n}": n % 20 + 1 for n in range(60)}
    spend_rows = [
        dict(campaign_id=k, actual_spend=(1 + n) ** 4)
        for k, n in meeting_counts.items()
    ]
    curves_df = spend.channel_curves(
        events(
            spark,
            *(
                make_meeting(None, campaign_id=k)
                for k, n in meeting_counts.items()
                for _ in range(n)
            ),
        ),
        campaigns(spark, *(dict(campaign_id=k) for k in meeting_counts)),
        ad_spend(spark, *spend_rows),
    )
    assert curves_df.first().elasticity == pytest.approx(0.25, abs=0.005)


def test_lift_controls_for_selection_bias_and_market_trend(spark):
    treated = [f"r{n}" for n in range(4)]
    controls = [f"o{n}" for n in range(8)]
    events_df = events(
        spark,
        # Treated accounts have a baseline of two meetings a month. Both groups book one more in March.
        *(
            make_meeting("2026-02-09", account_id=a, campaign_id="x")
            for a in treated * 2
        ),
        *(
            make_meeting("2026-03-09", account_id=a, campaign_id="x")
            for a in treated * 2
        ),
        *(
            make_meeting("2026-03-20", account_id=a, campaign_id="x")
            for a in treated + controls
        ),
        *(dict(account_id=a) for a in [*treated, *treated, "peerless", "unlisted"]),
        # Incremental meetings caused by the campaign.
        *(make_meeting("2026-03-25", account_id=a) for a in treated[:3]),
        # Touchpoints outside the campaign period and meetings with a null date are ignored.
        dict(account_id="o1", event_date="2026-04-01"),
        make_meeting(None, account_id="r1"),
    )
    account_rows = [dict(account_id=a) for a in [*treated, *controls, "o1"]]
    lift_df = campaign_lift(
        events_df,
        campaigns(spark, *[dict(start_date="2026-03-01", end_date="2026-03-31")] * 2),
        accounts(spark, *account_rows, dict(account_id="peerless", industry="Mining")),
        day("2026-03-31"),
    )
    assert_rows_equal(lift_df, [("c1", "k1", 1, True, 5, 4, 8, 15, 12.0, 3.0, 5.0)])


def test_lift_uses_only_observed_months_and_clamps_expected_meetings_at_zero(spark):
    periods = {
        "ended": ("2026-01-01", "2026-03-31"),
        "running": ("2026-01-01", "2026-08-31"),
        "early": ("2025-09-01", "2026-03-31"),
        "first": ("2025-07-01", "2026-03-31"),
        "slump": ("2026-03-01", "2026-03-31"),
    }
    meeting_dates = [f"{2025 + n // 12}-{n % 12 + 1:02}-09" for n in range(6, 15)]
    events_df = events(
        spark,
        # One account books monthly regardless of campaigns. Another industry books only in February.
        *(make_meeting(dt, campaign_id="x") for dt in meeting_dates),
        make_meeting("2026-02-09", campaign_id="x", account_id="m2"),
        *(
            dict(
                campaign_id=name,
                event_date=start,
                account_id="m1" if name == "slump" else "a1",
            )
            for name, (start, _) in periods.items()
        ),
    )
    lift_df = campaign_lift(
        events_df,
        campaigns(
            spark,
            *(
                dict(campaign_id=k, start_date=a, end_date=b)
                for k, (a, b) in periods.items()
            ),
        ),
        accounts(
            spark,
            *(dict(account_id=a, industry=a[0]) for a in ("a1", "a2", "m1", "m2")),
        ),
        run_date=day("2026-04-10"),
        history_start=day("2025-07-01"),
    )
    assert_rows_equal(
        lift_df.select(
            "campaign_id",
            "compared_months",
            "estimable",
            "expected_meetings",
            "extra_meetings",
        ),
        [
            ("ended", 3, True, 3.0, 0.0),
            ("running", 3, True, 3.0, 0.0),
            ("early", 2, True, 2.0, 0.0),
            ("first", 0, False, None, None),
            ("slump", 1, True, 0.0, 0.0),
        ],
    )


def test_unknown_channel_spend_is_reported_but_not_reallocated(spark):
    channels = {"k1": "email", "k2": "google", "k3": "tv", "k4": None}
    curves_df = spend.channel_curves(
        events(spark, make_meeting(None)),
        campaigns(
            spark, *(dict(campaign_id=k, channel=name) for k, name in channels.items())
        ),
        ad_spend(spark, *(dict(campaign_id=k, actual_spend=100) for k in channels)),
    )
    allocation_df = spend.reallocate_budget(curves_df).select(
        "channel", "proposed_spend"
    )
    assert_rows_equal(
        allocation_df, [("email", 150.0), ("google", 50.0), ("other", 200.0)]
    )
