"""Tests that compare sketch estimates with exact results."""

import math
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, date_add, lit, when

from funnelmart.sketches import distributions, queries, reach
from funnelmart.staging.sql import EVENTS_WITH_CHANNEL, IS_CONVERSION
from tests.support.compare import assert_rows_equal
from tests.support.rows import campaigns, events
from tests.support.scoring import join_ground_truth, query_staging


def assert_close_counts(estimate, exact):
    error = (estimate - exact).abs()
    assert (error <= np.maximum(0.05 * exact, 1)).mean() >= 0.95
    assert (error <= np.maximum(0.15 * exact, 3)).all()


def test_account_reach(spark, data_dir):
    ground_truth = query_staging(
        data_dir,
        f"""
        SELECT ['month', 'channel', NULL, 'client'][grouping(channel, event_month) + 1]
                   AS rollup_level,
               client_id, channel, event_month,
               count(*) AS event_count, count(DISTINCT account_id) AS accounts
        FROM (SELECT *, date_trunc('month', event_date)::DATE AS event_month
              FROM ({EVENTS_WITH_CHANNEL}) WHERE event_date IS NOT NULL)
        GROUP BY client_id, ROLLUP (channel, event_month)""",
    )
    joined = join_ground_truth(
        queries.approx_account_reach(spark, data_dir), ground_truth
    )
    assert_close_counts(joined.approx_accounts, joined.accounts)


def test_rolling_reach(spark, data_dir):
    ground_truth = query_staging(
        data_dir,
        """
        SELECT client_id, event_date + ahead::INT AS as_of,
               count(*) AS event_count, count(DISTINCT account_id) AS accounts
        FROM stage_events, range(91) days(ahead)
        WHERE as_of BETWEEN DATE '2024-01-01' AND DATE '2026-03-31'
        GROUP BY ALL""",
    )
    joined = join_ground_truth(
        queries.approx_rolling_reach(spark, data_dir), ground_truth
    )
    assert_close_counts(joined.approx_accounts, joined.accounts)


@pytest.mark.parametrize("days", [0, 1, 6])
def test_rolling_reach_supports_custom_window_sizes(spark, days):
    start = date(2026, 1, 1)
    activity = [
        (-7, "a"),
        (-1, "b"),
        (0, "a"),
        (0, ""),
        (1, "a"),
        (5, "c"),
        (13, "a"),
        (21, "d"),
    ]
    events_df = events(
        spark,
        *(dict(event_date=start + timedelta(n), account_id=a) for n, a in activity),
    )
    windows = {
        end: [a for n, a in activity if end - days <= n <= end] for end in range(21)
    }
    assert_rows_equal(
        reach.rolling_reach(
            reach.daily_reach_summaries(events_df), start, start + timedelta(20), days
        ),
        [
            ("c1", start + timedelta(end), len(w), len(set(w)))
            for end, w in windows.items()
            if w
        ],
    )


def test_channel_overlap(spark, data_dir):
    ground_truth = query_staging(
        data_dir,
        f""",
        audience AS (
            SELECT client_id, channel, list(DISTINCT account_id) AS ids
            FROM ({EVENTS_WITH_CHANNEL}) GROUP BY ALL)
        SELECT client_id, a.channel AS channel_a, b.channel AS channel_b,
               len(list_intersect(a.ids, b.ids)) AS in_both,
               len(a.ids) + len(b.ids) - in_both AS in_either
        FROM audience a JOIN audience b USING (client_id)
        WHERE a.channel < b.channel""",
    )
    joined = join_ground_truth(
        queries.approx_channel_overlap(spark, data_dir), ground_truth
    )
    tolerance = 1 + 0.05 * joined.in_either
    assert ((joined.approx_both - joined.in_both).abs() <= tolerance).all()
    assert ((joined.approx_either - joined.in_either).abs() <= tolerance).all()
    assert joined.approx_both.between(0, joined.approx_either).all()


def test_revenue_quantiles(spark, data_dir):
    ground_truth = query_staging(
        data_dir,
        f"""
        SELECT client_id, event_type, count(*) AS value_count,
               min(revenue_influenced) AS min_revenue, max(revenue_influenced) AS max_revenue,
               list(revenue_influenced ORDER BY revenue_influenced) AS ordered
        FROM stage_events
        WHERE {IS_CONVERSION} AND revenue_influenced IS NOT NULL
        GROUP BY ALL""",
    )
    for row in join_ground_truth(
        queries.approx_revenue_quantiles(spark, data_dir), ground_truth
    ).itertuples():
        for estimate, q in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            min_rank = max(1, math.floor((q - 0.005) * row.value_count))
            assert (
                estimate
                in row.ordered[min_rank - 1 : math.ceil((q + 0.005) * row.value_count)]
            )


def test_heavy_hitter_accounts(spark, data_dir):
    ground_truth = query_staging(
        data_dir,
        """
        SELECT client_id, account_id, count(*) AS events,
               (sum(events) OVER (PARTITION BY client_id))::BIGINT AS client_events
        FROM stage_events GROUP BY client_id, account_id""",
    )
    estimates = queries.approx_heavy_accounts(spark, data_dir).toPandas()
    joined = ground_truth.merge(estimates, how="left", validate="one_to_one")
    share = joined.events / joined.client_events
    is_reported = joined.approx_events.notna()
    assert is_reported.sum() == len(estimates)
    assert is_reported[share >= 0.02].all() and not is_reported[share < 0.01].any()
    assert not (
        (joined.approx_events - joined.events).abs() > 0.01 * joined.client_events
    ).any()


@pytest.fixture(scope="module")
def crowd(spark):
    """Return 300,000 events for one client, with account cardinality above every sketch's capacity.

    One account has a third of the events and another has 2%. The other 194,000 events come from
    97,000 accounts, each appearing once in each half of the dataset. Of those accounts, 48,500
    appear in both campaigns and the rest only in the first.
    """
    n = col("id") % 150_000
    account_id = (
        when(n < 50_000, "giant").when(n < 53_000, "").otherwise(n.cast("string"))
    )
    return spark.range(0, 300_000, numPartitions=12).select(
        lit("c1").alias("client_id"),
        account_id.alias("account_id"),
        when((col("id") >= 150_000) & (n % 2 == 0), "k2")
        .otherwise("k1")
        .alias("campaign_id"),
        date_add(lit(date(2026, 1, 1)), (col("id") % 59).cast("int")).alias(
            "event_date"
        ),
        lit("form_fill").alias("event_type"),
        col("id").cast("decimal(28,6)").alias("revenue_influenced"),
    )


def test_distinct_counts_stay_accurate_beyond_sketch_capacity(spark, crowd):
    campaigns_df = campaigns(
        spark, dict(channel="email"), dict(campaign_id="k2", channel="google")
    )
    total = (
        reach.account_reach(crowd, campaigns_df)
        .where("rollup_level = 'client'")
        .first()
    )
    overlap = reach.channel_overlap(crowd, campaigns_df).first()
    as_of = date(2026, 3, 1)
    rolling_df = reach.rolling_reach(
        reach.daily_reach_summaries(crowd), as_of - timedelta(30), as_of
    )

    assert total.approx_accounts == pytest.approx(97_002, rel=0.03)
    assert rolling_df.where(col("as_of") == as_of).first()[3] == pytest.approx(
        97_002, rel=0.03
    )
    assert overlap.approx_either == pytest.approx(97_002, rel=0.03)
    assert overlap.approx_both == pytest.approx(48_502, rel=0.05)


def test_distributions_stay_accurate_beyond_sketch_capacity(crowd):
    heavy_hitters = {
        r.account_id: r.approx_events
        for r in distributions.heavy_hitter_accounts(crowd).collect()
    }
    quantiles = (
        distributions.revenue_quantiles(crowd).select("p50", "p90", "p99").first()
    )

    assert heavy_hitters == pytest.approx({"giant": 100_000, "": 6_000}, abs=600)
    assert list(map(int, quantiles)) == pytest.approx(
        [150_000, 270_000, 297_000], abs=300
    )


def test_quantiles_preserve_input_values_beyond_double_precision(spark):
    value = Decimal("1234567890123456.78")
    events_df = events(spark, dict(event_type="form_fill", revenue_influenced=value))
    assert_rows_equal(
        distributions.revenue_quantiles(events_df),
        [("c1", "form_fill", 1, *[value] * 5)],
    )
