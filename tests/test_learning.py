"""Test that each model beats its baselines on held-out months without data leakage."""

from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from funnelmart.functions.events import FUNNEL_COUNTS
from funnelmart.learning import engagement, queries, recommendations, revenue, segments
from funnelmart.scratch import get_shared_folder
from funnelmart.staging import Staging
from funnelmart.staging.sql import IS_CONVERSION
from tests.support.compare import assert_rows_equal, collect_sorted_rows
from tests.support.rows import accounts, campaigns, events
from tests.support.scoring import (
    area_under_roc,
    join_ground_truth,
    best_clustering_cost,
    rmse,
    squared_distances,
    query_staging,
)

CUTOFF = date(2026, 1, 1)

BOOKINGS_SQL = """
SELECT client_id, account_id, 0 < count(*) FILTER (
    event_type = 'meeting_booked' AND event_date BETWEEN '2026-01-01' AND '2026-03-31') AS booked
FROM stage_events
GROUP BY ALL
HAVING bool_or(year(event_date) = 2025)"""

VOLUMES_SQL = """
SELECT client_id, account_id,
       count(*) FILTER (event_date BETWEEN '2026-02-01' AND '2026-02-28') AS last_month_events,
       count(*) FILTER (event_date BETWEEN '2026-03-01' AND '2026-03-31') AS actual_events
FROM stage_events
GROUP BY ALL
HAVING bool_or(event_date BETWEEN '2025-03-01' AND '2026-02-28')"""

CANDIDATES_SQL = """,
history AS (FROM stage_events WHERE event_date < '2026-03-01'),
running AS (
    SELECT DISTINCT client_id, campaign_id FROM stage_campaigns
    WHERE DATE '2026-03-01' BETWEEN start_date AND end_date),
march AS (
    SELECT DISTINCT client_id, account_id, campaign_id, true AS met FROM stage_events
    WHERE event_date BETWEEN '2026-03-01' AND '2026-03-31')
SELECT client_id, account_id, count(*) AS candidate_count, list(campaign_id) AS candidates,
       list(if(met, campaign_id, NULL)) AS hits, count(met) / count(*) AS chance
FROM (SELECT DISTINCT client_id, account_id FROM history)
JOIN running USING (client_id)
ANTI JOIN history USING (client_id, account_id, campaign_id)
LEFT JOIN march USING (client_id, account_id, campaign_id)
GROUP BY ALL"""


def test_propensity_ranks_accounts_and_is_calibrated(spark, sample_dir):
    eval_df = join_ground_truth(
        queries.meeting_propensity(spark, sample_dir),
        query_staging(sample_dir, BOOKINGS_SQL),
    )
    assert area_under_roc(eval_df.score, eval_df.booked) >= 0.7
    assert rmse(eval_df.score, eval_df.booked) < rmse(
        eval_df.booked.mean(), eval_df.booked
    )


def test_propensity_scores_every_active_account(spark, messy_dir):
    eval_df = join_ground_truth(
        queries.meeting_propensity(spark, messy_dir),
        query_staging(messy_dir, BOOKINGS_SQL),
    )
    assert eval_df.score.between(0, 1).all()


def test_forecast_beats_naive_baselines(spark, sample_dir):
    eval_df = join_ground_truth(
        queries.engagement_forecast(spark, sample_dir),
        query_staging(sample_dir, VOLUMES_SQL),
    )
    baseline_rmses = [
        rmse(baseline, eval_df.actual_events)
        for baseline in (eval_df.last_month_events, 0)
    ]
    assert rmse(eval_df.predicted_events, eval_df.actual_events) < min(baseline_rmses)


def test_forecast_covers_every_active_account(spark, messy_dir):
    eval_df = join_ground_truth(
        queries.engagement_forecast(spark, messy_dir),
        query_staging(messy_dir, VOLUMES_SQL),
    )
    assert eval_df.predicted_events.between(0, np.inf, inclusive="left").all()


def test_revenue_estimates_beat_mean_baseline(spark, sample_dir):
    estimates_df = queries.conversion_revenue_estimate(spark, sample_dir).filter(
        "revenue_influenced > 0"
    )
    actual, predicted = np.log(
        np.array([row[-2:] for row in collect_sorted_rows(estimates_df)], float)
    ).T
    train_df = query_staging(
        sample_dir,
        f"""SELECT ln(revenue_influenced) AS value FROM stage_events
            WHERE {IS_CONVERSION} AND revenue_influenced > 0 AND event_date < '2026-01-01'""",
    )
    assert rmse(predicted, actual) < 0.8 * rmse(train_df.value.mean(), actual)


def test_each_holdout_conversion_gets_one_estimate_without_target_leakage(
    spark, messy_dir
):
    staged = Staging.in_folder(spark, messy_dir)
    masked_revenue = when(col("event_date") < CUTOFF, col("revenue_influenced"))
    estimates_df, masked_estimates_df = (
        revenue.estimate_revenue(events_df, staged.accounts, staged.campaigns, CUTOFF)
        for events_df in (
            staged.events,
            staged.events.withColumn("revenue_influenced", masked_revenue),
        )
    )
    holdout_df = staged.events.filter(f"{IS_CONVERSION} AND event_date >= '2026-01-01'")
    assert_rows_equal(
        estimates_df.filter("predicted_revenue > 0").drop("predicted_revenue"),
        collect_sorted_rows(holdout_df),
    )
    assert_rows_equal(
        masked_estimates_df.drop("revenue_influenced"),
        collect_sorted_rows(estimates_df.drop("revenue_influenced")),
    )


def test_each_recommendation_is_a_candidate(spark, messy_dir):
    eval_df = join_ground_truth(
        queries.next_best_campaign(spark, messy_dir),
        query_staging(messy_dir, CANDIDATES_SQL),
    )
    for row in eval_df.itertuples():
        assert row.campaign_id in row.candidates and row.engaged == (
            row.campaign_id in row.hits
        )


def test_recommendations_beat_random_baseline(spark, large_sample_dir):
    ground_truth = query_staging(large_sample_dir, CANDIDATES_SQL)
    eval_df = join_ground_truth(
        queries.next_best_campaign(spark, large_sample_dir), ground_truth
    )
    assert eval_df.engaged.sum() >= 1.3 * eval_df.chance.sum()


@pytest.mark.parametrize(
    "model",
    [
        engagement.meeting_propensity,
        engagement.engagement_forecast,
        lambda events_df, _, campaigns_df, cutoff: recommendations.next_best_campaign(
            events_df, campaigns_df, cutoff
        ),
    ],
    ids=["propensity", "forecast", "recommendation"],
)
def test_predictions_ignore_holdout_and_undated_events(spark, messy_dir, model):
    staged = Staging.in_folder(spark, messy_dir)
    full_data_predictions, pre_cutoff_predictions = (
        collect_sorted_rows(model(events_df, staged.accounts, staged.campaigns, CUTOFF))
        for events_df in (
            staged.events,
            staged.events.filter(col("event_date") < CUTOFF),
        )
    )
    assert full_data_predictions and full_data_predictions == [
        pytest.approx(row) for row in pre_cutoff_predictions
    ]


def test_models_fall_back_without_training_data(spark):
    events_df = events(
        spark, dict(event_date="2025-12-05"), dict(event_type="form_fill")
    )
    campaigns_df = campaigns(
        spark, dict(campaign_id="k2", start_date=CUTOFF, end_date=CUTOFF)
    )
    inputs = events_df, accounts(spark), campaigns_df, CUTOFF
    assert_rows_equal(engagement.meeting_propensity(*inputs), [("c1", "a1", 0.0)])
    assert_rows_equal(engagement.engagement_forecast(*inputs), [("c1", "a1", 1, 1.0)])
    assert_rows_equal(
        revenue.estimate_revenue(*inputs).select("predicted_revenue"), [(1.0,)]
    )
    assert_rows_equal(
        recommendations.next_best_campaign(events_df, campaigns_df, CUTOFF),
        [("c1", "a1", 1, "k2")],
    )


def test_rejects_mid_month_cutoff(spark):
    with pytest.raises(ValueError, match="first day"):
        recommendations.next_best_campaign(
            events(spark), campaigns(spark), date(2026, 1, 15)
        )


def test_segments_have_near_optimal_clustering_cost(spark, data_dir):
    ground_truth = query_staging(
        data_dir,
        """SELECT client_id, account_id, count(*) FILTER (event_type = 'click') AS click_events
           FROM stage_events GROUP BY ALL""",
    )
    eval_df = join_ground_truth(queries.account_segments(spark, data_dir), ground_truth)
    points = np.log1p(eval_df[list(FUNNEL_COUNTS)].to_numpy(float))
    assert set(eval_df.segment) == set(range(5))
    assert eval_df.groupby(list(FUNNEL_COUNTS)).segment.nunique().max() == 1

    centroids = np.array([points[eval_df.segment == n].mean(axis=0) for n in range(5)])
    distances = squared_distances(points, centroids)
    assigned_distances = distances[np.arange(len(points)), eval_df.segment]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.98
    assert assigned_distances.sum() <= 1.25 * best_clustering_cost(points, 5)


@pytest.mark.parametrize(
    "ids, expected", [("", []), ("abbc", [("a", 0), ("b", 1), ("c", 0)])]
)
def test_fewer_than_k_distinct_points_get_one_segment_each(spark, ids, expected):
    segments_df = segments.account_segments(
        events(spark, *(dict(account_id=account_id) for account_id in ids))
    )
    assert_rows_equal(segments_df.select("account_id", "segment"), expected)


@pytest.mark.parametrize(
    ("query", "result"),
    [
        (queries.meeting_propensity, "propensity"),
        (queries.engagement_forecast, "forecast"),
        (queries.conversion_revenue_estimate, "deal-values"),
        (queries.next_best_campaign, "recommendations"),
    ],
)
def test_feature_tables_are_deleted_after_training(spark, messy_dir, query, result):
    shared_dir = Path(get_shared_folder(spark))
    existing_dirs = set(shared_dir.glob("funnelmart/*"))
    query(spark, messy_dir).collect()

    new_dirs = set(shared_dir.glob("funnelmart/*")) - existing_dirs
    assert [path.name.rpartition("-")[0] for path in new_dirs] == [result]
