"""Check that each query matches its reference SQL on both realistic and messy data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from funnelmart.analytics import queries as analytics
from funnelmart.analytics import sql as analytics_sql
from funnelmart.incremental import queries as incremental
from funnelmart.incremental import sql as incremental_sql
from funnelmart.marts import queries as marts
from funnelmart.marts import sql as marts_sql
from funnelmart.marts import steps, steps_sql
from funnelmart.plans import queries as plans
from funnelmart.plans import sql as plans_sql
from funnelmart.quality import queries as quality
from funnelmart.quality import sql as quality_sql
from funnelmart.sources import queries as sources
from funnelmart.sources import sql as sources_sql
from funnelmart.staging import queries as staging
from funnelmart.staging import sql as staging_sql
from funnelmart.streaming import queries as streaming
from funnelmart.streaming import sql as streaming_sql
from tests.support.compare import assert_matches_sql

SQL_BY_QUERY = {
    sources.load_event_csv: sources_sql.LOADED_EVENTS,
    sources.load_campaign_csv: sources_sql.LOADED_CAMPAIGNS,
    sources.load_account_csv: sources_sql.LOADED_ACCOUNTS,
    sources.validate_csv_files: sources_sql.VALIDATED_FILES,
    sources.reload_quarantined_lines: sources_sql.FILES_AFTER_CORRECTIONS,
    sources.ingest_ad_spend_exports: sources_sql.EXPORT_SUMMARY,
    sources.raw_events: sources_sql.RAW_EVENTS,
    sources.ad_spend_exports: sources_sql.AD_SPEND_EXPORTS,
    sources.delivered_event_dates: sources_sql.RAW_AND_PARSED_EVENT_DATES,
    sources.delivered_revenue: sources_sql.RAW_AND_PARSED_REVENUE,
    sources.delivered_employee_counts: sources_sql.RAW_AND_PARSED_EMPLOYEE_COUNTS,
    staging.stage_events: staging_sql.STAGE_EVENTS,
    staging.stage_campaigns: staging_sql.STAGE_CAMPAIGNS,
    staging.stage_accounts: staging_sql.STAGE_ACCOUNTS,
    staging.stage_ad_spend: staging_sql.STAGE_AD_SPEND,
    staging.staged_row_counts: staging_sql.STAGED_ROW_COUNTS,
    staging.lasting_staging_views: staging_sql.STAGED_COLUMN_PROFILE,
    marts.top_channels_per_client: marts_sql.TOP_CHANNELS_PER_CLIENT,
    marts.account_engagement_trend: marts_sql.ACCOUNT_ENGAGEMENT_TREND,
    marts.efficient_campaigns: marts_sql.EFFICIENT_CAMPAIGNS,
    marts.top_accounts: marts_sql.TOP_ACCOUNTS,
    marts.budget_vs_actual: marts_sql.BUDGET_VS_ACTUAL,
    marts.outperforming_campaigns: marts_sql.OUTPERFORMING_CAMPAIGNS,
    marts.channel_cost_benchmark: marts_sql.CHANNEL_COST_BENCHMARK,
    marts.top_channels_history: marts_sql.TOP_CHANNELS_HISTORY,
    marts.campaign_funnel: marts_sql.CAMPAIGN_FUNNEL,
    marts.channel_return_on_spend: marts_sql.CHANNEL_RETURN_ON_SPEND,
    marts.budget_pacing: marts_sql.BUDGET_PACING,
    marts.enriched_events: marts_sql.ENRICHED_EVENTS,
    marts.top_accounts_global: marts_sql.TOP_ACCOUNTS_GLOBAL,
    marts.engagement_trend_calendar: marts_sql.ENGAGEMENT_TREND_CALENDAR,
    marts.engagement_trend_dense: marts_sql.ENGAGEMENT_TREND_DENSE,
    marts.account_momentum: marts_sql.ACCOUNT_MOMENTUM,
    marts.segment_coverage_rollup: marts_sql.SEGMENT_COVERAGE_ROLLUP,
    marts.revenue_concentration: marts_sql.REVENUE_CONCENTRATION,
    marts.campaign_spend: marts_sql.CAMPAIGN_SPEND,
    steps.campaign_budgets: steps_sql.CAMPAIGN_BUDGETS,
    steps.identified_events: steps_sql.EVENTS_WITH_IDS,
    steps.meeting_events: steps_sql.MEETING_EVENTS,
    steps.conversion_events: steps_sql.CONVERSION_EVENTS,
    steps.recent_events: steps_sql.RECENT_EVENTS,
    steps.reported_events: steps_sql.REPORTED_EVENTS,
    steps.event_channels: steps_sql.EVENT_CHANNELS,
    steps.booked_campaigns: steps_sql.BOOKED_CAMPAIGNS,
    steps.event_accounts: steps_sql.EVENT_ACCOUNTS,
    steps.channel_revenue: steps_sql.CHANNEL_REVENUE,
    steps.monthly_events: steps_sql.MONTHLY_EVENTS,
    steps.campaign_meetings: steps_sql.CAMPAIGN_MEETINGS,
    steps.account_revenue: steps_sql.ACCOUNT_REVENUE,
    steps.channel_ranks: steps_sql.CHANNEL_RANKS,
    steps.account_league_table: marts_sql.ACCOUNT_LEAGUE_TABLE,
    steps.previous_months: steps_sql.PREVIOUS_MONTHS,
    steps.market_efficiency: steps_sql.MARKET_EFFICIENCY,
    steps.all_time_top_channels: steps_sql.ALL_TIME_TOP_CHANNELS,
    steps.all_time_top_accounts: steps_sql.ALL_TIME_TOP_ACCOUNTS,
    steps.event_months: steps_sql.EVENT_MONTHS,
    steps.conversion_expiry: steps_sql.CONVERSION_EXPIRY,
    steps.recount_deadlines: steps_sql.RECOUNT_DEADLINES,
    steps.campaign_days_left: steps_sql.CAMPAIGN_DAYS_LEFT,
    steps.meeting_costs: steps_sql.MEETING_COSTS,
    steps.revenue_per_conversion: steps_sql.REVENUE_PER_CONVERSION,
    steps.client_trend: steps_sql.CLIENT_TREND,
    plans.refresh_marts: plans_sql.CONTROL_TOTALS,
    plans.refresh_selected_marts: plans_sql.CONTROL_TOTALS_AFTER_SELECTED_REFRESH,
    plans.check_suite: plans_sql.CHECK_SUITE,
    plans.offboard_client: plans_sql.TOTALS_AROUND_OFFBOARDING,
    plans.load_build_and_check: plans_sql.CHECK_REPORT_OF_DELIVERED_FILES,
    incremental.trend_incremental: incremental_sql.TREND_INCREMENTAL,
    incremental.trend_incremental_windowed: incremental_sql.TREND_INCREMENTAL_WINDOWED,
    incremental.trend_merge: incremental_sql.TREND_MERGE,
    incremental.trend_guarded_lookback: incremental_sql.TREND_GUARDED_LOOKBACK,
    incremental.trend_schema_sync: incremental_sql.TREND_SCHEMA_SYNC,
    incremental.trend_partitioned_layout: incremental_sql.TREND_PARTITIONED_LAYOUT,
    incremental.trend_backfill: incremental_sql.TREND_BACKFILL,
    incremental.trend_drift_audit: incremental_sql.TREND_DRIFT_AUDIT,
    incremental.late_arrival_profile: incremental_sql.LATE_ARRIVAL_PROFILE,
    incremental.upsert_latest_events: incremental_sql.LATEST_EVENTS,
    incremental.lookback_events: incremental_sql.LOOKBACK_EVENTS,
    incremental.next_lookback: incremental_sql.NEXT_LOOKBACK,
    incremental.client_lookbacks: incremental_sql.CLIENT_LOOKBACKS,
    incremental.daily_spend_with_late_exports: incremental_sql.DAILY_SPEND,
    incremental.spend_restatements: incremental_sql.SPEND_RESTATEMENTS,
    incremental.daily_spend_incremental: incremental_sql.DAILY_SPEND_FROM_LATEST_DELIVERIES,
    incremental.trend_rebuilt_months: incremental_sql.TREND_REBUILT_MONTHS,
    incremental.trend_with_revenue: incremental_sql.TREND_WITH_REVENUE,
    incremental.daily_spend: incremental_sql.DAILY_SPEND,
    incremental.stored_trend: marts_sql.ACCOUNT_ENGAGEMENT_TREND,
    quality.check_selected_model: quality_sql.STAGED_EVENT_CHECKS,
    quality.check_not_null: quality_sql.MISSING_VALUES,
    quality.check_unique: quality_sql.DUPLICATE_IDS,
    quality.check_accepted_values: quality_sql.UNACCEPTED_VALUES,
    quality.check_relationships: quality_sql.MISSING_PARENTS,
    quality.check_unique_combination: quality_sql.DUPLICATE_PAIRS,
    quality.check_non_negative: quality_sql.NEGATIVE_VALUES,
    quality.check_custom: quality_sql.BUSINESS_RULE_VIOLATIONS,
    quality.check_mart_rows: quality_sql.MART_RULE_VIOLATIONS,
    quality.check_tenant_consistency: quality_sql.CROSS_TENANT_REFERENCES,
    quality.check_campaign_period: quality_sql.OUT_OF_PERIOD,
    quality.revenue_reconciliation: quality_sql.REVENUE_RECONCILIATION,
    streaming.stream_engagement_trend: marts_sql.ACCOUNT_ENGAGEMENT_TREND,
    streaming.stream_top_channels: marts_sql.TOP_CHANNELS_PER_CLIENT,
    streaming.stream_stage_events: streaming_sql.ROUTED_EVENTS,
    streaming.stream_distinct_events: streaming_sql.DISTINCT_EVENTS,
    streaming.stream_daily_engagement: streaming_sql.DAILY_ENGAGEMENT,
    streaming.stream_budget_overruns: streaming_sql.BUDGET_OVERRUNS,
    streaming.stream_quality_monitor: streaming_sql.DAILY_QUALITY,
    streaming.stream_click_to_conversion: streaming_sql.CLICK_TO_CONVERSION,
    streaming.stream_account_stage: streaming_sql.ACCOUNT_STAGE,
    analytics.account_funnel_progress: analytics_sql.ACCOUNT_FUNNEL_PROGRESS,
    analytics.account_cohort_retention: analytics_sql.ACCOUNT_COHORT_RETENTION,
    analytics.buying_journeys: analytics_sql.BUYING_JOURNEYS,
    analytics.paths_to_meeting: analytics_sql.PATHS_TO_MEETING,
    analytics.multi_touch_credit: analytics_sql.MULTI_TOUCH_CREDIT,
    analytics.campaign_audience_overlap: analytics_sql.CAMPAIGN_AUDIENCE_OVERLAP,
    analytics.company_groups: analytics_sql.COMPANY_GROUPS,
    analytics.spend_response_curves: analytics_sql.SPEND_RESPONSE_CURVES,
    analytics.campaign_lift: analytics_sql.CAMPAIGN_LIFT,
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(query, data_dir):
        assert_matches_sql(
            query(spark.newSession(), data_dir), SQL_BY_QUERY[query], data_dir
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["query"], case["tables"]): pool.submit(
            compare, case["query"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()
