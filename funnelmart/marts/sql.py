"""DuckDB reference queries for the marts, used in tests to validate the Spark jobs.

The queries define each mart as directly as possible and are not optimized for large datasets.
"""

from funnelmart.staging.sql import (
    CAMPAIGN_OWNERS,
    CAMPAIGN_PLANS,
    IS_CONVERSION,
    KNOWN_TYPES,
    TARGET_ACCOUNTS,
    WITH_STAGING,
)

MONTHLY_EVENTS = """
SELECT client_id, account_id, date_trunc('month', event_date)::DATE AS event_month,
       count(*) AS total_events
FROM {events}
GROUP BY ALL
"""

MONTHLY_EVENTS_WITH_LAG = """
SELECT client_id, account_id, event_month, total_events,
       lag(total_events) OVER months AS prev_month_events,
       total_events - prev_month_events AS mom_change
FROM {counts}
WINDOW months AS (PARTITION BY client_id, account_id ORDER BY event_month NULLS LAST)
"""

TOP_CHANNELS_PER_CLIENT = f"""{WITH_STAGING}
SELECT e.client_id, channel, sum(revenue_influenced) AS total_revenue_influenced,
       rank() OVER best AS channel_rank
FROM stage_events e LEFT JOIN stage_campaigns USING (campaign_id)
WHERE {IS_CONVERSION} AND DATE '2026-03-31' - event_date <= 90
GROUP BY e.client_id, channel
WINDOW best AS (PARTITION BY e.client_id ORDER BY sum(revenue_influenced) DESC NULLS LAST)
QUALIFY channel_rank <= 3
"""

ACCOUNT_ENGAGEMENT_TREND = f"""{WITH_STAGING},
counts AS ({MONTHLY_EVENTS.format(events="stage_events")})
{MONTHLY_EVENTS_WITH_LAG.format(counts="counts")}
"""

EFFICIENT_CAMPAIGNS = f"""{WITH_STAGING}
SELECT c.client_id, c.campaign_id, campaign_name, channel, budget, meetings_booked,
       budget::DOUBLE / meetings_booked AS cost_per_meeting,
       avg(cost_per_meeting) OVER peers AS avg_cost_per_meeting_for_channel
FROM stage_campaigns c
RIGHT JOIN (
    SELECT campaign_id, count(*) FILTER (event_type = 'meeting_booked') AS meetings_booked
    FROM stage_events
    GROUP BY client_id, campaign_id
    HAVING meetings_booked > 0
) booked ON booked.campaign_id = c.campaign_id
WINDOW peers AS (PARTITION BY c.client_id, channel)
"""

ACCOUNT_LEAGUE_TABLE = f"""{WITH_STAGING}
SELECT a.client_id, account_id, account_name, industry,
       sum(revenue_influenced) AS total_revenue_influenced,
       count(*) AS total_events,
       total_revenue_influenced::DOUBLE / total_events AS revenue_per_event,
       row_number() OVER best AS account_rank
FROM stage_events JOIN stage_accounts a USING (account_id)
WHERE event_date >= DATE '2024-01-01'
GROUP BY a.client_id, account_id, account_name, industry
WINDOW best AS (
    PARTITION BY a.client_id
    ORDER BY sum(revenue_influenced) DESC NULLS LAST, account_id, account_name, industry
)
"""

TOP_ACCOUNTS = f"SELECT * FROM ({ACCOUNT_LEAGUE_TABLE}) WHERE account_rank <= 10"

TOP_ACCOUNTS_GLOBAL = """
SELECT account_id, account_name, industry,
       sum(revenue_influenced::DECIMAL(28, 6)) AS total_revenue,
       count(*) AS total_events,
       total_revenue::DOUBLE / total_events AS revenue_per_event
FROM raw_events LEFT JOIN raw_accounts USING (account_id)
WHERE event_date >= DATE '2024-01-01'
GROUP BY account_id, account_name, industry
ORDER BY total_revenue DESC NULLS LAST, account_id, account_name, industry
LIMIT 10
"""

BUDGET_VS_ACTUAL = f"""{WITH_STAGING},
spent AS (
    SELECT client_id, campaign_id, campaign_name, channel, budget,
           (SELECT coalesce(sum(actual_spend), 0) FROM stage_ad_spend s
            WHERE s.campaign_id = c.campaign_id) AS total_actual_spend
    FROM stage_campaigns c
)
SELECT *, budget - total_actual_spend AS variance,
       (100 * variance)::DOUBLE / nullif(budget, 0)::DOUBLE AS variance_pct,
       CASE WHEN variance < 0 THEN 'over_budget' WHEN variance >= 0 THEN 'under_budget' END
           AS status
FROM spent
"""

CAMPAIGN_SPEND = f"""{WITH_STAGING}
SELECT campaign_id, sum(actual_spend) AS spend FROM stage_ad_spend GROUP BY ALL
"""

BUDGET_PACING = f"""{WITH_STAGING},
daily AS (
    SELECT campaign_id, spend_date, coalesce(sum(actual_spend), 0) AS daily_spend
    FROM stage_ad_spend
    WHERE spend_date IS NOT NULL
    GROUP BY ALL
)
SELECT campaign_id, spend_date, daily_spend,
       sum(daily_spend) OVER (PARTITION BY campaign_id ORDER BY spend_date) AS cumulative_spend,
       CASE WHEN start_date <= end_date THEN budget::DOUBLE
           * least(1, greatest(0, (spend_date - start_date + 1) / (end_date - start_date + 1)))
       END AS planned_spend,
       CASE WHEN planned_spend > 0 THEN cumulative_spend::DOUBLE / planned_spend END AS pace
FROM daily JOIN ({CAMPAIGN_PLANS}) USING (campaign_id)
"""

ENRICHED_EVENTS = f"""{WITH_STAGING},
campaign AS (
    SELECT DISTINCT ON (client_id, campaign_id) *
    FROM stage_campaigns
    ORDER BY channel NULLS LAST, campaign_name NULLS LAST
),
account AS (
    SELECT DISTINCT ON (client_id, account_id) *
    FROM stage_accounts
    ORDER BY account_name NULLS LAST, industry NULLS LAST, employee_count NULLS LAST
)
SELECT e.*, channel, campaign_name, account_name, industry, employee_count,
       c.campaign_id IS NOT NULL AS campaign_found, a.account_id IS NOT NULL AS account_found
FROM stage_events e
LEFT JOIN campaign c ON c.client_id = e.client_id AND c.campaign_id = e.campaign_id
LEFT JOIN account a ON a.client_id = e.client_id AND a.account_id = e.account_id
"""

TOP_CHANNELS_HISTORY = f"""{WITH_STAGING},
month_ends AS (
    SELECT last_day(month) AS as_of
    FROM generate_series(DATE '2024-01-01', DATE '2026-03-01', INTERVAL 1 MONTH) t(month)
)
SELECT as_of, e.client_id, channel, sum(revenue_influenced) AS total_revenue_influenced,
       rank() OVER best AS channel_rank
FROM month_ends
JOIN stage_events e ON event_date BETWEEN as_of - 90 AND as_of
LEFT JOIN stage_campaigns USING (campaign_id)
WHERE {IS_CONVERSION}
GROUP BY as_of, e.client_id, channel
WINDOW best AS (PARTITION BY as_of, e.client_id ORDER BY sum(revenue_influenced) DESC NULLS LAST)
QUALIFY channel_rank <= 3
"""

CHANNEL_RETURN_ON_SPEND = f"""{WITH_STAGING},
activity AS (
    SELECT campaign_id, spend_date AS day, actual_spend FROM stage_ad_spend
    UNION ALL BY NAME
    SELECT campaign_id, event_date AS day, revenue_influenced, event_type
    FROM stage_events WHERE {IS_CONVERSION}
)
SELECT client_id, channel, date_trunc('month', day)::DATE AS activity_month,
       coalesce(sum(actual_spend), 0) AS spend,
       coalesce(sum(revenue_influenced), 0) AS revenue,
       count(*) FILTER (event_type = 'meeting_booked') AS meetings,
       CASE WHEN spend > 0 THEN revenue::DOUBLE / spend::DOUBLE END AS return_on_spend,
       spend::DOUBLE / nullif(meetings, 0) AS spend_per_meeting
FROM activity JOIN ({CAMPAIGN_OWNERS}) USING (campaign_id)
WHERE day IS NOT NULL
GROUP BY client_id, channel, activity_month
"""

ENGAGEMENT_TREND_CALENDAR = f"""{WITH_STAGING},
counts AS ({MONTHLY_EVENTS.format(events="stage_events")})
SELECT this.*,
       CASE WHEN this.event_month > min(this.event_month) OVER account
            THEN coalesce(earlier.total_events, 0) END AS prev_month_events,
       this.total_events - prev_month_events AS mom_change
FROM counts this
LEFT JOIN counts earlier
    ON earlier.client_id = this.client_id AND earlier.account_id = this.account_id
    AND earlier.event_month = this.event_month - INTERVAL 1 MONTH
WINDOW account AS (PARTITION BY this.client_id, this.account_id)
"""

ENGAGEMENT_TREND_DENSE = f"""{WITH_STAGING},
in_period AS (FROM stage_events WHERE event_date BETWEEN DATE '2024-01-01' AND DATE '2026-03-31'),
counts AS ({MONTHLY_EVENTS.format(events="in_period")}),
calendar AS (
    SELECT client_id, account_id,
           unnest(generate_series(min(event_month), DATE '2026-03-01', INTERVAL 1 MONTH))::DATE
               AS event_month
    FROM counts
    GROUP BY client_id, account_id
),
filled AS (
    SELECT * REPLACE (coalesce(total_events, 0) AS total_events)
    FROM calendar NATURAL LEFT JOIN counts
)
SELECT *, total_events - lag(total_events) OVER months AS mom_change,
       avg(total_events) OVER (months ROWS 2 PRECEDING) AS moving_avg,
       date_diff('month', max(event_month) FILTER (total_events > 0) OVER months, event_month)::INT
           AS idle_months
FROM filled
WINDOW months AS (PARTITION BY client_id, account_id ORDER BY event_month)
"""

ACCOUNT_MOMENTUM = f"""{WITH_STAGING},
counts AS (
    SELECT client_id, account_id,
           count(*) FILTER (strftime(event_date, '%Y-%m') = '2026-01') AS a,
           count(*) FILTER (strftime(event_date, '%Y-%m') = '2026-02') AS b,
           count(*) FILTER (strftime(event_date, '%Y-%m') = '2026-03') AS c,
           coalesce(sum(revenue_influenced), 0) AS revenue_to_date
    FROM stage_events
    WHERE event_date <= DATE '2026-03-31'
    GROUP BY ALL
)
SELECT client_id, account_id,
       a AS first_month_events, b AS second_month_events, c AS third_month_events,
       CASE WHEN a < b AND b < c THEN 'accelerating'
            WHEN a >= b AND b >= c AND c < a THEN 'dropping_off'
            ELSE 'mixed' END AS momentum,
       revenue_to_date
FROM counts
WHERE a + b + c > 0
"""

OUTPERFORMING_CAMPAIGNS = f"""
SELECT * FROM ({EFFICIENT_CAMPAIGNS})
WHERE avg_cost_per_meeting_for_channel - cost_per_meeting
    > 1e-9 * abs(avg_cost_per_meeting_for_channel)
"""

CHANNEL_COST_BENCHMARK = f"""
WITH costs AS (FROM ({EFFICIENT_CAMPAIGNS}) WHERE cost_per_meeting IS NOT NULL),
own AS (
    SELECT client_id, channel, count(*) AS campaign_rows, avg(cost_per_meeting) AS client_avg_cost
    FROM costs GROUP BY ALL
),
market AS (
    SELECT channel, avg(cost_per_meeting) AS channel_avg_cost,
           median(cost_per_meeting) AS channel_median_cost,
           count(DISTINCT client_id) AS channel_clients
    FROM costs GROUP BY ALL
)
SELECT own.*, market.* EXCLUDE (channel)
FROM own JOIN market ON own.channel IS NOT DISTINCT FROM market.channel
"""

CAMPAIGN_FUNNEL = f"""{WITH_STAGING}
SELECT client_id, campaign_id,
       count(*) FILTER (event_type = 'impression') AS impressions,
       count(*) FILTER (event_type = 'click') AS click_events,
       count(*) FILTER (event_type = 'form_fill') AS form_fills,
       count(*) FILTER (event_type = 'meeting_booked') AS meetings,
       count(*) FILTER (event_type IS NULL OR event_type NOT IN {KNOWN_TYPES}) AS other_events,
       count(DISTINCT account_id) AS accounts_reached,
       click_events / nullif(impressions, 0) AS click_rate,
       form_fills / nullif(click_events, 0) AS form_rate,
       meetings / nullif(form_fills, 0) AS meeting_rate,
       sum(revenue_influenced) FILTER ({IS_CONVERSION}) AS conversion_revenue
FROM stage_events
GROUP BY client_id, campaign_id
"""

REVENUE_CONCENTRATION = f"""{WITH_STAGING},
placed AS (
    SELECT client_id, sum(revenue_influenced) AS revenue,
           row_number() OVER best AS place,
           sum(revenue) OVER best - revenue AS earned_before,
           sum(revenue) OVER (PARTITION BY client_id) AS earned
    FROM stage_events
    WHERE event_date >= DATE '2024-01-01'
    GROUP BY client_id, account_id
    HAVING revenue > 0
    WINDOW best AS (PARTITION BY client_id ORDER BY sum(revenue_influenced) DESC, account_id)
)
SELECT client_id, count(*) AS revenue_accounts, sum(revenue) AS total_revenue,
       (sum(revenue) FILTER (place <= 10))::DOUBLE / total_revenue::DOUBLE AS top10_share,
       count(*) FILTER (5 * earned_before < 4 * earned) AS accounts_for_80_pct,
       median(revenue::DOUBLE) AS median_account_revenue
FROM placed
GROUP BY client_id
"""

SEGMENT_COVERAGE_ROLLUP = f"""{WITH_STAGING},
target AS MATERIALIZED (SELECT *, row_number() OVER () AS target_no FROM ({TARGET_ACCOUNTS}))
SELECT CASE grouping(client_id, industry, size_band)
           WHEN 0 THEN 'size_band' WHEN 1 THEN 'industry' WHEN 3 THEN 'client' ELSE 'all'
       END AS rollup_level,
       client_id, industry, size_band,
       count(DISTINCT target_no) AS targets,
       count(DISTINCT target_no) FILTER (event_id IS NOT NULL) AS engaged,
       count(DISTINCT target_no) FILTER ({IS_CONVERSION}) AS converted,
       coalesce(sum(revenue_influenced) FILTER ({IS_CONVERSION}), 0) AS conversion_revenue
FROM target LEFT JOIN stage_events USING (client_id, account_id)
GROUP BY ROLLUP (client_id, industry, size_band)
HAVING count(*) > 0
"""
