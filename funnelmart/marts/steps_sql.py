"""DuckDB reference queries for intermediate mart results, used to test the Spark jobs."""

from funnelmart.marts import sql as marts
from funnelmart.staging.sql import IS_CONVERSION, WITH_STAGING

EVENTS_WITH_IDS = "SELECT * FROM raw_events WHERE COLUMNS('_id$') IS NOT NULL"
MEETING_EVENTS = f"{WITH_STAGING} FROM stage_events WHERE event_type = 'meeting_booked'"
CONVERSION_EVENTS = f"{WITH_STAGING} FROM stage_events WHERE {IS_CONVERSION}"
RECENT_EVENTS = (
    f"{WITH_STAGING} FROM stage_events WHERE event_date >= DATE '2025-12-31'"
)
REPORTED_EVENTS = f"{WITH_STAGING} FROM stage_events WHERE year(event_date) >= 2024"

EVENT_MONTHS = f"""{WITH_STAGING}
SELECT event_id, client_id, account_id, event_date,
       date_trunc('month', event_date)::DATE AS event_month
FROM stage_events
"""

CONVERSION_EXPIRY = f"""
SELECT event_id, event_date, event_date + 90 AS counts_until FROM ({CONVERSION_EVENTS})
"""

EVENT_CHANNELS = f"""{WITH_STAGING}
SELECT e.*, channel FROM stage_events e LEFT JOIN stage_campaigns USING (campaign_id)
"""

EVENT_ACCOUNTS = f"""{WITH_STAGING}
SELECT e.* REPLACE (a.client_id AS client_id), account_name, industry
FROM stage_events e JOIN stage_accounts a USING (account_id)
"""

CHANNEL_REVENUE = f"""
SELECT client_id, channel, sum(revenue_influenced) AS total_revenue_influenced
FROM ({EVENT_CHANNELS})
WHERE {IS_CONVERSION}
GROUP BY ALL
"""

CHANNEL_RANKS = f"""
SELECT *, rank() OVER best AS channel_rank
FROM ({CHANNEL_REVENUE})
WINDOW best AS (PARTITION BY client_id ORDER BY total_revenue_influenced DESC NULLS LAST)
"""

ALL_TIME_TOP_CHANNELS = f"FROM ({CHANNEL_RANKS}) WHERE channel_rank <= 3"

MONTHLY_EVENTS = f"{WITH_STAGING} {marts.MONTHLY_EVENTS.format(events='stage_events')}"

RECOUNT_DEADLINES = f"""
SELECT *, (event_month + INTERVAL 2 MONTH)::DATE AS recounted_until FROM ({MONTHLY_EVENTS})
"""

PREVIOUS_MONTHS = f"""
SELECT *, lag(total_events) OVER months AS prev_month_events,
       lag(event_month) OVER months AS prev_month
FROM ({MONTHLY_EVENTS})
WINDOW months AS (PARTITION BY client_id, account_id ORDER BY event_month NULLS LAST)
"""

CLIENT_TREND = f"""
SELECT *, lag(total_events) OVER months AS prev_month_events,
       total_events - prev_month_events AS mom_change
FROM (
    SELECT client_id, event_month, sum(total_events)::BIGINT AS total_events
    FROM ({MONTHLY_EVENTS})
    GROUP BY ALL
)
WINDOW months AS (PARTITION BY client_id ORDER BY event_month NULLS LAST)
"""

CAMPAIGN_BUDGETS = f"""{WITH_STAGING}
SELECT client_id, campaign_id, campaign_name, channel, budget,
       (end_date - start_date + 1)::INT AS period_days
FROM stage_campaigns
"""

CAMPAIGN_DAYS_LEFT = f"""{WITH_STAGING}
SELECT client_id, campaign_id, DATE '2026-03-31' AS as_of, (end_date - as_of)::INT AS days_left
FROM stage_campaigns
"""

CAMPAIGN_MEETINGS = f"""
SELECT client_id, campaign_id, count(*) AS meetings_booked FROM ({MEETING_EVENTS}) GROUP BY ALL
"""

MEETING_COSTS = f"""
SELECT * EXCLUDE (avg_cost_per_meeting_for_channel) FROM ({marts.EFFICIENT_CAMPAIGNS})
"""

BOOKED_CAMPAIGNS = f"SELECT * EXCLUDE (cost_per_meeting) FROM ({MEETING_COSTS})"

MARKET_EFFICIENCY = f"""
SELECT *, avg(cost_per_meeting) OVER (PARTITION BY channel) AS avg_cost_per_meeting_for_channel
FROM ({MEETING_COSTS})
"""

ACCOUNT_REVENUE = f"""
SELECT client_id, account_id, account_name, industry,
       sum(revenue_influenced) AS total_revenue_influenced, count(*) AS total_events,
       sum(revenue_influenced)::DOUBLE / count(*) AS revenue_per_event
FROM ({EVENT_ACCOUNTS})
GROUP BY ALL
"""

ALL_TIME_TOP_ACCOUNTS = f"""
SELECT *, row_number() OVER best AS account_rank
FROM ({ACCOUNT_REVENUE})
WINDOW best AS (
    PARTITION BY client_id
    ORDER BY total_revenue_influenced DESC NULLS LAST, account_id, account_name, industry
)
QUALIFY account_rank <= 10
"""

REVENUE_PER_CONVERSION = f"""{WITH_STAGING}
SELECT client_id, account_id,
       coalesce(sum(revenue_influenced) FILTER ({IS_CONVERSION}), 0) AS revenue,
       count(*) FILTER ({IS_CONVERSION}) AS conversions,
       revenue::DOUBLE / nullif(conversions, 0) AS revenue_per_conversion
FROM stage_events
GROUP BY client_id, account_id
"""
