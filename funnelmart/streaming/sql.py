"""DuckDB reference queries that the tests use to verify each streaming job's final output."""

from funnelmart.staging.sql import (
    CAMPAIGN_PLANS,
    IS_CONVERSION,
    KNOWN_TYPES,
    WITH_STAGING,
)

ROUTED_EVENTS = """
SELECT * EXCLUDE (missing_id), if(missing_id IS NULL, 'staged', 'quarantine') AS destination,
       missing_id
FROM (
    SELECT * EXCLUDE (loaded_at) REPLACE (revenue_influenced::DECIMAL(28, 6) AS revenue_influenced),
           CASE WHEN event_id IS NULL THEN 'event_id'
                WHEN campaign_id IS NULL THEN 'campaign_id'
                WHEN client_id IS NULL THEN 'client_id'
                WHEN account_id IS NULL THEN 'account_id' END AS missing_id
    FROM raw_events
)
"""

DISTINCT_EVENTS = f"{WITH_STAGING} SELECT DISTINCT * FROM stage_events"

DAILY_ENGAGEMENT = f"""{WITH_STAGING}
SELECT client_id, event_date,
       count(*) FILTER (NOT late) AS event_count,
       count(*) FILTER (NOT late AND {IS_CONVERSION}) AS conversions,
       coalesce(sum(revenue_influenced) FILTER (NOT late AND {IS_CONVERSION}), 0)
           AS conversion_revenue,
       count(*) FILTER (late) AS late_events
FROM (SELECT *, date_diff('month', event_date, loaded_at::DATE) > 2 AS late FROM stage_arrivals)
WHERE event_date IS NOT NULL
GROUP BY ALL
"""

BUDGET_OVERRUNS = f"""{WITH_STAGING},
running AS (
    SELECT DISTINCT campaign_id, export_date,
           sum(coalesce(actual_spend, 0)) OVER (PARTITION BY campaign_id ORDER BY export_date)
               AS total
    FROM raw_ad_spend
)
SELECT campaign_id, min(export_date) AS alert_date, budget,
       arg_min(total, export_date) AS spend_at_alert, spend_at_alert - budget AS overrun
FROM running JOIN ({CAMPAIGN_PLANS}) USING (campaign_id)
WHERE total > budget
GROUP BY campaign_id, budget
"""

DAILY_QUALITY = f"""{WITH_STAGING}
SELECT loaded_at::DATE AS load_date, count(*) AS rows_loaded,
       count(*) FILTER (NOT kept) AS rows_dropped,
       count(*) FILTER (kept AND event_date IS NULL) AS null_dates,
       count(*) FILTER (kept AND event_type IS NULL) AS null_types,
       count(*) FILTER (kept AND event_type NOT IN {KNOWN_TYPES}) AS bad_types,
       count(*) FILTER (kept AND revenue_influenced < 0) AS negative_revenue,
       count(*) FILTER (kept AND campaign_id NOT IN (SELECT campaign_id FROM stage_campaigns))
           AS unknown_campaigns,
       count(*) FILTER (kept AND account_id NOT IN (SELECT account_id FROM stage_accounts))
           AS unknown_accounts
FROM (
    SELECT *, (event_id || campaign_id || client_id || account_id) IS NOT NULL AS kept
    FROM raw_events
)
GROUP BY load_date
"""

CLICK_TO_CONVERSION = f"""{WITH_STAGING},
converted AS (
    SELECT client_id, account_id, campaign_id, event_date AS conversion_date,
           count(*) AS conversions
    FROM stage_events
    WHERE {IS_CONVERSION}
    GROUP BY ALL
)
SELECT client_id, account_id, campaign_id, conversion_date, conversions,
       count(*) AS matched_clicks, max(event_date) AS last_click_date,
       min(conversion_date - event_date)::INT AS days_since_click
FROM converted JOIN stage_events USING (client_id, account_id, campaign_id)
WHERE event_type = 'click' AND conversion_date - event_date BETWEEN 0 AND 30
GROUP BY ALL
"""

ACCOUNT_STAGE = f"""{WITH_STAGING}
SELECT client_id, account_id, event_type AS stage, event_date AS stage_date,
       campaign_id AS stage_campaign_id,
       max(event_date) OVER account AS last_event_date, count(*) OVER account AS event_count
FROM stage_events
WHERE event_date IS NOT NULL AND event_type IN {KNOWN_TYPES}
WINDOW account AS (PARTITION BY client_id, account_id)
QUALIFY 1 = row_number() OVER (
    account
    ORDER BY list_position(list_value{KNOWN_TYPES}, event_type) DESC, event_date, campaign_id
)
"""
