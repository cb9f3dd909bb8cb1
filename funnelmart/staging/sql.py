"""DuckDB reference queries for the staging models, used by the tests to verify the Spark jobs."""

from funnelmart.staging.models import MODELS

STAGE_EVENTS = """
SELECT * EXCLUDE (loaded_at) REPLACE (revenue_influenced::DECIMAL(28, 6) AS revenue_influenced)
FROM raw_events
WHERE COLUMNS('_id$') IS NOT NULL
"""

STAGE_ARRIVALS = """
SELECT * REPLACE (revenue_influenced::DECIMAL(28, 6) AS revenue_influenced)
FROM raw_events
WHERE COLUMNS('_id$') IS NOT NULL
"""

STAGE_CAMPAIGNS = """
SELECT * REPLACE (budget::DECIMAL(28, 6) AS budget)
FROM raw_campaigns
WHERE COLUMNS('_id$') IS NOT NULL
"""

STAGE_ACCOUNTS = """
SELECT * FROM raw_accounts WHERE COLUMNS('_id$') IS NOT NULL
"""

STAGE_AD_SPEND = """
SELECT campaign_id, spend_date, actual_spend::DECIMAL(28, 6) AS actual_spend
FROM raw_ad_spend
WHERE campaign_id IS NOT NULL
"""

# CTE prefix for queries that read the staging models.
WITH_STAGING = f"""
WITH stage_events AS ({STAGE_EVENTS}),
stage_arrivals AS ({STAGE_ARRIVALS}),
stage_campaigns AS ({STAGE_CAMPAIGNS}),
stage_accounts AS ({STAGE_ACCOUNTS}),
stage_ad_spend AS ({STAGE_AD_SPEND})"""

STAGED_ROW_COUNTS = WITH_STAGING + " UNION ALL ".join(
    f" SELECT 'stage_{entity}' AS model, count(*) AS row_count FROM stage_{entity}"
    for entity in ("events", "campaigns", "accounts", "ad_spend")
)

IS_CONVERSION = "event_type IN ('form_fill', 'meeting_booked')"
KNOWN_TYPES = "('impression', 'click', 'form_fill', 'meeting_booked')"
KNOWN_CHANNELS = "('linkedin', 'google', 'email', 'display', 'content')"

EVENTS_WITH_CHANNEL = f"""
SELECT e.*, coalesce(
    (SELECT min(channel) FROM stage_campaigns c
     WHERE c.campaign_id = e.campaign_id AND channel IN {KNOWN_CHANNELS}),
    'other') AS channel
FROM stage_events e
"""

CAMPAIGN_OWNERS = """
SELECT DISTINCT ON (campaign_id) campaign_id, client_id, channel
FROM stage_campaigns
ORDER BY campaign_id, client_id, channel NULLS LAST
"""

CAMPAIGN_PLANS = """
SELECT campaign_id, max(budget) AS budget, min(start_date) AS start_date, max(end_date) AS end_date
FROM stage_campaigns
GROUP BY campaign_id
"""

TARGET_ACCOUNTS = """
SELECT client_id, account_id, min(industry) AS industry,
       CASE WHEN max(employee_count) BETWEEN 1 AND 99 THEN 'small'
            WHEN max(employee_count) BETWEEN 100 AND 999 THEN 'medium'
            WHEN max(employee_count) > 999 THEN 'large'
            ELSE 'unknown' END AS size_band
FROM stage_accounts
GROUP BY client_id, account_id
"""

STAGED_COLUMN_PROFILE = WITH_STAGING + " UNION ALL ".join(f"""
    SELECT '{view}' AS view_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
    FROM {view}""" for view, (_, schema) in MODELS.items() for column in schema.names)
