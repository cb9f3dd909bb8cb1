"""DuckDB reference queries for the checks and audits, used by the tests to verify the Spark jobs."""

from funnelmart.marts.sql import (
    EFFICIENT_CAMPAIGNS,
    TOP_ACCOUNTS,
    TOP_CHANNELS_PER_CLIENT,
)
from funnelmart.staging.sql import (
    CAMPAIGN_PLANS,
    IS_CONVERSION,
    KNOWN_CHANNELS,
    KNOWN_TYPES,
    WITH_STAGING,
)

_ACCEPTED_VALUES = {
    "channel": KNOWN_CHANNELS,
    "event_type": KNOWN_TYPES,
    "channel_rank": "(1, 2, 3)",
}

_VIOLATIONS = {
    "not_null": "FROM {model} WHERE {column} IS NULL",
    "non_negative": "FROM {model} WHERE sign({column}) = -1",
    "accepted_values": "SELECT DISTINCT {column} FROM {model} WHERE {column} NOT IN {accepted}",
    "unique": "SELECT {column} FROM {model} GROUP BY ALL HAVING count({column}) > 1",
    "unique_combination": "SELECT {column} FROM {model} GROUP BY ALL HAVING count(*) > 1",
    "relationships": """
        FROM {model} ANTI JOIN stage_campaigns USING ({column}) WHERE {column} IS NOT NULL""",
}

_COST_COLUMNS = (
    "budget meetings_booked cost_per_meeting avg_cost_per_meeting_for_channel"
)

# Checked columns by check type and model, defined independently of the suite under test.
_CHECKED_COLUMNS = {
    "not_null": {
        "stage_events": "event_id campaign_id client_id event_date event_type",
        "stage_campaigns": "campaign_id client_id channel",
        "stage_accounts": "account_id account_name client_id",
        "efficient_campaigns": f"client_id campaign_id channel {_COST_COLUMNS}",
        "top_channels_per_client": "client_id channel total_revenue_influenced channel_rank",
    },
    "unique": {
        "stage_events": "event_id",
        "stage_campaigns": "campaign_id",
        "stage_accounts": "account_id",
        "efficient_campaigns": "campaign_id",
    },
    "accepted_values": {
        "raw_events": "event_type",
        "raw_campaigns": "channel",
        "stage_events": "event_type",
        "stage_campaigns": "channel",
        "efficient_campaigns": "channel",
        "top_channels_per_client": "channel channel_rank",
    },
    "non_negative": {
        "stage_events": "revenue_influenced",
        "stage_campaigns": "budget",
        "stage_accounts": "employee_count",
        "efficient_campaigns": _COST_COLUMNS,
        "top_channels_per_client": "total_revenue_influenced",
    },
    "unique_combination": {
        "efficient_campaigns": "client_id,campaign_id",
        "top_channels_per_client": "client_id,channel",
    },
    "relationships": {"efficient_campaigns": "campaign_id"},
}


def _build_check_query(check_name: str, model: str, column: str) -> str:
    violations_query = _VIOLATIONS[check_name].format(
        model=model, column=column, accepted=_ACCEPTED_VALUES.get(column)
    )
    return f"""
    SELECT '{model}' AS model, '{column}' AS column_name, '{check_name}' AS check_name,
           count(*) AS failures, count(*) = 0 AS passed,
           (SELECT count(*) FROM {model}) AS model_rows
    FROM ({violations_query})"""


_CHECK_RESULTS = " UNION ALL ".join(
    _build_check_query(check_name, model, column)
    for check_name, columns_by_model in _CHECKED_COLUMNS.items()
    for model, columns in columns_by_model.items()
    for column in columns.split()
)

CHECK_REPORT = f"""{WITH_STAGING},
efficient_campaigns AS ({EFFICIENT_CAMPAIGNS}),
top_channels_per_client AS ({TOP_CHANNELS_PER_CLIENT})
{_CHECK_RESULTS}
"""

STAGED_EVENT_CHECKS = f"""
SELECT * EXCLUDE (model_rows) FROM ({CHECK_REPORT}) WHERE model = 'stage_events'
"""

MISSING_VALUES = f"""{WITH_STAGING}
SELECT 'stage_events' AS model, 'event_date' AS column_name, event_id AS row_id, client_id
FROM stage_events WHERE event_date IS NULL
UNION ALL SELECT 'stage_events', 'event_type', event_id, client_id
FROM stage_events WHERE event_type IS NULL
UNION ALL SELECT 'stage_campaigns', 'channel', campaign_id, client_id
FROM stage_campaigns WHERE channel IS NULL
UNION ALL SELECT 'stage_accounts', 'account_name', account_id, client_id
FROM stage_accounts WHERE account_name IS NULL
"""

NEGATIVE_VALUES = f"""{WITH_STAGING}
FROM (
    SELECT 'stage_events' AS model, 'revenue_influenced' AS column_name, event_id AS row_id,
           client_id, revenue_influenced AS bad_value
    FROM stage_events
    UNION ALL SELECT 'stage_campaigns', 'budget', campaign_id, client_id, budget
    FROM stage_campaigns
    UNION ALL SELECT 'stage_accounts', 'employee_count', account_id, client_id, employee_count
    FROM stage_accounts
)
WHERE bad_value < 0
"""

BUSINESS_RULE_VIOLATIONS = f"""{WITH_STAGING}
SELECT 'stage_events' AS model, 'revenue_without_conversion' AS rule_name, event_id AS row_id,
       client_id
FROM stage_events WHERE NOT {IS_CONVERSION} AND revenue_influenced IS NOT NULL
UNION ALL SELECT 'stage_events', 'conversion_without_revenue', event_id, client_id
FROM stage_events WHERE {IS_CONVERSION} AND revenue_influenced IS NULL
UNION ALL SELECT 'stage_campaigns', 'end_before_start', campaign_id, client_id
FROM stage_campaigns WHERE end_date < start_date
"""

DUPLICATE_IDS = WITH_STAGING + " UNION ALL ".join(f"""
    SELECT 'stage_{entity}s' AS model, {entity}_id AS id_value, count(*) AS n_records,
           count(DISTINCT whole_row) AS n_versions
    FROM stage_{entity}s whole_row
    GROUP BY {entity}_id
    HAVING n_records > 1""" for entity in ("event", "campaign", "account"))

UNACCEPTED_VALUES = WITH_STAGING + " UNION ALL ".join(
    f"""
    SELECT '{layer}_{table}' AS model, '{column}' AS column_name, {column} AS bad_value,
           count(*) AS n_records
    FROM {layer}_{table}
    WHERE {column} NOT IN {_ACCEPTED_VALUES[column]}
    GROUP BY {column}"""
    for layer in ("raw", "stage")
    for table, column in (("campaigns", "channel"), ("events", "event_type"))
)

MISSING_PARENTS = WITH_STAGING + " UNION ALL ".join(
    f"""
    SELECT '{model}' AS model, '{parent}_id' AS column_name, {parent}_id AS missing_id,
           count(*) AS n_records, sum({amount_column}) AS amount
    FROM {model} ANTI JOIN stage_{parent}s USING ({parent}_id)
    GROUP BY {parent}_id"""
    for model, parent, amount_column in (
        ("stage_events", "campaign", "revenue_influenced"),
        ("stage_events", "account", "revenue_influenced"),
        ("stage_ad_spend", "campaign", "actual_spend"),
    )
)

DUPLICATE_PAIRS = f"""{WITH_STAGING}
SELECT *, count(*) AS n_records
FROM (
    SELECT 'efficient_campaigns' AS model, client_id AS first_value, campaign_id AS second_value
    FROM ({EFFICIENT_CAMPAIGNS})
    UNION ALL SELECT 'stage_ad_spend', campaign_id, spend_date::VARCHAR FROM stage_ad_spend
)
GROUP BY ALL
HAVING n_records > 1
"""

CROSS_TENANT_REFERENCES = WITH_STAGING + " UNION ALL ".join(f"""
    SELECT '{parent}_id' AS column_name, client_id, list_min(owners) AS owner_client_id,
           count(*) AS event_count, count(DISTINCT {parent}_id) AS id_count,
           sum(revenue_influenced) AS revenue
    FROM stage_events
    JOIN (SELECT {parent}_id, list(client_id) AS owners FROM stage_{parent}s GROUP BY ALL)
        USING ({parent}_id)
    WHERE NOT list_contains(owners, client_id)
    GROUP BY ALL""" for parent in ("campaign", "account"))

OUT_OF_PERIOD = f"""{WITH_STAGING},
activity AS (
    SELECT campaign_id, event_date AS day, true AS is_event FROM stage_events
    UNION ALL BY NAME
    SELECT campaign_id, spend_date AS day, false AS is_event, actual_spend FROM stage_ad_spend
)
SELECT campaign_id,
       count(*) FILTER (is_event AND day < start_date) AS early_events,
       count(*) FILTER (is_event) - early_events AS late_events,
       count(*) FILTER (NOT is_event) AS outside_spend_rows,
       coalesce(sum(actual_spend), 0) AS outside_spend
FROM activity JOIN ({CAMPAIGN_PLANS}) USING (campaign_id)
WHERE day < start_date OR day > end_date
GROUP BY campaign_id
"""

REVENUE_RECONCILIATION = f"""{WITH_STAGING},
traced AS (
    SELECT client_id, coalesce(revenue_influenced, 0)::DECIMAL(28, 6) AS revenue,
           (event_id || campaign_id || client_id || account_id) IS NULL AS dropped,
           (SELECT count(*)::INT FROM stage_campaigns c WHERE c.campaign_id = e.campaign_id) AS m
    FROM raw_events e
)
SELECT client_id, count(*) AS raw_rows, count(*) FILTER (dropped) AS dropped_rows,
       sum(revenue) AS raw_revenue,
       sum(if(dropped, revenue, 0)) AS dropped_revenue,
       sum(if(NOT dropped AND m = 0, revenue, 0)) AS unmatched_revenue,
       sum(if(NOT dropped AND m > 1, revenue * (m - 1), 0)) AS duplicated_revenue,
       sum(if(NOT dropped, revenue * greatest(m, 1), 0)) AS joined_revenue
FROM traced
GROUP BY client_id
"""

MART_RULE_VIOLATIONS = f"""
WITH cells(model, client_id, row_id, column_name, bad_value) AS (
    SELECT 'efficient_campaigns', client_id, campaign_id,
           unnest(['budget', 'meetings_booked', 'cost_per_meeting',
                   'avg_cost_per_meeting_for_channel']),
           unnest([budget::DOUBLE, meetings_booked, cost_per_meeting,
                   avg_cost_per_meeting_for_channel])
    FROM ({EFFICIENT_CAMPAIGNS})
    UNION ALL
    SELECT 'top_channels_per_client', client_id, channel, 'total_revenue_influenced',
           total_revenue_influenced
    FROM ({TOP_CHANNELS_PER_CLIENT})
    UNION ALL
    SELECT 'top_accounts', client_id, account_id, 'total_revenue_influenced',
           total_revenue_influenced
    FROM ({TOP_ACCOUNTS})
)
SELECT model, if(bad_value < 0, 'non_negative', 'ranked_without_revenue') AS rule_name,
       column_name, client_id, row_id, bad_value
FROM cells
WHERE bad_value < 0 AND model <> 'top_accounts'
   OR coalesce(bad_value, 0) = 0 AND model <> 'efficient_campaigns'
"""
