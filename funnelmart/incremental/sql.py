"""Reference DuckDB SQL for each incremental replay, used in tests to verify the Spark jobs."""

from funnelmart.marts.sql import (
    ACCOUNT_ENGAGEMENT_TREND,
    MONTHLY_EVENTS_WITH_LAG,
    MONTHLY_EVENTS,
)
from funnelmart.staging.sql import IS_CONVERSION, WITH_STAGING

_KEY = "client_id, account_id, event_month"

_WITH_FIRST_RUN = f"""{WITH_STAGING},
seen AS (FROM stage_arrivals WHERE loaded_at < TIMESTAMP '2026-02-15'),
first_counts AS ({MONTHLY_EVENTS.format(events="seen")}),
first_run AS ({MONTHLY_EVENTS_WITH_LAG.format(counts="first_counts")})"""

_WITH_SECOND_RUN = f"""{_WITH_FIRST_RUN},
lookback AS (
    FROM stage_events
    WHERE event_date >= ifnull(
        (SELECT max(event_month) FROM first_run) - INTERVAL 2 MONTH, DATE '1900-01-01')
),
recounts AS ({MONTHLY_EVENTS.format(events="lookback")}),
untouched AS (FROM first_run ANTI JOIN recounts USING ({_KEY})),
new_counts AS (FROM recounts UNION ALL SELECT {_KEY}, total_events FROM untouched),
batch AS (FROM ({MONTHLY_EVENTS_WITH_LAG.format(counts="new_counts")}) SEMI JOIN recounts USING ({_KEY}))"""

LOOKBACK_EVENTS = f"{_WITH_SECOND_RUN} FROM lookback"

TREND_INCREMENTAL = f"{_WITH_SECOND_RUN} FROM untouched UNION ALL FROM batch"

TREND_INCREMENTAL_WINDOWED = f"""{_WITH_SECOND_RUN}
FROM untouched UNION ALL ({MONTHLY_EVENTS_WITH_LAG.format(counts="recounts")})
"""

TREND_MERGE = f"""{_WITH_SECOND_RUN}
SELECT batch.*, first_run.total_events AS old_total_events,
       CASE WHEN old_total_events IS NULL THEN 'inserted'
            WHEN batch IS NOT DISTINCT FROM first_run THEN 'unchanged'
            ELSE 'updated' END AS action
FROM batch LEFT JOIN first_run USING ({_KEY})
"""

_WITH_NEW_COLUMNS = f"""{_WITH_SECOND_RUN},
converted AS (
    SELECT client_id, account_id, date_trunc('month', event_date)::DATE AS event_month,
           count(*) FILTER ({IS_CONVERSION}) AS conversion_events,
           coalesce(sum(revenue_influenced) FILTER ({IS_CONVERSION}), 0) AS conversion_revenue
    FROM lookback
    GROUP BY ALL
),
widened AS (FROM (FROM untouched UNION ALL FROM batch) LEFT JOIN converted USING ({_KEY}))"""

TREND_SCHEMA_SYNC = f"""{_WITH_NEW_COLUMNS}
SELECT {_KEY}, total_events, prev_month_events::DOUBLE AS prev_month_events, conversion_events
FROM widened
"""

TREND_WITH_REVENUE = f"""{_WITH_NEW_COLUMNS}
SELECT {_KEY}, total_events, conversion_revenue, prev_month_events, mom_change FROM widened
"""

TREND_REBUILT_MONTHS = f"""{_WITH_FIRST_RUN},
recent AS (FROM stage_events WHERE event_date >= DATE '2026-02-01'),
new_counts AS (
    FROM first_counts WHERE event_month < DATE '2026-02-01'
    UNION ALL {MONTHLY_EVENTS.format(events="recent")}
)
FROM first_run WHERE event_month IS NULL OR event_month < DATE '2026-02-01'
UNION ALL FROM ({MONTHLY_EVENTS_WITH_LAG.format(counts="new_counts")}) WHERE event_month >= DATE '2026-02-01'
"""


def _guarded_run_sql(stored_table: str, arrival_filter: str, run_date: str) -> str:
    return f"""
WITH lookback AS (
    FROM stage_arrivals
    WHERE {arrival_filter} AND event_date >= ifnull(
        (SELECT max(event_month) FROM {stored_table} WHERE event_month <= DATE '{run_date}')
        - INTERVAL 2 MONTH, DATE '1900-01-01')
),
recounts AS ({MONTHLY_EVENTS.format(events="lookback")}),
untouched AS (FROM {stored_table} ANTI JOIN recounts USING ({_KEY})),
new_counts AS (FROM recounts UNION ALL SELECT {_KEY}, total_events FROM untouched)
FROM untouched
UNION ALL FROM ({MONTHLY_EVENTS_WITH_LAG.format(counts="new_counts")}) SEMI JOIN recounts USING ({_KEY})"""


TREND_GUARDED_LOOKBACK = f"""{_WITH_FIRST_RUN.replace("2026-02-15", "2026-01-24")},
second_run AS ({_guarded_run_sql("first_run", "loaded_at < TIMESTAMP '2026-02-01'", "2026-01-31")})
FROM ({_guarded_run_sql("second_run", "true", "2026-03-31")})
"""

TREND_BACKFILL = f"""{_WITH_FIRST_RUN},
in_range AS (FROM stage_events WHERE event_date BETWEEN DATE '2025-01-01' AND DATE '2025-09-30'),
recounts AS ({MONTHLY_EVENTS.format(events="in_range")}),
new_counts AS (FROM recounts UNION ALL FROM first_counts ANTI JOIN recounts USING ({_KEY}))
{MONTHLY_EVENTS_WITH_LAG.format(counts="new_counts")}
"""

TREND_DRIFT_AUDIT = f"""
SELECT f.client_id, f.account_id, f.event_month,
       CASE WHEN s.total_events IS NULL THEN 'missing'
            WHEN s.total_events <> f.total_events THEN 'count'
            WHEN s.prev_month_events IS DISTINCT FROM f.prev_month_events THEN 'previous'
       END AS drift,
       s.total_events AS stored_events, f.total_events AS full_events,
       s.prev_month_events AS stored_prev, f.prev_month_events AS full_prev
FROM ({ACCOUNT_ENGAGEMENT_TREND}) f
LEFT JOIN ({TREND_INCREMENTAL}) s
    ON s.client_id = f.client_id AND s.account_id = f.account_id
    AND s.event_month IS NOT DISTINCT FROM f.event_month
WHERE drift IS NOT NULL
"""

_LOOKBACK = """max(event_month) AS latest_month,
       ifnull(latest_month - INTERVAL 2 MONTH, DATE '1900-01-01')::DATE AS cutoff_month"""

NEXT_LOOKBACK = f"SELECT {_LOOKBACK} FROM ({ACCOUNT_ENGAGEMENT_TREND})"

CLIENT_LOOKBACKS = f"""
SELECT client_id, {_LOOKBACK} FROM ({ACCOUNT_ENGAGEMENT_TREND}) GROUP BY client_id
"""

TREND_PARTITIONED_LAYOUT = f"""
SELECT event_month, count(*) AS row_count, count(DISTINCT client_id) AS client_count,
       sum(total_events)::BIGINT AS total_events
FROM ({ACCOUNT_ENGAGEMENT_TREND})
GROUP BY event_month
"""

LATE_ARRIVAL_PROFILE = f"""{WITH_STAGING},
counts AS (
    SELECT client_id, date_diff('month', event_date, loaded_at::DATE)::INT AS months_late,
           count(*) AS event_count
    FROM stage_arrivals
    GROUP BY ALL
)
SELECT *,
       (SELECT sum(event_count) FILTER (other.months_late <= this.months_late) / sum(event_count)
        FROM counts other
        WHERE other.client_id = this.client_id AND other.months_late IS NOT NULL
       ) AS cumulative_share,
       months_late > 2 AS beyond_lookback
FROM counts this
"""

_DAILY_SPEND_TEMPLATE = """
SELECT campaign_id, spend_date, coalesce(sum(actual_spend), 0) AS net_spend,
       count(*) AS spend_rows, max(export_date) AS last_export_date
FROM {spend}
WHERE campaign_id IS NOT NULL
GROUP BY ALL
"""

DAILY_SPEND = _DAILY_SPEND_TEMPLATE.format(spend="raw_ad_spend")

_WITH_LATEST_DELIVERIES = """
WITH current_copies AS (
    FROM raw_ad_spend ANTI JOIN ad_spend_redeliveries USING (export_date)
    UNION ALL BY NAME
    FROM ad_spend_redeliveries
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY export_date)
)"""

DAILY_SPEND_FROM_LATEST_DELIVERIES = (
    _WITH_LATEST_DELIVERIES + _DAILY_SPEND_TEMPLATE.format(spend="current_copies")
)

SPEND_RESTATEMENTS = f"""{_WITH_LATEST_DELIVERIES},
shares AS (
    SELECT campaign_id, spend_date, export_date,
           sum(coalesce(actual_spend, 0)) FILTER (is_old) AS was, count(*) FILTER (is_old) AS had,
           sum(coalesce(actual_spend, 0)) FILTER (NOT is_old) AS now,
           count(*) FILTER (NOT is_old) AS has
    FROM (SELECT *, true AS is_old FROM raw_ad_spend
          UNION ALL BY NAME SELECT *, false AS is_old FROM current_copies)
    WHERE campaign_id IS NOT NULL
    GROUP BY ALL
)
SELECT campaign_id, spend_date, sum(was) AS old_spend, coalesce(sum(now), 0) AS net_spend,
       CASE WHEN sum(has) = 0 THEN 'deleted' WHEN sum(had) = 0 THEN 'inserted'
            WHEN bool_and(had = has AND was = now) THEN 'unchanged' ELSE 'updated' END AS action
FROM shares
GROUP BY ALL
HAVING bool_or(export_date IN (SELECT export_date FROM ad_spend_redeliveries))
"""

LATEST_EVENTS = f"""{WITH_STAGING}
SELECT DISTINCT ON (event_id) *
FROM stage_arrivals
ORDER BY loaded_at DESC, revenue_influenced DESC NULLS LAST, event_date DESC NULLS LAST,
         event_type DESC NULLS LAST, campaign_id DESC, client_id DESC, account_id DESC
"""
