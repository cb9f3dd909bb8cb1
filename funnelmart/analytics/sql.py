"""DuckDB SQL reference implementations of the analyses, used in tests to validate the Spark jobs.

The queries use brute-force joins wherever that expresses the logic most clearly.
"""

from funnelmart.staging.sql import (
    CAMPAIGN_OWNERS,
    EVENTS_WITH_CHANNEL,
    IS_CONVERSION,
    TARGET_ACCOUNTS,
    WITH_STAGING,
)


def _first_step_sql(event_type: str, min_date_col: str) -> str:
    return f"""(
        SELECT min(event_date) FROM stage_events e
        WHERE e.client_id = a.client_id AND e.account_id = a.account_id
          AND event_type = '{event_type}' AND event_date >= a.{min_date_col})"""


ACCOUNT_FUNNEL_PROGRESS = f"""{WITH_STAGING},
shown AS (
    SELECT client_id, account_id, min(event_date) AS impression_date
    FROM stage_events
    WHERE event_type = 'impression' AND event_date IS NOT NULL
    GROUP BY ALL
),
clicked AS (SELECT *, {_first_step_sql("click", "impression_date")} AS click_date FROM shown a),
filled AS (SELECT *, {_first_step_sql("form_fill", "click_date")} AS form_date FROM clicked a),
met AS (SELECT *, {_first_step_sql("meeting_booked", "form_date")} AS meeting_date FROM filled a)
SELECT *, list_count([impression_date, click_date, form_date, meeting_date])::INT AS steps_reached,
       (meeting_date - impression_date)::INT AS days_to_meeting
FROM met
"""

ACCOUNT_COHORT_RETENTION = f"""{WITH_STAGING},
activity AS (
    SELECT client_id, account_id, event_date,
           date_trunc('month', min(event_date) OVER (PARTITION BY client_id, account_id))::DATE
               AS cohort_month
    FROM stage_events
    WHERE event_date IS NOT NULL
),
cohorts AS (
    SELECT client_id, cohort_month, count(DISTINCT account_id) AS cohort_accounts
    FROM activity GROUP BY ALL
)
SELECT client_id, cohort_month, date_diff('month', cohort_month, event_date)::INT AS months_since,
       count(DISTINCT account_id) AS active_accounts, cohort_accounts,
       active_accounts / cohort_accounts AS retention
FROM activity JOIN cohorts USING (client_id, cohort_month)
GROUP BY client_id, cohort_month, months_since, cohort_accounts
"""

BUYING_JOURNEYS = f"""{WITH_STAGING},
starts AS (
    SELECT *, row_number() OVER (PARTITION BY client_id, account_id ORDER BY event_date)::INT
        AS journey_no
    FROM (SELECT DISTINCT client_id, account_id, event_date FROM stage_events) d
    WHERE event_date IS NOT NULL AND NOT EXISTS (
        FROM stage_events e
        WHERE e.client_id = d.client_id AND e.account_id = d.account_id
          AND d.event_date - e.event_date BETWEEN 1 AND 30)
)
SELECT client_id, account_id, journey_no,
       min(e.event_date) AS first_date, max(e.event_date) AS last_date,
       count(*) AS event_count, count(DISTINCT campaign_id) AS campaign_count,
       count(*) FILTER ({IS_CONVERSION}) AS conversions,
       coalesce(sum(revenue_influenced) FILTER ({IS_CONVERSION}), 0) AS conversion_revenue
FROM stage_events e ASOF JOIN starts USING (client_id, account_id, event_date)
WHERE e.event_date IS NOT NULL
GROUP BY ALL
"""

PATHS_TO_MEETING = f"""{WITH_STAGING},
leading_up AS (
    SELECT *, min(event_date) FILTER (event_type = 'meeting_booked')
        OVER (PARTITION BY client_id, account_id) AS met_on
    FROM ({EVENTS_WITH_CHANNEL})
    QUALIFY event_date <= met_on
),
first_seen AS (
    SELECT client_id, account_id, met_on, channel, min(event_date) AS day
    FROM leading_up GROUP BY ALL
),
paths AS (
    SELECT client_id, string_agg(channel, '>' ORDER BY day, channel) AS channel_path,
           max(met_on - day) AS days
    FROM first_seen
    GROUP BY client_id, account_id
)
SELECT client_id, channel_path, count(*) AS account_count, median(days::DOUBLE) AS median_days
FROM paths
GROUP BY ALL
"""

MULTI_TOUCH_CREDIT = f"""{WITH_STAGING},
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM stage_events),
shares AS (
    SELECT touch.client_id, touch.campaign_id,
           if(touch.row_no = won.row_no, won.revenue_influenced, 0) AS own,
           won.revenue_influenced::DOUBLE / count(*) OVER (PARTITION BY won.row_no) AS share
    FROM (FROM numbered WHERE {IS_CONVERSION} AND revenue_influenced > 0) won
    JOIN numbered touch USING (client_id, account_id)
    WHERE won.event_date - touch.event_date BETWEEN 0 AND 90
)
SELECT client_id, campaign_id, sum(own) AS direct_revenue, sum(share) AS credited_revenue
FROM shares
GROUP BY ALL
"""

CAMPAIGN_AUDIENCE_OVERLAP = f"""{WITH_STAGING},
audience AS (
    SELECT client_id, campaign_id, account_id,
           count(*) OVER (PARTITION BY client_id, campaign_id) AS size
    FROM stage_events SEMI JOIN stage_campaigns USING (client_id, campaign_id)
    GROUP BY client_id, campaign_id, account_id
),
pairs AS (
    SELECT client_id, a.campaign_id, b.campaign_id AS other_campaign_id,
           count(*) AS shared_accounts, count(*) / (max(a.size + b.size) - count(*)) AS overlap
    FROM audience a JOIN audience b USING (client_id, account_id)
    WHERE a.campaign_id <> b.campaign_id
    GROUP BY ALL
)
SELECT client_id, campaign_id, (row_number() OVER best)::INT AS overlap_rank,
       other_campaign_id, shared_accounts, overlap
FROM pairs
WINDOW best AS (PARTITION BY client_id, campaign_id ORDER BY overlap DESC, other_campaign_id)
QUALIFY overlap_rank <= 3
"""

COMPANY_GROUPS = rf"""{WITH_STAGING.replace("WITH", "WITH RECURSIVE", 1)},
named AS (
    SELECT DISTINCT account_id, trim(regexp_replace(
        translate(account_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[ \t\r\n]+', ' ', 'g'), ' ') AS name
    FROM stage_accounts
),
reachable(account_id, other_id) AS (
    SELECT account_id, account_id FROM stage_accounts
    UNION
    SELECT r.account_id, b.account_id
    FROM reachable r
    JOIN named a ON a.account_id = r.other_id
    JOIN named b ON b.name = a.name AND a.name <> ''
)
SELECT r.account_id, min(other_id) AS group_id, count(DISTINCT other_id) AS group_size,
       count(DISTINCT client_id) AS group_clients
FROM reachable r JOIN stage_accounts a ON a.account_id = r.other_id
GROUP BY r.account_id
"""

SPEND_RESPONSE_CURVES = f"""{WITH_STAGING},
points AS (
    SELECT *,
           (SELECT sum(actual_spend) FROM stage_ad_spend s WHERE s.campaign_id = c.campaign_id)
               AS spend,
           (SELECT count(*) FROM stage_events e
            WHERE e.campaign_id = c.campaign_id AND {IS_CONVERSION}) AS conversions
    FROM ({CAMPAIGN_OWNERS}) c
)
SELECT client_id, channel, count(*) AS campaign_count,
       regr_slope(y, x) AS elasticity, regr_intercept(y, x) AS intercept,
       corr(y, x) ** 2 AS r_squared
FROM (SELECT *, ln(spend::DOUBLE) AS x, ln(1 + conversions) AS y FROM points WHERE spend > 0)
GROUP BY client_id, channel
HAVING count(*) >= 3 AND count(DISTINCT spend) > 1 AND count(DISTINCT conversions) > 1
"""

CAMPAIGN_LIFT = f"""{WITH_STAGING},
planned AS (
    SELECT client_id, campaign_id, min(start_date) AS first_day, max(end_date) AS planned_end
    FROM stage_campaigns
    GROUP BY client_id, campaign_id
    HAVING first_day <= planned_end
),
period AS (
    SELECT *, least(planned_end, DATE '2026-03-31') AS seen_end,
           greatest(0, least(date_diff('month', first_day, seen_end) + 1,
                             date_diff('month', DATE '2023-07-01', first_day)))::INT AS months,
           if(months = 0, seen_end, least(seen_end, last_day(first_day + to_months(months - 1))))
               AS last_day
    FROM planned
),
every_pair AS (
    SELECT client_id, period.campaign_id, months, industry, size_band,
           0 < count(*) FILTER (
               e.campaign_id = period.campaign_id AND event_date BETWEEN first_day AND last_day
           ) AS reached,
           list(date_diff('month', first_day, event_date) / nullif(months, 0))
               FILTER (event_type = 'meeting_booked') AS booked_at,
           coalesce(len([t FOR t IN booked_at IF floor(t) = 0]), 0) AS during,
           coalesce(len([t FOR t IN booked_at IF floor(t) = -1]), 0) AS earlier
    FROM period
    JOIN ({TARGET_ACCOUNTS}) USING (client_id)
    LEFT JOIN stage_events e USING (client_id, account_id)
    GROUP BY client_id, period.campaign_id, months, account_id, industry, size_band
),
segment AS (
    SELECT client_id, campaign_id, months,
           count(*) FILTER (reached) AS n, count(*) FILTER (NOT reached) AS controls,
           sum(during) FILTER (reached) AS booked,
           sum(earlier) FILTER (reached) + n * avg(during - earlier) FILTER (NOT reached)
               AS expected,
           sum(during + earlier) FILTER (reached)
               + n * n * avg(during + earlier) FILTER (NOT reached) / controls AS spread
    FROM every_pair
    GROUP BY client_id, campaign_id, months, industry, size_band
    HAVING n > 0
)
SELECT client_id, campaign_id, months AS compared_months,
       months > 0 AND sum(controls) > 0 AS estimable, sum(n)::BIGINT AS reached_accounts,
       sum(if(controls > 0 AND months > 0, n, 0))::BIGINT AS matched_accounts,
       sum(controls)::BIGINT AS control_accounts,
       if(estimable, sum(booked) FILTER (controls > 0), NULL)::BIGINT AS meetings,
       if(estimable, greatest(sum(expected), 0), NULL) AS expected_meetings,
       meetings - expected_meetings AS extra_meetings,
       if(estimable, sqrt(sum(spread)), NULL) AS standard_error
FROM segment
GROUP BY client_id, campaign_id, months
"""
