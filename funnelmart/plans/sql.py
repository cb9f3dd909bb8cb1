"""DuckDB reference queries for end-to-end runs, used by the tests to verify the Spark jobs."""

from funnelmart.marts import sql as marts
from funnelmart.quality.sql import CHECK_REPORT
from funnelmart.schemas import CONTROL_COLUMNS, CSV_FEEDS
from funnelmart.sources.sql import LOADED_ACCOUNTS, LOADED_CAMPAIGNS, LOADED_EVENTS

_MARTS = {
    "top_channels_per_client": (
        marts.TOP_CHANNELS_PER_CLIENT,
        "total_revenue_influenced",
    ),
    "account_engagement_trend": (marts.ACCOUNT_ENGAGEMENT_TREND, "total_events"),
    "account_engagement_trend_no_incremental": (
        marts.ACCOUNT_ENGAGEMENT_TREND,
        "total_events",
    ),
    "efficient_campaigns": (marts.EFFICIENT_CAMPAIGNS, "meetings_booked"),
    "top_accounts": (marts.TOP_ACCOUNTS, "total_revenue_influenced"),
}

CONTROL_TOTALS = " UNION ALL ".join(f"""
    SELECT '{name}' AS mart, count(*) AS row_count,
           coalesce(sum({column}), 0)::DECIMAL(38, 6) AS control_total
    FROM ({query})""" for name, (query, column) in _MARTS.items())

CONTROL_TOTALS_AFTER_SELECTED_REFRESH = f"""
WITH seen AS (FROM raw_events WHERE loaded_at < TIMESTAMP '2026-02-15')
SELECT *, false AS refreshed
FROM (WITH raw_events AS (FROM seen) {CONTROL_TOTALS})
WHERE mart <> 'top_accounts'
UNION ALL
SELECT *, true
FROM ({CONTROL_TOTALS.replace("2024-01-01", "2025-01-01")})
WHERE mart = 'top_accounts'
"""

CHECK_SUITE = f"SELECT * EXCLUDE (model_rows) FROM ({CHECK_REPORT})"

CHECK_REPORT_OF_DELIVERED_FILES = f"""
WITH raw_events AS MATERIALIZED (SELECT *, NULL::TIMESTAMP AS loaded_at FROM ({LOADED_EVENTS})),
raw_campaigns AS MATERIALIZED ({LOADED_CAMPAIGNS}),
raw_accounts AS MATERIALIZED ({LOADED_ACCOUNTS})
FROM ({CHECK_REPORT})
"""

_STORED_TOTALS = CONTROL_TOTALS + "".join(f"""
    UNION ALL SELECT 'raw_{name}', count(*), coalesce(sum({column}), 0)::DECIMAL(38, 6)
    FROM raw_{name}""" for name, column in CONTROL_COLUMNS.items())

_REMAINING_ROWS_CTES = ", ".join(
    f"kept_{feed} AS (FROM raw_{feed} ANTI JOIN departing USING (client_id))"
    for feed in CSV_FEEDS
)

TOTALS_AROUND_OFFBOARDING = f"""
WITH departing AS (
    SELECT client_id FROM raw_events WHERE client_id IS NOT NULL
    GROUP BY client_id ORDER BY count(*) DESC, client_id LIMIT 1
),
{_REMAINING_ROWS_CTES},
kept_ad_spend AS (
    FROM raw_ad_spend
    ANTI JOIN (FROM raw_campaigns ANTI JOIN kept_campaigns USING (campaign_id)) USING (campaign_id)
)
SELECT mart AS table_name, earlier.row_count AS rows_before, later.row_count AS rows_after,
       later.control_total
FROM ({_STORED_TOTALS}) earlier
JOIN (
    WITH {", ".join(f"raw_{name} AS (FROM kept_{name})" for name in CONTROL_COLUMNS)}
    {_STORED_TOTALS}
) later USING (mart)
"""
