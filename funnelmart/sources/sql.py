"""DuckDB reference queries for ingestion, used by the tests to verify the Spark jobs."""

from funnelmart.schemas import CONTROL_COLUMNS, CSV_FEEDS, DAY, TEXT
from funnelmart.sources.csv_lines import LINE_TABLES

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'


def _unquote_field_sql(name: str) -> str:
    field = f"fields.{name}"
    unquoted = f"""replace({field}[2:-2], '""', '"')"""
    return f"""nullif(if({field}[1] = '"', {unquoted}, {field}), '')"""


def _cast_field_sql(name: str, data_type) -> str:
    if data_type == TEXT:
        return _unquote_field_sql(name)
    pattern = r"\d{4}-\d\d-\d\d" if data_type == DAY else r"-?\d+(\.\d+)?"
    is_valid = f"regexp_full_match({_unquote_field_sql(name)}, '{pattern}') AND {_unquote_field_sql(name)} NOT LIKE '0000-%'"
    return f"if({is_valid}, try_cast({_unquote_field_sql(name)} AS {data_type.simpleString()}), NULL)"


def _parse_records_sql(feed: str, lines_relation: str | None = None) -> str:
    schema = CSV_FEEDS[feed]
    pattern = f"^{','.join([_CSV_FIELD_PATTERN] * len(schema))}$"
    typed_columns = ", ".join(
        f"{_cast_field_sql(f.name, f.dataType)} AS {f.name}" for f in schema
    )
    all_fields_valid = " AND ".join(
        f"({_unquote_field_sql(name)} IS NULL OR {name} IS NOT NULL)"
        for name in schema.names
    )
    return f"""
    SELECT *, {typed_columns}, well_shaped AND {all_fields_valid} AS accepted
    FROM (
        SELECT *, regexp_replace(line_text, '\\r$', '') AS line,
               regexp_matches(line, '{pattern}') AS well_shaped,
               regexp_extract(line, '{pattern}', {schema.names}) AS fields
        FROM {lines_relation or LINE_TABLES[feed]}
        WHERE line_no <> 1 AND line <> ''
    )"""


def _load_feed_sql(feed: str) -> str:
    columns = ", ".join(CSV_FEEDS[feed].names)
    return (
        f"SELECT file_name, {columns} FROM ({_parse_records_sql(feed)}) WHERE accepted"
    )


def _validate_feed_sql(feed: str) -> str:
    return f"""
    SELECT '{feed}' AS feed, file_name, count(line_no) AS records,
           count(*) FILTER (NOT well_shaped) AS bad_shape,
           count(*) FILTER (well_shaped AND NOT accepted) AS bad_value,
           min(line_no) FILTER (NOT accepted) AS first_bad_line,
           first_bad_line IS NULL AS passed
    FROM (SELECT DISTINCT file_name FROM {LINE_TABLES[feed]})
    LEFT JOIN ({_parse_records_sql(feed)}) USING (file_name)
    GROUP BY file_name"""


def _reload_summary_sql(feed: str) -> str:
    corrections = _parse_records_sql(
        feed, f"(FROM csv_line_corrections WHERE feed = '{feed}')"
    )
    control_column = CONTROL_COLUMNS[feed]
    return f"""
    SELECT '{feed}' AS feed, file_name, count(*) FILTER (accepted OR mended) AS loaded_rows,
           count(*) FILTER (NOT accepted AND mended) AS recovered_rows,
           count(*) FILTER (NOT accepted AND mended IS NULL) AS quarantined_lines,
           coalesce(sum(if(accepted, {control_column}, new_amount)), 0)::DECIMAL(38, 6) AS control_total
    FROM (SELECT DISTINCT file_name FROM {LINE_TABLES[feed]})
    LEFT JOIN ({_parse_records_sql(feed)}) USING (file_name)
    LEFT JOIN (
        SELECT DISTINCT ON (file_name, line_no)
               file_name, line_no, true AS mended, {control_column} AS new_amount
        FROM ({corrections}) WHERE accepted ORDER BY submitted_at, correction_id
    ) USING (file_name, line_no)
    GROUP BY file_name"""


def _inspect_column_sql(feed: str, name: str) -> str:
    return f"""
    SELECT file_name, line_no, {_unquote_field_sql(name)} AS written, {name}
    FROM ({_parse_records_sql(feed)})
    WHERE well_shaped"""


RAW_AND_PARSED_EVENT_DATES = _inspect_column_sql("events", "event_date")
RAW_AND_PARSED_REVENUE = _inspect_column_sql("events", "revenue_influenced")
RAW_AND_PARSED_EMPLOYEE_COUNTS = _inspect_column_sql("accounts", "employee_count")
LOADED_EVENTS = _load_feed_sql("events")
LOADED_CAMPAIGNS = _load_feed_sql("campaigns")
LOADED_ACCOUNTS = _load_feed_sql("accounts")
VALIDATED_FILES = " UNION ALL ".join(map(_validate_feed_sql, CSV_FEEDS))

RAW_EVENTS = "SELECT * FROM raw_events"

AD_SPEND_EXPORTS = """
SELECT * REPLACE (actual_spend::DECIMAL(28, 6) AS actual_spend) FROM raw_ad_spend
"""

EXPORT_SUMMARY = """
SELECT export_date, count(*) AS row_count,
       count(*) - count(campaign_id) AS rows_without_campaign,
       sum(actual_spend) AS total_spend,
       min(spend_date) AS first_spend_date, max(spend_date) AS last_spend_date
FROM raw_ad_spend
GROUP BY export_date
"""

FILES_AFTER_CORRECTIONS = " UNION ALL ".join(map(_reload_summary_sql, CSV_FEEDS))
