"""Ingestion jobs over a directory of Parquet sources.

If no ``warehouse`` is given, they write to a new one in the shared checkpoint directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from funnelmart.domain import REPORTING_DATE
from funnelmart.functions.dates import shift_month
from funnelmart.schemas import CSV_FEEDS
from funnelmart.sinks.warehouse import RAW, Warehouse
from funnelmart.sources import corrections, csv_lines, spend_exports
from funnelmart.sources.catalog import Sources, source_path
from funnelmart.threads import run_concurrently


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the raw events source by name and return it unchanged."""
    return Sources.in_folder(spark, data_dir).table("raw_events")


def ad_spend_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the agency's Parquet exports with their declared schema."""
    return spend_exports.read_exports(spark, source_path(data_dir, "raw_ad_spend"))


def load_event_csv(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the event CSV lines into a typed table and quarantine the malformed ones."""
    return _load_feed(spark, data_dir, "events", warehouse)


def load_campaign_csv(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the campaign CSV lines into a typed table and quarantine the malformed ones."""
    return _load_feed(spark, data_dir, "campaigns", warehouse)


def load_account_csv(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the account CSV lines into a typed table and quarantine the malformed ones."""
    return _load_feed(spark, data_dir, "accounts", warehouse)


def reload_quarantined_lines(
    spark: SparkSession,
    data_dir: str,
    first_reload: date = date(2026, 4, 5),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load each feed, apply corrections from before ``first_reload`` and then all, and report."""
    sources, warehouse = Sources.in_folder(
        spark, data_dir
    ), warehouse or Warehouse.scratch(spark)
    lines_by_feed = csv_lines.get_lines_by_feed(sources)
    all_corrections = sources.table("csv_line_corrections")

    def load_and_correct(feed: str) -> None:
        csv_lines.load_lines(lines_by_feed[feed], feed, warehouse)
        for batch in (
            all_corrections.filter(col("submitted_at") < lit(first_reload)),
            all_corrections,
        ):
            corrections.reload_quarantined(batch, feed, warehouse)

    run_concurrently(spark, load_and_correct, lines_by_feed)
    return corrections.build_load_report(lines_by_feed, warehouse)


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each CSV file would pass a strict load, and its first invalid line."""
    return csv_lines.validate_files(
        csv_lines.get_lines_by_feed(Sources.in_folder(spark, data_dir))
    )


def delivered_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw event date with its parsed value, which is null if parsing fails."""
    return _inspect_feed_field(spark, data_dir, "events", "event_date")


def delivered_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw revenue amount with its parsed value, which is null if parsing fails."""
    return _inspect_feed_field(spark, data_dir, "events", "revenue_influenced")


def delivered_employee_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw employee count with its parsed value, which is null if parsing fails."""
    return _inspect_feed_field(spark, data_dir, "accounts", "employee_count")


def ingest_ad_spend_exports(
    spark: SparkSession,
    data_dir: str,
    run_date: date = REPORTING_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Ingest the closed months, then everything from the last closed month on; return a summary.

    The two runs overlap by a month, like a backfill and the first scheduled run after it.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    path = source_path(data_dir, "raw_ad_spend")
    backfill = spend_exports.read_exports(spark, path, before=shift_month(run_date, 0))
    incremental = spend_exports.read_exports(
        spark, path, since=shift_month(run_date, -1)
    )
    for exports in (backfill, incremental):
        spend_exports.ingest_exports(exports, warehouse)
    return spend_exports.summarise_exports(warehouse.table(RAW, "ad_spend").publish())


def _inspect_feed_field(
    spark: SparkSession, data_dir: str, feed: str, field_name: str
) -> DataFrame:
    lines = Sources.in_folder(spark, data_dir).table(csv_lines.LINE_TABLES[feed])
    return csv_lines.inspect_field(lines, CSV_FEEDS[feed], field_name)


def _load_feed(
    spark: SparkSession, data_dir: str, feed: str, warehouse: Warehouse | None
) -> DataFrame:
    lines = Sources.in_folder(spark, data_dir).table(csv_lines.LINE_TABLES[feed])
    return csv_lines.load_lines(lines, feed, warehouse or Warehouse.scratch(spark))
