"""Reprocess quarantined lines using corrections, without rereading the source files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, count, lit

from funnelmart.functions.numbers import sum_money
from funnelmart.operators.ranking import top_k
from funnelmart.operators.unions import with_labels, union_all
from funnelmart.schemas import CONTROL_COLUMNS, CSV_FEEDS
from funnelmart.sinks.warehouse import QUARANTINE, RAW, Warehouse
from funnelmart.sources.csv_lines import CORRECTED_LINE, LOADED, parse_lines

LINE_KEY = ["file_name", "line_no"]
PRECEDENCE_COLUMNS = ("submitted_at", "correction_id")


def reload_quarantined(
    corrections_df: DataFrame, feed: str, warehouse: Warehouse
) -> None:
    """Load each quarantined line's earliest valid correction and remove the line from quarantine.

    A correction has a ``feed``, ``file_name``, ``line_no``, new ``line_text``, ``submitted_at`` and
    ``correction_id``. Recovered rows are appended with their source line number, so a restarted
    run skips those already loaded. Rows from the initial load are never rewritten.
    """
    schema = CSV_FEEDS[feed]
    raw_table = warehouse.table(RAW, feed)
    quarantine_table = warehouse.table(QUARANTINE, feed)

    def get_unresolved_lines() -> DataFrame:
        recovered_df = raw_table.read().select(
            "file_name", col(CORRECTED_LINE).alias("line_no")
        )
        return quarantine_table.read().join(
            recovered_df.dropna(), LINE_KEY, "left_anti"
        )

    candidates_df = corrections_df.filter(col("feed") == feed).join(
        get_unresolved_lines(), LINE_KEY, "left_semi"
    )
    valid_df = parse_lines(candidates_df, schema, keep=PRECEDENCE_COLUMNS).filter(
        col("outcome") == LOADED
    )
    earliest_df = top_k(
        valid_df,
        LINE_KEY,
        [asc(name) for name in PRECEDENCE_COLUMNS],
        1,
        "nth",
        ties=False,
    )
    raw_table.append(
        earliest_df.select(
            "file_name", *schema.names, col("line_no").alias(CORRECTED_LINE)
        )
    )
    quarantine_table.rewrite(get_unresolved_lines())
    raw_table.publish()
    quarantine_table.publish()


def build_load_report(
    lines_by_feed: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Report row counts and control totals per file. Only file names are read from the lines."""
    reports = []
    for feed, lines_df in lines_by_feed.items():
        loaded_df = (
            warehouse.table(RAW, feed).snapshot().withColumn("loaded", lit(True))
        )
        rejected_df = (
            warehouse.table(QUARANTINE, feed).snapshot().select("file_name", "reason")
        )
        combined_df = loaded_df.unionByName(
            rejected_df, allowMissingColumns=True
        ).unionByName(lines_df.select("file_name"), allowMissingColumns=True)
        report_df = combined_df.groupBy("file_name").agg(
            count("loaded").alias("loaded_rows"),
            count(CORRECTED_LINE).alias("recovered_rows"),
            count("reason").alias("quarantined_lines"),
            sum_money(CONTROL_COLUMNS[feed]).alias("control_total"),
        )
        reports.append(with_labels(report_df, feed=feed))
    return union_all(reports)
