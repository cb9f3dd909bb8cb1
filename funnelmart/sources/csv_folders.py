"""All-or-nothing ingestion of directories of CSV files with headers.

Spark's CSV reader repairs malformed quoting and can silently lose subsequent records in doing so.
Files are therefore read as lines, split across tasks by size, and validated against RFC 4180 here.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    ceil,
    col,
    collect_list,
    explode,
    format_string,
    is_valid_utf8,
    lit,
    lower,
    octet_length,
    raise_error,
    replace,
    sequence,
    sort_array,
    struct,
    translate,
    when,
)
from pyspark.sql.types import StructType

from funnelmart import schemas
from funnelmart.functions.records import strip_carriage_return
from funnelmart.operators.joins import lookup
from funnelmart.operators.running import running_totals
from funnelmart.scratch import Workspace, new_scratch_path, workspace
from funnelmart.sinks.warehouse import RAW, Warehouse
from funnelmart.sources.csv_lines import (
    LINE_COLUMNS,
    LOADED,
    SKIPPED,
    read_numbered_lines,
    parse_lines,
)
from funnelmart.threads import run_concurrently

# RFC 4180: quotes are escaped by doubling, and whitespace around a value is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A quoted value spanning more lines than this fails the load, as would two distant stray quotes.
MAX_RECORD_LINES = 100_000


def read_csv(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    scratch: Workspace | None = None,
) -> DataFrame:
    """Read UTF-8 CSV files with LF or CRLF line endings into typed rows. Empty fields are null.

    A header mismatch, malformed quoting, wrong field count or invalid value fails the job with the
    file name and line number. The result is backed by a copy of the lines in ``scratch``.
    """
    scratch = scratch or Workspace(new_scratch_path(spark, "lines"))
    numbered_df = read_numbered_lines(
        spark, input_dir, scratch, odd_quotes=_has_odd_quotes()
    )
    lines_df = numbered_df.withColumn("file_name", col("file_path"))
    parsed_df = parse_lines(_merge_multiline_records(lines_df, scratch), schema)

    header = lower(translate(strip_carriage_return(col("line_text")), '\ufeff"', ""))
    outcome = (
        when(~is_valid_utf8("line_text"), "bad_encoding")
        .when(
            (col("line_no") == 1) & (header != ",".join(schema.names).lower()),
            "bad_header",
        )
        .otherwise(col("outcome"))
    )
    error_message = format_string(
        "%s in line %d of %s", outcome, "line_no", "file_name"
    )
    is_loaded = when(outcome.isin(LOADED, SKIPPED), outcome == LOADED)
    return parsed_df.filter(is_loaded.otherwise(raise_error(error_message))).select(
        *schema.names
    )


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` to a new directory in the CSV dialect that :func:`read_csv` expects."""
    df.write.csv(output_dir, **CSV_OPTIONS)


def load_csv_folders(
    feed_dirs: Mapping[str, str],
    warehouse: Warehouse,
    feed_schemas: Mapping[str, StructType] = schemas.CSV_FEEDS,
) -> dict[str, DataFrame]:
    """Overwrite each feed's raw table from its CSV directory and return the tables by name.

    ``feed_dirs`` maps ``events``, ``campaigns`` or ``accounts`` to a directory, and
    ``feed_schemas`` maps each to its schema. If a feed fails to load, its table is left unchanged.
    """

    def load_feed(feed: str) -> DataFrame:
        with workspace(warehouse.spark, "lines") as scratch:
            df = read_csv(warehouse.spark, feed_dirs[feed], feed_schemas[feed], scratch)
            return warehouse.store(RAW, feed, df)

    loaded_by_feed = run_concurrently(warehouse.spark, load_feed, feed_dirs)
    return {warehouse.table(RAW, feed).name: df for feed, df in loaded_by_feed.items()}


def _has_odd_quotes() -> Column:
    quote_count = octet_length("line_text") - octet_length(
        replace("line_text", lit('"'))
    )
    return quote_count % 2 == 1


def _merge_multiline_records(lines_df: DataFrame, scratch: Workspace) -> DataFrame:
    """Reassemble records whose quoted values contain newlines.

    A multiline record spans from one line with ``odd_quotes`` to the next. An unpaired line is
    left unchanged and later fails to parse.
    """
    boundaries_df = scratch.written(
        lines_df.filter("odd_quotes").select("file_name", "line_no")
    )
    lines_df = lines_df.select(*LINE_COLUMNS)
    if boundaries_df.isEmpty():
        return lines_df
    spans_df = (
        running_totals(
            boundaries_df,
            ["file_name"],
            [asc("line_no")],
            {"nth": lit(1)},
            scratch.written,
        )
        .groupBy("file_name", ceil(col("nth") / 2))
        .agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"))
        .filter(col("last") - col("first") < MAX_RECORD_LINES)
        .select(
            "file_name", "first", explode(sequence("first", "last")).alias("line_no")
        )
    )
    tagged_df = lookup(lines_df, scratch.written(spans_df), ["file_name", "line_no"])
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))
    multiline_df = (
        tagged_df.filter(col("first").isNotNull())
        .groupBy("file_name", "first")
        .agg(array_join(sorted_lines["line_text"], "\n"))
    )
    return (
        tagged_df.filter(col("first").isNull())
        .select(*LINE_COLUMNS)
        .union(multiline_df)
    )
