"""Line-by-line CSV ingestion that loads valid lines and quarantines malformed ones.

The input has one row per line: ``file_name``, a 1-based ``line_no``, and ``line_text``. Records
never span lines, so each line is validated independently and any file can be split across tasks.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    size,
    struct,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from funnelmart.functions.casts import parse_text
from funnelmart.functions.numbers import count_where
from funnelmart.functions.records import (
    unquote_field,
    split_record,
    strip_carriage_return,
)
from funnelmart.operators.joins import null_safe_join
from funnelmart.operators.reuse import with_pushdown_barrier
from funnelmart.operators.unions import with_labels, union_all
from funnelmart.schemas import CSV_FEEDS, TEXT
from funnelmart.scratch import Workspace, cached, new_scratch_path
from funnelmart.sinks.warehouse import QUARANTINE, RAW, Warehouse
from funnelmart.sources.catalog import Sources
from funnelmart.threads import run_concurrently

LOADED = "loaded"
SKIPPED = "skipped"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"
LINE_COLUMNS = ("file_name", "line_no", "line_text")
# Raw table column with the number of the quarantined line that a row replaces; null otherwise.
CORRECTED_LINE = "corrected_line"

# The source table that holds each feed's CSV lines.
LINE_TABLES = {
    "events": "event_csv_lines",
    "campaigns": "campaign_csv_lines",
    "accounts": "account_csv_lines",
}


def get_lines_by_feed(sources: Sources) -> dict[str, DataFrame]:
    """Return the CSV lines of each feed, keyed by feed name."""
    return {feed: sources.table(name) for feed, name in LINE_TABLES.items()}


def read_lines(
    spark: SparkSession, directory: str, scratch: Workspace | None = None
) -> DataFrame:
    """Read a directory of text files as numbered lines, backed by a copy in ``scratch``."""
    scratch = scratch or Workspace(new_scratch_path(spark, "lines"))
    return read_numbered_lines(spark, directory, scratch).select(*LINE_COLUMNS)


def read_numbered_lines(
    spark: SparkSession, directory: str, scratch: Workspace, **derived_columns: Column
) -> DataFrame:
    """Read lines like :func:`read_lines`, also including each line's full ``file_path``.

    Large files are split. Each split numbers its own lines, offset by the line counts of the
    preceding splits. ``derived_columns`` are computed from ``line_text`` and stored in the scratch
    copy, so filtering on one avoids reading the text and skips row groups with no matches.
    """
    lines = spark.read.text(directory, lineSep="\n").select(
        col("_metadata.file_path").alias("file_path"),
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )
    # Positions are only comparable within one scan, so materialize them before reading them twice.
    lines = scratch.written(lines.withColumns(derived_columns))
    running_count = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split")
    )
    offsets = (
        lines.groupBy("file_path", "split")
        .agg(count("*").alias("lines"), F.max("position").alias("last"))
        .select("file_path", "split", (running_count - col("last")).alias("shift"))
    )
    # Materialize the offsets so they are computed once and known to be small before lines shuffle.
    joined = null_safe_join(lines, scratch.written(offsets), ["file_path", "split"])
    return joined.withColumn("line_no", col("position") + col("shift"))


def split_lines(
    lines: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_record`` and ``text``, a struct of string fields (null for a malformed line)."""
    line = strip_carriage_return(col("line_text"))
    tokenized = with_pushdown_barrier(
        lines.select(*LINE_COLUMNS, *keep),
        is_record=(col("line_no") != 1) & (line != ""),
        fields=split_record(line),
    )
    fields = col("fields")
    text = struct(
        *(unquote_field(fields[i]).alias(name) for i, name in enumerate(schema.names))
    )
    return with_pushdown_barrier(
        tokenized, text=when(size(fields) == len(schema), text)
    ).drop("fields")


def parse_lines(
    lines: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each line into typed values and an ``outcome``, passing through the ``keep`` columns.

    Headers and empty lines are skipped. Invalid quoting or a wrong field count is ``bad_shape``,
    and a non-empty field that is invalid for its type is ``bad_value``. Other lines are loaded.
    """
    text = col("text")
    parsed = with_pushdown_barrier(
        split_lines(lines, schema, keep),
        **{f.name: parse_text(text[f.name], f.dataType) for f in schema},
    )
    cast_failures = [
        text[f.name].isNotNull() & col(f.name).isNull()
        for f in schema
        if f.dataType != TEXT
    ]
    outcome = (
        when(~col("is_record"), SKIPPED)
        .when(text.isNull(), BAD_SHAPE)
        .when(reduce(or_, cast_failures, lit(False)), BAD_VALUE)
        .otherwise(LOADED)
    )
    return parsed.select(*LINE_COLUMNS, *keep, *schema.names, outcome.alias("outcome"))


def load_lines(lines: DataFrame, feed: str, warehouse: Warehouse) -> DataFrame:
    """Overwrite a feed's raw and quarantine tables, and return the raw table.

    ``quarantine_<feed>`` stores each rejected line verbatim, with its file, line number and reason.
    """
    schema = CSV_FEEDS[feed]
    outcome = col("outcome")
    is_rejected = outcome.isin(BAD_SHAPE, BAD_VALUE)
    rejected_text = when(is_rejected, col("line_text"))
    classified = parse_lines(lines, schema).withColumn("line_text", rejected_text)
    null_corrected_line = lit(None).cast("long").alias(CORRECTED_LINE)
    with cached(classified) as parsed:
        rows_by_layer = {
            RAW: parsed.filter(outcome == LOADED).select(
                "file_name", *schema.names, null_corrected_line
            ),
            QUARANTINE: parsed.filter(is_rejected).select(
                *LINE_COLUMNS, outcome.alias("reason")
            ),
        }
        stored = run_concurrently(
            warehouse.spark,
            lambda layer: warehouse.store(layer, feed, rows_by_layer[layer]),
            rows_by_layer,
        )
    return stored[RAW].drop(CORRECTED_LINE)


def validate_files(lines_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Report whether each file would pass a strict load, and its first invalid line."""
    outcomes = union_all(
        with_labels(
            parse_lines(lines, CSV_FEEDS[feed]).select(*LINE_COLUMNS, "outcome"),
            feed=feed,
        )
        for feed, lines in lines_by_feed.items()
    )
    outcome = col("outcome")
    bad_line_no = when(outcome.isin(BAD_SHAPE, BAD_VALUE), col("line_no"))
    return (
        outcomes.groupBy("feed", "file_name")
        .agg(
            count_where(outcome != SKIPPED).alias("records"),
            count_where(outcome == BAD_SHAPE).alias("bad_shape"),
            count_where(outcome == BAD_VALUE).alias("bad_value"),
            F.min(bad_line_no).alias("first_bad_line"),
        )
        .withColumn("passed", col("first_bad_line").isNull())
    )


def inspect_field(lines: DataFrame, schema: StructType, field_name: str) -> DataFrame:
    """Return a field's raw and parsed value per well-formed record, to diagnose parse failures."""
    raw_value = col("text")[field_name]
    parsed_value = parse_text(raw_value, schema[field_name].dataType)
    records = split_lines(lines, schema).filter(
        col("is_record") & col("text").isNotNull()
    )
    return records.select(
        "file_name",
        "line_no",
        raw_value.alias("written"),
        parsed_value.alias(field_name),
    )
