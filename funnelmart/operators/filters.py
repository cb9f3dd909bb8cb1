"""Row filters that compare plain columns with constants to allow predicate pushdown."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_sub, lit

from funnelmart.domain import TRAILING_DAYS
from funnelmart.functions.dates import date_or_today
from funnelmart.functions.events import is_conversion, is_meeting


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column. Empty strings are not treated as null."""
    return df.filter(reduce(and_, (col(key).isNotNull() for key in keys)))


def build_isin_filter(df: DataFrame, col_name: str) -> Column:
    """Build a literal predicate matching a column's distinct values, including null if present.

    The values are collected to the driver, so use this only for low-cardinality columns such as
    dates or bucket IDs.
    """
    values = [row[0] for row in df.select(col_name).distinct().collect()]
    predicate = col(col_name).isin([value for value in values if value is not None])
    return predicate | col(col_name).isNull() if None in values else predicate


def meetings(events: DataFrame) -> DataFrame:
    """Return booked-meeting events."""
    return events.filter(is_meeting())


def filter_conversions(events: DataFrame) -> DataFrame:
    """Return conversion events: form fills and booked meetings."""
    return events.filter(is_conversion())


def filter_dated(events: DataFrame) -> DataFrame:
    """Return events with a non-null ``event_date``."""
    return events.filter(col("event_date").isNotNull())


def filter_since(events: DataFrame, start_date: date) -> DataFrame:
    """Return events dated on or after ``start_date``."""
    return events.filter(col("event_date") >= lit(start_date))


def filter_before(events: DataFrame, cutoff_date: date) -> DataFrame:
    """Return events dated before ``cutoff_date``."""
    return events.filter(col("event_date") < lit(cutoff_date))


def filter_through(events: DataFrame, end_date: date) -> DataFrame:
    """Return events dated on or before ``end_date``."""
    return events.filter(col("event_date") <= lit(end_date))


def filter_trailing_days(
    events: DataFrame, days: int = TRAILING_DAYS, run_date: date | None = None
) -> DataFrame:
    """Return events dated on or after ``run_date - days``, including any after the run date."""
    return events.filter(col("event_date") >= date_sub(date_or_today(run_date), days))


def filter_loaded_before(raw_events: DataFrame, cutoff_date: date) -> DataFrame:
    """Return raw events loaded before the start of ``cutoff_date``."""
    return raw_events.filter(col("loaded_at") < lit(cutoff_date))


def filter_loaded_since(raw_events: DataFrame, start_date: date) -> DataFrame:
    """Return raw events loaded on or after ``start_date``."""
    return raw_events.filter(col("loaded_at") >= lit(start_date))
