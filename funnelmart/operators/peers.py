"""Window and aggregate helpers for comparing a row with adjacent periods or with its group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, lag, unix_date
from pyspark.sql.window import WindowSpec

from funnelmart.operators.joins import null_safe_join


def group_window(by: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by the given keys, listed from coarsest to finest.

    The keys are reversed because Spark sorts fastest when the first key has high cardinality.
    """
    return Window.partitionBy(*reversed(by))


def time_ordered_window(by: Sequence[str], period_col: str) -> WindowSpec:
    """Return a window over each group ordered by ``period_col``, with nulls last.

    Aggregate to days or months first, so that group size is bounded regardless of event volume.
    """
    return group_window(by).orderBy(asc_nulls_last(period_col))


def day_range_window(
    by: Sequence[str], date_col: str, start: int, end: int
) -> WindowSpec:
    """Return a per-group window from ``start`` through ``end`` days after the current row."""
    return group_window(by).orderBy(unix_date(date_col)).rangeBetween(start, end)


def with_lag(
    df: DataFrame, by: Sequence[str], period_col: str, measure_col: str, output_col: str
) -> DataFrame:
    """Add the previous row's ``measure_col`` within each group, or null for the first row."""
    return df.withColumn(
        output_col, lag(measure_col).over(time_ordered_window(by, period_col))
    )


def with_group_totals(
    df: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row; null keys form their own group.

    Unlike an unordered window, this never shuffles a whole group into one task.
    """
    return null_safe_join(df, df.groupBy(*by).agg(*aggregates), by, "left")
