"""Ranks and top-k within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, row_number

from funnelmart.operators.peers import group_window


def descending_order(measure_col: str, *tiebreakers: str) -> list[Column]:
    """Return a sort order of ``measure_col`` descending, then tiebreakers ascending, nulls last."""
    return [desc_nulls_last(measure_col), *map(asc_nulls_last, tiebreakers)]


def with_rank(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
    *,
    ties: bool
) -> DataFrame:
    """Add each row's rank within its group.

    With ``ties``, uses ``rank`` (tied rows share a rank, leaving gaps); otherwise ``row_number``.
    One task sorts each group, so use :func:`top_k` or ``running.running_totals`` for large ones.
    """
    rank = F.rank() if ties else row_number()
    return df.withColumn(
        output_col, rank.over(group_window(by).orderBy(*order_by)).cast("long")
    )


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    output_col: str,
    *,
    ties: bool
) -> DataFrame:
    """Return the top ``k`` rows of each group; with ``ties`` there can be more than k.

    Spark applies the limit in every task before the shuffle, so no task gets a whole skewed group.
    That holds for k up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default.
    """
    return with_rank(df, by, order_by, output_col, ties=ties).filter(
        col(output_col) <= k
    )
