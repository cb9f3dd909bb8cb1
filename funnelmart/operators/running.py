"""Exact running totals and medians over groups too large for one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    floor,
    lit,
    spark_partition_id,
    when,
)

from funnelmart.functions.numbers import as_double
from funnelmart.operators.joins import null_safe_join
from funnelmart.scratch import checkpointed


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    amounts: Mapping[str, Column],
    materialize: Callable[[DataFrame], DataFrame] = checkpointed,
) -> DataFrame:
    """Add running sums of non-null amounts; ``order_by`` must have no ties within a group.

    Each name in ``amounts`` becomes the sum through the current row, and ``<name>_total`` the sum
    over the whole group. Rows are range-partitioned evenly, regardless of group boundaries. Each
    partition computes a local running sum, offset by the subtotals of the preceding partitions.
    ``materialize`` stores the single intermediate copy that this requires.
    """
    # Range bounds are randomly sampled, so materialize the partitioning before reading it twice.
    repartitioned_df = df.repartitionByRange(*by, *order_by)
    materialized_df = materialize(
        repartitioned_df.withColumn("_slice", spark_partition_id())
    )
    subtotals = materialized_df.groupBy(*by, "_slice").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = subtotals.select(
        *by,
        "_slice",
        *(F.sum(name).over(preceding_window).alias(name) for name in amounts),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in amounts),
    )
    running_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        name: coalesce(name, lit(0)) + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return (
        null_safe_join(materialized_df, offsets, [*by, "_slice"], "left")
        .withColumns(running_sums)
        .drop("_slice")
    )


def median_from_positions(
    value_col: str, first_pos: Column, last_pos: Column, group_size: Column
) -> Column:
    """Return a median aggregate, given each value's first and last position in sort order."""
    lower = floor((group_size + 1) / 2)
    upper = floor(group_size / 2) + 1
    return avg(when((first_pos <= upper) & (last_pos >= lower), as_double(value_col)))


def exact_median(
    df: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's median, ignoring nulls and averaging the middle two for an even count.

    Avoids the built-in ``median``, which holds all of a group's distinct values in one task's memory.
    """
    counts = df.filter(col(value_col).isNotNull()).groupBy(*by, value_col).count()
    cumulative_counts = running_totals(
        counts, by, [asc(value_col)], {"position": col("count")}
    )
    last_pos = col("position")
    median = median_from_positions(
        value_col, last_pos - col("count") + 1, last_pos, col("position_total")
    )
    return cumulative_counts.groupBy(*by).agg(median.alias(output_col))
