"""Rollup subtotals labelled with their aggregation level."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, grouping_id, lit


def rollup(
    df: DataFrame,
    levels: Mapping[str, str],
    *aggregates: Column,
    grand_total: str | None = None
) -> DataFrame:
    """Aggregate at nested ``levels``, a coarse-to-fine mapping of level name to grouping column.

    Rolled-up columns are null; ``rollup_level`` distinguishes them from nulls in the input.
    Each input row is replicated for every level, so pre-aggregate to the finest level.
    """
    level_names = [grand_total, *levels]
    group_cols = list(levels.values())
    grouping_sets = [
        group_cols[:depth] for depth, name in enumerate(level_names) if name
    ]
    level = lit(level_names)[len(group_cols) - bit_count(grouping_id())]
    totals = df.groupingSets(grouping_sets, *group_cols).agg(
        *aggregates, level.alias("rollup_level")
    )
    return totals.select("rollup_level", *totals.columns[:-1])
