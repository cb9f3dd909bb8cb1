"""Optimizer barriers that prevent recomputation without caching or writing data.

Both helpers pass values through a single-row generator, which blocks predicate pushdown and
column pruning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns and block predicate pushdown on them.

    Without the barrier, Spark pushes downstream filters below the projection and duplicates the
    whole expression for each reference.
    """
    record = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(record)))


def repartition_for_reuse(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` so that several branches of one query reuse the same shuffle.

    Spark only reuses an exchange between identical plans. Without the barrier, column pruning
    would make the branches differ, and each one would recompute everything upstream.
    """
    values = struct(*(name for name in df.columns if name not in keys))
    return df.repartition(*keys).select(*keys, inline(array(values)))
