"""Helpers for labelling DataFrames and unioning them into one report."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def with_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify the source of the rows."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")
