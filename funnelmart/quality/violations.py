"""Predicates and queries that find rule violations. An empty result means the rule passes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from funnelmart.operators.joins import find_unmatched

# Predicate that takes one Column per checked column and is true for violating rows.
# A null result is not a violation.
Offends = Callable[..., Column]


def is_null(value: Column) -> Column:
    """Flag null values. Empty strings pass."""
    return value.isNull()


def is_negative(value: Column) -> Column:
    """Flag negative values. Zero and null pass."""
    return value < 0


def find_violating_rows(
    df: DataFrame, columns: Sequence[str], is_violation: Offends
) -> DataFrame:
    """Return the rows where ``is_violation`` is true for the given columns."""
    return df.filter(is_violation(*map(col, columns)))


def find_duplicate_combinations(
    df: DataFrame, columns: Sequence[str], *measures: Column
) -> DataFrame:
    """Return duplicate value combinations with their row counts. Nulls are treated as equal."""
    return _count_by(df, columns, *measures).filter(col("n_records") > 1)


def find_duplicate_values(df: DataFrame, column: str, *measures: Column) -> DataFrame:
    """Return duplicate non-null values with their row counts."""
    return find_duplicate_combinations(
        df.filter(col(column).isNotNull()), [column], *measures
    )


def find_unaccepted_values(df: DataFrame, column: str, accepted: Sequence) -> DataFrame:
    """Return non-null values that are not in ``accepted``, with their row counts."""
    return _count_by(df.filter(~col(column).isin(*accepted)), [column])


def find_orphaned_values(
    child_df: DataFrame,
    column: str,
    parent_df: DataFrame,
    parent_column: str,
    *measures: Column
) -> DataFrame:
    """Return non-null foreign keys that have no matching parent row, with their row counts.

    Rows are aggregated to one per key before the join to avoid skew from hot keys.
    """
    key_counts = _count_by(
        child_df.filter(col(column).isNotNull()), [column], *measures
    )
    return find_unmatched(
        key_counts, parent_df.select(col(parent_column).alias(column)), [column]
    )


def _count_by(df: DataFrame, columns: Sequence[str], *measures: Column) -> DataFrame:
    return df.groupBy(*columns).agg(count("*").alias("n_records"), *measures)
