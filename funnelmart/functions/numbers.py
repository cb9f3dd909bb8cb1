"""Column expressions for ratios, monetary totals and conditional aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from funnelmart.schemas import MONEY_TOTAL


def as_double(value: Column | str) -> Column:
    """Cast a column, given as an expression or a name, to double."""
    return (col(value) if isinstance(value, str) else value).cast("double")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns as doubles, returning null if the denominator is zero.

    Both operands are cast first, because high-precision decimal division keeps only six places.
    """
    return try_divide(as_double(numerator), as_double(denominator))


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TOTAL``, replacing null with zero."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or zero if all are null."""
    return money_or_zero(F.sum(amount))


def count_where(condition: Column) -> Column:
    """Count the rows that match a condition."""
    return count(when(condition, 1))


def sum_where(condition: Column, count_col: str) -> Column:
    """Sum a count column over the rows that match a condition, returning zero if none match."""
    return coalesce(F.sum(when(condition, col(count_col))), lit(0))
