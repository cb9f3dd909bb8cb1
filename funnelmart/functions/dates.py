"""Date-only calendar arithmetic, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import current_date, lit, trunc


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Map a date to an integer index that increases by one each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar months between two dates, e.g. 1 for January 31 to February 1."""
    return month_index(end) - month_index(start)


def date_or_today(value: date | None) -> Column:
    """Return the date as a literal, or the current date at query time if it is None."""
    return current_date() if value is None else lit(value)


def shift_month(base_date: date, months: int) -> date:
    """Add ``months`` to a date and return the first day of the resulting month."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 + months, 12)
    return date(year, month + 1, 1)
