"""Column expressions for engagement events."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from funnelmart.domain import CONVERSIONS, FUNNEL, MEETING
from funnelmart.functions.dates import calendar_months_between
from funnelmart.functions.numbers import count_where
from funnelmart.schemas import EVENTS, id_columns

# Column names for the funnel step counts, in funnel order.
FUNNEL_COUNTS = ("impressions", "click_events", "form_fills", "meetings")


def is_type(event_type: str) -> Column:
    """Return whether the event type matches exactly, including case and whitespace."""
    return col("event_type") == event_type


def is_meeting() -> Column:
    """Return whether the event is a booked meeting."""
    return is_type(MEETING)


def is_conversion() -> Column:
    """Return whether the event is a form fill or a booked meeting."""
    return col("event_type").isin(*CONVERSIONS)


def date_if_type(event_type: str) -> Column:
    """Return the event date if the event type matches, otherwise null."""
    return when(is_type(event_type), col("event_date"))


def conversion_revenue() -> Column:
    """Return the event's revenue if it is a conversion, otherwise null."""
    return when(is_conversion(), col("revenue_influenced"))


def first_missing_id() -> Column:
    """Return the name of a raw event's first null ID column, or null if it passes staging."""
    return coalesce(*(when(col(name).isNull(), name) for name in id_columns(EVENTS)))


def load_date() -> Column:
    """Return the date the event was loaded."""
    return col("loaded_at").cast("date")


def months_late() -> Column:
    """Return calendar months from event date to load date; negative for future-dated events."""
    return calendar_months_between("event_date", load_date())


def funnel_counts() -> list[Column]:
    """Return one count aggregate per funnel step, aliased as in ``FUNNEL_COUNTS``."""
    return [
        count_where(is_type(step)).alias(name)
        for step, name in zip(FUNNEL, FUNNEL_COUNTS)
    ]
