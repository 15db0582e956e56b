"""Week, month and date range expressions. Weeks run Monday to Sunday; ranges are inclusive."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

Bound = Column | date | None


def date_literal(value: Bound) -> Column:
    """Convert a Python date or None to a column. Unlike `lit`, this supports years before 1000."""
    return (
        value
        if isinstance(value, Column)
        else F.lit(value and value.isoformat()).cast("date")
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before `day`."""
    return F.date_sub(day, F.weekday(day))


def week_end(first_day: Column | str) -> Column:
    """Return the last day of the seven-day period starting on `first_day`."""
    return F.date_add(first_day, 6)


def month_label(day: Column | str) -> Column:
    """Format the month of `day` as YYYY-MM."""
    day = F.col(day) if isinstance(day, str) else day
    return F.substring(day.cast("string"), 1, 7)


def in_range(day: str, lower: Bound, upper: Bound) -> Column:
    """Check whether `day` is within the bounds. A null bound leaves that side unbounded."""
    return _within_bounds(F.col(day), F.col(day), lower, upper)


def whole_week_in_range(first_day: str, lower: Bound, upper: Bound) -> Column:
    """Check whether all seven days starting on `first_day` are within the bounds."""
    return _within_bounds(F.col(first_day), week_end(first_day), lower, upper)


def _within_bounds(start: Column, end: Column, lower: Bound, upper: Bound) -> Column:
    lower = date_literal(lower)
    upper = date_literal(upper)
    return (lower.isNull() | (start >= lower)) & (upper.isNull() | (end <= upper))
