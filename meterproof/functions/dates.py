"""Month, period and date expressions. Invalid date strings parse to null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterproof.settings import DateWindow

PERIOD_PATTERN = r"^(?!0000)[0-9]{4}(0[1-9]|1[0-2])"
DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_number(day: Column | str) -> Column:
    """Return a month ordinal that increases by one for each calendar month."""
    return F.year(day) * 12 + F.month(day)


def window_month_index(day: Column | str, window: DateWindow) -> Column:
    """Return the zero-based index of the date's month within the window."""
    return month_number(day) - (window.start.year * 12 + window.start.month)


def in_window(day: str, window: DateWindow) -> Column:
    """Check whether a gas day falls within the window."""
    return F.col(day).between(window.start, window.end)


def in_window_months(month: str, window: DateWindow) -> Column:
    """Check whether a month, given as its first day, overlaps the window."""
    return F.col(month).between(window.first_month, window.end)


def day_bitmask(day: Column | str) -> Column:
    """Encode the day of month as one bit, so bitwise OR counts distinct days without a shuffle."""
    return F.call_function("shiftleft", F.lit(1), F.dayofmonth(day) - 1)


def is_period(text: Column) -> Column:
    """Check whether the string starts with a valid ``yyyyMM``; false for null."""
    return F.coalesce(text.rlike(PERIOD_PATTERN), F.lit(False))


def parse_period(text: Column) -> Column:
    """Parse the first six characters as ``yyyyMM`` and return the first day of that month."""
    year = text.substr(1, 4).try_cast("int")
    month = text.substr(5, 2).try_cast("int")
    return F.when(is_period(text), F.make_date(year, month, F.lit(1)))


def parse_date(text: Column) -> Column:
    """Parse the entire string as a ``yyyy-MM-dd`` date."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_leading_date(text: Column) -> Column:
    """Parse the first ten characters as a date, ignoring any suffix such as a time of day."""
    return parse_date(text.substr(1, 10))
