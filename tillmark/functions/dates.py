"""Date arithmetic on ``timestamp_ntz`` columns. Results are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_WEEK = 7

# Upper bound on the number of days between any two dates.
_CALENDAR_DAYS = 4_000_000

# yyyy-MM-dd with an optional HH:mm:ss. Year 0000 is invalid.
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def timestamp_ntz_literal(value: datetime | None) -> Column:
    """Convert a Python datetime to a ``timestamp_ntz`` literal."""
    return F.lit(None if value is None else value.isoformat()).cast("timestamp_ntz")


def add_days(time: Column, days: int) -> Column:
    """Add ``days`` 24-hour days to a timestamp or interval."""
    return time + F.expr(f"INTERVAL '{days:d}' DAY")


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the number of 24-hour days from ``start`` to ``end``, rounded down.

    Unlike ``datediff``, which counts date boundaries, this returns 0 for 23:00 to 01:00 the next day.
    """
    # Extracting days from an interval truncates towards zero, so offset the interval to be positive first.
    return (
        F.date_part(F.lit("DAY"), add_days(end - start, _CALENDAR_DAYS)).cast("bigint")
        - _CALENDAR_DAYS
    )


def elapsed_weeks(start: Column, end: Column) -> Column:
    """Return the whole days from ``start`` to ``end`` as fractional weeks."""
    return elapsed_days(start, end) / DAYS_PER_WEEK


def month_start(time: Column) -> Column:
    """Truncate to the first day of the calendar month."""
    return F.trunc(time.cast("date"), "month")


def week_start(time: Column) -> Column:
    """Truncate to the Monday on or before the date."""
    return F.trunc(time.cast("date"), "week")


def parse_timestamp(text: Column, date_format: str | None = None) -> Column:
    """Strictly parse ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` as a timestamp, returning null for other input.

    Pass a Spark datetime pattern as ``date_format`` to override both default formats.
    """
    if date_format:
        pattern = F.lit(date_format)
        return F.when(
            F.try_to_timestamp(text, pattern).isNotNull(),
            F.to_timestamp_ntz(text, pattern),
        )
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("timestamp_ntz"))
