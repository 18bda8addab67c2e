"""UTC date and time arithmetic on epoch values, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MICROS = 1_000_000
HOUR_MICROS = 3_600 * SECOND_MICROS
DAY_MICROS = 24 * HOUR_MICROS


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def epoch_day(timestamp: Column | str) -> Column:
    """Return the number of days from 1970-01-01 to the timestamp's UTC date."""
    return floor_div(F.unix_micros(timestamp), DAY_MICROS).cast("int")


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(epoch_day(timestamp))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))


def day_start(day: Column | str) -> Column:
    """Return the timestamp of UTC midnight at the start of a date."""
    return F.timestamp_micros(F.unix_date(day) * F.lit(DAY_MICROS))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def add_micros(timestamp: Column | str, micros: int) -> Column:
    """Add elapsed microseconds to a timestamp. Unlike adding a day interval, this is unaffected by DST changes."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)
