"""UTC date and time helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000


def utc_day(instant: Column | str = "scraped_at") -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(instant: Column | str = "scraped_at") -> Column:
    """Return the start date (Monday) of a timestamp's UTC week."""
    return F.trunc(utc_day(instant), "week")


def utc_stamp(instant: Column | str) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss`` in UTC, truncating fractional seconds."""
    date_str = F.replace(utc_day(instant).cast("string"), F.lit("-"))
    second_of_day = F.pmod(F.unix_seconds(instant), SECONDS_PER_DAY)
    time_parts = (
        F.floor(second_of_day / 3600),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    return F.format_string("%s_%02d%02d%02d", date_str, *time_parts)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR
