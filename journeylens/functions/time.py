"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def bucket_start(timestamp: Column | str, width: timedelta) -> Column:
    """Return the start of the fixed-width time bucket containing ``timestamp``, in epoch microseconds."""
    epoch_micros = F.unix_micros(timestamp)
    return epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(width)))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    return (
        F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    ).cast("int")


def utc_midnight(date_col: Column | str) -> Column:
    return F.timestamp_seconds(F.unix_date(date_col).cast("long") * SECONDS_PER_DAY)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating each to whole epoch seconds first."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def year_month(date_col: Column | str) -> Column:
    return F.date_format(date_col, "yyyy-MM")


def weekday_name(date_col: Column | str) -> Column:
    return F.date_format(date_col, "EEEE")
