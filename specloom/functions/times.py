"""Elapsed time and UTC time bucketing. Spark's built-in date functions depend on the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_seconds,
    unix_micros,
)


def is_later_by(
    timestamp: Column | str, start: Column | str, threshold: timedelta
) -> Column:
    """Check whether the time elapsed since ``start`` exceeds ``threshold``, regardless of daylight saving changes."""
    return unix_micros(timestamp) - unix_micros(start) > _to_micros(threshold)


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the fixed-duration period containing the timestamp, counted from the Unix epoch."""
    micros = unix_micros(timestamp)
    return call_function(
        "div", micros - pmod(micros, _to_micros(duration)), _to_micros(duration)
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(period_number(timestamp, timedelta(days=1)).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_seconds(period_number(timestamp, timedelta(hours=1)) * 3600)


def _to_micros(duration: timedelta) -> Column:
    return lit(duration // timedelta(microseconds=1))
