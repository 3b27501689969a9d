"""Date arithmetic that doesn't depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    trunc,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column) -> Column:
    """Return the Monday that starts a timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional seconds, unaffected by daylight saving."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000
