"""Time arithmetic in UTC. All expressions are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
SECONDS_PER_DAY = 86_400


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / MICROS_PER_SECOND


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the UTC week."""
    return F.trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month as a string, e.g. ``2024-03``."""
    return F.substring(utc_day(timestamp).cast("string"), 1, 7)


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp like ``2024-03-01T08:05:09+0000``, truncating fractional seconds."""
    timestamp_ntz = F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return F.concat(F.translate(timestamp_ntz.cast("string"), " ", "T"), F.lit("+0000"))
