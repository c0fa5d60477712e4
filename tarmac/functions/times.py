"""UTC date and hour buckets that don't depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, timestamp_seconds, unix_seconds

from tarmac.functions.numbers import floor_div

_HOUR_SECONDS = 3600
_DAY_SECONDS = 24 * _HOUR_SECONDS


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor_div(unix_seconds(timestamp), _DAY_SECONDS).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the start of its UTC hour."""
    return timestamp_seconds(
        floor_div(unix_seconds(timestamp), _HOUR_SECONDS) * _HOUR_SECONDS
    )
