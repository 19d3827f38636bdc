"""UTC calendar arithmetic on epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def period_start(seconds: Column, period_seconds: int) -> Column:
    """Round ``seconds`` down to a multiple of ``period_seconds``, as a BIGINT."""
    seconds_bigint = seconds.cast("bigint")
    return seconds_bigint - F.pmod(seconds_bigint, period_seconds)


def utc_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def hour_of_day(seconds: Column) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return (F.pmod(seconds, SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast("int")


def is_weekend(seconds: Column) -> Column:
    """Return whether the UTC date is a Saturday or a Sunday."""
    return F.weekday(utc_day(seconds)) >= 5


def epoch_seconds(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to fractional epoch seconds as a decimal."""
    return (timestamp_ntz - F.expr(_EPOCH)).cast("decimal(18, 6)")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), F.expr(_EPOCH))
