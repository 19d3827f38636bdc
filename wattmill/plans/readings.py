"""Shared column expressions and transformations for the typed readings table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.functions.clock import SECONDS_PER_HOUR, period_start, utc_day
from wattmill.functions.stats import is_finite
from wattmill.schemas import LOAD, MEASURES, PLUG_KEYS, READING_FIELDS

# 2000-01-01 UTC. A plug whose clock was never set counts from the Unix epoch (1970).
MIN_VALID_TIMESTAMP = 946_684_800


def hour_start() -> Column:
    """Return the reading's timestamp truncated to the hour, in epoch seconds."""
    return period_start(F.col("timestamp"), SECONDS_PER_HOUR).alias("hour_start")


def reading_day() -> Column:
    """Return the reading's UTC date."""
    return utc_day(F.col("timestamp")).alias("day")


def has_valid_timestamp() -> Column:
    """Check whether the timestamp is recent enough to indicate that the plug's clock was set."""
    return F.col("timestamp") >= MIN_VALID_TIMESTAMP


def reading_fault() -> Column:
    """Return the reading's first validation failure, or null if it is valid."""
    value = F.col("value")
    return (
        F.when(~F.col("property").isin(*MEASURES.values()), "unknown_property")
        .when(value.isNull(), "no_value")
        .when(~is_finite(value), "non_finite")
        .when(value < 0, "negative")
        .when(~has_valid_timestamp(), "unset_clock")
    )


def house_partition() -> Column:
    """Return the partition key for per-plug tables: ranges of eight house ids, modulo 1,024."""
    return F.expr("pmod(house_id div 8, 1024)")


def finite_readings(readings: DataFrame, property_code: int) -> DataFrame:
    """Filter to readings of the given property, excluding null, NaN and infinite values."""
    return readings.filter(
        (F.col("property") == property_code) & is_finite(F.col("value"))
    )


def loads(readings: DataFrame) -> DataFrame:
    """Return finite load readings, including duplicates."""
    return finite_readings(readings, LOAD)


def deduplicate_by_second(readings: DataFrame, property_code: int) -> DataFrame:
    """Deduplicate one property's readings, keeping the maximum finite value per plug and second.

    This limits each plug to 86,400 rows per day, regardless of how many it sends.
    """
    finite = finite_readings(readings, property_code)
    return finite.groupBy(*PLUG_KEYS, "timestamp").agg(F.max("value").alias("value"))


def hourly_loads(readings: DataFrame) -> DataFrame:
    """Compute ``mean_load`` for each plug and hour with load data."""
    return (
        loads(readings)
        .groupBy(*PLUG_KEYS, hour_start())
        .agg(F.avg("value").alias("mean_load"))
    )


def deduplicate_by_id(readings: DataFrame) -> DataFrame:
    """Deduplicate by id, adding ``n_copies`` and a ``conflicting`` flag for duplicates that differ.

    Keeps the earliest row, breaking ties by plug, property and value (nulls last).
    """
    record = F.struct(
        "timestamp",
        *PLUG_KEYS,
        "property",
        F.isnull("value").alias("no_value"),
        "value",
    )
    deduplicated = readings.groupBy("id").agg(
        F.min(record).alias("kept"),
        F.count("*").alias("n_copies"),
        (F.min(record) != F.max(record)).alias("conflicting"),
    )
    return deduplicated.select("*", "kept.*").select(
        *READING_FIELDS, "n_copies", "conflicting"
    )
