"""Commands that copy, export and maintain tables of typed readings."""

from pyspark.sql import SparkSession

from wattmill.jobs import exports
from wattmill.jobs.backfill import backfill_daily_averages, store_daily_averages
from wattmill.jobs.upsert import create_reading_store, upsert_messages
from wattmill.sources.documents import read_documents
from wattmill.sources.tables import read_readings
from wattmill.sources.topic import read_topic


def export_csv(
    spark: SparkSession,
    readings: str,
    output: str,
    rows_per_file: int = exports.ROWS_PER_FILE,
) -> None:
    """Write typed readings as time-sorted, headerless CSV files."""
    exports.export_sorted_csv(read_readings(spark, readings), output, rows_per_file)


def deduplicate(spark: SparkSession, readings: str, output: str) -> None:
    """Deduplicate typed readings by id and write the result."""
    exports.write_deduplicated(read_readings(spark, readings), output)


def clean(spark: SparkSession, readings: str, output: str) -> None:
    """Write the deduplicated valid readings, and quarantine the invalid ones."""
    exports.write_cleaned(read_readings(spark, readings), output)


def store_readings(spark: SparkSession, readings: str, store: str) -> None:
    """Create a stored readings table that messages can be upserted into."""
    create_reading_store(read_readings(spark, readings), store)


def upsert(spark: SparkSession, topic: str, store: str, quarantine: str) -> None:
    """Upsert new and corrected readings from a topic into a stored readings table."""
    upsert_messages(read_topic(spark, topic), store, quarantine)


def store_daily(spark: SparkSession, readings: str, store: str) -> None:
    """Compute and store daily per-plug averages of typed readings."""
    store_daily_averages(read_readings(spark, readings), store)


def backfill(spark: SparkSession, readings: str, archive: str, store: str) -> None:
    """Backfill daily averages for the days on which archived documents have additional readings."""
    backfill_daily_averages(
        read_readings(spark, readings), read_documents(spark, archive), store
    )


COMMANDS = [
    export_csv,
    deduplicate,
    clean,
    store_readings,
    upsert,
    store_daily,
    backfill,
]
