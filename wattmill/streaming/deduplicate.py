"""Deduplicate the topic's readings into a typed table, however far apart duplicates arrive.

``dropDuplicates`` would need unbounded state to track every reading. Duplicates share a timestamp,
so each batch is instead checked against the matching hourly partitions of the target table.
"""

from secrets import randbits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattmill.files import exists
from wattmill.operators.lookups import measure_lookup
from wattmill.plans.decoding import validate_messages, valid_readings
from wattmill.plans.readings import hour_start
from wattmill.schemas import READING_FIELDS, READINGS_SCHEMA
from wattmill.session import new_output_path
from wattmill.sinks.tables import partitioned_writer
from wattmill.sources.tables import create_local_dataframe
from wattmill.streaming.runner import start, read_message_stream


def append_new_readings(readings: DataFrame, table_path: str) -> None:
    """Deduplicate readings and append those not already in the table.

    The append is idempotent: retrying after a partial write adds only the missing rows.
    """
    deduplicated = readings.distinct().select("*", hour_start())
    if not exists(readings.sparkSession, table_path):
        _append(deduplicated, table_path)
        return
    deduplicated.persist()
    try:
        _append(
            deduplicated.join(
                _find_existing_readings(deduplicated, table_path),
                READING_FIELDS,
                "left_anti",
            ),
            table_path,
        )
    finally:
        deduplicated.unpersist()


def start_deduplicating(
    messages: DataFrame, store: str, drain: bool = False
) -> StreamingQuery:
    """Append each new valid reading to ``store/readings``, a Parquet table partitioned by hour."""
    writer = valid_readings(validate_messages(messages)).writeStream
    writer = writer.foreachBatch(
        lambda batch, _: append_new_readings(batch, f"{store}/readings")
    )
    return start(writer, store, drain)


def read_deduplicated(spark: SparkSession, store: str) -> DataFrame:
    """Read the deduplicated readings written to ``store`` so far."""
    if not exists(spark, f"{store}/readings"):
        return create_local_dataframe(spark, [], READINGS_SCHEMA)
    return (
        spark.read.schema(READINGS_SCHEMA)
        .parquet(f"{store}/readings")
        .select(READING_FIELDS)
    )


def _find_existing_readings(batch: DataFrame, table_path: str) -> DataFrame:
    spark = batch.sparkSession
    batch_stats = batch.agg(F.collect_set("hour_start"), F.min("id"), F.max("id"))
    hours, min_id, max_id = batch_stats.first()
    partition_paths = [f"{table_path}/hour_start={hour}" for hour in hours]
    existing = spark.read.schema(READINGS_SCHEMA).parquet(
        *(path for path in partition_paths if exists(spark, path))
    )
    # Use the batch as the lookup side of the join to avoid shuffling the much larger target table.
    candidates = existing.filter(F.col("id").between(min_id, max_id))
    return candidates.join(measure_lookup(batch).table, READING_FIELDS, "left_semi")


def _append(readings: DataFrame, table_path: str) -> None:
    # With the default attempt ID, Hadoop would also commit task output left by a killed append job.
    attempt_options = {"mapreduce.job.application.attempt.id": randbits(31)}
    partitioned_writer(readings, "hour_start").options(**attempt_options).parquet(
        table_path, mode="append"
    )


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the topic backlog into a new typed table and return the deduplicated readings."""
    store = new_output_path(spark, "distinct-readings")
    start_deduplicating(
        read_message_stream(spark, data_dir), store, drain=True
    ).awaitTermination()
    return read_deduplicated(spark, store)
