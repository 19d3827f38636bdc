"""Data quality reports on readings that are lost, duplicated or corrupted during ingestion."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattmill.functions.measures import measure_value
from wattmill.functions.stats import is_finite
from wattmill.plans.decoding import (
    NO_RESULTS,
    validate_documents,
    validate_lines,
    validate_messages,
    is_valid,
    valid_readings,
)
from wattmill.schemas import MEASURES, PLUG_KEYS
from wattmill.sources.tables import read_raw_table, read_table


def audit_delivery(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Count each CSV file's reading ids delivered to the topic zero, one or multiple times.

    ``n_missing``, ``n_once`` and ``n_repeated`` sum to ``n_ids``, the distinct id count of the
    file's valid lines. These are joined to valid messages on id only.

    Both sides are aggregated by id before the join, so duplicate ids cannot cause fan-out.
    """
    # A file's invalid lines are counted under a null id, which matches no message.
    valid_id = F.when(is_valid(), F.col("id")).alias("id")
    sent = (
        validate_lines(lines)
        .groupBy("file_name", valid_id)
        .agg(F.count("*").alias("n_lines"))
    )
    received = (
        valid_readings(validate_messages(messages))
        .groupBy("id")
        .agg(F.count("*").alias("n"))
    )
    has_id = F.col("id").isNotNull()
    n_deliveries = F.col("n")
    return (
        sent.join(received, "id", "left")
        .groupBy("file_name")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum(F.when(has_id, 0).otherwise(F.col("n_lines"))).alias("n_invalid"),
            F.count("id").alias("n_ids"),
            F.count_if(has_id & n_deliveries.isNull()).alias("n_missing"),
            F.count_if(n_deliveries == 1).alias("n_once"),
            F.count_if(n_deliveries > 1).alias("n_repeated"),
        )
    )


def count_validation_results(validated_sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return the record count and share for each source and validation ``verdict``.

    ``verdict`` is ``valid``, ``undecodable``, ``too_short``, or ``bad_<field>`` for the first
    field that fails to parse.
    """
    status = F.coalesce(F.concat(F.lit("bad_"), "bad_field"), "reason", F.lit("valid"))
    results = [
        df.select(F.lit(source).alias("source"), status.alias("verdict"))
        for source, df in validated_sources.items()
    ]
    counts = (
        reduce(DataFrame.unionByName, results)
        .filter(F.col("verdict") != NO_RESULTS)
        .groupBy("source", "verdict")
        .agg(F.count("*").alias("n"))
    )
    return counts.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("source"))
    )


def count_faults(readings: DataFrame) -> DataFrame:
    """Count issues that affect averages per house: duplicates, bad values and incomplete plugs.

    ``n_surplus`` counts duplicate rows beyond the first per id. A row can fail several checks.
    A plug is incomplete if it has no work values or no load values.
    """
    value = F.col("value")
    checks = {
        "n_null": value.isNull(),
        "n_non_finite": ~is_finite(value),
        "n_negative": is_finite(value) & (value < 0),
        "n_unknown_property": ~F.col("property").isin(*MEASURES.values()),
    }
    plug_counts = readings.groupBy(PLUG_KEYS).agg(
        F.count("*").alias("n_readings"),
        *(F.count_if(condition).alias(name) for name, condition in checks.items()),
        (F.least(*(F.count(measure_value(name)) for name in MEASURES)) == 0).alias(
            "incomplete"
        ),
    )
    house_counts = plug_counts.groupBy("house_id").agg(
        *(F.sum(name).alias(name) for name in ("n_readings", *checks)),
        F.count("*").alias("n_plugs"),
        F.count_if("incomplete").alias("n_incomplete_plugs"),
    )
    # Count ids separately so the only large shuffle has two columns and no aggregation buffers.
    id_counts = readings.groupBy("house_id").agg(F.count_distinct("id").alias("n_ids"))
    n_duplicates = (F.col("n_readings") - F.col("n_ids")).alias("n_surplus")
    return house_counts.join(id_counts, "house_id").select(
        "house_id", "n_readings", n_duplicates, *checks, "n_plugs", "n_incomplete_plugs"
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many readings from each CSV file are missing or duplicated in the topic."""
    return audit_delivery(
        read_raw_table(spark, data_dir, "reading_csv_lines"),
        read_raw_table(spark, data_dir, "topic_messages"),
    )


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record counts by validation result for the CSV, topic and document sources."""
    return count_validation_results(
        {
            "csv": validate_lines(read_raw_table(spark, data_dir, "reading_csv_lines")),
            "topic": validate_messages(
                read_raw_table(spark, data_dir, "topic_messages")
            ),
            "docs": validate_documents(read_raw_table(spark, data_dir, "reading_docs")),
        }
    )


def house_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in each house's typed readings."""
    return count_faults(read_table(spark, data_dir, "readings"))
