"""Average work and load: per plug, per hour, by house hierarchy level and across raw sources."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.functions.measures import means_from_totals, measure_means, measure_totals
from wattmill.functions.stats import finite_or_null
from wattmill.plans.decoding import (
    validate_documents,
    validate_landed,
    validate_lines,
    validate_messages,
    is_valid,
)
from wattmill.plans.readings import hour_start
from wattmill.schemas import MEASURES, PLUG_KEYS, READING_FIELDS
from wattmill.session import materialize
from wattmill.sources.tables import read_raw_table, read_table

log = logging.getLogger(__name__)


def average_per_plug(readings: DataFrame, finite_only: bool = False) -> DataFrame:
    """Compute each plug's mean ``work`` and ``load``, or null for a measure with no readings.

    Plugs that report only unknown properties are still included. NaN and infinite values propagate
    to the means unless ``finite_only`` is set.
    """
    return readings.groupBy(PLUG_KEYS).agg(*measure_means(finite_only))


def average_per_plug_with_count(
    readings: DataFrame, finite_only: bool = False
) -> DataFrame:
    """Like ``average_per_plug``, plus ``n_readings``, the plug's row count over all properties."""
    return readings.groupBy(PLUG_KEYS).agg(
        F.count("*").alias("n_readings"), *measure_means(finite_only)
    )


def average_of_measure(readings: DataFrame, measure: str) -> DataFrame:
    """Compute the ``mean_value`` of ``measure`` (work or load) for each plug that reports it."""
    measure_readings = readings.filter(F.col("property") == MEASURES[measure])
    return measure_readings.groupBy(PLUG_KEYS).agg(F.avg("value").alias("mean_value"))


def average_per_plug_hour(readings: DataFrame) -> DataFrame:
    """Compute each plug's hourly means and the number of values in each mean."""
    totals = readings.groupBy(*PLUG_KEYS, hour_start()).agg(*measure_totals())
    return totals.select(
        *PLUG_KEYS, "hour_start", "n_work", "n_load", *means_from_totals()
    )


def average_over_plugs(averages: DataFrame) -> DataFrame:
    """Return one row of fleet averages, weighting plugs equally regardless of reading count."""
    return averages.agg(
        F.count("*").alias("n_plugs"),
        *(F.avg(name).alias(f"avg_{name}") for name in MEASURES),
        *(
            F.avg(finite_or_null(F.col(name))).alias(f"finite_avg_{name}")
            for name in MEASURES
        ),
    )


def roll_up_averages(readings: DataFrame) -> DataFrame:
    """Average the finite plug means per household, per house and overall, weighting plugs equally.

    ``level`` is ``household``, ``house`` or ``all``, and the IDs below that level are null.
    ``total_load`` is the sum of the plugs' mean loads.
    """
    plug_means = average_per_plug_with_count(readings, finite_only=True)
    # Spark's rollup returns no rows for empty input; an all-null row guarantees a grand total row.
    padded = plug_means.unionByName(
        readings.sparkSession.range(1).drop("id"), allowMissingColumns=True
    )
    level = (
        F.when(F.grouping("house_id") == 1, "all")
        .when(F.grouping("household_id") == 1, "house")
        .otherwise("household")
    )
    rolled_up = padded.rollup("house_id", "household_id").agg(
        level.alias("level"),
        F.count("n_readings").alias("n_plugs"),
        F.coalesce(F.sum("n_readings"), F.lit(0)).alias("n_readings"),
        F.avg("work").alias("avg_work"),
        F.avg("load").alias("avg_load"),
        F.sum("load").alias("total_load"),
    )
    without_padding = rolled_up.filter(
        (F.col("n_plugs") > 0) | (F.col("level") == "all")
    )
    return without_padding.select("level", *rolled_up.drop("level").columns)


def average_across_sources(
    sources: Mapping[str, DataFrame],
) -> tuple[DataFrame, dict[str, int]]:
    """Return plug averages over deduplicated readings, and the reject count for each source.

    ``sources`` maps source names to validated rows. Rejected rows go through the same two
    aggregations, as one group per source, so that each source is decoded only once.
    """
    tagged = [
        df.select(
            *(F.when(is_valid(), F.col(name)).alias(name) for name in READING_FIELDS),
            F.when(~is_valid(), source).alias("rejected_by"),
        )
        for source, df in sources.items()
    ]
    deduplicated = (
        reduce(DataFrame.unionByName, tagged)
        .groupBy(*READING_FIELDS, "rejected_by")
        .count()
    )
    aggregated = materialize(
        deduplicated.groupBy(*PLUG_KEYS, "rejected_by").agg(
            F.count("*").alias("n_readings"),
            *measure_means(),
            F.sum("count").alias("n_records"),
        )
    )
    is_rejected = F.col("rejected_by").isNotNull()
    reject_counts = dict(
        aggregated.filter(is_rejected).select("rejected_by", "n_records").collect()
    )
    averages = aggregated.filter(~is_rejected).drop("rejected_by", "n_records")
    return averages, {source: reject_counts.get(source, 0) for source in sources}


def plug_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean work and load of each plug in the readings table."""
    return average_per_plug(read_table(spark, data_dir, "readings"))


def mean_of_plug_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fleet's average work and load as the mean of the per-plug means."""
    return average_over_plugs(plug_averages(spark, data_dir))


def plug_hourly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly mean work and load of each plug."""
    return average_per_plug_hour(read_table(spark, data_dir, "readings"))


def hierarchy_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report plug averages rolled up to the household, house and fleet levels."""
    return roll_up_averages(read_table(spark, data_dir, "readings"))


def all_sources_plug_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report plug averages over the deduplicated readings from all four raw sources."""
    averages, reject_counts = average_across_sources(
        {
            "csv": validate_lines(read_raw_table(spark, data_dir, "reading_csv_lines")),
            "topic": validate_messages(
                read_raw_table(spark, data_dir, "topic_messages")
            ),
            "docs": validate_documents(read_raw_table(spark, data_dir, "reading_docs")),
            "landed": validate_landed(read_raw_table(spark, data_dir, "landed_docs")),
        }
    )
    log.info("rejected records and unreadable documents per source: %s", reject_counts)
    return averages
