"""Scalable profiling of the readings table: sketches, heavy hitters and stratified sampling."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.operators.percentiles import UPPER_PERCENTILES
from wattmill.operators.sampling import sample_identified_rows, sample_per_group
from wattmill.plans.readings import loads, reading_day
from wattmill.schemas import PLUG_KEYS
from wattmill.sources.tables import read_table

_FILE_POSITION_COLUMNS = ["_metadata.file_name", "_metadata.row_index"]


def sketch_house_percentiles(readings: DataFrame, accuracy: int = 4_000) -> DataFrame:
    """Estimate upper percentiles per house as observed loads with rank error <= n / accuracy."""
    estimates = (
        loads(readings)
        .groupBy("house_id")
        .agg(
            F.count("*").alias("n_loads"),
            F.percentile_approx(
                "value", list(UPPER_PERCENTILES.values()), accuracy
            ).alias("found"),
        )
    )
    percentiles = (
        F.col("found")[i].alias(name) for i, name in enumerate(UPPER_PERCENTILES)
    )
    return estimates.select("house_id", "n_loads", *percentiles)


def sketch_distinct_counts(readings: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct plug and id counts per UTC date and overall (period ``all``).

    The daily HyperLogLog sketches are merged for the overall row, so the table is scanned once.
    At 14 bits the standard error is 0.8%.
    """
    inputs = {"approx_plugs": F.xxhash64(*PLUG_KEYS), "approx_ids": F.col("id")}
    daily = readings.groupBy(reading_day()).agg(
        F.count("*").alias("n_readings"),
        *(
            F.hll_sketch_agg(expr, precision_bits).alias(name)
            for name, expr in inputs.items()
        ),
    )
    overall = daily.agg(
        F.lit("all").alias("period"),
        F.coalesce(F.sum("n_readings"), F.lit(0)).alias("n_readings"),
        *(F.hll_union_agg(name).alias(name) for name in inputs),
    )
    periods = daily.select(
        F.col("day").cast("string").alias("period"), "n_readings", *inputs
    )
    return periods.unionByName(overall).withColumns(
        {name: F.hll_sketch_estimate(name) for name in inputs}
    )


def find_heavy_hitter_plugs(readings: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return plugs that account for at least ``min_percent`` of all rows.

    Map-side partial aggregation makes exact counting no more expensive than a sketch.
    """
    n_rows = readings.agg(F.count("*")).scalar()
    counts = readings.groupBy(PLUG_KEYS).agg(F.count("*").alias("approx_readings"))
    return counts.filter(F.col("approx_readings") * 100 >= n_rows * min_percent)


def sample_readings(
    readings: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` rows per plug, adding the plug's total row count.

    Rows read directly from Parquet are identified by content and file position, which is much
    cheaper than counting duplicates. The sample is then deterministic for the same files.
    """
    if _has_file_positions(readings):
        row_key = F.struct(*readings.columns, *_FILE_POSITION_COLUMNS)
        sampled = sample_identified_rows(
            readings, PLUG_KEYS, sample_size, seed, row_key
        )
    else:
        sampled = sample_per_group(readings, PLUG_KEYS, sample_size, seed)
    return sampled.withColumnRenamed("group_size", "plug_rows")


def _has_file_positions(df: DataFrame) -> bool:
    try:
        df.select(_FILE_POSITION_COLUMNS)
    except AnalysisException:
        return False
    return True


def approx_house_load_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 90th, 95th and 99th percentiles of each house's load."""
    return sketch_house_percentiles(read_table(spark, data_dir, "readings"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct plugs and ids per day and overall to detect outages and redeliveries."""
    return sketch_distinct_counts(read_table(spark, data_dir, "readings"))


def approx_chatty_plugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report plugs that account for at least 1% of all readings."""
    return find_heavy_hitter_plugs(read_table(spark, data_dir, "readings"))


def plug_reading_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of up to 100 readings per plug."""
    return sample_readings(read_table(spark, data_dir, "readings"))
