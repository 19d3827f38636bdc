"""House-level demand. Loads are aggregated per plug first to avoid bias from reporting rates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattmill.functions.clock import hour_of_day, is_weekend, utc_day
from wattmill.functions.measures import measure_value
from wattmill.operators.groups import first_per_group
from wattmill.operators.lookups import compute_lookup
from wattmill.operators.percentiles import percentiles_of_counts
from wattmill.plans.readings import has_valid_timestamp, hour_start, hourly_loads, loads
from wattmill.schemas import PLUG_KEYS
from wattmill.session import materialize, stage
from wattmill.sources.tables import read_table

# Tolerance in watts for ties, so floating-point summation order cannot change the peak hour.
PEAK_TOLERANCE = 1e-6

# Days with fewer hours of load data may miss the plug's minimum load.
MIN_HOURS_PER_DAY = 12


def hourly_demand(readings: DataFrame) -> DataFrame:
    """Sum per-plug mean loads into ``demand`` for each house and hour with load data."""
    return (
        hourly_loads(readings)
        .groupBy("house_id", "hour_start")
        .agg(F.sum("mean_load").alias("demand"))
        .withColumn("day", utc_day(F.col("hour_start")))
    )


def daily_peaks(readings: DataFrame) -> DataFrame:
    """Return the mean and peak hourly demand and the earliest peak hour per house and day."""
    return _aggregate_peaks(hourly_demand(readings), ["house_id", "day"])


def peak_contributions(readings: DataFrame) -> DataFrame:
    """Return each house's ``demand`` during the fleet's peak hour of each day.

    ``share`` is the house's fraction of the fleet peak. ``coincidence`` is its demand divided by
    its own daily peak; values near 1 mean it peaks with the fleet. Each ratio is null unless its
    denominator is positive. Readings from unset clocks cannot be aligned by hour and are excluded.
    """
    house_hourly = materialize(hourly_demand(readings.filter(has_valid_timestamp())))
    fleet_hourly = house_hourly.groupBy("day", "hour_start").agg(
        F.sum("demand").alias("demand")
    )
    peaks = _aggregate_peaks(fleet_hourly, ["day"]).withColumnRenamed(
        "peak_demand", "fleet_demand"
    )
    at_peak = F.when(F.col("hour_start") == F.col("peak_hour_start"), F.col("demand"))
    return (
        house_hourly.join(compute_lookup(peaks).table, "day")
        .groupBy("house_id", "day", "peak_hour_start", "fleet_demand")
        .agg(
            F.sum(at_peak.otherwise(0.0)).alias("demand"),
            F.max("demand").alias("own_peak"),
        )
        .withColumn("share", _share("demand", "fleet_demand"))
        .withColumn("coincidence", _share("demand", "own_peak"))
    )


def base_loads(readings: DataFrame, min_hours: int = MIN_HOURS_PER_DAY) -> DataFrame:
    """Compute each house's base load and mean load in watts.

    A plug's base load is its daily minimum hourly mean, floored at zero and averaged over days
    with data in at least ``min_hours`` hours. Every house gets a row; plugs with no qualifying day
    are counted in ``n_plugs_left_out``.
    """
    load_cols = ["base_load", "mean_load"]
    has_coverage = F.col("n_hours") >= min_hours
    return (
        readings.groupBy(*PLUG_KEYS, hour_start())
        .agg(F.avg(measure_value("load", finite_only=True)).alias("mean_load"))
        .groupBy(*PLUG_KEYS, utc_day(F.col("hour_start")))
        .agg(
            F.count("mean_load").alias("n_hours"),
            F.greatest(F.min("mean_load"), F.lit(0.0)).alias("base_load"),
            F.avg("mean_load").alias("mean_load"),
        )
        .groupBy(PLUG_KEYS)
        .agg(
            *(
                F.avg(F.when(has_coverage, F.col(name))).alias(name)
                for name in load_cols
            )
        )
        .groupBy("house_id")
        .agg(
            F.count("base_load").alias("n_plugs"),
            F.count_if(F.isnull("base_load")).alias("n_plugs_left_out"),
            *(F.sum(name).alias(name) for name in load_cols),
        )
        .withColumn("base_share", _share("base_load", "mean_load"))
    )


def hour_profiles(readings: DataFrame) -> DataFrame:
    """Compute each house's demand profile by UTC hour of day, for weekdays and weekends.

    ``demand`` is the sum of each plug's mean load for that hour across all dates.
    """
    ts = F.col("timestamp")
    time_keys = [is_weekend(ts).alias("weekend"), hour_of_day(ts).alias("hour_of_day")]
    return (
        loads(readings)
        .groupBy(*PLUG_KEYS, *time_keys)
        .agg(F.count("*").alias("n_loads"), F.avg("value").alias("mean_load"))
        .groupBy("house_id", "weekend", "hour_of_day")
        .agg(
            F.count("*").alias("n_plugs"),
            F.sum("n_loads").alias("n_loads"),
            F.sum("mean_load").alias("demand"),
        )
    )


def top_plugs_by_load(readings: DataFrame, n: int = 3) -> DataFrame:
    """Return each house's top ``n`` plugs by mean load, with their share of the house total."""
    plugs = loads(readings).groupBy(PLUG_KEYS).agg(F.avg("value").alias("mean_load"))
    house_totals = plugs.groupBy("house_id").agg(F.sum("mean_load").alias("total"))
    top = first_per_group(
        plugs, ["house_id"], [F.desc("mean_load"), "household_id", "plug_id"], n
    )
    share = _share("mean_load", "total").alias("share")
    return top.join(house_totals, "house_id").select(
        "house_id", "place", "household_id", "plug_id", "mean_load", share
    )


def high_load_shares(readings: DataFrame) -> DataFrame:
    """Compute the share of plugs whose exact median load exceeds the fleet's, per house and hour.

    ``fleet_median`` covers all loads from all houses in that hour. No per-plug sort is needed: a
    plug's median is higher if most of its loads are. If exactly half are, its median is the mean of
    the closest load on each side of the fleet median.
    """
    counts = stage(loads(readings).groupBy(*PLUG_KEYS, hour_start(), "value").count())
    fleet_medians = percentiles_of_counts(
        counts, ["hour_start"], "value", {"fleet_median": 0.5}
    )
    value = F.col("value").cast("double")
    is_above = value > F.col("fleet_median")
    net_above = F.sum(F.when(is_above, F.col("count")).otherwise(-F.col("count")))
    midpoint = (F.max(F.when(~is_above, value)) + F.min(F.when(is_above, value))) / 2
    is_high = (net_above > 0) | ((net_above == 0) & (midpoint > F.col("fleet_median")))
    return (
        counts.join(
            compute_lookup(fleet_medians.drop("group_size")).table, "hour_start"
        )
        .groupBy(*PLUG_KEYS, "hour_start", "fleet_median")
        .agg(is_high.alias("is_high"))
        .groupBy("house_id", "hour_start", "fleet_median")
        .agg(F.count("*").alias("n_plugs"), F.count_if("is_high").alias("n_high"))
        .withColumn("share", F.col("n_high") / F.col("n_plugs"))
    )


def _aggregate_peaks(hourly: DataFrame, keys: list[str]) -> DataFrame:
    demand = F.col("demand")
    hourly = hourly.withColumn("peak", F.max(demand).over(Window.partitionBy(keys)))
    peak_hour = F.when(F.col("peak") - demand <= PEAK_TOLERANCE, F.col("hour_start"))
    return hourly.groupBy(keys).agg(
        F.count("*").cast("int").alias("n_hours"),
        F.avg(demand).alias("mean_demand"),
        F.max(demand).alias("peak_demand"),
        F.min(peak_hour).alias("peak_hour_start"),
    )


def _share(numerator: str, denominator: str) -> Column:
    return F.when(F.col(denominator) > 0, F.col(numerator) / F.col(denominator))


def house_daily_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each house's daily peak demand hour."""
    return daily_peaks(read_table(spark, data_dir, "readings"))


def house_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each house's hourly demand profile for weekdays and weekends."""
    return hour_profiles(read_table(spark, data_dir, "readings"))


def top_plugs_per_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top three plugs by mean load in each house."""
    return top_plugs_by_load(read_table(spark, data_dir, "readings"))


def house_high_load_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly share of each house's plugs with a median load above the fleet median."""
    return high_load_shares(read_table(spark, data_dir, "readings"))


def house_peak_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each house's share of the daily fleet peak to find load-shifting candidates."""
    return peak_contributions(read_table(spark, data_dir, "readings"))


def house_base_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each house's always-on consumption, such as standby power."""
    return base_loads(read_table(spark, data_dir, "readings"))
