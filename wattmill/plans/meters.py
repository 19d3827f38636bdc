"""Detect faulty meters by reconciling each plug's work counter with its integrated load."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattmill.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR, period_start
from wattmill.functions.measures import measure_value
from wattmill.operators.partitioning import repartition_by_keys
from wattmill.plans.readings import reading_fault
from wattmill.plans.timeline import MAX_REPORTING_GAP
from wattmill.schemas import JOULES_PER_KWH, MAX_WATTS, PLUG_KEYS
from wattmill.sources.tables import read_table

# Loads are sampled, so reconciliation needs a minimum duration and energy, and a tolerance factor.
MIN_COMPARED_S = 12 * SECONDS_PER_HOUR
MIN_KWH = 0.05
TOLERANCE = 1.5


def reconcile_meters(readings: DataFrame) -> DataFrame:
    """Compare each plug's counter increase with its integrated load over the same intervals.

    ``ratio`` is counter energy over load energy, near 1 for a healthy plug. ``status`` is
    ``agrees``, ``counter_slow`` or ``counter_fast``, or the reason the result is inconclusive:
    ``no_counter``, ``no_load``, ``too_little_overlap`` or ``idle``.
    """

    def sum_usable(name: str) -> Column:
        return F.sum(F.when(F.col("is_usable"), F.col(name)).otherwise(0))

    by_plug = _counter_steps(readings).groupBy(PLUG_KEYS)
    totals = by_plug.agg(
        F.count("counter").alias("n_counters"),
        F.sum("n_loads").alias("n_loads"),
        sum_usable("seconds").alias("compared_s"),
        sum_usable("rise").alias("counter_kwh"),
        (sum_usable("joules") / JOULES_PER_KWH).alias("load_kwh"),
    )
    counter = F.col("counter_kwh")
    load = F.col("load_kwh")
    status = (
        F.when(F.col("n_counters") == 0, "no_counter")
        .when(F.col("n_loads") == 0, "no_load")
        .when(F.col("compared_s") < MIN_COMPARED_S, "too_little_overlap")
        .when(F.greatest(counter, load) < MIN_KWH, "idle")
        .when(counter * TOLERANCE < load, "counter_slow")
        .when(counter > load * TOLERANCE, "counter_fast")
        .otherwise("agrees")
    )
    reconciled = totals.withColumns(
        {"ratio": F.when(load > 0, counter / load), "status": status}
    )
    return reconciled.drop("n_counters", "n_loads")


def _counter_steps(readings: DataFrame) -> DataFrame:
    """Integrate the forward-filled load over each interval between consecutive counter readings.

    A step ``is_usable`` unless it spans a reporting gap in either measure, implies an impossible
    load, or has or adjoins a negative delta, which indicates a counter reset, spike or dip.
    Windows are partitioned by week, so a step that crosses a week boundary is not compared.
    """
    week_window = Window.partitionBy(*PLUG_KEYS, "week")
    by_time = week_window.orderBy("second")
    by_step = week_window.orderBy("step")
    load_ts = F.when(F.col("load").isNotNull(), F.col("second"))
    next_ts = F.lead("second").over(by_time)
    forward_filled = _weekly_series(readings).withColumns(
        {
            "step": F.count("counter").over(by_time),
            "seconds": next_ts - F.col("second"),
            "watts": F.last("load", ignorenulls=True).over(by_time),
            "load_age": next_ts - F.max(load_ts).over(by_time),
        }
    )
    steps = forward_filled.groupBy(*PLUG_KEYS, "week", "step").agg(
        F.max("counter").alias("counter"),
        F.count("load").alias("n_loads"),
        F.sum("seconds").alias("seconds"),
        F.sum(F.col("seconds") * F.col("watts")).alias("joules"),
        F.every(F.coalesce(F.col("load_age") <= MAX_REPORTING_GAP, F.lit(False))).alias(
            "is_covered"
        ),
    )

    delta = F.col("rise")
    min_nearby_delta = F.least(
        F.lag(delta).over(by_step), delta, F.lead(delta).over(by_step)
    )
    is_plausible = delta * JOULES_PER_KWH <= F.col("seconds") * MAX_WATTS
    is_continuous = F.col("is_covered") & (F.col("seconds") <= MAX_REPORTING_GAP)
    deltas = steps.withColumn(
        "rise", F.lead("counter").over(by_step) - F.col("counter")
    )
    return deltas.withColumn(
        "is_usable", is_continuous & is_plausible & (min_nearby_delta >= 0)
    )


def _weekly_series(readings: DataFrame) -> DataFrame:
    """Return max ``counter`` and ``load`` per plug and ``second``, partitioned by plug and week.

    Invalid readings collapse to a few null rows, so plugs with no valid data are still reported.
    """
    is_valid = reading_fault().isNull()
    load = measure_value("load")
    points = readings.select(
        *PLUG_KEYS,
        F.when(is_valid, F.col("timestamp").cast("bigint")).alias("second"),
        # Salt invalid readings to avoid skew: a plug's null seconds would all go to one task.
        F.when(~is_valid, F.spark_partition_id()).alias("origin"),
        F.when(is_valid, measure_value("work")).alias("counter"),
        F.when(is_valid & (load <= MAX_WATTS), load).alias("load"),
    )
    n_rows = readings.count()
    keys = [*PLUG_KEYS, "second", "origin"]
    max_exprs = (F.max(name).cast("double").alias(name) for name in ("counter", "load"))
    series = (
        repartition_by_keys(points, keys, n_rows)
        .groupBy(keys)
        .agg(*max_exprs)
        .drop("origin")
    )
    week = period_start(F.col("second"), 7 * SECONDS_PER_DAY)
    return repartition_by_keys(
        series.withColumn("week", week), [*PLUG_KEYS, "week"], n_rows
    )


def plug_meter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each plug's work counter agrees with its load readings."""
    return reconcile_meters(read_table(spark, data_dir, "readings"))
