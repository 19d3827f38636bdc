"""Per-plug time series: energy, time-weighted load, reporting gaps, active periods and as-of joins.

No window here spans a plug's full raw history. Readings are deduplicated to one per second and
windowed by plug and day; a second window over a few aggregate rows per day handles day boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattmill.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR, period_start
from wattmill.operators.as_of import as_of_join
from wattmill.operators.periods import LagFunction, number_periods, period_extent
from wattmill.plans.readings import (
    has_valid_timestamp,
    hourly_loads,
    loads,
    deduplicate_by_second,
    reading_day,
)
from wattmill.schemas import LOAD, PLUG_KEYS, WORK
from wattmill.sources.tables import read_table

# A plug with no readings for longer than this many seconds is considered offline.
MAX_REPORTING_GAP = 2 * SECONDS_PER_HOUR

# Load threshold in watts above which an appliance is considered active.
ACTIVE_WATTS = 10.0


def daily_energy(readings: DataFrame) -> DataFrame:
    """Compute kWh per plug and day by summing the positive deltas of the work counter.

    The delta between two readings is attributed to the day of the later one. A negative delta is a
    counter reset: it adds no energy and is counted in ``n_falls``.
    """
    value = F.col("value").cast("double")
    plug_day_window = Window.partitionBy(*PLUG_KEYS, "day").orderBy("timestamp")
    daily_df = (
        _daily_series(readings, WORK)
        .withColumn("rise", value - F.lag(value).over(plug_day_window))
        .groupBy(*PLUG_KEYS, "day")
        .agg(
            F.count("rise").alias("n_steps"),
            F.count_if(F.col("rise") < 0).alias("n_falls"),
            F.sum(F.greatest("rise", F.lit(0.0))).alias("energy_kwh"),
            F.min_by(value, "timestamp").alias("opening"),
            F.max_by(value, "timestamp").alias("closing"),
        )
    )
    overnight_delta = F.col("overnight")
    plug_window = Window.partitionBy(*PLUG_KEYS).orderBy("day")
    return (
        daily_df.withColumn(
            "overnight", F.col("opening") - F.lag("closing").over(plug_window)
        )
        .select(
            *PLUG_KEYS,
            "day",
            (F.col("n_steps") + overnight_delta.isNotNull().cast("int")).alias(
                "n_steps"
            ),
            (F.col("n_falls") + F.when(overnight_delta < 0, 1).otherwise(0)).alias(
                "n_falls"
            ),
            (F.col("energy_kwh") + F.greatest(overnight_delta, F.lit(0.0))).alias(
                "energy_kwh"
            ),
        )
        .filter(F.col("n_steps") > 0)
    )


def time_weighted_load(
    readings: DataFrame, max_hold: int = MAX_REPORTING_GAP
) -> DataFrame:
    """Compute the time-weighted average load per plug and day.

    Each value is held until the plug's next reading, for at most ``max_hold`` seconds. The last
    reading has zero weight, and an interval that crosses midnight is split between the two days.
    """
    if not 0 < max_hold <= SECONDS_PER_DAY:
        raise ValueError(
            f"max_hold must be between one second and one day, not {max_hold}"
        )
    return (
        _add_closing_holds(_holds_within_days(readings, max_hold), max_hold)
        .filter(F.col("held") > 0)
        .groupBy(*PLUG_KEYS, "day")
        .agg(
            F.sum("held").alias("covered_s"),
            (F.sum("joules") / F.sum("held")).alias("weighted_load"),
        )
    )


def find_reporting_gaps(
    readings: DataFrame,
    max_gap: int = MAX_REPORTING_GAP,
    sender: Sequence[str] = tuple(PLUG_KEYS),
) -> DataFrame:
    """Find gaps longer than ``max_gap`` seconds for each ``sender`` key (a plug by default).

    A gap that is still open at the table's latest timestamp is flagged as ``ongoing``.
    """
    # A bucket of max_gap seconds cannot contain a longer gap, so its min and max timestamps suffice.
    seconds = F.col("timestamp").cast("bigint")
    buckets_df = readings.groupBy(
        *sender, period_start(seconds, max_gap).alias("slot")
    ).agg(F.min(seconds).alias("first_at"), F.max(seconds).alias("gap_start"))
    max_timestamp = readings.agg(F.max("timestamp")).scalar()
    resumed_at = F.lead("first_at").over(Window.partitionBy(*sender).orderBy("slot"))
    return (
        buckets_df.withColumn("resumed", resumed_at)
        .withColumn("gap_end", F.coalesce("resumed", max_timestamp))
        .withColumn("gap_s", F.col("gap_end") - F.col("gap_start"))
        .filter(F.col("gap_s") > max_gap)
        .select(
            *sender,
            "gap_start",
            "gap_end",
            "gap_s",
            F.isnull("resumed").alias("ongoing"),
        )
    )


def find_active_periods(
    readings: DataFrame,
    active_watts: float = ACTIVE_WATTS,
    max_gap: int = MAX_REPORTING_GAP,
) -> DataFrame:
    """Sessionize consecutive load readings above ``active_watts`` into active periods.

    A period ends when the load no longer exceeds the threshold or a gap exceeds ``max_gap`` seconds.
    It spans its first to its last reading, and may be a single reading or cross midnight.
    """
    is_active = F.col("peak_load") > active_watts

    def is_within_max_gap(lag: LagFunction) -> Column:
        return F.col("period_start") - lag("period_end") <= max_gap

    def stays_active(lag: LagFunction) -> Column:
        return lag(is_active) & is_within_max_gap(lag)

    def crosses_midnight(lag: LagFunction) -> Column:
        return lag("closes_day") & F.col("opens_day") & is_within_max_gap(lag)

    plug_day_keys = [*PLUG_KEYS, "day"]
    numbered_df = number_periods(
        _loads_as_periods(readings), plug_day_keys, "timestamp", stays_active
    )
    periods_df = _merge_partial_periods(numbered_df.filter(is_active), plug_day_keys)

    # Null out the day of periods at a day boundary so that they share one window partition per
    # plug. All other periods stay partitioned by day.
    partition_day = F.when(~(F.col("opens_day") | F.col("closes_day")), F.col("day"))
    periods_df = periods_df.withColumn("day", partition_day)
    periods_df = number_periods(
        periods_df, plug_day_keys, "period_start", crosses_midnight
    )
    mean_load = (F.col("total") / F.col("n_readings")).alias("mean_load")
    return _merge_partial_periods(periods_df, plug_day_keys).select(
        *PLUG_KEYS, "period_start", "period_end", "n_readings", mean_load, "peak_load"
    )


def forward_fill_hours(readings: DataFrame, max_age_hours: int = 6) -> DataFrame:
    """Forward-fill each plug's hourly mean load into missing hours, for up to ``max_age_hours``.

    ``age_hours`` is 0 for an observed hour. Hours after the plug's last observation are not filled.
    """
    hour = F.col("hour_start")
    next_hour = F.lead(hour).over(Window.partitionBy(*PLUG_KEYS).orderBy(hour))
    n_missing = F.coalesce(
        ((next_hour - hour) / SECONDS_PER_HOUR).cast("int") - 1, F.lit(0)
    )
    return (
        hourly_loads(readings)
        .withColumn("n_filled", F.least(n_missing, F.lit(max_age_hours)))
        .withColumn("age_hours", F.explode(F.sequence(F.lit(0), "n_filled")))
        .withColumn("hour_start", hour + F.col("age_hours") * SECONDS_PER_HOUR)
        .drop("n_filled")
    )


def pair_work_with_loads(
    readings: DataFrame, max_age: int = MAX_REPORTING_GAP
) -> DataFrame:
    """As-of join each load to its plug's latest work counter, if at most ``max_age`` seconds old."""
    joined_df = as_of_join(
        loads(readings).select(
            *PLUG_KEYS, "id", "timestamp", F.col("value").alias("load")
        ),
        deduplicate_by_second(readings, WORK),
        PLUG_KEYS,
        "timestamp",
        max_age,
        "counter",
    )
    return joined_df.withColumns(
        {"work": F.col("counter.value"), "work_timestamp": F.col("counter.timestamp")}
    ).drop("counter")


def _daily_series(readings: DataFrame, property_code: int) -> DataFrame:
    return deduplicate_by_second(readings, property_code).select("*", reading_day())


def _hold_duration(start: Column, end: Column, max_hold: int) -> Column:
    return F.least(F.coalesce(end - start, F.lit(0)), F.lit(max_hold))


def _holds_within_days(readings: DataFrame, max_hold: int) -> DataFrame:
    """Sum ``held`` seconds and ``joules`` per plug and day, excluding the day's ``closing`` load."""
    seconds = F.col("timestamp").cast("bigint")
    value = F.col("value").cast("double")
    plug_day_window = Window.partitionBy(*PLUG_KEYS, "day").orderBy("timestamp")
    return (
        _daily_series(readings, LOAD)
        .withColumn(
            "held",
            _hold_duration(
                seconds, F.lead("timestamp").over(plug_day_window), max_hold
            ),
        )
        .groupBy(*PLUG_KEYS, "day")
        .agg(
            F.sum("held").alias("held"),
            F.sum(F.col("held") * value).alias("joules"),
            F.min(seconds).alias("first_at"),
            F.max(seconds).alias("last_at"),
            F.max_by(value, "timestamp").alias("closing"),
        )
    )


def _add_closing_holds(daily_df: DataFrame, max_hold: int) -> DataFrame:
    """Split each day into two rows: its totals up to midnight and its carryover to the next day."""

    def build_segment(day: Column, held: Column, joules: Column) -> Column:
        return F.struct(day.alias("day"), held.alias("held"), joules.alias("joules"))

    last_at = F.col("last_at")
    closing_load = F.col("closing")
    tail = F.col("tail")
    next_at = F.lead("first_at").over(Window.partitionBy(*PLUG_KEYS).orderBy("day"))
    same_day_tail = F.least(
        tail, period_start(last_at, SECONDS_PER_DAY) + SECONDS_PER_DAY - last_at
    )
    segments = F.array(
        build_segment(
            F.col("day"),
            F.col("held") + same_day_tail,
            F.col("joules") + same_day_tail * closing_load,
        ),
        build_segment(
            F.date_add("day", 1),
            tail - same_day_tail,
            (tail - same_day_tail) * closing_load,
        ),
    )
    with_tail_df = daily_df.withColumn(
        "tail", _hold_duration(last_at, next_at, max_hold)
    )
    return with_tail_df.select(*PLUG_KEYS, F.inline(segments))


def _loads_as_periods(readings: DataFrame) -> DataFrame:
    """Convert each load to a single-reading period, flagging the first and last of each day."""
    seconds = F.col("timestamp").cast("bigint")
    value = F.col("value").cast("double")
    plug_day_window = Window.partitionBy(*PLUG_KEYS, "day").orderBy("timestamp")
    return _daily_series(readings, LOAD).withColumns(
        {
            "period_start": seconds,
            "period_end": seconds,
            "n_readings": F.lit(1),
            "total": value,
            "peak_load": value,
            "opens_day": F.lag("timestamp").over(plug_day_window).isNull(),
            "closes_day": F.lead("timestamp").over(plug_day_window).isNull(),
        }
    )


def _merge_partial_periods(numbered_df: DataFrame, keys: list[str]) -> DataFrame:
    return numbered_df.groupBy(*keys, "period_no").agg(
        *period_extent(),
        F.sum("total").alias("total"),
        F.max("peak_load").alias("peak_load"),
        F.bool_or("opens_day").alias("opens_day"),
        F.bool_or("closes_day").alias("closes_day"),
    )


def plug_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """kWh used by every plug each day, unharmed by counter resets."""
    return daily_energy(read_table(spark, data_dir, "readings"))


def plug_time_weighted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plug's daily mean load, time-weighted so bursts of readings do not bias it."""
    return time_weighted_load(read_table(spark, data_dir, "readings"))


def plug_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plug's reporting gaps of over two hours, flagging those still ongoing."""
    return find_reporting_gaps(read_table(spark, data_dir, "readings"))


def house_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return house-wide gaps of over two hours, which suggest a gateway or power failure."""
    readings = read_table(spark, data_dir, "readings").filter(has_valid_timestamp())
    return find_reporting_gaps(readings, sender=["house_id"])


def plug_active_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plug's active periods with their mean and peak load."""
    return find_active_periods(read_table(spark, data_dir, "readings"))


def plug_hourly_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plug's load resampled to hourly, with short gaps forward-filled."""
    return forward_fill_hours(read_table(spark, data_dir, "readings"))


def work_load_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load reading joined to its plug's most recent work counter."""
    return pair_work_with_loads(read_table(spark, data_dir, "readings"))
