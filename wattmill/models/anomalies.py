"""Compute daily anomaly scores per plug to detect failing appliances and meters.

Each day is compared with a leave-one-out baseline of the same plug's neighbouring days. Most
metrics are log2 ratios, so a drop to zero stands out even for a high-variance plug:

``load_level``, ``work_level``
    The day's load and counter rate relative to the baseline, using either matching hours or
    whole days, whichever deviates less.
``meter_gap``
    The counter rate relative to the reported load. Detects a failure of either measurement.
``load_floor``
    The minimum hourly load relative to the baseline. Detects an appliance that never turns off.
``load_shape``
    The deviation of hourly loads from their medians. Detects changes such as a shifted schedule.

Each ratio is normalised by its spread over the baseline days. Two more metrics are used unscaled:

``load_peak``
    The base-4 log of the ratio of the day's peak to the baseline daily peak. A brief spike affects
    only this metric, so a single bad reading cannot outrank a failure.
``load_stuck``
    Half the number of hours for which a normally varying plug reported a constant value,
    unless that value is zero and the plug normally idles at zero.

The day's overall score is the largest absolute metric score.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from wattmill.functions.arrays import array_mean, array_median
from wattmill.functions.clock import SECONDS_PER_HOUR, hour_of_day, utc_day
from wattmill.functions.measures import measure_value
from wattmill.operators.projection import with_columns_once
from wattmill.plans.readings import hour_start, reading_fault
from wattmill.schemas import JOULES_PER_KWH, MAX_WATTS, PLUG_KEYS
from wattmill.sources.tables import read_table

DEFAULT_THRESHOLD = 4.0

# Maximum number of baseline days on each side of a day, and the minimum required in total.
NEARBY_DAYS = 14
MIN_OTHER_DAYS = 2

# Hours of readings required for a day to get full weight.
FULL_WEIGHT_HOURS = 10

# Additive smoothing for both sides of a ratio, so standby power changes do not produce large ratios.
NEGLIGIBLE_SHARE = 0.03
NEGLIGIBLE_WATTS = 0.2

# Lower and upper bounds on the spread used to normalise scores, in log2 units.
MIN_SPREAD = 0.5
MAX_SPREAD = 1.0

# Lower bound on the baseline peak, so using a mostly idle appliance is not scored as a spike.
MIN_PEAK_WATTS = 100.0

# Counter readings further apart than this do not give a reliable hourly rate.
MAX_COUNTER_STEP = 4 * SECONDS_PER_HOUR

_LEVELS = ["mean_load", "peak_load", "work_rate"]
_MAD_SCALE_FACTOR = 1.4826


def hourly_watts(readings_df: DataFrame) -> DataFrame:
    """Compute the mean, min and max load and the counter's ``work_rate`` per plug and hour, in watts.

    Invalid readings and readings with unset clocks are dropped. Out-of-range loads count only
    towards the min and max. The rate is null after a counter reset, an impossible jump or a long gap.
    """
    load = measure_value("load")
    work = measure_value("work")
    hourly_df = (
        readings_df.filter(reading_fault().isNull())
        .groupBy(*PLUG_KEYS, hour_start())
        .agg(
            F.avg(F.when(load <= MAX_WATTS, load)).alias("load"),
            F.min(load).alias("least"),
            F.max(load).cast("double").alias("most"),
            F.avg(work).alias("counter"),
            F.avg(F.when(work.isNotNull(), F.col("timestamp"))).alias("counter_at"),
        )
    )

    def diff_from_previous(col_name: str) -> Column:
        plug_window = Window.partitionBy(*PLUG_KEYS).orderBy("hour_start")
        preceding_window = plug_window.rowsBetween(Window.unboundedPreceding, -1)
        return F.col(col_name) - F.last(col_name, ignorenulls=True).over(
            preceding_window
        )

    watts = F.col("rise") * JOULES_PER_KWH / F.col("elapsed")
    rate = F.when(
        watts.between(0, MAX_WATTS) & (F.col("elapsed") <= MAX_COUNTER_STEP), watts
    )
    deltas_df = hourly_df.withColumns(
        {
            "rise": diff_from_previous("counter"),
            "elapsed": diff_from_previous("counter_at"),
        }
    )
    return deltas_df.select(
        *PLUG_KEYS, "hour_start", "load", "least", "most", rate.alias("work_rate")
    )


def daily_levels(readings_df: DataFrame) -> DataFrame:
    """Compute power statistics per plug and day, in watts, with same-hour baselines from other days."""
    hour_window = Window.partitionBy(
        *PLUG_KEYS, hour_of_day(F.col("hour_start"))
    ).orderBy("hour_start")
    baseline_cols = {
        f"other_{name}s": _collect_other_values(name, hour_window)
        for name in ("load", "work_rate")
    }
    hourly_df = with_columns_once(
        _clip_isolated_spikes(hourly_watts(readings_df)).withColumns(baseline_cols),
        {
            "habitual_load": array_mean(F.col("other_loads")),
            "habitual_rate": array_mean(F.col("other_work_rates")),
            "stray": F.abs(F.col("load") - array_median(F.col("other_loads"))),
        },
    )
    return hourly_df.groupBy(*PLUG_KEYS, utc_day(F.col("hour_start")).alias("day")).agg(
        F.avg("load").alias("mean_load"),
        F.max("most").alias("peak_load"),
        F.avg("work_rate").alias("work_rate"),
        F.min("load").alias("floor"),
        F.avg("stray").alias("stray"),
        (F.max("most") - F.min("least")).alias("swing"),
        F.count("load").alias("n_hours"),
        _paired_means("load", "habitual_load").alias("load_level"),
        _paired_means("work_rate", "habitual_rate").alias("work_level"),
        _paired_means("work_rate", "load").alias("meter_gap"),
    )


def score_days(
    readings_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute metric scores, an overall ``score``, its ``cause`` and an anomaly flag per plug and day.

    A plug with too few baseline days is scored only on ``meter_gap``, which needs no baseline. A day
    with sparse data needs a larger deviation to reach the same score.
    """
    day_window = Window.partitionBy(*PLUG_KEYS).orderBy("day")
    stat_cols = [*_LEVELS, "floor", "stray", "swing"]
    daily_df = daily_levels(readings_df).withColumns(
        {f"usual_{c}": _collect_other_values(c, day_window) for c in stat_cols}
    )
    daily_df = with_columns_once(
        daily_df,
        {f"usual_{c}": _baseline_median(F.col(f"usual_{c}")) for c in stat_cols},
    )

    def compare_to_baseline(col_name: str) -> Column:
        n_hours = F.col("work_level.n_hours" if col_name == "work_rate" else "n_hours")
        return _shrunk_log_ratio(
            _comparison_struct(F.col(col_name), F.col(f"usual_{col_name}"), n_hours)
        )

    log_ratios = {
        "load_level": _min_by_magnitude(
            _shrunk_log_ratio(F.col("load_level")), compare_to_baseline("mean_load")
        ),
        "work_level": _min_by_magnitude(
            _shrunk_log_ratio(F.col("work_level")), compare_to_baseline("work_rate")
        ),
        "meter_gap": _shrunk_log_ratio(F.col("meter_gap")),
        "load_floor": compare_to_baseline("floor"),
        "load_shape": compare_to_baseline("stray"),
    }
    daily_df = daily_df.withColumns(log_ratios)
    daily_df = daily_df.withColumns(
        {
            f"other_{name}": _collect_other_values(name, day_window)
            for name in log_ratios
        }
    )

    scores = {name: _standard_score(name) for name in log_ratios}
    # These metrics are one-sided: a lower minimum load or a smaller deviation is not an anomaly.
    for name in ("load_floor", "load_shape"):
        scores[name] = F.when(scores[name] < 0, 0.0).otherwise(scores[name])
    peak_ratio = F.col("peak_load") / F.greatest(
        "usual_peak_load", F.lit(MIN_PEAK_WATTS)
    )
    is_comparable = (
        F.col("usual_peak_load").isNotNull() & F.col("peak_load").isNotNull()
    )
    scores["load_peak"] = F.when(
        is_comparable, F.log(4.0, F.greatest(peak_ratio, F.lit(1.0)))
    )
    is_idle = (F.col("peak_load") == 0) & (F.col("usual_floor") == 0)
    is_stuck = (F.col("swing") == 0) & (F.col("usual_swing") > 0) & ~is_idle
    scores["load_stuck"] = F.when(
        is_comparable, is_stuck.cast("int") * F.col("n_hours") / 2
    )

    def to_score_struct(metric: str) -> Column:
        return F.struct(F.abs(metric).alias("score"), F.lit(metric).alias("cause"))

    top_metric = F.greatest(*map(to_score_struct, scores))
    return with_columns_once(daily_df, scores).select(
        *PLUG_KEYS,
        "day",
        *(f"{prefix}{name}" for name in _LEVELS for prefix in ("", "usual_")),
        *(F.col(name).alias(f"{name}_score") for name in scores),
        top_metric["score"].alias("score"),
        F.when(top_metric["score"].isNotNull(), top_metric["cause"]).alias("cause"),
        F.coalesce(top_metric["score"] > threshold, F.lit(False)).alias("is_anomaly"),
    )


def _clip_isolated_spikes(hourly_df: DataFrame) -> DataFrame:
    """Clip hourly load to the greater of the day's second highest and the plug's 95th percentile."""
    rank_window = Window.partitionBy(*PLUG_KEYS, utc_day(F.col("hour_start"))).orderBy(
        F.desc("load")
    )
    day_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    p95_load = F.percentile("load", 0.95).over(Window.partitionBy(*PLUG_KEYS))
    limit = F.greatest(F.nth_value("load", 2).over(day_window), p95_load)
    return hourly_df.withColumn(
        "load", F.when(F.col("load") > limit, limit).otherwise(F.col("load"))
    )


def _collect_other_values(col_name: str, window: WindowSpec) -> Column:
    preceding = window.rowsBetween(-NEARBY_DAYS, -1)
    following = window.rowsBetween(1, NEARBY_DAYS)
    return F.concat(
        F.collect_list(col_name).over(preceding),
        F.collect_list(col_name).over(following),
    )


def _baseline_median(values: Column) -> Column:
    return F.when(F.array_size(values) >= MIN_OTHER_DAYS, array_median(values))


def _paired_means(observed_col: str, expected_col: str) -> Column:
    """Aggregate the means of two columns over the hours where both are non-null."""
    both_present = F.col(observed_col).isNotNull() & F.col(expected_col).isNotNull()
    means = (
        F.avg(F.when(both_present, F.col(name)))
        for name in (observed_col, expected_col)
    )
    return _comparison_struct(*means, F.count_if(both_present))


def _comparison_struct(observed: Column, expected: Column, n_hours: Column) -> Column:
    return F.struct(
        observed.alias("seen"), expected.alias("expected"), n_hours.alias("n_hours")
    )


def _shrunk_log_ratio(comparison: Column) -> Column:
    """Return the smoothed log2 ratio, shrunk towards zero when it is based on few hours."""
    observed = comparison["seen"]
    expected = comparison["expected"]
    typical_watts = F.coalesce(
        F.greatest("usual_mean_load", "usual_work_rate"), F.greatest(observed, expected)
    )
    smoothing = typical_watts * NEGLIGIBLE_SHARE + NEGLIGIBLE_WATTS
    coverage_weight = F.sqrt(
        F.least(comparison["n_hours"] / FULL_WEIGHT_HOURS, F.lit(1.0))
    )
    return F.log2((observed + smoothing) / (expected + smoothing)) * coverage_weight


def _min_by_magnitude(first: Column, second: Column) -> Column:
    return F.when(F.abs(first) < F.abs(second), first).otherwise(second)


def _standard_score(metric: str) -> Column:
    mad = _baseline_median(F.transform(f"other_{metric}", lambda x: F.abs(x)))
    spread = F.least(F.hypot(mad * _MAD_SCALE_FACTOR, MIN_SPREAD), F.lit(MAX_SPREAD))
    return F.when(
        mad.isNotNull() | F.lit(metric == "meter_gap"), F.col(metric) / spread
    )


def plug_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly scores and their main cause for each plug and day."""
    return score_days(read_table(spark, data_dir, "readings"))
