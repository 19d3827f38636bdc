"""Streaming averages per plug, per plug and hour, and per house over a one-hour sliding window."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.functions.clock import (
    SECONDS_PER_HOUR,
    epoch_seconds,
    period_start,
    utc_day,
)
from wattmill.functions.measures import (
    means_from_totals,
    measure_totals,
    sum_measure_totals,
)
from wattmill.plans.decoding import rejected_messages, valid_readings
from wattmill.plans.readings import hour_start, house_partition, loads
from wattmill.schemas import PLUG_KEYS
from wattmill.streaming.live_table import LiveTable
from wattmill.streaming.runner import read_message_stream

# Grace period after the end of a reading's hour. Readings sent after it count as late.
ALLOWED_LATENESS = SECONDS_PER_HOUR

WINDOW_LENGTH = SECONDS_PER_HOUR
WINDOW_SLIDE = 900

# Each batch rewrites the aggregates of at most this many batches, not a full day for all plugs.
BATCHES_PER_SLICE = 30

_PLUG_HOUR_KEY = [*PLUG_KEYS, "hour_start"]


def _is_late() -> Column:
    # Compare send time with event time, so that lateness does not depend on processing time.
    return (
        epoch_seconds(F.col("sent_at"))
        > hour_start() + SECONDS_PER_HOUR + ALLOWED_LATENESS
    )


def _compute_hourly_totals(checked: DataFrame) -> DataFrame:
    on_time = valid_readings(checked, "sent_at").filter(~_is_late())
    return on_time.groupBy(*PLUG_KEYS, hour_start()).agg(*measure_totals())


def _get_late_readings(checked: DataFrame) -> DataFrame:
    return valid_readings(checked, "partition_id", "msg_offset", "sent_at").filter(
        _is_late()
    )


def _aggregate_pane_loads(checked: DataFrame) -> DataFrame:
    """Pre-aggregate loads into slide-length panes to avoid storing them per overlapping window."""
    value = F.col("value").cast("double")
    panes = loads(valid_readings(checked)).select(
        "house_id",
        period_start(F.col("timestamp"), WINDOW_SLIDE).alias("pane_start"),
        F.lit(1).alias("n_loads"),
        value.alias("load_sum"),
        value.alias("max_load"),
    )
    return _merge_load_aggregates(panes, "pane_start")


def _merge_panes_into_windows(panes: DataFrame) -> DataFrame:
    window_starts = [
        F.col("pane_start") - offset for offset in range(0, WINDOW_LENGTH, WINDOW_SLIDE)
    ]
    exploded_panes = panes.withColumn("window_start", F.explode(F.array(window_starts)))
    windows = _merge_load_aggregates(exploded_panes, "window_start")
    mean_load = (F.col("load_sum") / F.col("n_loads")).alias("mean_load")
    return windows.select("house_id", "window_start", "n_loads", mean_load, "max_load")


def _merge_load_aggregates(aggregates: DataFrame, start_col: str) -> DataFrame:
    return aggregates.groupBy("house_id", start_col).agg(
        F.sum("n_loads").alias("n_loads"),
        F.sum("load_sum").alias("load_sum"),
        F.max("max_load").alias("max_load"),
    )


PLUG_AVERAGES = LiveTable(
    name="plug-averages",
    summarise=lambda checked: valid_readings(checked)
    .groupBy(PLUG_KEYS)
    .agg(*measure_totals()),
    combine=lambda totals: totals.groupBy(PLUG_KEYS).agg(*sum_measure_totals()),
    partition=house_partition,
    present=lambda totals: totals.select(
        *PLUG_KEYS, "n_readings", *means_from_totals()
    ),
    side_outputs={"quarantine": rejected_messages},
)

HOURLY_AVERAGES = LiveTable(
    name="hourly-averages",
    summarise=_compute_hourly_totals,
    combine=lambda totals: totals.groupBy(_PLUG_HOUR_KEY).agg(*sum_measure_totals()),
    partition=lambda: utc_day(F.col("hour_start")),
    present=lambda totals: totals.select(
        *_PLUG_HOUR_KEY, "n_readings", *means_from_totals()
    ),
    side_outputs={"late": _get_late_readings},
    batches_per_slice=BATCHES_PER_SLICE,
)

SLIDING_LOAD = LiveTable(
    name="sliding-load",
    summarise=_aggregate_pane_loads,
    combine=lambda panes: _merge_load_aggregates(panes, "pane_start"),
    partition=lambda: utc_day(F.col("pane_start")),
    present=_merge_panes_into_windows,
    batches_per_slice=BATCHES_PER_SLICE,
)


def stream_plug_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean work and load per plug over all valid messages, quarantining invalid ones."""
    return PLUG_AVERAGES.drain_into_new_store(read_message_stream(spark, data_dir))


def stream_hourly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly plug averages, routing readings past ``ALLOWED_LATENESS`` to a side output."""
    return HOURLY_AVERAGES.drain_into_new_store(read_message_stream(spark, data_dir))


def stream_house_sliding_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and maximum load per house over one-hour windows sliding every 15 minutes.

    Windows are half-open, ``[start, end)``, so each finite load reading belongs to four windows.
    """
    return SLIDING_LOAD.drain_into_new_store(read_message_stream(spark, data_dir))
