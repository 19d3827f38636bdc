"""Ingestion monitoring: online periods per house and health metrics per topic partition."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.functions.clock import (
    SECONDS_PER_HOUR,
    epoch_seconds,
    period_start,
    utc_day,
)
from wattmill.operators.periods import merge_periods
from wattmill.plans.decoding import UNDECODABLE, is_valid, valid_readings
from wattmill.streaming.live_table import LiveTable
from wattmill.streaming.runner import read_message_stream

# All in seconds: the maximum gap between readings within an online period, the health metrics
# window length, and the delay beyond which a message counts as late.
MAX_ONLINE_GAP = 1_800
HEALTH_WINDOW = 600
MAX_DELAY = SECONDS_PER_HOUR

_PARTITIONS_PER_DAY = 8


def _compute_online_periods(checked: DataFrame) -> DataFrame:
    # Readings in one MAX_ONLINE_GAP bucket share a period, so they can be pre-aggregated map-side.
    event_time = F.col("timestamp").cast("bigint")
    time_buckets = (
        valid_readings(checked)
        .groupBy("house_id", period_start(event_time, MAX_ONLINE_GAP).alias("slot"))
        .agg(
            F.min(event_time).alias("period_start"),
            F.max(event_time).alias("period_end"),
            F.count("*").alias("n_readings"),
        )
    )
    return _merge_periods_within_days(time_buckets)


def _merge_periods_within_days(periods: DataFrame) -> DataFrame:
    """Merge periods within each UTC day, so a batch reads and rewrites only the days it covers."""
    with_day = periods.withColumn("day", utc_day(F.col("period_start")))
    return merge_periods(with_day, ["house_id", "day"], MAX_ONLINE_GAP).drop("day")


def _day_house_partition_key() -> Column:
    return F.concat_ws(
        "_", utc_day(F.col("period_start")), F.pmod("house_id", _PARTITIONS_PER_DAY)
    )


def _compute_health_metrics(checked: DataFrame) -> DataFrame:
    send_time = F.floor(epoch_seconds(F.col("sent_at"))).cast("bigint")
    delay = F.when(is_valid(), F.col("sent") - F.col("timestamp"))
    reason = F.col("reason")
    return (
        checked.withColumn("sent", send_time)
        .groupBy(
            "partition_id",
            period_start(F.col("sent"), HEALTH_WINDOW).alias("window_start"),
        )
        .agg(
            F.count("*").alias("n_messages"),
            F.sum("n_bytes").alias("n_bytes"),
            F.count_if(reason == UNDECODABLE).alias("n_undecodable"),
            F.count_if(reason != UNDECODABLE).alias("n_invalid"),
            F.count_if(delay > MAX_DELAY).alias("n_late"),
            F.max(delay).alias("max_delay_s"),
            F.max("msg_offset").alias("last_offset"),
        )
    )


def _merge_health_metrics(metrics: DataFrame) -> DataFrame:
    count_cols = ["n_messages", "n_bytes", "n_undecodable", "n_invalid", "n_late"]
    return metrics.groupBy("partition_id", "window_start").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        *(F.max(name).alias(name) for name in ("max_delay_s", "last_offset")),
    )


ONLINE_PERIODS = LiveTable(
    name="online-periods",
    summarise=_compute_online_periods,
    combine=_merge_periods_within_days,
    partition=_day_house_partition_key,
    present=lambda periods: merge_periods(periods, ["house_id"], MAX_ONLINE_GAP),
)

INGEST_HEALTH = LiveTable(
    name="ingest-health",
    summarise=_compute_health_metrics,
    combine=_merge_health_metrics,
    partition=lambda: utc_day(F.col("window_start")),
)


def stream_house_online_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each house's readings with a 30-minute gap. Late data can merge two periods."""
    return ONLINE_PERIODS.drain_into_new_store(read_message_stream(spark, data_dir))


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, error and delay metrics per topic partition and 10-minute send-time window.

    ``n_undecodable`` counts payloads that are not JSON arrays; ``n_invalid`` counts arrays that are
    not valid readings. Delay is send time minus event time; a delay over one hour counts as late.
    """
    return INGEST_HEALTH.drain_into_new_store(read_message_stream(spark, data_dir))
