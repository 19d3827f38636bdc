"""Streaming alerts for load readings that exceed a per-plug threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattmill.files import atomic_write_if_absent
from wattmill.operators.lookups import measure_lookup
from wattmill.operators.percentiles import exact_percentiles
from wattmill.operators.salting import join_lookup
from wattmill.plans.decoding import validate_messages, valid_readings
from wattmill.plans.readings import loads
from wattmill.schemas import PLUG_KEYS
from wattmill.session import new_output_path
from wattmill.sources.tables import read_table
from wattmill.streaming.runner import start, read_message_stream

ALERT_PROBABILITY = 0.99
MIN_HISTORY = 30

_PLUG_ID_SCHEMA = ", ".join(f"{name} bigint" for name in PLUG_KEYS)
_THRESHOLDS_SCHEMA = f"{_PLUG_ID_SCHEMA}, group_size bigint, threshold double"
_ALERTS_SCHEMA = (
    f"partition_id bigint, msg_offset bigint, {_PLUG_ID_SCHEMA},"
    " timestamp int, value float, threshold double"
)


def compute_alert_thresholds(
    history: DataFrame,
    quantile: float = ALERT_PROBABILITY,
    min_readings: int = MIN_HISTORY,
) -> DataFrame:
    """Compute the exact load percentile and ``group_size`` of plugs with enough load readings."""
    percentiles = exact_percentiles(
        loads(history), PLUG_KEYS, "value", {"threshold": quantile}
    )
    return percentiles.filter(F.col("group_size") >= min_readings)


def start_alerting(
    messages: DataFrame, history: DataFrame, store: str, drain: bool = False
) -> StreamingQuery:
    """Append each load reading above its plug's threshold to ``store/alerts`` exactly once.

    Thresholds are computed from ``history`` when the store is created and reused afterwards, so a
    restart cannot change which readings trigger an alert.
    """
    spark = messages.sparkSession
    thresholds_path = f"{store}/thresholds"
    atomic_write_if_absent(
        spark,
        thresholds_path,
        lambda path: compute_alert_thresholds(history).write.parquet(path),
    )
    thresholds = measure_lookup(
        spark.read.schema(_THRESHOLDS_SCHEMA).parquet(thresholds_path)
    )
    load_readings = loads(
        valid_readings(validate_messages(messages), "partition_id", "msg_offset")
    )
    with_thresholds = join_lookup(load_readings, thresholds, PLUG_KEYS, "msg_offset")
    alerts = with_thresholds.filter(F.col("value") > F.col("threshold"))
    writer = alerts.drop("id", "property", "group_size").writeStream.format("parquet")
    return start(writer.option("path", f"{store}/alerts"), store, drain)


def read_alerts(spark: SparkSession, store: str) -> DataFrame:
    """Read all alerts written to ``store`` so far."""
    return spark.read.schema(_ALERTS_SCHEMA).parquet(f"{store}/alerts")


def stream_load_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the topic backlog and return loads above their plug's historical 99th percentile."""
    store = new_output_path(spark, "load-alerts")
    history = read_table(spark, data_dir, "readings")
    start_alerting(
        read_message_stream(spark, data_dir), history, store, drain=True
    ).awaitTermination()
    return read_alerts(spark, store)
