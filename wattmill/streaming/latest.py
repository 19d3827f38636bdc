"""Track each plug's latest work and load reading. Late data never overwrites a newer reading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattmill.functions.stats import is_finite
from wattmill.plans.decoding import validate_messages, is_valid
from wattmill.plans.readings import house_partition
from wattmill.schemas import MEASURES, MESSAGES_SCHEMA, PLUG_KEYS
from wattmill.session import new_output_path
from wattmill.sinks.versioned import PartitionedTable
from wattmill.sources.tables import create_local_dataframe
from wattmill.streaming.runner import start, read_message_stream

_KEY = [*PLUG_KEYS, "property"]


def get_latest_readings(messages: DataFrame) -> DataFrame:
    """Return the latest finite reading per plug and measure, breaking ties by latest send time."""
    is_usable = (
        is_valid()
        & F.col("property").isin(*MEASURES.values())
        & is_finite(F.col("value"))
    )
    candidate = F.struct(
        "timestamp", "sent_at", "partition_id", "msg_offset", "id", "value"
    )
    readings = validate_messages(messages).filter(is_usable)
    latest = readings.groupBy(_KEY).agg(F.max(candidate).alias("latest"))
    return latest.select(
        *_KEY, "latest.id", "latest.timestamp", "latest.value", "latest.sent_at"
    )


def start_latest(
    messages: DataFrame, store: str, drain: bool = False
) -> StreamingQuery:
    """Track each plug's latest work and load in streaming state and upsert changes to ``store``."""
    table = _open(messages.sparkSession, store)

    def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return existing.join(updates, _KEY, "left_anti").unionByName(updates)

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        # A replayed batch leaves the data unchanged, but must run for Spark to rebuild its state.
        table.merge(updates, upsert, table.version + 1)

    writer = (
        get_latest_readings(messages)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )
    return start(writer, store, drain)


def read_latest(spark: SparkSession, store: str) -> DataFrame:
    """Read the latest readings as of the last committed batch (empty if there is none)."""
    table = _open(spark, store)
    return (
        table.read()
        if table.exists
        else get_latest_readings(create_local_dataframe(spark, [], MESSAGES_SCHEMA))
    )


def _open(spark: SparkSession, store: str) -> PartitionedTable:
    return PartitionedTable(spark, f"{store}/table", house_partition())


def stream_plug_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the topic backlog into a new table of each plug's latest work and load reading."""
    store = new_output_path(spark, "latest-readings")
    start_latest(
        read_message_stream(spark, data_dir), store, drain=True
    ).awaitTermination()
    return read_latest(spark, store)
