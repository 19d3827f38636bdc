"""Helpers for subscribing to the topic and starting streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wattmill.files import atomic_write_if_absent
from wattmill.operators.groups import MAX_NAMED_GROUPS
from wattmill.operators.lookups import measure_lookup
from wattmill.sources.parallelism import ensure_parallelism
from wattmill.sources.tables import create_local_dataframe, table_path
from wattmill.sources.topic import (
    EARLIEST,
    LATEST,
    Position,
    parse_kafka_address,
    read_topic,
    read_kafka_stream,
    stream_topic,
)

BATCH_INTERVAL_SETTING = "spark.wattmill.batchInterval"
_DEFAULT_BATCH_INTERVAL = "30 seconds"
_SKIPPED_OFFSETS_SCHEMA = "partition_id bigint, last_passed bigint"


def start(writer: DataStreamWriter, store: str, drain: bool) -> StreamingQuery:
    """Start a query that runs indefinitely or, with ``drain``, stops after the current backlog.

    The checkpoint is kept inside the store so that it is always moved or reset with the data.
    """
    writer = writer.option("checkpointLocation", f"{store}/_checkpoint")
    if drain:
        return writer.trigger(availableNow=True).start()
    interval = SparkSession.active().conf.get(
        BATCH_INTERVAL_SETTING, _DEFAULT_BATCH_INTERVAL
    )
    return writer.trigger(processingTime=interval).start()


def subscribe(
    spark: SparkSession,
    topic: str,
    store: str,
    position: Position = EARLIEST,
    batch_size: int | None = None,
) -> DataFrame:
    """Stream the topic from ``position`` for the job that writes to ``store``.

    ``position`` is ``"earliest"``, ``"latest"``, or a starting offset per partition. It applies
    only to the store's first run; later runs resume from the checkpoint. For file-based topics,
    partitions not covered by ``position`` are read from the beginning.
    """
    if isinstance(position, str) and position not in (EARLIEST, LATEST):
        raise ValueError(
            f"expected {EARLIEST!r}, {LATEST!r} or offsets, got {position!r}"
        )
    if address := parse_kafka_address(topic):
        return read_kafka_stream(spark, address, position, batch_size)

    offsets_path = f"{store}/_checkpoint/passed-over"
    atomic_write_if_absent(
        spark,
        offsets_path,
        lambda path: _get_skipped_offsets(spark, topic, position).write.parquet(path),
    )
    skipped_offsets = measure_lookup(
        spark.read.schema(_SKIPPED_OFFSETS_SCHEMA).parquet(offsets_path)
    )
    messages = stream_topic(spark, topic, batch_size)
    offset = F.col("msg_offset")
    if not skipped_offsets.n_rows:
        return messages
    # The join alone is correct, but only pushed-down filters let the scan skip backlog payloads.
    for partition_id, last_skipped in skipped_offsets.rows.orderBy(
        F.desc("last_passed")
    ).take(MAX_NAMED_GROUPS):
        messages = messages.filter(
            (F.col("partition_id") != partition_id) | (offset > last_skipped)
        )
    should_consume = F.coalesce(offset > F.col("last_passed"), F.lit(True))
    return (
        messages.join(skipped_offsets.table, "partition_id", "left")
        .filter(should_consume)
        .drop("last_passed")
    )


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``topic_messages`` table in ``data_dir`` as a stream."""
    topic = table_path(data_dir, "topic_messages")
    return ensure_parallelism(stream_topic(spark, topic), topic, "msg_offset")


def _get_skipped_offsets(
    spark: SparkSession, topic: str, position: Position
) -> DataFrame:
    if position == LATEST:
        backlog = read_topic(spark, topic)
        return backlog.groupBy("partition_id").agg(
            F.max("msg_offset").alias("last_passed")
        )
    starting_offsets = {} if position == EARLIEST else position
    return create_local_dataframe(
        spark,
        [
            (partition_id, offset - 1)
            for partition_id, offset in starting_offsets.items()
        ],
        _SKIPPED_OFFSETS_SCHEMA,
    )
