"""Publish messages to Kafka, or to a directory that emulates a topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmill.files import atomic_write_if_absent
from wattmill.functions.clock import to_utc_timestamp_ntz
from wattmill.sinks.runs import new_run_id
from wattmill.sources.topic import parse_kafka_address, get_kafka_options


def publish_messages(
    messages: DataFrame,
    topic: str,
    batch_name: str | None = None,
    acks: str = "all",
    in_order: bool = False,
) -> None:
    """Publish rows of ``key``, ``sequence_no`` and ``payload``, blocking until all are written.

    For a directory, each key becomes a new partition with the sequence numbers as offsets. The
    write is atomic, and idempotent for a given ``batch_name``.

    For Kafka, delivery is at-least-once and ``acks`` sets how many replicas must acknowledge a
    message. Keys are sent only if ``in_order`` is set; otherwise messages are distributed across
    all partitions.
    """
    if address := parse_kafka_address(topic):
        options = get_kafka_options(messages.sparkSession, address) | {
            "kafka.acks": acks
        }
        records_df = messages.select("key", F.col("payload").alias("value"))
        if not in_order:
            records_df = records_df.drop("key")
        records_df.write.save(format="kafka", topic=address.topic, **options)
        return
    batch_name = batch_name or new_run_id()
    output_df = messages.select(
        F.shiftrightunsigned(F.xxhash64(F.lit(batch_name), "key"), 1).alias(
            "partition_id"
        ),
        F.col("sequence_no").alias("msg_offset"),
        to_utc_timestamp_ntz(F.current_timestamp()).alias("sent_at"),
        *(name for name in messages.columns if name != "sequence_no"),
    )
    atomic_write_if_absent(
        messages.sparkSession, f"{topic}/{batch_name}", output_df.write.parquet
    )
