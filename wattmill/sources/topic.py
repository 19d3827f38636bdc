"""Batch and streaming readers for the message topic.

A topic is either ``kafka://host:port[,host:port]/name``, which requires Spark's Kafka connector, or
a path to Parquet files with the message schema.
"""

import json
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.functions.clock import to_utc_timestamp_ntz
from wattmill.schemas import MESSAGES_SCHEMA

# Limit the micro-batch size so that a large backlog is committed incrementally.
FILES_PER_BATCH = 2_000
MESSAGES_PER_BATCH = 500_000_000

# A consumer's starting position: earliest, latest, or a starting offset per partition.
EARLIEST, LATEST = "earliest", "latest"
Position = str | Mapping[int, int]


class KafkaAddress(NamedTuple):
    """Kafka bootstrap servers and topic name."""

    servers: str
    topic: str


def parse_kafka_address(topic: str) -> KafkaAddress | None:
    """Parse a ``kafka://`` URI, or return ``None`` for a file path."""
    if not topic.startswith("kafka://"):
        return None
    servers, _, name = topic.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://host:port/name, got {topic!r}")
    return KafkaAddress(servers, name)


def parse_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        to_utc_timestamp_ntz(F.col("timestamp")).alias("sent_at"),
        F.col("value").alias("payload"),
    )


def read_topic(spark: SparkSession, topic: str) -> DataFrame:
    """Read all messages currently in the topic as a batch DataFrame."""
    if address := parse_kafka_address(topic):
        options = _build_subscription_options(spark, address, EARLIEST)
        return parse_kafka_records(spark.read.load(format="kafka", **options))
    return spark.read.schema(MESSAGES_SCHEMA).parquet(topic, recursiveFileLookup=True)


def stream_topic(
    spark: SparkSession, topic: str, batch_size: int | None = None
) -> DataFrame:
    """Stream the topic from the beginning, in batches of ``batch_size`` files or Kafka messages."""
    if address := parse_kafka_address(topic):
        return read_kafka_stream(spark, address, EARLIEST, batch_size)
    reader = spark.readStream.option(
        "maxFilesPerTrigger", batch_size or FILES_PER_BATCH
    )
    return reader.schema(MESSAGES_SCHEMA).parquet(topic, recursiveFileLookup=True)


def read_kafka_stream(
    spark: SparkSession,
    address: KafkaAddress,
    position: Position,
    batch_size: int | None,
) -> DataFrame:
    """Stream a Kafka topic from ``position``. Checkpointed offsets take precedence."""
    reader = spark.readStream.option(
        "maxOffsetsPerTrigger", batch_size or MESSAGES_PER_BATCH
    )
    options = _build_subscription_options(spark, address, position)
    return parse_kafka_records(reader.load(format="kafka", **options))


def get_kafka_options(spark: SparkSession, address: KafkaAddress) -> dict[str, str]:
    """Build client options from the bootstrap servers and ``spark.wattmill.kafka.*`` settings."""
    settings = spark.conf.getAll.items()
    unprefixed_settings = {
        name.removeprefix("spark.wattmill."): value for name, value in settings
    }
    kafka_options = {
        name: value
        for name, value in unprefixed_settings.items()
        if name.startswith("kafka.")
    }
    return kafka_options | {"kafka.bootstrap.servers": address.servers}


def _build_subscription_options(
    spark: SparkSession, address: KafkaAddress, position: Position
) -> dict[str, str]:
    offsets = (
        position
        if isinstance(position, str)
        else json.dumps({address.topic: dict(position)})
    )
    return get_kafka_options(spark, address) | {
        "subscribe": address.topic,
        "startingOffsets": offsets,
    }
