"""Test calls to Spark's Kafka connector. No broker is used; the host names are placeholders."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from wattmill.jobs.producer import publish_lines
from wattmill.schemas import FILE_LINES_SCHEMA
from wattmill.sources.tables import create_local_dataframe
from wattmill.sources.topic import parse_kafka_address, read_topic, stream_topic
from wattmill.streaming.runner import subscribe

BOOTSTRAP_SERVERS = "a.invalid:9092,b.invalid:9092"
TOPIC_URI = f"kafka://{BOOTSTRAP_SERVERS}/plugs"


def test_parse_kafka_address():
    assert parse_kafka_address("/data/topic") is None
    assert parse_kafka_address(TOPIC_URI) == (BOOTSTRAP_SERVERS, "plugs")
    with pytest.raises(ValueError):
        parse_kafka_address(f"kafka://{BOOTSTRAP_SERVERS}")


@pytest.mark.parametrize(
    ("reader", "read"),
    [(DataFrameReader, read_topic), (DataStreamReader, stream_topic)],
)
def test_kafka_records_are_mapped_to_message_schema(spark, monkeypatch, reader, read):
    def fake_load(_reader, **options):
        assert (options["format"], options["subscribe"]) == ("kafka", "plugs")
        assert options["kafka.bootstrap.servers"] == BOOTSTRAP_SERVERS
        return spark.sql("VALUES (3, 9L, timestamp_seconds(60), X'5b5d')").toDF(
            "partition", "offset", "timestamp", "value"
        )

    monkeypatch.setattr(reader, "load", fake_load)
    assert read(spark, TOPIC_URI).collect() == [
        (3, 9, datetime(1970, 1, 1, 0, 1), b"[]")
    ]


@pytest.mark.parametrize(
    ("position", "offsets"),
    [
        ("earliest", "earliest"),
        ("latest", "latest"),
        ({0: 5, 1: 7}, '{"plugs": {"0": 5, "1": 7}}'),
    ],
)
def test_subscribe_forwards_starting_offsets_and_client_options(
    spark, configure, monkeypatch, tmp_path, position, offsets
):
    captured_options = {}

    def fake_load(_reader, **options):
        captured_options.update(options)
        return spark.sql("SELECT 0 partition, 0L offset, now() timestamp, X'' value")

    configure("spark.wattmill.kafka.security.protocol", "SSL")
    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    subscribe(spark, TOPIC_URI, str(tmp_path), position)
    assert (
        captured_options["startingOffsets"],
        captured_options["kafka.security.protocol"],
    ) == (offsets, "SSL")


def test_messages_are_keyed_only_when_ordering_is_required(
    spark, monkeypatch, tmp_path
):
    def fake_save(writer, **options):
        assert (options["format"], options["topic"]) == ("kafka", "plugs")
        assert options["kafka.bootstrap.servers"] == BOOTSTRAP_SERVERS
        writer.parquet(f"{tmp_path}/acks-{options['kafka.acks']}")

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    lines = create_local_dataframe(
        spark, [("a", 1, "y"), ("a", 0, "x")], FILE_LINES_SCHEMA
    )
    publish_lines(lines, TOPIC_URI)
    publish_lines(lines, TOPIC_URI, cap=5, acks="1")
    unordered_df, ordered_df = (
        spark.read.parquet(f"{tmp_path}/acks-{acks}") for acks in ("all", "1")
    )
    assert sorted(unordered_df.collect()) == [(b'["x"]',), (b'["y"]',)]
    assert ordered_df.select("key", "value").collect() == [
        ("a", b'["x"]'),
        ("a", b'["y"]'),
    ]
