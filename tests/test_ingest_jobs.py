"""Test the output written by the producer, the bounded consumers and the end-to-end pipeline."""

import json
from collections import defaultdict
from pathlib import Path
from threading import Timer

import pytest

from tests.compare import assert_same_rows
from tests.odd_tables import odd_tables
from tests.plain_python import decode_payload, parse_json_children, message_reading
from wattmill.jobs import chain
from wattmill.jobs.consumer import (
    convert_landed_documents,
    decode_backlog,
    land_first_messages,
)
from wattmill.jobs.producer import load_documents, publish_lines
from wattmill.schemas import FILE_LINES_SCHEMA
from wattmill.sources.documents import read_bodies, read_documents
from wattmill.sources.tables import create_local_dataframe, read_table
from wattmill.sources.topic import read_topic


def create_file_lines_df(spark, **files):
    rows = [(name, *line) for name, lines in files.items() for line in enumerate(lines)]
    return create_local_dataframe(spark, rows, FILE_LINES_SCHEMA)


def read_json_lines(directory: Path, pattern: str) -> list:
    texts = (path.read_text() for path in directory.rglob(pattern))
    return [json.loads(line) for text in texts for line in text.split("\n") if line]


def test_each_file_is_published_to_its_own_partition_in_line_order(spark, tmp_path):
    lines = create_file_lines_df(
        spark, a=["a0", "a1,", "a2", "a3"], b=[""]
    ).repartition(3)
    publish_lines(lines, str(tmp_path), cap=3)
    partitions = defaultdict(list)
    for message in read_topic(spark, str(tmp_path)).collect():
        partitions[message.partition_id].append((message.msg_offset, message.payload))
    assert sorted(partitions.values()) == [
        [(0, b'["a0"]'), (1, b'["a1",""]'), (2, b'["a2"]')],
        [(0, b"[]")],
    ]


def test_republishing_file_name_does_not_reuse_offsets(spark, tmp_path):
    for line in ("first", "second"):
        publish_lines(create_file_lines_df(spark, a=[line]), str(tmp_path))
    assert (
        len({message[:2] for message in read_topic(spark, str(tmp_path)).collect()})
        == 2
    )


def test_load_documents_is_idempotent_per_file(spark, any_limits, tmp_path):
    collection = f"{tmp_path}/new"
    load_documents(create_file_lines_df(spark, a=["1,2", "", "3"]), collection, size=2)
    load_documents(create_file_lines_df(spark, a=["1,2", "", "3"]), collection, size=2)
    load_documents(
        create_file_lines_df(spark, a=["1,2", "", "3"], b=["4"]), collection, size=1
    )
    assert sorted(read_json_lines(tmp_path, "*.json"), key=str) == [
        {"_id": "a#0", "results": [["1", "2"], []]},
        {"_id": "a#1", "results": [["3"]]},
        {"_id": "b#0", "results": [["4"]]},
    ]
    assert read_documents(spark, collection).count() == 3


def test_uncommitted_load_can_be_retried(spark, tmp_path):
    collection = tmp_path / "documents"
    lines = create_file_lines_df(spark, a=["1"])
    load_documents(lines, str(collection))
    # Simulate a job that stopped after writing to staging but before committing.
    [load_dir] = collection.iterdir()
    load_dir.rename(collection / "_staging-stopped")
    assert read_documents(spark, str(collection)).isEmpty()
    load_documents(lines, str(collection))
    assert read_documents(spark, str(collection)).collect() == [("a#0", [["1"]], None)]


def test_bounded_consumer_prints_and_saves_consumed_messages(
    spark, odd_dir, tmp_path, capsys
):
    expected = defaultdict(list)
    for partition, _, _, payload in sorted(odd_tables()["topic_messages"]):
        if len(expected[partition]) < 11:
            expected[partition].append(decode_payload(payload))

    landing_dir = tmp_path / "landed"
    land_first_messages(
        read_table(spark, odd_dir, "topic_messages"), str(landing_dir), count=11
    )
    assert len(capsys.readouterr().out.splitlines()) == sum(map(len, expected.values()))
    documents = {
        int(body.pop("_id").split("-")[-1]): body
        for body in read_json_lines(landing_dir, "part-*")
    }
    assert documents == {
        partition: {str(idx): record for idx, record in enumerate(records)}
        for partition, records in expected.items()
    }

    convert_landed_documents(
        read_bodies(spark, str(landing_dir)), f"{tmp_path}/documents", f"{tmp_path}/bad"
    )
    assert_same_rows(
        read_documents(spark, f"{tmp_path}/documents").select("results"),
        [
            ([record for record in records if record is not None],)
            for records in expected.values()
        ],
    )


def test_every_message_is_either_decoded_or_quarantined(spark, odd_dir, tmp_path):
    messages = read_table(spark, odd_dir, "topic_messages")
    decoded_df = decode_backlog(messages, f"{tmp_path}/out")
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/outcome=quarantined")
    invalid_rows = [
        row for row in messages.collect() if not message_reading(row.payload)
    ]
    assert_same_rows(quarantined_df.select(messages.columns), invalid_rows)
    reasons = {row.reason for row in quarantined_df.collect()}
    assert reasons == {"undecodable", "too_short", "bad_field"}
    assert decoded_df.count() == messages.count() - len(invalid_rows)


def test_malformed_documents_are_quarantined(spark, odd_dir, tmp_path):
    landed_df = read_table(spark, odd_dir, "landed_docs")
    collection = f"{tmp_path}/documents"
    converted_df = convert_landed_documents(landed_df, collection, f"{tmp_path}/bad")
    malformed_rows = [
        row
        for row in landed_df.collect()
        if parse_json_children(row.body or "", dict) is None
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/bad").drop("run_id"), malformed_rows
    )
    stored_df = read_documents(spark, collection).drop("unread")
    assert_same_rows(stored_df, converted_df.select("doc_id", "results"))


def test_averaging_requires_ingest_completion_marker(spark, tmp_path):
    collection = f"{tmp_path}/documents"
    load_documents(create_file_lines_df(spark, a=["1,2,3,0,0,0,0"]), collection)
    with pytest.raises(chain.IngestIncompleteError):
        chain.average_ingested(
            spark, collection, f"{tmp_path}/results", f"{tmp_path}/bad"
        )
    assert not (tmp_path / "results").exists()

    Timer(0.5, chain.mark_ingest_complete, [spark, collection]).start()
    run_id = chain.await_ingest(spark, collection, timeout=60)
    result = chain.average_ingested(
        spark, collection, f"{tmp_path}/results", f"{tmp_path}/bad"
    )
    assert (result.run_id, result.rows.count()) == (run_id, 1)
