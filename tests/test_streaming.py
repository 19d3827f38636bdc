"""Test that streaming results are independent of batching, arrival order and restarts."""

import time
from dataclasses import replace
from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest

from tests import plain_python
from tests.compare import assert_matches_sql, assert_same_rows
from tests.faults import stop_before
from tests.odd_tables import EPOCH, odd_tables, write_rows
from wattmill.commands.streams import STORE_READERS, STREAMS
from wattmill.sinks import versioned
from wattmill.sources.tables import read_table
from wattmill.sources.topic import stream_topic
from wattmill.sql import get_equivalent_sql
from wattmill.streaming.alerts import read_alerts, start_alerting
from wattmill.streaming.averages import HOURLY_AVERAGES, PLUG_AVERAGES, SLIDING_LOAD
from wattmill.streaming.monitoring import ONLINE_PERIODS
from wattmill.streaming.runner import subscribe

STATEMENTS = {
    "landing": "topic_land_stream",
    "latest": "stream_plug_latest",
    "distinct-readings": "stream_deduplicate",
    "plug-averages": "stream_plug_averages",
    "hourly-averages": "stream_hourly_averages",
    "sliding-load": "stream_house_sliding_load",
    "online-periods": "stream_house_online_periods",
    "ingest-health": "stream_ingest_health",
}


class FakeTopic:
    """A file-backed topic with one micro-batch per file, and an output store for its consumer."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.folder = base_dir / "topic"
        self.store = str(base_dir / "store")
        self.folder.mkdir()
        self._deliveries = count()

    def deliver(self, messages):
        write_rows(self.folder / "_incomplete", "topic_messages", messages)
        (self.folder / "_incomplete").rename(
            self.folder / f"{next(self._deliveries)}.parquet"
        )

    def stream(self):
        return stream_topic(self.spark, str(self.folder), batch_size=1)

    def drain(self, start_query):
        start_query(self.stream(), self.store, True).awaitTermination()

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
        commits_dir = Path(self.store, "_checkpoint", "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)

    def run_with_restarts(self, start_query):
        """Process the randomly ordered edge-case messages in three batches, replaying one."""
        messages = odd_tables()["topic_messages"]
        self.deliver(messages[:300])
        self.deliver(messages[300:600])
        self.drain(start_query)
        self.forget_last_commit()
        self.deliver(messages[600:])
        self.drain(start_query)


@pytest.fixture
def topic(spark, tmp_path):
    return FakeTopic(spark, tmp_path)


def make_message(offset, timestamp, sent=0.0, house=0, partition=0):
    payload = f"[{offset},{timestamp},5,1,0,0,{house}]".encode()
    return partition, offset, EPOCH + timedelta(seconds=sent), payload


@pytest.mark.parametrize("job", [*STATEMENTS, "documents"])
def test_empty_topic_produces_empty_store(spark, topic, job):
    topic.drain(STREAMS[job])
    assert STORE_READERS[job](spark, topic.store).collect() == []


def test_alerts_keep_initial_thresholds_across_restarts(spark, topic, odd_dir):
    readings = read_table(spark, odd_dir, "readings")
    histories = iter([readings, readings.limit(0)])
    topic.run_with_restarts(
        lambda stream, *args: start_alerting(stream, next(histories), *args)
    )
    alerts = read_alerts(spark, topic.store)
    assert not alerts.isEmpty()
    assert_matches_sql(alerts, get_equivalent_sql("stream_load_alerts"), odd_dir)


def test_documents_contain_each_message_exactly_once(spark, topic):
    topic.run_with_restarts(STREAMS["documents"])
    documents = STORE_READERS["documents"](spark, topic.store).collect()
    assert len({document.doc_id for document in documents}) == len(documents)
    assert_same_rows(
        [(record,) for document in documents for record in document.results],
        [
            (plain_python.decode_payload(row[3]),)
            for row in odd_tables()["topic_messages"]
        ],
    )


def test_quarantine_preserves_raw_payload(spark, topic):
    # The corrupt payload is synthetic.
    topic.deliver([make_message(0, 0), (0, 1, EPOCH, b'["k\xfcche"]')])
    topic.drain(STREAMS["landing"])
    stored = STORE_READERS["landing"](spark, topic.store)
    assert_same_rows(
        stored.select("landed", "payload"), [(True, None), (False, b'["k\xfcche"]')]
    )


def test_failure_between_side_output_and_commit_creates_no_duplicates(spark, topic):
    topic.deliver([make_message(0, 0), (0, 1, EPOCH, b"ping")])
    with stop_before(versioned, "publish_note"):
        topic.drain(PLUG_AVERAGES.start)
    topic.drain(PLUG_AVERAGES.start)
    assert PLUG_AVERAGES.read(spark, topic.store).collect() == [(0, 0, 0, 1, None, 5.0)]
    quarantine = spark.read.parquet(f"{topic.store}/quarantine")
    assert quarantine.select("payload", "reason").collect() == [
        (b"ping", "undecodable")
    ]


def test_append_ignores_uncommitted_files_from_killed_job(spark, topic):
    # Hadoop stages the output of completed tasks here until the job commits.
    staging_dir = Path(
        topic.store, "readings/_temporary/0/task_1_0001_m_000000/hour_start=0"
    )
    write_rows(staging_dir / "part-0.parquet", "readings", [(1, 0, 5.0, 1, 0, 0, 0)])
    topic.deliver([make_message(1, 0)])
    topic.drain(STREAMS["distinct-readings"])
    stored = STORE_READERS["distinct-readings"](spark, topic.store)
    assert stored.collect() == [(1, 0, 5.0, 1, 0, 0, 0)]


def test_routes_late_readings_to_side_output(spark, topic):
    topic.deliver(
        [make_message(0, 3_599, sent=7_200), make_message(1, 3_599, sent=7_200.000001)]
    )
    topic.drain(HOURLY_AVERAGES.start)
    assert HOURLY_AVERAGES.read(spark, topic.store).collect() == [
        (0, 0, 0, 0, 1, None, 5.0)
    ]
    late_readings = spark.read.parquet(f"{topic.store}/late")
    assert late_readings.select("msg_offset", "value").collect() == [(1, 5.0)]


@pytest.mark.parametrize(
    ("position", "taken"), [("earliest", [4, 6]), ("latest", []), ({0: 5, 3: 9}, [6])]
)
def test_starting_offsets_apply_only_to_first_run(spark, topic, position, taken):
    def run_landing_job(starting_offsets):
        messages = subscribe(spark, str(topic.folder), topic.store, starting_offsets)
        STREAMS["landing"](messages, topic.store, True).awaitTermination()
        return sorted(
            row[:2] for row in STORE_READERS["landing"](spark, topic.store).collect()
        )

    topic.deliver([make_message(4, 0), make_message(6, 0)])
    assert (first_run_offsets := run_landing_job(position)) == [
        (0, offset) for offset in taken
    ]
    topic.deliver([make_message(7, 0), make_message(2, 0, partition=1)])
    assert run_landing_job("latest") == [*first_run_offsets, (0, 7), (1, 2)]


@pytest.mark.parametrize("job", ["plug-averages", "latest", "online-periods"])
def test_single_message_batch_rewrites_only_one_partition(spark, topic, job):
    topic.deliver(
        [make_message(n, n % 3 * 86_400, house=n // 3) for n in range(3 * 48)]
    )
    topic.drain(STREAMS[job])
    old_files = set(STORE_READERS[job](spark, topic.store).inputFiles())
    topic.deliver([make_message(999, 2 * 86_400 + 60)])
    topic.drain(STREAMS[job])
    replaced = old_files - set(STORE_READERS[job](spark, topic.store).inputFiles())
    assert (
        len({Path(path).parent for path in replaced}) == 1
        and len(replaced) < len(old_files) / 3
    )
    assert not any("1970-01-01" in path or "1970-01-02" in path for path in replaced)


@pytest.mark.parametrize(
    "table", [HOURLY_AVERAGES, SLIDING_LOAD], ids=lambda table: table.name
)
def test_completed_slices_are_never_rewritten(spark, topic, odd_dir, table):
    sliced_table = replace(table, batches_per_slice=1)
    messages = odd_tables()["topic_messages"]
    files_after_batch = []
    for batch in (messages[:400], messages[400:]):
        topic.deliver(batch)
        topic.drain(sliced_table.start)
        files_after_batch.append(
            set(sliced_table.read(spark, topic.store).inputFiles())
        )
    assert files_after_batch[0] < files_after_batch[1]
    expected_sql = get_equivalent_sql(STATEMENTS[table.name])
    assert_matches_sql(sliced_table.read(spark, topic.store), expected_sql, odd_dir)


def test_long_running_stream_updates_table_as_messages_arrive(spark, topic):
    def wait_for_periods(expected):
        deadline = time.monotonic() + 120
        while sorted(ONLINE_PERIODS.read(spark, topic.store).collect()) != expected:
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.2)

    query = ONLINE_PERIODS.start(topic.stream(), topic.store)
    try:
        topic.deliver([make_message(0, 0), make_message(1, 3_600)])
        wait_for_periods([(0, 0, 0, 1), (0, 3_600, 3_600, 1)])
        topic.deliver([make_message(2, 1_800)])
        wait_for_periods([(0, 0, 3_600, 3)])
    finally:
        query.stop()
