"""Commands that run streaming jobs and print the stored output of streaming and batch jobs."""

import re
from typing import Literal

from pyspark.sql import SparkSession

from wattmill.jobs import incremental, repair, results
from wattmill.jobs.backfill import read_daily_averages
from wattmill.jobs.upsert import read_stored_readings
from wattmill.sinks.console import print_rows
from wattmill.sources.documents import read_documents
from wattmill.sources.tables import read_readings
from wattmill.sources.topic import EARLIEST, LATEST, Position, stream_topic
from wattmill.streaming import landing
from wattmill.streaming.alerts import read_alerts, start_alerting
from wattmill.streaming.averages import HOURLY_AVERAGES, PLUG_AVERAGES, SLIDING_LOAD
from wattmill.streaming.deduplicate import read_deduplicated, start_deduplicating
from wattmill.streaming.latest import read_latest, start_latest
from wattmill.streaming.monitoring import INGEST_HEALTH, ONLINE_PERIODS
from wattmill.streaming.runner import subscribe

LIVE_TABLES = [
    PLUG_AVERAGES,
    HOURLY_AVERAGES,
    SLIDING_LOAD,
    ONLINE_PERIODS,
    INGEST_HEALTH,
]

STREAMS = {
    "landing": landing.start_landing,
    "documents": landing.start_landing_documents,
    "console": landing.start_printing,
    "latest": start_latest,
    "distinct-readings": start_deduplicating,
    **{table.name: table.start for table in LIVE_TABLES},
}

STORE_READERS = {
    "landing": landing.read_landed,
    "documents": read_documents,
    "latest": read_latest,
    "distinct-readings": read_deduplicated,
    **{table.name: table.read for table in LIVE_TABLES},
    "alerts": read_alerts,
    "readings": read_stored_readings,
    "daily-averages": read_daily_averages,
    "folded-averages": incremental.read_folded_averages,
    "repaired-readings": repair.read_released,
    "result-documents": results.read_result_documents,
}


def stream(
    spark: SparkSession,
    job: Literal[*STREAMS],
    topic: str,
    store: str,
    drain: bool = False,
    batch_size: int | None = None,
    position: str = EARLIEST,
) -> None:
    """Run a streaming job continuously, or with --drain until the backlog is processed.

    Restarting with the same store resumes from the checkpoint and ignores --position.
    """
    messages_df = subscribe(spark, topic, store, _parse_position(position), batch_size)
    STREAMS[job](messages_df, store, drain).awaitTermination()


def alert(
    spark: SparkSession, topic: str, history: str, store: str, drain: bool = False
) -> None:
    """Stream alerts for loads that exceed the plug's historical 99th percentile."""
    messages_df = stream_topic(spark, topic)
    history_df = read_readings(spark, history)
    start_alerting(messages_df, history_df, store, drain).awaitTermination()


def show(spark: SparkSession, kind: Literal[*STORE_READERS], store: str) -> None:
    """Print the current rows of a store as JSON lines."""
    print_rows(STORE_READERS[kind](spark, store))


def _parse_position(text: str) -> Position:
    if text in (EARLIEST, LATEST):
        return text
    if not re.fullmatch(r"\d+:\d+(,\d+:\d+)*", text):
        raise SystemExit(
            f"expected {EARLIEST}, {LATEST} or offsets like 0:120,1:95, got {text!r}"
        )
    return dict(map(int, pair.split(":")) for pair in text.split(","))


COMMANDS = [stream, alert, show]
