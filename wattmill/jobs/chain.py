"""End-to-end pipeline: CSV lines to messages to documents to saved plug averages."""

import time

from pyspark.sql import DataFrame, SparkSession

from wattmill.files import exists, publish_note, read_text_file
from wattmill.jobs.averaging import average_documents
from wattmill.jobs.producer import publish_lines
from wattmill.session import new_output_path
from wattmill.sinks.runs import SavedRun, new_run_id
from wattmill.sources.documents import read_documents
from wattmill.sources.tables import read_raw_table
from wattmill.sources.topic import stream_topic
from wattmill.streaming.landing import start_landing_documents

# Marker file in the collection directory. It contains the run id used to save the averages.
_INGEST_COMPLETE_MARKER = "_INGEST_COMPLETE"
_POLL_INTERVAL_SECONDS = 1
_PUBLICATION_ID = "input"


class IngestIncompleteError(RuntimeError):
    """Raised when a collection has no completion marker and may still be missing readings."""


def run_pipeline(lines: DataFrame, work_dir: str, store: str) -> SavedRun:
    """Ingest ``lines`` through ``work_dir`` and append their averages to ``store`` as one run.

    Each stage is idempotent per ``work_dir``. Rerunning resumes an interrupted pipeline; new input
    needs a new ``work_dir``. Invalid records are written to ``work_dir/quarantine``.
    """
    publish_lines(lines, f"{work_dir}/topic", publication=_PUBLICATION_ID)
    return resume_pipeline(lines.sparkSession, work_dir, store)


def has_published(spark: SparkSession, work_dir: str) -> bool:
    """Return whether the input has been published, so the pipeline can resume without it."""
    return exists(spark, f"{work_dir}/topic/{_PUBLICATION_ID}")


def resume_pipeline(spark: SparkSession, work_dir: str, store: str) -> SavedRun:
    """Run the stages of ``run_pipeline`` that follow the publish stage."""
    messages = stream_topic(spark, f"{work_dir}/topic")
    collection = f"{work_dir}/documents"
    start_landing_documents(messages, collection, drain=True).awaitTermination()
    mark_ingest_complete(spark, collection)
    return average_ingested(spark, collection, store, f"{work_dir}/quarantine")


def mark_ingest_complete(spark: SparkSession, collection: str) -> None:
    """Write the completion marker to signal that all readings have been ingested."""
    publish_note(spark, f"{collection}/{_INGEST_COMPLETE_MARKER}", new_run_id())


def await_ingest(spark: SparkSession, collection: str, timeout: float = 0) -> str:
    """Wait up to ``timeout`` seconds for the completion marker and return its run id."""
    marker_path = f"{collection}/{_INGEST_COMPLETE_MARKER}"
    deadline = time.monotonic() + timeout
    while not exists(spark, marker_path):
        if time.monotonic() >= deadline:
            raise IngestIncompleteError(f"{collection} is not marked complete")
        time.sleep(_POLL_INTERVAL_SECONDS)
    return read_text_file(spark, marker_path)


def average_ingested(
    spark: SparkSession, collection: str, store: str, quarantine: str
) -> SavedRun:
    """Save the averages of a collection that is marked complete, at most once per store."""
    run_id = await_ingest(spark, collection)
    return average_documents(
        read_documents(spark, collection), store, quarantine, run_id
    )


def csv_to_results_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the CSV files and return the saved results."""
    base_dir = new_output_path(spark, "chain")
    lines = read_raw_table(spark, data_dir, "reading_csv_lines")
    return run_pipeline(lines, f"{base_dir}/work", f"{base_dir}/results").rows
