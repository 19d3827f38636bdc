"""Commands that ingest readings from CSV files, topics and numbered documents."""

from typing import Literal

from pyspark.sql import SparkSession

from wattmill.jobs import consumer, producer
from wattmill.jobs.chain import (
    resume_pipeline,
    has_published,
    mark_ingest_complete,
    run_pipeline,
)
from wattmill.plans.documents import RECORDS_PER_DOCUMENT
from wattmill.sources.documents import read_bodies
from wattmill.sources.text import read_numbered_lines
from wattmill.sources.topic import read_topic


def chain(spark: SparkSession, csv_files: str, work_dir: str, store: str) -> None:
    """Run or resume the pipeline from CSV files via messages and documents to saved averages."""
    if has_published(spark, work_dir):
        result = resume_pipeline(spark, work_dir, store)
    else:
        result = run_pipeline(read_numbered_lines(spark, csv_files), work_dir, store)
    print(f"saved run {result.run_id}")


def publish(
    spark: SparkSession,
    csv_files: str,
    topic: str,
    cap: int | None = None,
    acks: Literal["all", "1"] = "all",
) -> None:
    """Publish CSV lines as JSON messages; --cap limits this to the first N lines of each file."""
    producer.publish_lines(
        read_numbered_lines(spark, csv_files, cap), topic, cap, acks=acks
    )
    print(f"all messages are stored in {topic}")


def load(
    spark: SparkSession,
    csv_files: str,
    collection: str,
    size: int = RECORDS_PER_DOCUMENT,
) -> None:
    """Load CSV files into a collection of reading documents, skipping files already loaded."""
    producer.load_documents(read_numbered_lines(spark, csv_files), collection, size)


def land_first(
    spark: SparkSession,
    topic: str,
    collection: str,
    count: int = consumer.DEFAULT_MESSAGE_COUNT,
) -> None:
    """Print the first messages of each partition, save them as numbered documents, and exit."""
    consumer.land_first_messages(read_topic(spark, topic), collection, count)


def convert(spark: SparkSession, landed: str, collection: str, quarantine: str) -> None:
    """Convert numbered documents into reading documents."""
    consumer.convert_landed_documents(
        read_bodies(spark, landed), collection, quarantine
    )


def decode(spark: SparkSession, topic: str, output: str) -> None:
    """Decode a topic's backlog into typed readings, quarantining invalid messages."""
    consumer.decode_backlog(read_topic(spark, topic), output)


def mark_complete(spark: SparkSession, collection: str) -> None:
    """Mark a collection as fully ingested, which unblocks "average --wait"."""
    mark_ingest_complete(spark, collection)


COMMANDS = [chain, publish, load, land_first, convert, decode, mark_complete]
