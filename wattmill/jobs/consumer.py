"""Batch jobs that consume a topic's current backlog and convert the landed documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.files import atomic_write_if_absent
from wattmill.functions.records import decode_payload
from wattmill.operators.groups import first_per_group_wide
from wattmill.plans.decoding import (
    validate_messages,
    is_valid,
    unpack_landed,
    drop_valid_payloads,
)
from wattmill.schemas import READING_FIELDS
from wattmill.session import new_output_path, materialize
from wattmill.sinks.console import print_rows
from wattmill.sinks.documents import add_documents, numbered_members
from wattmill.sinks.runs import new_run_id, save_run
from wattmill.sinks.tables import ACCEPTED, outcome, write_table
from wattmill.sources.tables import read_raw_table, read_table

DEFAULT_MESSAGE_COUNT = 12


def land_first_messages(
    messages: DataFrame, collection: str, count: int = DEFAULT_MESSAGE_COUNT
) -> DataFrame:
    """Print each partition's first ``count`` messages and save them as one index-keyed document.

    A document maps "0", "1", ... to the records in offset order; a message that cannot be decoded
    is stored as null. Creates the collection if it does not exist. Returns the saved entries.
    """
    entries = materialize(
        first_per_group_wide(messages, "partition_id", "msg_offset", count).select(
            "partition_id",
            (F.col("place") - 1).alias("idx"),
            "msg_offset",
            decode_payload(F.col("payload")).alias("record"),
        )
    )
    print_rows(entries)

    run_id = new_run_id()
    members = numbered_members("idx", F.coalesce(F.to_json("record"), F.lit("null")))
    body = F.format_string('{"_id":"%s-%d",%s}', F.lit(run_id), "partition_id", members)
    bodies = entries.groupBy("partition_id").agg(body.alias("body")).select("body")
    atomic_write_if_absent(
        messages.sparkSession, f"{collection}/{run_id}", bodies.write.text
    )
    return entries


def decode_backlog(messages: DataFrame, output_path: str) -> DataFrame:
    """Write the valid messages as typed readings and quarantine the rest; return the readings.

    Readings are written to ``output_path/outcome=accepted``. Invalid messages are written to
    ``output_path/outcome=quarantined`` with their raw payload and rejection reason.
    """
    validated = drop_valid_payloads(validate_messages(messages))
    stored = write_table(
        validated.select("*", outcome(is_valid())), output_path, "outcome"
    )
    accepted = stored.filter(F.col("outcome") == ACCEPTED)
    return accepted.select("partition_id", "msg_offset", *READING_FIELDS)


def convert_landed_documents(
    landed: DataFrame, collection: str, quarantine: str
) -> DataFrame:
    """Append index-keyed documents to a collection in the averaging job's input format.

    Bodies that are not JSON objects are appended to ``quarantine``. Returns the new documents with
    their counts of retained and dropped entries.
    """
    is_parsed = F.col("results").isNotNull()
    unpacked = materialize(
        unpack_landed(landed).withColumn("body", F.when(~is_parsed, F.col("body")))
    )
    documents = unpacked.filter(is_parsed).select(
        "doc_id", F.array_size("results").alias("n_records"), "n_dropped", "results"
    )
    run_id, _ = save_run(
        unpacked.filter(~is_parsed).select("doc_id", "body"), quarantine
    )
    add_documents(documents, collection, run_id)
    return documents


def topic_land_first_twelve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the first twelve messages of each partition as one document in a new collection."""
    messages = read_table(spark, data_dir, "topic_messages")
    return land_first_messages(messages, new_output_path(spark, "landed-documents"))


def messages_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic's backlog into a new typed table and quarantine invalid messages."""
    messages = read_raw_table(spark, data_dir, "topic_messages")
    return decode_backlog(messages, new_output_path(spark, "decoded-messages"))


def landed_docs_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the consumers' index-keyed documents into a new collection of reading documents."""
    base_dir = new_output_path(spark, "converted-documents")
    landed = read_raw_table(spark, data_dir, "landed_docs")
    return convert_landed_documents(
        landed, f"{base_dir}/collection", f"{base_dir}/quarantine"
    )
