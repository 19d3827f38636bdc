"""Consumers that copy the topic to durable storage exactly once, or to the console."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattmill.functions.records import decode_payload
from wattmill.operators.projection import with_columns_once
from wattmill.plans.documents import RECORDS_PER_DOCUMENT, pack_into_chunks
from wattmill.schemas import MESSAGES_SCHEMA
from wattmill.session import new_output_path
from wattmill.sinks.console import print_rows
from wattmill.sinks.documents import add_documents
from wattmill.sinks.tables import ACCEPTED, outcome
from wattmill.streaming.runner import start, read_message_stream


def start_landing(
    messages: DataFrame, store: str, drain: bool = False
) -> StreamingQuery:
    """Append each micro-batch of messages to ``store``, creating it if needed.

    JSON array payloads are decoded and written to ``outcome=accepted`` without validation. Other
    payloads go to ``outcome=quarantined`` as raw bytes. Both partitions share a single commit.
    """
    is_decoded = F.col("record").isNotNull()
    decoded = with_columns_once(messages, {"record": decode_payload(F.col("payload"))})
    output = decoded.withColumn("payload", F.when(~is_decoded, F.col("payload")))
    writer = output.select("*", outcome(is_decoded)).writeStream.partitionBy("outcome")
    return start(writer.format("parquet").option("path", store), store, drain)


def read_landed(spark: SparkSession, store: str) -> DataFrame:
    """Read accepted and quarantined messages. The ``landed`` column is true for accepted ones."""
    messages = spark.read.schema(
        f"{MESSAGES_SCHEMA}, record array<string>, outcome string"
    ).parquet(store)
    is_accepted = (F.col("outcome") == ACCEPTED).alias("landed")
    return messages.select(
        "partition_id", "msg_offset", "sent_at", is_accepted, "record", "payload"
    )


def start_landing_documents(
    messages: DataFrame,
    collection: str,
    drain: bool = False,
    size: int = RECORDS_PER_DOCUMENT,
) -> StreamingQuery:
    """Write each batch to ``collection`` as documents of up to ``size`` consecutive messages.

    An undecodable message is stored as a null record at the same position.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        chunks = pack_into_chunks(batch, "partition_id", "msg_offset", "payload", size)
        documents = chunks.select(
            F.concat_ws("#", "partition_id", "chunk_no", F.lit(batch_id)).alias(
                "doc_id"
            ),
            F.transform("items", decode_payload).alias("results"),
        )
        add_documents(documents, collection, f"batch-{batch_id}")

    return start(messages.writeStream.foreachBatch(process_batch), collection, drain)


def start_printing(
    messages: DataFrame, store: str, drain: bool = False
) -> StreamingQuery:
    """Print each message with its decoded record as a JSON line, checkpointing to ``store``."""
    record = decode_payload(F.col("payload")).alias("record")
    writer = messages.select("partition_id", "msg_offset", record).writeStream
    return start(writer.foreachBatch(lambda batch, _: print_rows(batch)), store, drain)


def topic_land_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the backlog into a new landing store and return accepted and quarantined messages."""
    store = new_output_path(spark, "landed-messages")
    start_landing(
        read_message_stream(spark, data_dir), store, drain=True
    ).awaitTermination()
    return read_landed(spark, store).drop("payload")
