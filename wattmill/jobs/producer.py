"""Ingest CSV files of readings: publish their lines as messages, or load them as documents.

Nothing is validated at ingestion. Headers, empty lines and malformed rows pass through unchanged
and are validated downstream.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.files import glob_paths, atomic_write_if_absent
from wattmill.functions.csv_text import csv_fields
from wattmill.functions.records import encode_payload
from wattmill.operators.groups import first_per_group_wide
from wattmill.operators.lookups import measure_lookup
from wattmill.operators.numbering import number_within
from wattmill.plans.documents import RECORDS_PER_DOCUMENT, pack_into_chunks
from wattmill.session import new_output_path
from wattmill.sinks.documents import write_documents
from wattmill.sinks.runs import new_run_id
from wattmill.sinks.topic import publish_messages
from wattmill.sources.documents import read_documents
from wattmill.sources.tables import read_raw_table, read_table

DEFAULT_LINE_LIMIT = 1_001

# Each load writes a manifest of source files next to its documents. Document readers ignore it.
_LOADED_FILES = "_loaded_files"


def index_lines(lines: DataFrame) -> DataFrame:
    """Add ``idx``, a contiguous zero-based line index per file, even if line numbers have gaps."""
    if _has_gaps(lines):
        return number_within(lines, ["file_name"], "line_no", "idx")
    return lines.withColumn("idx", F.col("line_no"))


def take_first_lines(lines: DataFrame, cap: int) -> DataFrame:
    """Return each file's first ``cap`` lines with ``idx``, without shuffling the other lines' text."""
    if _has_gaps(lines):
        head = first_per_group_wide(lines, "file_name", "line_no", cap)
        return head.withColumn("idx", F.col("place").cast("bigint") - 1).drop("place")
    return lines.filter(F.col("line_no") < cap).withColumn("idx", F.col("line_no"))


def publish_lines(
    lines: DataFrame,
    topic: str,
    cap: int | None = None,
    publication: str | None = None,
    acks: str = "all",
) -> None:
    """Publish each line, or the first ``cap`` of each file, as a JSON array of its fields.

    Messages are keyed by file name. Blocks until every message has been written.
    """
    if cap is None:
        selected_lines = lines.withColumn("idx", F.col("line_no"))
    else:
        head = take_first_lines(lines, cap)
        selected_lines = head.repartition("file_name").sortWithinPartitions(
            "file_name", "idx"
        )
    messages = selected_lines.select(
        F.col("file_name").alias("key"),
        F.col("idx").alias("sequence_no"),
        encode_payload(csv_fields(F.col("line"))).alias("payload"),
        "line_no",
    )
    publish_messages(messages, topic, publication, acks, in_order=cap is not None)


def load_documents(
    lines: DataFrame, collection: str, size: int = RECORDS_PER_DOCUMENT
) -> None:
    """Load each file into the collection as documents of ``size`` records, skipping loaded files.

    Document ids have the form ``<file_name>#<chunk_no>``. The collection is created if it does not
    exist, and all documents are written atomically.
    """
    spark = lines.sparkSession
    # Directories that start with an underscore belong to incomplete loads.
    if manifest_paths := glob_paths(
        spark, f"{collection}/[^_]*/{_LOADED_FILES}/*.parquet"
    ):
        loaded_files = measure_lookup(
            spark.read.schema("file_name string").parquet(*manifest_paths)
        )
        lines = lines.join(loaded_files.table, "file_name", "left_anti")
        if lines.isEmpty():
            return
    # Raw lines are smaller than arrays of fields, so split them after the shuffle.
    documents = pack_into_chunks(
        index_lines(lines), "file_name", "idx", "line", size
    ).select(
        F.concat_ws("#", "file_name", "chunk_no").alias("doc_id"),
        F.transform("items", csv_fields).alias("results"),
    )

    def write_with_manifest(output_path: str) -> None:
        write_documents(documents, output_path)
        lines.select("file_name").distinct().write.parquet(
            f"{output_path}/{_LOADED_FILES}"
        )

    atomic_write_if_absent(spark, f"{collection}/{new_run_id()}", write_with_manifest)


def csv_publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all CSV lines to a new topic directory, and return the stored messages."""
    lines = read_raw_table(spark, data_dir, "reading_csv_lines")
    return _publish_and_read_back(lines, cap=None).drop("idx")


def csv_publish_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the first 1,001 lines of each CSV file, and return the stored messages."""
    lines = read_table(spark, data_dir, "reading_csv_lines")
    published = _publish_and_read_back(lines, DEFAULT_LINE_LIMIT)
    return published.withColumn("idx", F.col("idx").cast("int"))


def csv_load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into a new document collection, and return the stored documents."""
    collection = new_output_path(spark, "reading-documents")
    load_documents(read_table(spark, data_dir, "reading_csv_lines"), collection)
    return read_documents(spark, collection).select(
        F.regexp_replace("doc_id", r"#\d+\z", "").alias("file_name"),
        F.substring_index("doc_id", "#", -1).cast("bigint").alias("chunk_no"),
        "doc_id",
        F.array_size("results").alias("n_records"),
        "results",
    )


def _has_gaps(lines: DataFrame) -> bool:
    gaps_by_file = lines.groupBy("file_name").agg(
        ((F.min("line_no") != 0) | (F.max("line_no") != F.count("*") - 1)).alias(
            "has_gaps"
        )
    )
    return not gaps_by_file.filter("has_gaps").isEmpty()


def _publish_and_read_back(lines: DataFrame, cap: int | None) -> DataFrame:
    spark = lines.sparkSession
    topic = new_output_path(spark, "topic")
    publish_lines(lines, topic, cap)
    reader = spark.read.schema(
        "key string, msg_offset bigint, line_no bigint, payload binary"
    )
    message = F.col("payload").cast("string")
    return reader.parquet(topic, recursiveFileLookup=True).select(
        F.col("key").alias("file_name"),
        F.col("msg_offset").alias("idx"),
        "line_no",
        F.from_json(message, "array<string>").alias("fields"),
        message.alias("message"),
    )
