"""Queries that run each operator over a data directory with its production settings.

Where an operator outputs texts or token ids, the query reports their digests, so that two runs can
be compared without storing two copies of the corpus.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.llm.arrays import to_binary_array, flatten_lists
from wattmill.llm.bpe import decode_documents, encode_documents
from wattmill.llm.corpus import text_or_empty
from wattmill.llm.exact_dedup import find_exact_duplicate_groups
from wattmill.llm.html_extraction import extract_main_text
from wattmill.llm.jaccard_join import find_jaccard_clusters
from wattmill.llm.line_dedup import drop_repeated_lines
from wattmill.llm.packing import pack_documents
from wattmill.llm.quality import fit_line_model, classify_quality, weak_line_labels
from wattmill.llm.suffix_dedup import remove_repeated_passages
from wattmill.llm.tables import read_documents, read_labels, read_pages
from wattmill.llm.toxicity import SeverityModel, fit_severity_model, grade_severity


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped from each document for occurring in at least three documents."""
    deduplicated = drop_repeated_lines(read_documents(spark, data_dir))
    digest = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(read_pages(spark, data_dir))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the 1,024-token training sequences."""
    return summarise_packed_chunks(pack_documents(read_documents(spark, data_dir)))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document's toxicity as 0 (harmless), 1 (mild) or 2 (severe)."""
    docs = read_documents(spark, data_dir)
    graded = grade_severity(docs, severity_model(spark, data_dir))
    return graded.select("doc_id", "toxic", "expected_severity", "grade")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    decoded = decode_documents(encode_documents(read_documents(spark, data_dir)))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(_to_little_endian_bytes(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at Jaccard threshold 0.8 on word 5-grams."""
    return find_jaccard_clusters(read_documents(spark, data_dir))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy retained by exact deduplication."""
    groups = find_exact_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumnRenamed("digest", "text_sha256")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics and whether it passes the quality filter."""
    docs = read_documents(spark, data_dir)
    model = fit_line_model(weak_line_labels(docs, read_labels(spark, data_dir)))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_columns = ["base_failed", "kept", "content_share"]
    return classify_quality(docs, model).select(
        "doc_id", *count_columns, *quality_columns
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate passages of at least 400 bytes."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir))
    zero = F.lit(0).cast("bigint")
    n_removed = F.aggregate(
        "spans", zero, lambda total, span: total + span["end"] - span["start"]
    )
    return deduplicated.select(
        "doc_id",
        (F.length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Fit a three-grade model. Labels are binary, so the more toxic half of positives is severe."""
    docs = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir)
    return fit_severity_model(docs, labels, "toxic", top_grades=2)


def summarise_packed_chunks(segments: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each packed segment's position, cost and token id checksum, plus ``extra_columns``."""
    checksum = F.crc32(_to_little_endian_bytes(F.col("ids"))).alias("ids_crc32")
    doc_columns = ["doc_id", "start", "length", checksum, "doc_tokens"]
    return segments.select(
        *doc_columns, "sequence_id", "offset", "cost", *extra_columns
    )


def _to_little_endian_bytes(ids: Column) -> Column:
    @F.arrow_udf("binary")
    def serialize_ids(id_lists: pa.Array) -> pa.Array:
        values, offsets = flatten_lists(id_lists)
        return to_binary_array(values.astype("<u4"), 4 * offsets).cast(pa.binary())

    return serialize_ids(ids)
