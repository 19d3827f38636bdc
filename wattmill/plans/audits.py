"""Data quality checks for missing messages and duplicate documents."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattmill.operators.groups import get_group_limit
from wattmill.operators.lookups import compute_lookup
from wattmill.session import materialize
from wattmill.sources.tables import read_raw_table, read_table


def find_missing_offsets(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges between each topic partition's first and last message.

    Offsets are sorted within blocks, and block boundaries are checked using one summary row per
    block, so a large topic partition is processed by many tasks.
    """
    offset = F.col("msg_offset")
    block = F.expr(f"msg_offset div {get_group_limit(messages)}").alias("block")
    offsets = messages.select("partition_id", block, offset)
    block_bounds = offsets.groupBy("partition_id", "block").agg(
        F.min(offset).alias("lowest"), F.max(offset).alias("msg_offset")
    )
    next_in_block = F.lead(offset).over(
        Window.partitionBy("partition_id", "block").orderBy(offset)
    )
    next_block_start = F.lead("lowest").over(
        Window.partitionBy("partition_id").orderBy("block")
    )
    offset_pairs = offsets.withColumn("next", next_in_block).unionByName(
        block_bounds.withColumn("next", next_block_start).drop("lowest")
    )
    gaps = offset_pairs.select(
        "partition_id",
        (offset + 1).alias("first_missing"),
        (F.col("next") - 1).alias("last_missing"),
        (F.col("next") - offset - 1).alias("n_missing"),
    )
    return gaps.filter(F.col("n_missing") > 0)


def find_duplicate_documents(documents: DataFrame) -> DataFrame:
    """Return duplicate documents, with the lowest ID sharing their records as ``original_id``.

    Documents are grouped by the SHA-256 digest of their records. Documents without records cannot
    cause double counting and are excluded.
    """
    digests = materialize(
        documents.filter(F.array_size("results") > 0).select(
            "doc_id",
            F.array_size("results").alias("n_records"),
            F.sha2(F.to_json("results"), 256).alias("digest"),
        )
    )
    digest_counts = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original_id"), F.count("*").alias("n_copies")
    )
    repeated = compute_lookup(digest_counts.filter(F.col("n_copies") > 1))
    duplicates = digests.join(repeated.table, "digest").filter(
        F.col("doc_id") != F.col("original_id")
    )
    return duplicates.select("doc_id", "original_id", "n_copies", "n_records")


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset gaps in each topic partition."""
    return find_missing_offsets(read_table(spark, data_dir, "topic_messages"))


def docs_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reading documents duplicated under a new ID, which are double-counted in averages."""
    return find_duplicate_documents(read_raw_table(spark, data_dir, "reading_docs"))
