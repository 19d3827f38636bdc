"""Document-level operations on readings: chunking, counting and capping records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.operators.groups import collect_in_order
from wattmill.operators.numbering import running_totals
from wattmill.plans.averages import average_per_plug_with_count
from wattmill.plans.decoding import validate_documents, valid_readings
from wattmill.session import materialize
from wattmill.sources.tables import read_raw_table, read_table

RECORDS_PER_DOCUMENT = 1_000
DEFAULT_RECORD_CAP = 10_000


def pack_into_chunks(
    df: DataFrame, source_col: str, position_col: str, item: Column | str, size: int
) -> DataFrame:
    """Collect each source's ``items`` into ordered arrays, ``size`` positions per ``chunk_no``."""
    if size < 1:
        raise ValueError(f"a document must hold at least one record, not {size}")
    chunk_no = F.expr(f"{position_col} div {size}").alias("chunk_no")
    return df.groupBy(source_col, chunk_no).agg(
        collect_in_order(item, position_col).alias("items")
    )


def cap_records(
    documents: DataFrame, max_records: int = DEFAULT_RECORD_CAP
) -> DataFrame:
    """Keep the first ``max_records`` records of each document, valid or not."""
    return documents.withColumn("results", F.slice("results", 1, max_records))


def count_records(documents: DataFrame) -> DataFrame:
    """Return each document's index, record count and running total in ``doc_id`` order."""
    n_records = F.coalesce(F.array_size("results"), F.lit(0)).cast("bigint")
    # Sorting samples its input first, so materialize the counts to avoid a second full scan.
    counts = materialize(documents.select("doc_id", n_records.alias("n_records")))
    increments = {"n_docs": F.lit(1), "running_total": F.col("n_records")}
    totals = running_totals(counts, ["doc_id"], increments)
    doc_idx = (F.col("n_docs") - 1).alias("doc_idx")
    return totals.select("doc_id", doc_idx, "n_records", "running_total")


def docs_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the record count per reading document and the running total across documents."""
    return count_records(read_table(spark, data_dir, "reading_docs"))


def docs_head_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-plug averages using only the first 10,000 records of each document."""
    capped = cap_records(read_raw_table(spark, data_dir, "reading_docs"))
    return average_per_plug_with_count(valid_readings(validate_documents(capped)))
