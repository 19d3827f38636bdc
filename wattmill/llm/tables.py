"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wattmill.sources.parallelism import ensure_parallelism
from wattmill.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text`` and any additional columns."""
    return _read_repartitioned(spark, table_path(data_dir, "documents"), "doc_id")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages: ``page_id``, ``url`` and ``html``."""
    return _read_repartitioned(spark, table_path(data_dir, "pages"), "page_id")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 0/1 ``quality`` (1 is good) and ``toxic`` labels for a subset of ``doc_id``."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def _read_repartitioned(spark: SparkSession, path: str, key: str) -> DataFrame:
    return ensure_parallelism(spark.read.parquet(path), path, key)
