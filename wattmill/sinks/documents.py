"""Append to a document collection: a directory of JSON Lines files, one subdirectory per batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.files import atomic_write_if_absent
from wattmill.operators.groups import collect_in_order


def write_documents(documents: DataFrame, path: str) -> None:
    """Write ``doc_id`` and ``results`` as JSON documents with the keys ``_id`` and ``results``."""
    documents.select(F.col("doc_id").alias("_id"), "results").write.json(path)


def add_documents(documents: DataFrame, collection: str, batch_name: str) -> None:
    """Atomically append a batch of reading documents, unless ``batch_name`` already exists."""
    atomic_write_if_absent(
        documents.sparkSession,
        f"{collection}/{batch_name}",
        lambda staging_dir: write_documents(documents, staging_dir),
    )


def numbered_members(index_col: str, value_json: Column) -> Column:
    """Aggregate a group of bounded size into the JSON members ``"0":...,"1":...`` in index order."""
    member = F.concat(
        F.lit('"'), F.col(index_col).cast("string"), F.lit('":'), value_json
    )
    return F.array_join(collect_in_order(member, index_col), ",")
