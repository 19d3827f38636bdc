"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory.
Every stage except the last preserves the input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.llm.corpus import rewrite_texts
from wattmill.llm.jaccard_join import drop_near_duplicates
from wattmill.llm.line_dedup import drop_repeated_lines
from wattmill.llm.packing import pack_documents
from wattmill.llm.queries import summarise_packed_chunks, severity_model
from wattmill.llm.runtime import store
from wattmill.llm.suffix_dedup import remove_repeated_passages
from wattmill.llm.tables import read_documents
from wattmill.llm.toxicity import drop_toxic

# A passage of more than 50 words exceeds this size unless its words average under four letters.
MIN_PASSAGE_BYTES = 250


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``; see ``drop_toxic``.

    Rows are scored independently, regardless of ID. Null and empty texts get the lowest severity.
    """
    return drop_toxic(docs, severity_model(spark, sf_dir))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents; see ``drop_repeated_lines``.

    A line found in three or more documents is kept only in the last one. No rows are dropped,
    even if their text becomes empty. Null texts stay null, and duplicate rows count once.
    """
    return _update_char_count(rewrite_texts(docs, drop_repeated_lines))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row in each near-duplicate cluster; see ``find_jaccard_clusters``.

    Null and empty texts form one cluster, and duplicate rows collapse to one. Null IDs sort last.
    """
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of long duplicate passages; see ``remove_repeated_passages``.

    No rows are dropped, even if their text becomes empty. Null texts stay null. Duplicate rows
    match each other, so all copies are emptied.
    """
    deduped_df = rewrite_texts(
        docs, lambda df: remove_repeated_passages(df, MIN_PASSAGE_BYTES)
    )
    return _update_char_count(deduped_df)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed segment, with its token ``ids``; see ``pack_documents``.

    Every row is packed, regardless of ID. A null or empty text yields a single end-of-text token.
    """
    return summarise_packed_chunks(pack_documents(docs), "ids")


PIPELINE_STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("jaccard_join", without_near_duplicates),
    ("suffix_dedup", without_repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materialising each stage as Parquet.

    Long texts are processed in full, extra columns may have any name, and an empty table produces
    no segments.
    """
    df = read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        df = store(stage(spark, df, sf_dir))
    return df


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` if the column exists."""
    dtype = dict(docs.dtypes).get("n_chars")
    return docs.withColumn("n_chars", F.length("text").cast(dtype)) if dtype else docs
