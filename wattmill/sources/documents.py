"""Read document collections: directories of JSON Lines files, one document per line.

If a document's ``_id`` is missing or cannot be parsed, its content hash is used as the ID.
"""

import logging

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wattmill.files import create_directory, exists
from wattmill.functions.arrays import evaluate_once
from wattmill.functions.json_text import (
    STRICT_JSON_OPTIONS,
    STRING_PATTERN,
    json_array_elements,
    json_array_fields,
    json_object_members,
    decode_json_strings,
    get_last_member,
)
from wattmill.operators.projection import with_columns_once

log = logging.getLogger(__name__)

# A typical document has only an ID and records of strings, which Spark parses losslessly.
_PLAIN_RECORD_PATTERN = rf"\[(?:{STRING_PATTERN}[, ]*+)*+\]"
_PLAIN_DOCUMENT_PATTERN = rf'\A\{{"_id": ?{STRING_PATTERN}, ?"results": ?\[(?:(?:{_PLAIN_RECORD_PATTERN}|null)[, ]*+)*+\]\}}\z'


def read_documents(spark: SparkSession, collection: str) -> DataFrame:
    """Read the ``doc_id`` and ``results`` of every reading document, ignoring other fields.

    Each element of ``results`` is decoded independently; a non-array element becomes a record with
    its JSON text as the only field. A line that is not a strict JSON object with a ``results``
    array gets null results, and its raw text is preserved in ``unread``.
    """
    return _load_documents(spark.read, collection)


def stream_documents(spark: SparkSession, collection: str) -> DataFrame:
    """Read the collection's documents as a stream, processing each new file once."""
    return _load_documents(spark.readStream, collection)


def open_collection(spark: SparkSession, collection: str) -> DataFrame:
    """Read a collection with ``read_documents``, creating an empty one if it does not exist."""
    if not exists(spark, collection):
        create_directory(spark, collection)
        log.warning("created the empty collection %s", collection)
    return read_documents(spark, collection)


def read_bodies(spark: SparkSession, collection: str) -> DataFrame:
    """Read the ``doc_id`` and unparsed ``body`` of every document."""
    body = F.col("value")
    doc_id = F.coalesce(F.get_json_object(body, "$._id"), F.sha2(body, 256))
    lines_df = spark.read.text(collection, recursiveFileLookup=True)
    return lines_df.select(doc_id.alias("doc_id"), body.alias("body"))


def _load_documents(
    reader: DataFrameReader | DataStreamReader, collection: str
) -> DataFrame:
    line = F.col("value")
    results = F.col("document.results")
    lines_df = reader.text(collection, recursiveFileLookup=True).filter(
        F.trim(line) != ""
    )
    parsed_df = with_columns_once(
        lines_df,
        {
            "document": F.coalesce(
                _parse_plain_document(line), _parse_irregular_document(line)
            )
        },
    )
    return parsed_df.select(
        F.coalesce("document._id", F.sha2(line, 256)).alias("doc_id"),
        results,
        F.when(results.isNull(), line).alias("unread"),
    )


def _parse_plain_document(line: Column) -> Column:
    options = STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "flaw"}
    parsed = F.from_json(
        line, "_id string, results array<array<string>>, flaw string", options
    )

    def null_if_corrupt(document: Column) -> Column:
        return F.when(document["flaw"].isNull(), document.dropFields("flaw"))

    return F.when(
        line.rlike(_PLAIN_DOCUMENT_PATTERN), evaluate_once(parsed, null_if_corrupt)
    )


def _parse_irregular_document(line: Column) -> Column:
    def parse_record(element: Column) -> Column:
        return F.coalesce(
            json_array_fields(element), F.when(element != "null", F.array(element))
        )

    def build_document(members: Column) -> Column:
        raw_id = F.nullif(get_last_member(members, "_id"), F.lit("null"))
        doc_id = F.coalesce(decode_json_strings(F.array(raw_id))[0], raw_id)
        results = F.transform(
            json_array_elements(get_last_member(members, "results")), parse_record
        )
        return F.struct(doc_id.alias("_id"), results.alias("results"))

    return evaluate_once(json_object_members(line), build_document)
