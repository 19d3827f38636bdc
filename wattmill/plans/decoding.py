"""Parse raw sources into typed readings using shared validation rules.

The ``validate_*`` functions flag invalid rows instead of dropping them. They add the raw
``record``, the seven typed fields, and a ``reason`` that is null for a valid record and otherwise
one of the constants below.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.functions.arrays import evaluate_once
from wattmill.functions.csv_text import csv_fields
from wattmill.functions.json_text import json_array_fields, json_object_members
from wattmill.functions.records import decode_payload, parse_reading_fields
from wattmill.operators.projection import with_columns_once
from wattmill.schemas import READING_FIELDS

UNDECODABLE = "undecodable"
NO_RESULTS = "no_results"
TOO_SHORT = "too_short"
BAD_FIELD = "bad_field"

# Consumers key a document's entries by index ("0", "1", ...); other members are metadata.
_ENTRY_NAME_PATTERN = r"\A(?:0|[1-9]\d{0,8})\z"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate each CSV ``line``."""
    return _validate_records(
        lines.withColumn("record", csv_fields(F.col("line"))), F.lit(None)
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode and validate each message's ``payload``. Also supports streaming DataFrames."""
    decoded = messages.withColumn("record", decode_payload(F.col("payload")))
    return _validate_records(decoded, F.when(F.isnull("record"), UNDECODABLE))


def validate_documents(documents: DataFrame) -> DataFrame:
    """Explode and validate each document's records, with ``doc_id`` and a zero-based ``pos``.

    Empty results produce no rows. Null results produce one row at position -1, whose record holds
    the document's raw text if the source preserved it in ``unread``.
    """
    raw_text = (
        F.col("unread") if "unread" in documents.columns else F.lit(None).cast("string")
    )
    placeholder = F.array(F.when(raw_text.isNotNull(), F.array(raw_text)))
    records = (
        documents.withColumn("no_results", F.isnull("results"))
        .withColumn("results", F.coalesce("results", placeholder))
        .select("doc_id", "no_results", F.posexplode("results").alias("pos", "record"))
        .withColumn("pos", F.when(F.col("no_results"), -1).otherwise(F.col("pos")))
        .drop("no_results")
    )
    return _validate_records(records, F.when(F.col("pos") < 0, NO_RESULTS))


def validate_landed(landed: DataFrame) -> DataFrame:
    """Validate every array-valued member of each document's ``body``, regardless of its key.

    A body that is not a JSON object is treated as a document with null results.
    """
    members = json_object_members(F.col("body"))
    arrays = F.array_compact(
        F.transform(members, lambda member: json_array_fields(member["text"]))
    )
    return validate_documents(with_columns_once(landed, {"results": arrays}))


def is_valid() -> Column:
    """Return a predicate that is true for rows that passed validation."""
    return F.col("reason").isNull()


def valid_readings(checked: DataFrame, *lineage_cols: str) -> DataFrame:
    """Select ``lineage_cols`` followed by the typed reading fields from the valid rows."""
    return checked.filter(is_valid()).select(*lineage_cols, *READING_FIELDS)


def rejected_messages(checked: DataFrame) -> DataFrame:
    """Return the invalid messages with their raw payloads and rejection reasons."""
    message_cols = ["partition_id", "msg_offset", "sent_at", "payload"]
    return checked.filter(~is_valid()).select(*message_cols, "reason", "bad_field")


def drop_valid_payloads(checked: DataFrame) -> DataFrame:
    """Drop ``record`` and null out valid payloads, which the typed fields make redundant."""
    return checked.drop("record").withColumn(
        "payload", F.when(~is_valid(), F.col("payload"))
    )


def numbered_entries(members: Column) -> Column:
    """Return the ``number`` and ``text`` of members with numeric keys, sorted by number.

    For duplicate keys, only the last occurrence is kept.
    """

    def is_entry(member: Column) -> Column:
        return member["name"].rlike(_ENTRY_NAME_PATTERN)

    def to_sortable(member: Column, index: Column) -> Column:
        number = member["name"].cast("int")
        text = member["text"]
        return F.struct(
            number.alias("number"), (-index).alias("age"), text.alias("text")
        )

    def deduplicate(sorted_entries: Column) -> Column:
        def is_first_for_key(entry: Column, index: Column) -> Column:
            return ~entry["number"].eqNullSafe(
                F.get(sorted_entries, index - 1)["number"]
            )

        unique_entries = F.filter(sorted_entries, is_first_for_key)
        return F.transform(unique_entries, lambda entry: entry.dropFields("age"))

    return evaluate_once(
        F.sort_array(F.transform(F.filter(members, is_entry), to_sortable)), deduplicate
    )


def unpack_landed(landed: DataFrame) -> DataFrame:
    """Parse each index-to-record ``body`` into ``results``, which is null for a malformed body.

    Non-array entries are dropped and counted in ``n_dropped``.
    """
    entries = numbered_entries(json_object_members(F.col("body")))
    records = F.transform(entries, lambda entry: json_array_fields(entry["text"]))
    return (
        with_columns_once(landed, {"entries": records})
        .withColumn("results", F.array_compact("entries"))
        .withColumn("n_dropped", F.array_size("entries") - F.array_size("results"))
        .drop("entries")
    )


def _validate_records(df: DataFrame, upstream_reason: Column) -> DataFrame:
    """Add typed fields, ``reason`` and ``bad_field`` (a complete record's first invalid field)."""
    record = F.col("record")
    parsed = with_columns_once(df, parse_reading_fields(record))
    is_complete = F.array_size(record) >= len(READING_FIELDS)
    first_bad_field = F.coalesce(
        *(F.when(F.isnull(name), name) for name in READING_FIELDS)
    )
    reason = F.coalesce(
        upstream_reason,
        F.when(record.isNull() | ~is_complete, TOO_SHORT).when(
            first_bad_field.isNotNull(), BAD_FIELD
        ),
    )
    return parsed.withColumns(
        {"reason": reason, "bad_field": F.when(is_complete, first_bad_field)}
    )
