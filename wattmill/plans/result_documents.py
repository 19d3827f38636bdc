"""Parse JSON result documents in which each numeric key maps to one plug's averages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.functions.json_text import (
    json_object_members,
    decode_json_strings,
    get_last_member,
)
from wattmill.operators.projection import with_columns_once
from wattmill.plans.decoding import BAD_FIELD, UNDECODABLE, numbered_entries
from wattmill.schemas import MEASURES, PLUG_KEYS

NO_OBJECT = "no_object"

_NON_FINITE = ("NaN", "Infinity", "-Infinity")


def validate_result_documents(documents: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per entry, with ``doc_id``, ``rev``, ``idx`` and typed values.

    A valid entry has 64-bit integer plug keys and means that are numeric, null, absent, or the
    strings NaN, Infinity or -Infinity. Invalid entries, and bodies that are not strict JSON
    objects, get a ``reason`` and keep their raw ``text``. Other columns pass through.
    """
    passthrough_cols = [
        name for name in documents.columns if name not in ("body", "doc_id")
    ]
    members = F.col("members")
    id_and_rev = decode_json_strings(
        F.array(get_last_member(members, "_id"), get_last_member(members, "_rev"))
    )
    parsed_docs = with_columns_once(
        documents, {"members": json_object_members(F.col("body"))}
    )
    with_metadata = with_columns_once(
        parsed_docs,
        {"names": id_and_rev, "body": F.when(members.isNull(), F.col("body"))},
    )
    fallback = F.struct(
        F.lit(None).cast("int").alias("number"), F.col("body").alias("text")
    )
    entries = with_metadata.select(
        *passthrough_cols,
        "names",
        F.inline(F.coalesce(numbered_entries(members), F.array(fallback))),
    )

    fields = [*PLUG_KEYS, *MEASURES]
    parsed_entries = with_columns_once(
        entries, {"members": json_object_members(F.col("text"))}
    )
    extracted = with_columns_once(
        parsed_entries, {name: get_last_member(members, name) for name in fields}
    )
    id_exprs = {f"typed_{name}": _parse_integer(F.col(name)) for name in PLUG_KEYS}
    mean_exprs = {f"typed_{name}": _parse_mean(F.col(name)) for name in MEASURES}
    typed = with_columns_once(extracted, id_exprs | mean_exprs)

    def get_name_if_invalid(name: str) -> Column:
        must_parse = F.lit(True) if name in PLUG_KEYS else F.col(name) != "null"
        return F.when(must_parse & F.isnull(f"typed_{name}"), name)

    bad_field = F.when(
        members.isNotNull(), F.coalesce(*map(get_name_if_invalid, fields))
    )
    reason = (
        F.when(F.isnull("number"), UNDECODABLE)
        .when(members.isNull(), NO_OBJECT)
        .when(bad_field.isNotNull(), BAD_FIELD)
    )
    return typed.select(
        *passthrough_cols,
        F.col("names")[0].alias("doc_id"),
        F.col("names")[1].alias("rev"),
        F.col("number").cast("bigint").alias("idx"),
        *(F.col(f"typed_{name}").alias(name) for name in fields),
        reason.alias("reason"),
        bad_field.alias("bad_field"),
        F.when(reason.isNotNull(), F.col("text")).alias("text"),
    )


def _parse_integer(text: Column) -> Column:
    return F.when(text.rlike(r"\A-?\d+\z"), text.try_cast("bigint"))


def _parse_mean(text: Column) -> Column:
    decoded = decode_json_strings(F.array(text))[0]
    return (
        F.when(text.rlike(r"\A[-\d]"), text)
        .when(decoded.isin(*_NON_FINITE), decoded)
        .cast("double")
    )
