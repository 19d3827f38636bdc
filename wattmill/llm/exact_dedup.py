"""Exact document deduplication that handles heavily skewed duplicate groups.

Duplicates are aggregated in three stages: within each task, per salted digest, and across salts.
Every stage compares full texts and digests only partition the data, so a hash collision cannot
cause a false match.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmill.llm.arrays import to_list_array, lengths_to_offsets
from wattmill.llm.corpus import KEY_TYPE, select_one_row_per_key, select_keyed_texts
from wattmill.llm.runtime import prepare_executors, store
from wattmill.operators.salting import salted_join

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}+|[\x09-\x0D]"


def sha256_hex(text: Column) -> Column:
    """Return the SHA-256 digest of a text's UTF-8 bytes as lowercase hexadecimal."""
    return F.sha2(text, 256)


def find_exact_duplicate_groups(
    docs: DataFrame,
    n_salts: int = 1024,
    digest: Callable[[Column], Column] = sha256_hex,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each input row.

    Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space.
    Exactly one row per group is kept: the one with the smallest id, even if that row is duplicated.

    Null text is treated as empty, and long text is compared in full. Null ids sort last. Duplicate
    rows all count toward ``group_size``. Other columns are ignored, regardless of name. Empty input
    gives an empty result.
    """
    groups = _assign_duplicate_groups(docs, n_salts, digest)
    id_columns = [F.col("doc.id").alias("doc_id"), F.col("winner.id").alias("keep_id")]
    return groups.select(*id_columns, "group_size", "kept", "digest")


def drop_exact_duplicates(docs: DataFrame, n_salts: int = 1024) -> DataFrame:
    """Return the rows that ``find_exact_duplicate_groups`` keeps, with all columns unchanged."""
    return select_one_row_per_key(
        docs, _assign_duplicate_groups(docs, n_salts, sha256_hex).filter("kept")
    )


def _assign_duplicate_groups(
    docs: DataFrame, n_salts: int, digest: Callable[[Column], Column]
) -> DataFrame:
    """Group duplicate rows. A row with a unique digest is its own group and skips aggregation."""
    prepare_executors(docs.sparkSession)
    texts = select_keyed_texts(docs)
    normalized = F.regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " ")
    digests = store(texts.select("doc", digest(normalized).alias("digest")))
    sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
    repeated = store(sizes.filter("group_size > 1"))
    with_sizes = store(
        salted_join(digests, repeated, ["digest"], "doc", "left", sizes=repeated)
    )

    candidate_keys = (
        with_sizes.filter("group_size > 1").select("doc", "digest").distinct()
    )
    salt = F.spark_partition_id() % n_salts
    candidates = texts.join(candidate_keys.hint("shuffle_hash"), "doc")
    duplicates = _aggregate_duplicates(
        candidates.select(
            "doc", "digest", normalized.alias("content"), salt.alias("salt")
        )
    )

    singletons = with_sizes.filter("group_size is null").withColumns(
        {"winner": F.col("doc"), "group_size": F.lit(1), "kept": F.lit(True)}
    )
    return duplicates.unionByName(singletons)


def _aggregate_duplicates(df: DataFrame) -> DataFrame:
    schema = f"digest string, salt int, content string, members array<{KEY_TYPE}>"
    local = df.mapInArrow(_preaggregate_batches, schema).withColumn(
        "members", F.sort_array("members")
    )
    local = local.withColumns(
        {"winner": F.col("members")[0], "group_size": F.size("members")}
    )

    salted = _merge(local, ["digest", "salt", "content"])
    salted = store(
        salted.withColumn("content", F.when(F.col("leads"), F.col("content")))
    )

    first_per_salt = salted.filter("leads").withColumn("salt_winner", F.col("winner"))
    global_groups = _merge(first_per_salt, ["digest", "content"]).select(
        "salt",
        "salt_winner",
        "winner",
        "group_size",
        F.col("leads").alias("salt_leads"),
    )
    batch_groups = salted.withColumnRenamed("winner", "salt_winner").drop(
        "content", "group_size"
    )
    members = batch_groups.join(global_groups, ["salt", "salt_winner"]).select(
        "*", F.posexplode("members").alias("place", "doc")
    )
    is_canonical = F.col("salt_leads") & F.col("leads") & (F.col("place") == 0)
    return members.select(
        "doc", "digest", "winner", "group_size", is_canonical.alias("kept")
    )


def _preaggregate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch by text, collecting each text's document keys into ``members``."""
    for batch in batches:
        codes = batch["content"].dictionary_encode().indices.to_numpy()
        order = np.argsort(codes)
        offsets = lengths_to_offsets(np.bincount(codes))
        distinct = batch.select(["digest", "salt", "content"]).take(order[offsets[:-1]])
        yield distinct.append_column(
            "members", to_list_array(batch["doc"].take(order), offsets)
        )


def _merge(groups: DataFrame, keys: list[str]) -> DataFrame:
    """Set the minimum ``winner`` and total ``group_size`` on all groups with the same keys.

    ``leads`` flags the one row per key that supplied the minimum.
    """
    rank_window = Window.partitionBy(keys).orderBy("winner")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return groups.withColumns(
        {
            "leads": F.row_number().over(rank_window) == 1,
            "winner": F.first("winner").over(full_window),
            "group_size": F.sum("group_size").over(full_window),
        }
    )
