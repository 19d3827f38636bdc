"""Upsert new and corrected readings from the topic into a versioned readings table.

Merges are copy-on-write: only files that contain an updated id are rewritten. Inserted readings go
to new files, and all other files are left untouched.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.operators.groups import first_per_group
from wattmill.operators.lookups import measure_lookup
from wattmill.operators.partitioning import repartition_by_keys
from wattmill.plans.decoding import (
    validate_messages,
    is_valid,
    rejected_messages,
    valid_readings,
    drop_valid_payloads,
)
from wattmill.schemas import READING_FIELDS
from wattmill.session import new_output_path, materialize, stage
from wattmill.sinks.runs import save_run
from wattmill.sinks.versioned import VersionedTable
from wattmill.sources.tables import read_raw_table, read_table


def create_reading_store(readings: DataFrame, store: str) -> None:
    """Create the versioned table from typed readings."""
    table = VersionedTable(readings.sparkSession, store)
    if table.exists:
        raise FileExistsError(f"there already is a reading table at {store}")
    table.commit(_with_audit_columns(readings, "kept", table))


def upsert_messages(messages: DataFrame, store: str, quarantine: str) -> None:
    """Upsert the latest message for each id, and append invalid messages to ``quarantine``.

    The latest reading replaces every stored row with the same id. The merge is atomic, and
    rerunning it leaves the readings unchanged.
    """
    table = VersionedTable(messages.sparkSession, store)
    latest_messages = stage(
        _deduplicate_messages(drop_valid_payloads(validate_messages(messages)))
    )
    save_run(rejected_messages(latest_messages), quarantine)

    source = valid_readings(latest_messages)
    matches = materialize(_find_files_for_ids(table.read(), source))
    files_to_rewrite = [
        name for (name,) in matches.select("file_name").distinct().collect()
    ]
    matched_ids = measure_lookup(matches.select("id")).table
    unchanged = table.read(files_to_rewrite).join(matched_ids, "id", "left_anti")
    updated = _with_audit_columns(
        source.join(matched_ids, "id", "left_semi"), "updated", table
    )
    inserted = _with_audit_columns(
        source.join(matched_ids, "id", "left_anti"), "inserted", table
    )
    table.commit(
        unchanged.unionByName(updated).unionByName(inserted), replacing=files_to_rewrite
    )


def read_stored_readings(spark: SparkSession, store: str) -> DataFrame:
    """Return the stored readings with the latest merge's ``action``: inserted, updated or kept."""
    table = VersionedTable(spark, store)
    action = F.when(F.col("written_in") == table.version, F.col("action")).otherwise(
        "kept"
    )
    return table.read().select(*READING_FIELDS, action.alias("action"))


def _deduplicate_messages(validated: DataFrame) -> DataFrame:
    """Keep the latest valid message for each id by send time, and every invalid message."""
    invalid_message_key = F.when(
        ~is_valid(), F.struct("partition_id", "msg_offset", "sent_at")
    )
    latest_first = [F.desc(name) for name in ("sent_at", "partition_id", "msg_offset")]
    keyed = validated.withColumn("own_group", invalid_message_key)
    return first_per_group(keyed, ["id", "own_group"], latest_first, 1).select(
        validated.columns
    )


def _find_files_for_ids(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return the distinct (``id``, ``file_name``) pairs in ``target`` whose id is in ``source``."""
    # Ids increase over time, so the range filter lets the scan skip most historical data.
    min_id, max_id = source.agg(F.min("id"), F.max("id")).first()
    candidates = target.filter(F.col("id").between(min_id, max_id)).select(
        "id", "_metadata.file_name"
    )
    source_ids = measure_lookup(source.select("id"))
    if source_ids.is_small:
        return candidates.join(source_ids.table, "id", "left_semi").distinct()
    # Deduplicate before the shuffle join to avoid skew from heavily duplicated ids.
    n_rows = candidates.count() + source_ids.n_rows
    id_file_pairs = repartition_by_keys(
        candidates, ["id", "file_name"], n_rows
    ).distinct()
    unique_ids = repartition_by_keys(source_ids.rows, ["id"], n_rows).hint(
        "shuffle_hash"
    )
    return repartition_by_keys(id_file_pairs, ["id"], n_rows).join(unique_ids, "id")


def _with_audit_columns(
    readings: DataFrame, action: str, table: VersionedTable
) -> DataFrame:
    commit_version = F.lit(table.version + 1).alias("written_in")
    return readings.select(
        *READING_FIELDS, F.lit(action).alias("action"), commit_version
    )


def readings_upsert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the readings table, upsert the topic's messages into it, and return the merged table."""
    base_dir = new_output_path(spark, "merged-readings")
    store = f"{base_dir}/readings"
    create_reading_store(read_table(spark, data_dir, "readings"), store)
    upsert_messages(
        read_raw_table(spark, data_dir, "topic_messages"),
        store,
        f"{base_dir}/quarantine",
    )
    return read_stored_readings(spark, store)
