"""Tests for the table export, upsert and backfill jobs."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows
from tests.faults import stop_before
from tests.odd_tables import EPOCH, MIDNIGHT
from wattmill.jobs import backfill, upsert
from wattmill.jobs.exports import export_sorted_csv, read_sorted_csv, write_cleaned
from wattmill.jobs.words import split_into_lines, write_word_counts
from wattmill.plans.readings import deduplicate_by_id
from wattmill.schemas import (
    MESSAGES_SCHEMA,
    READING_FIELDS,
    READINGS_SCHEMA,
    TABLE_SCHEMAS,
)
from wattmill.sinks import versioned
from wattmill.sources.tables import create_local_dataframe, read_table
from wattmill.sql import get_equivalent_sql


def test_export_writes_one_sorted_headerless_csv_per_file_no(spark, tmp_path):
    values = [None, float("nan"), float("inf"), 0.1, float("-inf")]
    readings = create_local_dataframe(
        spark, [(1, 2, value, 3, 4, 5, 6) for value in values], READINGS_SCHEMA
    )
    export_sorted_csv(readings, f"{tmp_path}/csv", rows_per_file=3)
    assert [
        (path.parent.name, path.read_text()) for path in sorted(tmp_path.rglob("*.csv"))
    ] == [
        ("file_no=1", "1,2,-Infinity,3,4,5,6\n1,2,0.1,3,4,5,6\n1,2,Infinity,3,4,5,6\n"),
        ("file_no=2", "1,2,NaN,3,4,5,6\n1,2,,3,4,5,6\n"),
    ]


def test_export_is_correct_after_task_retries(
    spark, as_if_huge, configure, odd_dir, tmp_path
):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("task lost for the test")

    readings = read_table(spark, odd_dir, "readings").repartition(3, "id")
    export_sorted_csv(
        readings.mapInArrow(fail_on_first_attempt, READINGS_SCHEMA),
        f"{tmp_path}/csv",
        150,
    )
    configure("spark.sql.files.maxPartitionBytes", 2_000)
    expected_sql = get_equivalent_sql("readings_export_sorted_csv").replace(
        "1000000", "150"
    )
    assert_matches_sql(
        read_sorted_csv(spark, f"{tmp_path}/csv", 150), expected_sql, odd_dir
    )


def test_deduplication_is_idempotent(spark, odd_dir):
    deduped_df = deduplicate_by_id(read_table(spark, odd_dir, "readings")).select(
        READING_FIELDS
    )
    assert_same_rows(
        deduplicate_by_id(deduped_df), deduped_df.select("*", F.lit(1), F.lit(False))
    )


def test_cleaning_quarantines_invalid_readings_with_reason(spark, tmp_path):
    valid = (0, MIDNIGHT, 0.0, 1, 0, 0, 0)
    invalid = {
        "unknown_property": (1, MIDNIGHT, None, 7, 0, 0, 0),
        "no_value": (2, MIDNIGHT, None, 0, 0, 0, 0),
        "non_finite": (3, MIDNIGHT, float("-inf"), 1, 0, 0, 0),
        "negative": (4, MIDNIGHT, -1.0, 1, 0, 0, 0),
        "unset_clock": (5, 60, 1.0, 1, 0, 0, 0),
    }
    readings = create_local_dataframe(
        spark, [valid, *invalid.values()] * 2, READINGS_SCHEMA
    )
    assert write_cleaned(readings, f"{tmp_path}/clean").collect() == [valid]
    quarantined = spark.read.parquet(f"{tmp_path}/clean/outcome=quarantined")
    assert_same_rows(
        quarantined, [(*reading, reason) for reason, reading in invalid.items()]
    )


def test_upsert_is_atomic_and_idempotent(spark, odd_dir, tmp_path):
    store = f"{tmp_path}/readings"
    quarantine_path = f"{tmp_path}/bad"
    readings = read_table(spark, odd_dir, "readings")
    messages = read_table(spark, odd_dir, "topic_messages")
    upsert.create_reading_store(readings, store)
    with pytest.raises(FileExistsError):
        upsert.create_reading_store(readings, store)

    with stop_before(versioned, "publish_note"):
        upsert.upsert_messages(messages, store, quarantine_path)
    assert_same_rows(upsert.read_stored_readings(spark, store).drop("action"), readings)

    upsert.upsert_messages(messages, store, quarantine_path)
    merged = upsert.read_stored_readings(spark, store)
    assert_matches_sql(merged, get_equivalent_sql("readings_upsert_messages"), odd_dir)
    assert (
        not spark.read.parquet(quarantine_path)
        .filter("reason = 'undecodable'")
        .isEmpty()
    )

    upsert.upsert_messages(messages, store, quarantine_path)
    merged_twice = upsert.read_stored_readings(spark, store)
    assert_same_rows(merged_twice.drop("action"), merged.drop("action"))


def test_upsert_rewrites_only_files_with_updated_ids(spark, tmp_path):
    store = f"{tmp_path}/readings"
    readings = create_local_dataframe(
        spark, [(n, 0, 1.0, 1, 0, 0, 0) for n in range(4)], READINGS_SCHEMA
    )
    upsert.create_reading_store(readings.repartitionByRange(2, "id"), store)

    def upsert_reading(reading_id):
        """Upsert one reading and return the number of data files replaced."""
        old_files = upsert.read_stored_readings(spark, store).inputFiles()
        message = (0, 0, EPOCH, f"[{reading_id},0,2,1,0,0,0]".encode())
        upsert.upsert_messages(
            create_local_dataframe(spark, [message], MESSAGES_SCHEMA),
            store,
            f"{tmp_path}/bad",
        )
        return len(
            set(old_files) - set(upsert.read_stored_readings(spark, store).inputFiles())
        )

    assert [upsert_reading(9), upsert_reading(0), upsert_reading(3)] == [0, 1, 1]
    assert_same_rows(
        upsert.read_stored_readings(spark, store).select("id", "value", "action"),
        [
            (3, 2.0, "updated"),
            *((n, 1.0 + (n in (0, 9)), "kept") for n in (0, 1, 2, 9)),
        ],
    )


def test_backfill_rewrites_only_partitions_with_new_readings(spark, tmp_path):
    def make_record(reading_id, day):
        return f"{reading_id},{day * 86_400},40,1,0,0,0".split(",")

    store = str(tmp_path)
    readings = create_local_dataframe(
        spark, [(n, n * 86_400, 10.0, 1, 0, 0, 0) for n in (0, 1, 2)], READINGS_SCHEMA
    )
    records = [
        make_record(1, day=1),
        make_record(8, day=2),
        make_record(8, day=2),
        make_record(9, day=-1),
    ]
    archive = create_local_dataframe(
        spark, [("a", records)], TABLE_SCHEMAS["reading_docs"]
    )
    with pytest.raises(FileNotFoundError):
        backfill.backfill_daily_averages(readings, archive, store)
    backfill.store_daily_averages(readings, store)
    old_files = set(backfill.read_daily_averages(spark, store).inputFiles())

    for _ in range(2):
        backfill.backfill_daily_averages(readings, archive, store)
        stored = backfill.read_daily_averages(spark, store)
        assert_same_rows(
            stored.select(F.unix_date("day"), "n_readings", "load", "rewritten"),
            [
                (-1, 1, 40.0, True),
                (0, 1, 10.0, False),
                (1, 1, 10.0, False),
                (2, 3, 30.0, True),
            ],
        )
        retained_partitions = {
            path.split("/")[-2] for path in old_files & set(stored.inputFiles())
        }
        assert retained_partitions == {"part=1970-01-01", "part=1970-01-02"}


def test_writes_one_word_count_per_line(spark, tmp_path):
    documents = create_local_dataframe(
        spark, [(1, "a  b\r\na\n")], TABLE_SCHEMAS["documents"]
    )
    write_word_counts(split_into_lines(documents), f"{tmp_path}/counts")
    assert_same_rows(
        spark.read.text(f"{tmp_path}/counts"), [("a: 2",), (": 1",), ("b: 1",)]
    )
