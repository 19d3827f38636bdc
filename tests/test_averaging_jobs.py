"""Tests for all variants of the averaging job and the data they persist."""

import json
import logging
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.faults import stop_before
from wattmill.jobs import incremental
from wattmill.jobs.results import export_json, export_run, read_result_documents
from wattmill.jobs.sweep import partitioned_readings, sweep_parallelism
from wattmill.plans.averages import (
    average_across_sources,
    average_over_plugs,
    average_per_plug,
)
from wattmill.plans.decoding import validate_documents, valid_readings
from wattmill.schemas import TABLE_SCHEMAS
from wattmill.sinks import versioned
from wattmill.sources.tables import create_local_dataframe, read_table, table_path

LINES = [
    "1,1377986401,68.451,1,11,0,0",
    "2,1377986401,19.1,0,11,0,0",
    "3,1377986402,0.1,1,11,0,0",
    "4,1377986402,5.0,1,0,0,0",
    "5,1377986403,7.0,7,1,0,0",
]
RECORDS = [line.split(",") for line in LINES]


def documents(spark, *rows):
    return create_local_dataframe(spark, rows, TABLE_SCHEMAS["reading_docs"])


def test_averages_use_float32_input_values(spark):
    averages_df = average_per_plug(
        valid_readings(validate_documents(documents(spark, ("a", RECORDS))))
    )
    assert sorted(averages_df.collect()) == [
        (0, 0, 0, None, 5.0),
        (0, 0, 1, None, None),
        (0, 0, 11, 19.100000381469727, 34.27549820020795),
    ]
    assert average_over_plugs(averages_df).first()[:3] == (
        3,
        19.100000381469727,
        19.637749100103974,
    )


def test_rejects_are_counted_per_source(spark):
    reformatted_duplicate = ["+04", *RECORDS[3][1:]]
    averages_df, reject_counts = average_across_sources(
        {
            "clean": validate_documents(documents(spark, ("a", RECORDS[3:4]))),
            "flawed": validate_documents(
                documents(spark, ("a", [reformatted_duplicate, [], []]))
            ),
        }
    )
    assert averages_df.collect() == [(0, 0, 0, 1, None, 5.0)]
    assert reject_counts == {"clean": 0, "flawed": 2}


def test_incremental_merge_counts_documents_exactly_once_despite_failures(
    spark, any_limits, odd_dir, tmp_path
):
    store_path = str(tmp_path)
    docs_df = read_table(spark, odd_dir, "reading_docs")

    def select_batch(*doc_ids):
        return docs_df.filter(F.col("doc_id").isin(*doc_ids))

    def merge_batch(batch_df):
        return incremental.IncrementalAveragesWriter(spark, store_path).fold(batch_df)

    assert merge_batch(select_batch("a").union(select_batch("a"))) == 1
    for commit in (1, 2):
        with stop_before(versioned, "publish_note", commit):
            merge_batch(select_batch("a", "B"))
    assert merge_batch(select_batch("a", "big")) == 1
    assert merge_batch(docs_df) == docs_df.count() - 2
    assert merge_batch(select_batch("a", "B", "big")) == 0

    averages_df = incremental.read_folded_averages(spark, store_path).drop(
        "n_work", "n_load"
    )
    assert_same_rows(
        averages_df, average_per_plug(valid_readings(validate_documents(docs_df)))
    )


def test_incremental_merge_rewrites_only_affected_files_and_prunes_versions(
    spark, configure, tmp_path
):
    configure("spark.sql.shuffle.partitions", 1)
    writer = incremental.IncrementalAveragesWriter(spark, str(tmp_path))
    records = [["1", "1", "2", "0", "0", "0", str(house)] for house in range(64)]
    writer.fold(documents(spark, ("fleet", records)))
    initial_files = set(writer.read().inputFiles())
    for batch_id in range(1, 30):
        assert (
            writer.fold(
                documents(spark, (str(batch_id), records[:1]), ("fleet", records))
            )
            == 1
        )

    assert sorted(row.n_work for row in writer.read().collect()) == [1] * 63 + [30]
    assert (
        len(initial_files) == 8
        and len(initial_files - set(writer.read().inputFiles())) == 1
    )
    for table in ("totals", "seen"):
        assert (
            len(list(tmp_path.glob(f"{table}/data-*"))) <= versioned.KEPT_VERSIONS + 4
        )
    assert (
        len(versioned.VersionedTable(spark, f"{tmp_path}/seen").read().inputFiles())
        <= 5
    )


def test_json_export_writes_ordered_chunks(spark, any_limits, tmp_path):
    averages_df = create_local_dataframe(
        spark,
        [(2, 0, 0, 0.1, -inf), (1, 5, 0, None, nan), (1, -5, 0, inf, 1e-300)],
        "house_id bigint, household_id bigint, plug_id bigint, work double, load double",
    )
    sorted_rows = [
        (1, -5, 0, "Infinity", 1e-300),
        (1, 5, 0, None, "NaN"),
        (2, 0, 0, 0.1, "-Infinity"),
    ]
    expected = [dict(zip(averages_df.columns, row)) for row in sorted_rows]

    def read_chunks(form):
        paths = sorted(tmp_path.glob(f"run_id=*/form={form}/part-*"))
        return [
            json.loads(line) for path in paths for line in path.read_text().splitlines()
        ]

    indexed_rows = sorted(
        export_json(averages_df, str(tmp_path), rows_per_piece=2).collect()
    )
    assert [(row.idx, json.loads(row.row_json)) for row in indexed_rows] == list(
        enumerate(expected)
    )
    assert read_chunks("array") == [expected[:2], expected[2:]]
    assert read_chunks("document") == [
        {"0": expected[0], "1": expected[1]},
        {"2": expected[2]},
    ]
    round_trip_df = read_result_documents(spark, f"{tmp_path}/run_id=*/form=document")
    assert_same_rows(round_trip_df, [row[:-1] for row in indexed_rows])
    export_json(averages_df, str(tmp_path))
    assert read_chunks("array") == [expected[:2], expected[2:], expected]


def test_result_document_reader_ignores_metadata_fields(spark, tmp_path):
    row = {"house_id": 1, "household_id": 2, "plug_id": 3, "work": 0.1, "load": None}
    (tmp_path / "dump.json").write_text(
        json.dumps({"_id": "a", "_rev": "1-b", "7": row})
    )
    assert read_result_documents(spark, str(tmp_path)).collect() == [(7, *row.values())]


def test_sweep_logs_and_saves_every_trial(spark, tmp_path, caplog):
    docs_df = documents(spark, ("a", [*RECORDS, ["6", "1", "inf", "0", "0", "0", "0"]]))
    output_paths = f"{tmp_path}/trials", f"{tmp_path}/results"
    with caplog.at_level(logging.INFO, "wattmill"):
        trials = sorted(
            sweep_parallelism(docs_df, *output_paths, [(3, 2), (5, 4)], 2).collect()
        )

    assert [trial[:3] for trial in trials] == [
        (1, 3, 2),
        (2, 3, 2),
        (3, 5, 4),
        (4, 5, 4),
    ]
    for trial, line in zip(trials, caplog.messages, strict=True):
        assert trial.time_elapsed > 0
        assert trial[4:] == pytest.approx((3, 19.100000381469727, 39.27549820020795))
        assert line == "Num_Mappers: {} Num_Reducers: {} Time_Elapsed: {}".format(
            *trial[1:4]
        )
    assert spark.read.parquet(output_paths[1]).count() == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_trial_uses_configured_partition_counts(spark, odd_dir):
    with partitioned_readings(
        spark, table_path(odd_dir, "readings"), 11, 3
    ) as readings_df:
        assert readings_df.rdd.getNumPartitions() == 11
        assert average_per_plug(readings_df).rdd.getNumPartitions() == 3
