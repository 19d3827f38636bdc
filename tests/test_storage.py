"""Tests for sources, sinks and shared storage."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.faults import InjectedFailure, stop_before
from wattmill.files import publish_note, atomic_write_if_absent, read_text_file
from wattmill.session import new_output_path, materialize, get_shared_root, stage
from wattmill.sinks import versioned
from wattmill.sinks.console import iter_dicts, print_rows
from wattmill.sinks.runs import list_runs, read_run, save_run
from wattmill.sinks.tables import write_table
from wattmill.sources.documents import open_collection, read_bodies, read_documents
from wattmill.sources.parallelism import ensure_parallelism
from wattmill.sources.tables import create_local_dataframe
from wattmill.sources.text import read_numbered_lines


def make_stub_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_output_paths_are_unique_and_under_checkpoint_dir():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_output_path(cluster_session, "x").startswith(
        "hdfs:///shared/wattmill/x-"
    )
    assert new_output_path(cluster_session, "x") != new_output_path(
        cluster_session, "x"
    )


def test_shared_root_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_shared_root(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_stub_session("yarn", {}))


@pytest.mark.parametrize("keep", [materialize, stage])
def test_persisted_rows_are_read_from_shared_storage_not_source(spark, tmp_path, keep):
    source = tmp_path / "source.txt"
    shared_root = Path(get_shared_root(spark))
    source.write_text("a\n")
    files_before = set(shared_root.rglob("part-*"))
    persisted_df = keep(spark.read.text(str(source)))
    source.write_text("b\n")
    assert persisted_df.collect() == [("a",)]
    assert set(shared_root.rglob("part-*")) - files_before


def test_lines_are_numbered_across_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 700)
    configure("spark.sql.files.openCostInBytes", 1)
    lines = [f"line {n}" * (n % 4) for n in range(900)]
    (tmp_path / "a.csv").write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    numbered_df = read_numbered_lines(spark, str(tmp_path))
    assert_same_rows(
        numbered_df.withColumn("file_name", F.substring_index("file_name", "/", -1)),
        [(name, *line) for name in ("a.csv", "b.csv.gz") for line in enumerate(lines)],
    )


def test_line_limit_stages_only_first_lines(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 50)
    (tmp_path / "a.csv").write_text("".join(f"line {n}\n" for n in range(100)))
    head_df = read_numbered_lines(spark, str(tmp_path), cap=12)
    assert_same_rows(head_df.drop("file_name"), [(n, f"line {n}") for n in range(12)])
    assert spark.read.parquet(*head_df.inputFiles()).count() == 12


def test_document_readers_preserve_number_formatting(spark, tmp_path):
    lines = [
        '{"_id": "a", "results": [[1, 2.50, "x", null]]}',
        '{"_id": "_design/x", "views": {}}',
    ]
    (tmp_path / "documents.json").write_text("\n".join(lines))
    expected = [("a", [["1", "2.50", "x", None]]), ("_design/x", None)]
    assert_same_rows(read_documents(spark, str(tmp_path)).drop("unread"), expected)
    assert_same_rows(read_bodies(spark, str(tmp_path)), zip(["a", "_design/x"], lines))


def test_malformed_documents_are_retained_with_ids(spark, tmp_path):
    # The malformed documents are synthetic.
    lines = [
        '{"results": [["1"]]}',
        '{"_id": "a", "results": "none"}',
        "not json",
        '{"res',
    ]
    lines += [
        "{'_id': 'b', 'results': [['1']]}",
        '{"_id":"c","results":[["1"],]}',
        "[]",
    ]
    (tmp_path / "documents.json").write_text("\n".join(lines))
    documents = {
        row.doc_id: row[1:] for row in read_documents(spark, str(tmp_path)).collect()
    }
    assert list(documents.values()) == [
        ([["1"]], None),
        *((None, line) for line in lines[1:]),
    ]
    assert "a" in documents and None not in documents


def test_open_collection_creates_missing_collection(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_documents(spark, f"{tmp_path}/new")
    assert open_collection(spark, f"{tmp_path}/new").collect() == []
    (tmp_path / "new" / "documents.json").write_text('{"_id": "a", "results": []}')
    assert open_collection(spark, f"{tmp_path}/new").collect() == [("a", [], None)]


@pytest.mark.parametrize(("groups_per_core", "is_spread"), [(0, True), (4, False)])
def test_repartitions_only_tables_with_few_row_groups(
    spark, tmp_path, groups_per_core, is_spread
):
    n_cores = spark.sparkContext.defaultParallelism
    path = f"{tmp_path}/table.parquet"
    table = pa.table({"id": np.arange(n_cores << 19)})
    group_size = len(table) // max(1, groups_per_core * n_cores)
    pq.write_table(
        table, path, row_group_size=group_size, compression="none", use_dictionary=False
    )
    df = spark.read.parquet(path)
    assert (ensure_parallelism(df, path, "id") is not df) == (is_spread and n_cores > 1)


def test_console_sink_outputs_dicts_and_json(spark, capsys):
    df = create_local_dataframe(spark, [(1, None)], "plug_id int, work double")
    assert list(iter_dicts(df)) == [{"plug_id": 1, "work": None}]
    print_rows(df)
    assert capsys.readouterr().out == '{"plug_id":1,"work":null}\n'


def test_write_table_fails_if_path_exists(spark, tmp_path):
    write_table(spark.range(2), f"{tmp_path}/table")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(3), f"{tmp_path}/table")


def test_publish_note_does_not_overwrite_existing_file(spark, tmp_path):
    assert publish_note(spark, f"{tmp_path}/new/note", "küche")
    assert not publish_note(spark, f"{tmp_path}/new/note", "other")
    assert read_text_file(spark, f"{tmp_path}/new/note") == "küche"


def test_runs_are_appended_atomically_and_never_overwritten(spark, tmp_path):
    store = f"{tmp_path}/store"
    assert list_runs(spark, store) == []

    def write_then_fail(path):
        spark.range(50).write.parquet(path)
        raise InjectedFailure

    with pytest.raises(InjectedFailure):
        atomic_write_if_absent(spark, f"{store}/run_id=broken", write_then_fail)
    first_run = save_run(spark.range(2), store)
    second_run = save_run(spark.range(3), store)
    assert save_run(spark.range(9), store, first_run.run_id).rows.count() == 2
    assert list_runs(spark, store) == [first_run.run_id, second_run.run_id]
    assert read_run(spark, store, second_run.run_id).count() == 3
    assert spark.read.parquet(store).count() == 5
    with pytest.raises(ValueError):
        save_run(spark.range(1), store, "../outside")


def test_commit_replaces_specified_files(spark, tmp_path):
    table = versioned.VersionedTable(spark, str(tmp_path))
    table.commit(spark.range(4, numPartitions=2))
    first_file = table.read().filter("id = 0").select("_metadata.file_name").first()
    table.commit(spark.range(8, 10), replacing=first_file)
    reopened = versioned.VersionedTable(spark, str(tmp_path))
    assert_same_rows(reopened.read(), [(2,), (3,), (8,), (9,)])


class TestPartitionedTable:
    @pytest.fixture
    def open_table(self, spark, tmp_path):
        return lambda: versioned.PartitionedTable(spark, str(tmp_path), F.col("day"))

    @pytest.fixture
    def rows(self, spark):
        return lambda *pairs: create_local_dataframe(spark, pairs, "day int, n int")

    def test_commit_overwrites_only_affected_partitions(self, open_table, rows):
        with pytest.raises(FileNotFoundError):
            open_table().read()
        open_table().commit(rows((1, 1), (1, 2), (2, 3)))
        open_table().commit(rows((1, 4), (-3, 5)))
        assert_same_rows(open_table().read(), [(1, 4), (2, 3), (-3, 5)])
        assert_same_rows(open_table().read(["part=2", "part=9"]), [(2, 3)])

    def test_merge_is_idempotent_on_replay(self, open_table, rows):
        for version in (0, 0, 1, 1, 0):
            open_table().merge(
                rows((1, version)), lambda old, new: old.union(new), version
            )
        assert_same_rows(open_table().read(), [(1, 0), (1, 1)])

    def test_failure_before_commit_leaves_table_unchanged(self, open_table, rows):
        open_table().commit(rows((1, 1)))
        with stop_before(versioned, "publish_note"):
            open_table().commit(rows((1, 2)))
        assert_same_rows(open_table().read(), [(1, 1)])

    def test_rejects_concurrent_writer(self, open_table, rows):
        first_writer = open_table()
        second_writer = open_table()
        first_writer.commit(rows((1, 1)))
        with pytest.raises(FileExistsError):
            second_writer.commit(rows((1, 2)))

    def test_writer_deletes_only_own_expired_files(
        self, open_table, rows, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(versioned, "KEPT_VERSIONS", 2)
        open_table().commit(rows((1, 0)))
        previous_run_paths = set(tmp_path.rglob("*"))
        table = open_table()
        for pair in [(2, 0), (1, 1), (1, 2), (1, 3), (1, 4)]:
            table.commit(rows(pair))
        assert previous_run_paths <= set(tmp_path.rglob("*"))
        assert len(list(tmp_path.glob("data-*"))) == 4
        assert_same_rows(open_table().read(), [(1, 4), (2, 0)])
