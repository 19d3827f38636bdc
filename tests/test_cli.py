"""End-to-end tests that run sequences of CLI commands against real files."""

import json

import pytest

from wattmill.cli import build_parser, main
from wattmill.commands import COMMANDS
from wattmill.sources.tables import table_path

CSV = "id,timestamp\r\n1,100,2.0,0,7,0,0\r\n2,100,4.0,1,7,0,0\r\n3,160,8.0,1,7,0,0\r\n"
PLUG = {"house_id": 0, "household_id": 0, "plug_id": 7}
AVERAGES = PLUG | {"work": 2, "load": 6}


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command and returns its stdout lines.

    ``@name`` in the command expands to a path under ``tmp_path``.
    """
    (tmp_path / "input.csv").write_bytes(CSV.encode())

    def run_command(command_line):
        main(command_line.replace("@", f"{tmp_path}/").split())
        return capsys.readouterr().out.splitlines()

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    def read_sorted_rows(name, *columns):
        return sorted(
            spark.read.parquet(f"{tmp_path}/{name}").select(*columns).collect()
        )

    return read_sorted_rows


def parse_json_lines(lines):
    return [json.loads(line) for line in lines]


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.__name__)
def test_command_help_includes_docstring_summary(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.splitlines()[0] in capsys.readouterr().out


def test_conf_option_sets_spark_session_config(spark, configure, run):
    configure("spark.sql.shuffle.partitions", 8)
    run("--conf spark.sql.shuffle.partitions=3 runs @results")
    assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    with pytest.raises(SystemExit, match="2"):
        run("--conf nonsense runs @results")


def test_batch_pipeline_from_csv_to_saved_runs(run, stored):
    run("load @input.csv @documents --size 3")
    with pytest.raises(SystemExit, match="invalid records: 1"):
        run("average @documents @results --strict")
    run("mark-complete @documents")
    run("average @documents @results --run-id all --wait 0")
    assert run("average @documents @results --run-id capped --cap 2") == [
        "saved run capped"
    ]
    assert run("runs @results") == ["all", "capped"]
    assert stored("results-quarantine", "run_id", "pos") == [("all", 0), ("capped", 0)]
    assert parse_json_lines(run("compare @results capped all")) == [
        PLUG | {"status": "both", "load_before": 8, "load_after": 6, "load_ratio": 0.75}
    ]

    run("rejects @documents @rejects")
    assert stored("rejects", "reason") == [("too_short",)]
    with pytest.raises(SystemExit, match="expected settings"):
        run("sweep @documents @trials @results --settings 2x0")
    run("sweep @documents @trials @results --settings 2x1,3x2 --n-trials 1")
    assert stored("trials", "num_mappers", "num_reducers") == [(2, 1), (3, 2)]


def test_malformed_record_is_quarantined_without_rejecting_its_document(
    run, stored, tmp_path
):
    # The malformed documents are synthetic.
    records = [
        [1, 9, 2, 0, 7, 0, 0],
        "oops",
        [2, 9, 6, 1, 7, 0, 0],
        [3, 9, "1,5 W", 1, 7, 0, 0],
    ]
    lines = [
        json.dumps({"_id": "a", "results": records}),
        "{'_id': 'b', 'results': []}",
    ]
    (tmp_path / "documents.json").write_text("\n".join(lines))
    run("average @documents.json @results --run-id first")
    assert stored("results", "n_readings", "work", "load") == [(2, 2.0, 6.0)]
    assert stored("results-quarantine", "pos", "record")[:2] == [
        (-1, lines[1:]),
        (1, ['"oops"']),
    ]

    assert run("repair @results-quarantine @released") == ["released 1 records"]
    assert [
        row["value"]
        for row in parse_json_lines(run("show repaired-readings @released"))
    ] == [1.5]
    run("export-run @results first @exported")
    assert parse_json_lines(run("show result-documents @exported")) == [
        AVERAGES | {"idx": 0}
    ]
    run("import-results @exported @imported")
    assert stored("imported", "doc_id", "load", "outcome") == [
        ("first#0", 6.0, "accepted")
    ]


def test_fold_command_reads_only_new_files(run, tmp_path, caplog):
    run("load @input.csv @documents --size 3")
    run("fold @documents @folded")
    assert "batch 0: 2 new documents" in caplog.messages
    assert parse_json_lines(run("show folded-averages @folded")) == [
        AVERAGES | {"n_work": 1, "n_load": 2}
    ]

    # Change the document IDs in the processed files so they would count as new if reread.
    for path in (tmp_path / "documents").rglob("*.json"):
        path.write_text(path.read_text().replace("input.csv", "other.csv"))
    (tmp_path / "more.csv").write_bytes(CSV.encode())
    run("load @more.csv @documents")
    run("fold @documents @folded")
    assert parse_json_lines(run("show folded-averages @folded")) == [
        AVERAGES | {"n_work": 2, "n_load": 4}
    ]


def test_trained_model_forecasts_later_hour(run, stored, odd_dir):
    readings_path = table_path(odd_dir, "readings")
    run(f"forecast {readings_path} @trained")
    run(f"predict {readings_path} @trained/model 1710032400 @next")
    assert stored("trained/forecasts", "hour_start")
    assert set(stored("next", "hour_start")) == {(1710032400,)}


def test_streaming_pipeline_from_csv_through_topic(run):
    run("publish @input.csv @topic")
    run("stream plug-averages @topic @live --drain")
    assert parse_json_lines(run("show plug-averages @live")) == [
        AVERAGES | {"n_readings": 3}
    ]
    assert run("stream console @topic @joined-late --drain --position latest") == []
    with pytest.raises(SystemExit, match="expected earliest"):
        run("stream console @topic @nowhere --drain --position 7")
    messages = parse_json_lines(run("stream console @topic @printed --drain"))
    assert sorted(",".join(message["record"]) for message in messages) == sorted(
        CSV.split()
    )

    landed_entries = parse_json_lines(run("land-first @topic @landed --count 2"))
    assert [entry["record"] for entry in landed_entries] == [
        line.split(",") for line in CSV.split()[:2]
    ]
    run("convert @landed @documents @unreadable")
    run("flatten @documents @readings")
    run("store-readings @readings @table")
    run("upsert @topic @table @invalid")
    actions = {
        row["id"]: row["action"]
        for row in parse_json_lines(run("show readings @table"))
    }
    assert actions == {1: "updated", 2: "inserted", 3: "inserted"}

    run("decode @topic @decoded")
    run("alert @topic @decoded/outcome=accepted @alerts --drain")
    assert run("show alerts @alerts") == []


def test_chain_is_idempotent_and_its_documents_support_backfill(run, stored, empty_dir):
    assert run("chain @input.csv @work @results") == run(
        "chain @no-longer-read @work @results"
    )
    assert stored("results", "n_readings", "work", "load") == [(3, 2.0, 6.0)]
    empty_readings_path = table_path(empty_dir, "readings")
    run(f"store-daily {empty_readings_path} @daily")
    run(f"backfill {empty_readings_path} @work/documents @daily")
    assert parse_json_lines(run("show daily-averages @daily")) == [
        AVERAGES | {"day": "1970-01-01", "n_readings": 3, "rewritten": True}
    ]


def test_imports_trials_from_logs_and_sheets(run, stored, tmp_path):
    log = "starting\njob - Num_Mappers: 10 Num_Reducers: 2 Time_Elapsed: 1.5\n"
    sheet = "\N{BYTE ORDER MARK}Num_Mappers,Num_Reducers\r\n50,5,2.5,1,,x\r\n,,,\r\n"
    (tmp_path / "run.log").write_bytes(log.encode())
    (tmp_path / "sheet.csv").write_bytes(sheet.encode())
    run("import-logs @run.log @logged")
    assert stored("logged", "line_no", "iteration", "time_elapsed") == [(1, 1, 1.5)]
    assert [
        row["n_skipped"]
        for row in parse_json_lines(run("import-sheets @sheet.csv @sheets"))
    ] == [2]
    run("trial-report @sheets/trials @report")
    [report_path] = (tmp_path / "report").glob("*.csv")
    assert report_path.read_text().splitlines()[1] == "50,5,1,2.5,,2.5,2.5,2.5"
    assert [
        row["predicted_time"]
        for row in parse_json_lines(run("runtime-model @logged @model"))
    ] == [1.5]


@pytest.mark.parametrize(
    "line",
    [
        "average-measure work {readings} @out",
        "export-json {readings} @out",
        "export-csv {readings} @out --rows-per-file 1000",
        "deduplicate {readings} @out",
        "clean {readings} @out",
        "anomalies {readings} @out --threshold 5",
        "cluster {readings} @out --n-clusters 2",
        "word-count @input.csv @out",
        "query plug_averages {data_dir} --output @out",
    ],
)
def test_single_output_commands_write_non_empty_output(run, odd_dir, tmp_path, line):
    run(line.format(data_dir=odd_dir, readings=table_path(odd_dir, "readings")))
    assert any(path.stat().st_size for path in (tmp_path / "out").rglob("part-*"))


def test_query_prints_json_lines(run, empty_dir):
    assert parse_json_lines(run(f"query approx_distinct_counts {empty_dir}")) == [
        {"period": "all", "n_readings": 0, "approx_plugs": 0, "approx_ids": 0}
    ]
