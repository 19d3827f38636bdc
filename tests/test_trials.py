"""Tests for trial analysis against spreadsheet reference values, and for trial job output."""

import csv

import pytest

from tests.compare import assert_same_rows
from wattmill.jobs.trials import import_trial_sheets, write_trial_report
from wattmill.plans.trials import (
    format_trial_logs,
    parse_trial_logs,
    with_normal_cdf,
    rank_settings,
)
from wattmill.schemas import TABLE_SCHEMAS
from wattmill.sources.tables import create_local_dataframe, read_table

# Measured runtimes in seconds, ten trials per (num_mappers, num_reducers) setting.
TIMES = {
    (10, 2): "12.45864966 12.89052174 12.98728372 13.42903555 13.98105597"
    " 12.50761841 12.42948975 12.05364425 12.51457819 11.51152005",
    (50, 5): "14.32387022 16.05776409 14.42591165 15.99585509 14.24448279"
    " 14.67107292 13.61595346 13.95875294 14.22942979 13.71305415",
    (100, 10): "16.66963508 17.79873275 16.94427595 16.89488659 18.23944909"
    " 17.42392717 17.88985402 18.20667177 17.00587997 17.45604322",
}

# Mean, sample standard deviation, p90, p95 and p99 of the runtimes for each setting.
EXPECTED_STATISTICS = {
    (10, 2): (12.67633973, 0.692732724, 13.48423759, 13.73264678, 13.93137413),
    (50, 5): (14.52361471, 0.853533787, 16.00204599, 16.02990504, 16.05219228),
    (100, 10): (17.45293556, 0.565844303, 18.2099495, 18.22469929, 18.23649913),
}

# Normal CDF value of each setting's first trial.
EXPECTED_FIRST_CDF = {
    (10, 2): 0.376666237,
    (50, 5): 0.407484493,
    (100, 10): 0.083132708,
}


@pytest.fixture
def trials(spark):
    rows = [
        (1, n, *setting, float(seconds))
        for setting, times in TIMES.items()
        for n, seconds in enumerate(times.split(), 1)
    ]
    return create_local_dataframe(spark, rows, TABLE_SCHEMAS["trials"])


def test_report_writes_statistics_as_csv_with_header(trials, tmp_path):
    write_trial_report(trials, f"{tmp_path}/report")
    lines_per_file = (path.read_text().splitlines() for path in tmp_path.rglob("*.csv"))
    rows = [row for lines in lines_per_file for row in csv.DictReader(lines)]
    assert len(rows) == len(EXPECTED_STATISTICS)
    for row in rows:
        expected = EXPECTED_STATISTICS[
            int(row["num_mappers"]), int(row["num_reducers"])
        ]
        actual = [
            float(row[name]) for name in ("mean_time", "sd_time", "p90", "p95", "p99")
        ]
        assert row["n_trials"] == "10"
        assert actual == pytest.approx(expected, abs=1e-8)


def test_computes_normal_cdf_per_setting(trials):
    first_trials = with_normal_cdf(trials).filter("iteration = 1").collect()
    assert {row[2:4]: row.cdf for row in first_trials} == pytest.approx(
        EXPECTED_FIRST_CDF, abs=1e-8
    )


def test_ranks_settings_fastest_first(trials):
    ranking = rank_settings(trials).orderBy("place").collect()
    assert [row.num_mappers for row in ranking] == [10, 50, 100]
    assert [row.slowdown for row in ranking] == pytest.approx(
        [1, 1.146, 1.377], abs=5e-4
    )


def test_trial_logs_round_trip_exactly(spark):
    valid_times = [12.458649660460651, 7.0, 0.0, -0.0, 1e-9, 5e-324, 1.7e308]
    invalid_times = [None, float("nan"), float("inf"), -1.0]
    rows = [
        (3, n, 10, 2, seconds)
        for n, seconds in enumerate(valid_times + invalid_times, 1)
    ]
    lines = format_trial_logs(
        create_local_dataframe(spark, rows, TABLE_SCHEMAS["trials"])
    )
    assert (
        lines.first().line
        == "Num_Mappers: 10 Num_Reducers: 2 Time_Elapsed: 12.458649660460651"
    )
    assert lines.count() == len(valid_times)
    parsed = parse_trial_logs(lines.withColumnRenamed("iteration", "line_no")).drop(
        "line_no"
    )
    assert sorted(parsed.collect()) == rows[: len(valid_times)]


def test_skipped_sheet_lines_are_counted_per_file(spark, odd_dir, tmp_path):
    imported = import_trial_sheets(
        read_table(spark, odd_dir, "trial_sheet_lines"), str(tmp_path)
    )
    assert_same_rows(imported.skipped, [("a.csv", 18), ("b.csv", 18), ("notes.csv", 1)])
