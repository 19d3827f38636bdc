"""Boundary-condition tests for the reports. All expected values are calculated by hand."""

from datetime import date
from itertools import count
from math import inf, nan
from statistics import NormalDist

import pytest

from tests.compare import assert_same_rows
from tests.odd_tables import EPOCH, MIDNIGHT, write_tables
from wattmill.catalog import QUERIES
from wattmill.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from wattmill.schemas import LOAD, WORK

# The start of Sunday, 10 March 2024.
T = MIDNIGHT


@pytest.fixture
def run(spark, tmp_path):
    data_dirs = (tmp_path / str(index) for index in count())
    return lambda query_name, **tables: QUERIES[query_name](
        spark, write_tables(next(data_dirs), tables)
    )


def make_reading(
    offset_seconds, value=1.0, plug=0, household=0, house=0, kind=LOAD, number=0
):
    return number, T + offset_seconds, value, kind, plug, household, house


def test_interval_of_exactly_two_hours_is_not_a_gap(run):
    rows = [
        make_reading(0),
        make_reading(7_200, None, kind=9),
        make_reading(14_401),
        make_reading(14_401),
    ]
    rows += [make_reading(7_201, plug=1), make_reading(7_200, plug=2)]
    assert_same_rows(
        run("plug_reporting_gaps", readings=rows),
        [(0, 0, plug, T + 7_200, T + 14_401, 7_201, plug == 2) for plug in (0, 2)],
    )


def test_valid_timestamp_from_any_plug_ends_house_outage(run):
    rows = [
        make_reading(-T),
        make_reading(0),
        make_reading(7_200, plug=1),
        make_reading(14_400),
        make_reading(21_601),
    ]
    outages_df = run("house_outages", readings=[*rows, make_reading(14_401, house=1)])
    assert outages_df.collect() == [(0, T + 14_400, T + 21_601, 7_201, False)]


def test_active_periods_span_midnight_and_end_at_ten_watts_or_reporting_gap(run):
    watts_by_offset = {-7_200: 20, 0: 40, 1: 10, 2: 10.5, 7_203: 30}
    rows = [
        *(make_reading(*point) for point in watts_by_offset.items()),
        make_reading(0, 5),
        make_reading(3, nan),
    ]
    assert_same_rows(
        run("plug_active_periods", readings=rows).drop(
            "house_id", "household_id", "plug_id"
        ),
        [
            (T - 7_200, T, 2, 30.0, 40.0),
            (T + 2, T + 2, 1, 10.5, 10.5),
            (T + 7_203, T + 7_203, 1, 30.0, 30.0),
        ],
    )


def test_forward_fill_is_limited_to_six_hours(run):
    rows = [
        make_reading(-3 * SECONDS_PER_HOUR, 1),
        make_reading(-2 * SECONDS_PER_HOUR - 1, 3),
        make_reading(4 * SECONDS_PER_HOUR, 5),
    ]
    filled_df = run(
        "plug_hourly_filled", readings=[*rows, make_reading(12 * SECONDS_PER_HOUR, 7)]
    )
    hours = [(age - 3, 2.0, age) for age in range(7)] + [
        (4 + age, 5.0, age) for age in range(7)
    ]
    expected = [
        (0, 0, 0, T + hour * SECONDS_PER_HOUR, *rest)
        for hour, *rest in [*hours, (12, 7.0, 0)]
    ]
    assert_same_rows(filled_df, expected)


def test_daily_peak_breaks_ties_by_earliest_hour(run):
    rows = [
        make_reading(-1, 99),
        make_reading(0, 30),
        make_reading(SECONDS_PER_HOUR, 10),
        make_reading(SECONDS_PER_HOUR + 1, 30),
    ]
    rows += [
        make_reading(SECONDS_PER_HOUR, 40, plug=1),
        make_reading(5 * SECONDS_PER_HOUR, 60),
    ]
    assert_same_rows(
        run("house_daily_peak", readings=rows),
        [
            (0, date(2024, 3, 9), 1, 99.0, 99.0, T - SECONDS_PER_HOUR),
            (0, date(2024, 3, 10), 3, 50.0, 60.0, T + SECONDS_PER_HOUR),
        ],
    )


def test_weekend_starts_and_ends_at_midnight(run):
    rows = [
        make_reading(-SECONDS_PER_DAY - 1, 1),
        make_reading(-SECONDS_PER_DAY, 2),
        make_reading(0, 4),
        make_reading(0, 10, plug=1),
    ]
    rows += [make_reading(SECONDS_PER_DAY - 1, 8), make_reading(SECONDS_PER_DAY, 16)]
    weekdays = [(0, False, 23, 1, 1, 1.0), (0, False, 0, 1, 1, 16.0)]
    weekend = [(0, True, 0, 2, 3, 13.0), (0, True, 23, 1, 1, 8.0)]
    assert_same_rows(run("house_hour_profile", readings=rows), weekdays + weekend)


def test_top_plugs_breaks_ties_by_household_then_plug(run):
    rows = [
        make_reading(0, 20, 0, 1),
        make_reading(0, 20, 2),
        make_reading(0, 20, 1),
        make_reading(0, 40, 5, 5),
    ]
    assert_same_rows(
        run("top_plugs_per_house", readings=[*rows, make_reading(0, 0, house=1)]),
        [
            (0, 1, 5, 5, 40.0, 0.4),
            (0, 2, 0, 1, 20.0, 0.2),
            (0, 3, 0, 2, 20.0, 0.2),
            (1, 1, 0, 0, 0.0, None),
        ],
    )


def test_median_of_even_count_averages_two_middle_values(run):
    # The two middle loads across all plugs are 4 and 6. Per-plug medians are 5, 5.5, 4.5, 7 and 3.
    plug_loads = [[1, 9], [2, 9], [3, 6], [4, 7, 8], [0, 3, 50]]
    rows = [
        make_reading(0, load, n, house=n // 3)
        for n, loads in enumerate(plug_loads)
        for load in loads
    ]
    assert_same_rows(
        run("house_high_load_share", readings=[*rows, make_reading(-1, 99)]),
        [
            (0, T, 5.0, 3, 1, 1 / 3),
            (1, T, 5.0, 2, 1, 0.5),
            (0, T - SECONDS_PER_HOUR, 99.0, 1, 0, 0.0),
        ],
    )


def test_plugs_are_weighted_equally_at_every_rollup_level(run):
    rows = [
        make_reading(0, 1),
        make_reading(0, 3),
        make_reading(0, inf),
        make_reading(0, 4, plug=1),
    ]
    rows += [make_reading(0, 9, household=1), make_reading(0, 7, house=1, kind=WORK)]
    assert_same_rows(
        run("hierarchy_averages", readings=rows),
        [
            ("household", 0, 0, 2, 4, None, 3.0, 6.0),
            ("household", 0, 1, 1, 1, None, 9.0, 9.0),
            ("household", 1, 0, 1, 1, 7.0, None, None),
            ("house", 0, None, 3, 5, None, 5.0, 15.0),
            ("house", 1, None, 1, 1, 7.0, None, None),
            ("all", None, None, 4, 6, 7.0, 5.0, 15.0),
        ],
    )


def test_reading_can_fail_multiple_quality_checks(run):
    rows = [
        make_reading(0, -1, kind=7),
        make_reading(0, -inf),
        make_reading(0, nan, kind=WORK, number=1),
    ]
    rows += [
        make_reading(0, None, plug=1, number=2),
        make_reading(0, -0.0, plug=1, kind=WORK, number=2),
    ]
    assert run("house_data_quality", readings=rows).collect() == [
        (0, 5, 2, 1, 2, 1, 1, 2, 1)
    ]


def test_raw_sources_match_on_parsed_id_and_report_first_validation_error(run):
    # The malformed records are synthetic.
    lines = [
        *(f"{reading_id},1,1,1,0,0,0" for reading_id in ("007", "7", "8", "9")),
        "",
        "x,y,1,1,0,0,0",
    ]
    payloads = [
        *(f"[{reading_id},1,1,1,0,0,0]" for reading_id in (7, 8, 8, 10)),
        "[9,1]",
        "[9,1,1,1,0,0,0",
    ]
    tables = {
        "reading_csv_lines": [
            *(("a", *line) for line in enumerate(lines)),
            ("b", 0, "id"),
        ],
        "topic_messages": [
            (0, n, EPOCH, text.encode()) for n, text in enumerate(payloads)
        ],
        "reading_docs": [
            ("a", [None, ["1", "1", "1,5", "1", "0", "0", "x"]]),
            ("b", None),
        ],
    }
    expected_audit = [("a", 6, 2, 3, 1, 1, 1), ("b", 1, 1, 0, 0, 0, 0)]
    assert_same_rows(run("delivery_audit", **tables), expected_audit)
    expected_counts = {
        "csv": {"valid": 4, "too_short": 2, "bad_id": 1},
        "topic": {"valid": 4, "too_short": 1, "undecodable": 1},
        "docs": {"too_short": 1, "bad_value": 1},
    }
    assert_same_rows(
        run("source_quality_report", **tables),
        [
            (source, status, n, n / sum(counts.values()))
            for source, counts in expected_counts.items()
            for status, n in counts.items()
        ],
    )


def test_tied_times_form_one_step_in_empirical_cdf(run):
    # These times have mean 2 and standard deviation 2.
    rows = [(1, 1, 10, 2, seconds) for seconds in (1.0, 1.0, 1.0, 5.0, None)] + [
        (1, 1, 9, 9, 3.0)
    ]
    cdf_low = NormalDist().cdf(-0.5)
    cdf_high = NormalDist().cdf(1.5)
    assert_same_rows(
        run("trial_time_curves", trials=rows),
        [
            (10, 2, 1.0, 4, 0.75, 0.75, cdf_low),
            (10, 2, 5.0, 4, 0.25, 1.0, cdf_high),
            (9, 9, 3.0, 1, 1.0, 1.0, None),
        ],
    )
    assert_same_rows(
        run("trial_normal_fit", trials=rows), [(10, 2, 4, 0.75 - cdf_low, 0.0)]
    )
