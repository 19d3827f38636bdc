"""Tests for audits and demand reports, using small inputs with hand-computed results."""

from datetime import date

import pytest

from tests.compare import assert_same_rows
from tests.odd_tables import EPOCH, MIDNIGHT
from wattmill.plans.audits import find_missing_offsets, find_duplicate_documents
from wattmill.plans.correlation import correlate_plugs
from wattmill.plans.demand import base_loads, peak_contributions
from wattmill.plans.meters import reconcile_meters
from wattmill.schemas import LOAD, MESSAGES_SCHEMA, READINGS_SCHEMA, TABLE_SCHEMAS, WORK
from wattmill.sources.tables import create_local_dataframe


def make_hourly_readings(values, measure=LOAD, plug=0, house=0, start=MIDNIGHT):
    """Build one reading at the start of each hour, skipping hours whose value is None."""
    samples = (
        (start + n * 3_600, value)
        for n, value in enumerate(values)
        if value is not None
    )
    return [
        (0, timestamp, float(value), measure, plug, 0, house)
        for timestamp, value in samples
    ]


def test_finds_offset_gaps_only_within_each_partition_range(spark, any_limits):
    offsets = {0: [5, 6, 8, 13, 14, 40], 1: [7]}
    rows = [(part, offset, EPOCH, None) for part in offsets for offset in offsets[part]]
    gaps = find_missing_offsets(create_local_dataframe(spark, rows, MESSAGES_SCHEMA))
    assert_same_rows(gaps, [(0, 7, 7, 1), (0, 9, 12, 4), (0, 15, 39, 25)])


def test_duplicate_documents_require_identical_records(spark):
    duplicates = [(doc_id, [["1", None], None]) for doc_id in "cab"]
    unique = [
        ("d", [["1"], None]),
        ("e", [None, ["1", None]]),
        ("f", [["1", "null"], None]),
    ]
    empty = [("g", []), ("h", []), ("i", None), ("j", None)]
    documents = create_local_dataframe(
        spark, duplicates + unique + empty, TABLE_SCHEMAS["reading_docs"]
    )
    assert_same_rows(
        find_duplicate_documents(documents), [("b", "a", 3, 2), ("c", "a", 3, 2)]
    )


def test_reconciles_meters_over_overlapping_intervals(spark):
    constant_1kw, offline = [1_000] * 90, [None] * 72
    cases = {
        "sound": (constant_1kw, range(25)),
        "offline": (
            constant_1kw[:8] + offline + constant_1kw[:8],
            [*range(8), *offline, *range(80, 88)],
        ),
        "mornings only": (
            constant_1kw,
            [n if n % 24 <= 6 else None for n in range(72)],
        ),
        "negative value": (constant_1kw, [-500 if n == 9 else n for n in range(25)]),
        "dip and reset": (constant_1kw, [*range(9), 7, *range(10, 20), *range(10)]),
        "half speed": (constant_1kw, [n / 2 for n in range(25)]),
        "dead load": ([0] * 25, range(25)),
        "idle": ([0] * 25, [3] * 25),
        "brief": (constant_1kw, range(3)),
        "no counter": (constant_1kw, []),
        "no load": ([-1], range(25)),
    }
    rows = [
        row
        for plug, (watts, kwh) in enumerate(cases.values())
        for row in make_hourly_readings(watts, plug=plug)
        + make_hourly_readings(kwh, WORK, plug)
    ]
    results = sorted(
        reconcile_meters(create_local_dataframe(spark, rows, READINGS_SCHEMA)).collect()
    )
    actual = [(row.compared_s / 3_600, row.ratio, row.status) for row in results]
    assert dict(zip(cases, actual, strict=True)) == {
        "sound": (24, 1, "agrees"),
        "offline": (14, 1, "agrees"),
        "mornings only": (18, 1, "agrees"),
        "negative value": (24, 1, "agrees"),
        "dip and reset": (23, 1, "agrees"),
        "half speed": (24, 0.5, "counter_slow"),
        "dead load": (24, None, "counter_fast"),
        "idle": (24, None, "idle"),
        "brief": (2, 1, "too_little_overlap"),
        "no counter": (0, None, "no_counter"),
        "no load": (0, None, "no_load"),
    }


def test_correlates_plugs_over_overlapping_hours(spark):
    series = [[1, 2, 3, 4], [8, 6, None, 2], [5, 5, 5, None, 9], [None] * 4 + [1]]
    rows = [
        row
        for plug, watts in enumerate(series)
        for row in make_hourly_readings(watts, plug=plug)
    ]
    rows += (
        make_hourly_readings([1, 2], plug=9, house=1)
        + make_hourly_readings([7], start=0)
        + make_hourly_readings([7], plug=1, start=0)
    )
    correlations = correlate_plugs(
        create_local_dataframe(spark, rows, READINGS_SCHEMA)
    ).collect()
    assert {row[2:4]: row[4:] for row in correlations} == {
        (0, 1): (3, pytest.approx(-1)),
        (0, 2): (3, None),
        (1, 2): (2, None),
        (2, 3): (1, None),
    }


def test_house_without_readings_at_peak_has_zero_contribution(spark):
    rows = [
        *make_hourly_readings([10, 60]),
        *make_hourly_readings([40, 20], house=1),
        *make_hourly_readings([5], house=2),
    ]
    rows += make_hourly_readings([999], house=3, start=0)
    peak = (date(2024, 3, 10), MIDNIGHT + 3_600, 80.0)
    assert_same_rows(
        peak_contributions(create_local_dataframe(spark, rows, READINGS_SCHEMA)),
        [
            (0, *peak, 60.0, 60.0, 0.75, 1.0),
            (1, *peak, 20.0, 40.0, 0.25, 0.5),
            (2, *peak, 0.0, 5.0, 0.0, 0.0),
        ],
    )


def test_base_load_counts_plugs_with_insufficient_daily_coverage(spark):
    rows = [
        *make_hourly_readings([2] * 12 + [18] * 12 + [500] * 3),
        *make_hourly_readings([6] * 24, plug=1),
    ]
    rows += (
        make_hourly_readings([9] * 11, plug=2)
        + make_hourly_readings([9], house=1)
        + make_hourly_readings([9] * 24, WORK, house=2)
    )
    assert sorted(
        base_loads(create_local_dataframe(spark, rows, READINGS_SCHEMA)).collect()
    ) == [
        (0, 2, 1, 8.0, 16.0, 0.5),
        (1, 0, 1, None, None, None),
        (2, 0, 1, None, None, None),
    ]
