"""Test approximate aggregations and sampling against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import sqrt
from statistics import mean

import pytest

from tests.compare import connect
from wattmill.plans import estimates
from wattmill.sql import get_equivalent_sql


def run_duckdb_query(data_dir, query):
    with connect(data_dir) as connection:
        return connection.sql(query).fetchall()


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    house_loads = dict(
        run_duckdb_query(any_dir, get_equivalent_sql("sorted_house_loads"))
    )
    rows = estimates.approx_house_load_percentiles(spark, any_dir).collect()
    assert sorted(row.house_id for row in rows) == sorted(house_loads)
    for house, n, *percentiles in rows:
        assert n == len(house_loads[house]) and percentiles == sorted(percentiles)
        for probability, value in zip((0.9, 0.95, 0.99), percentiles, strict=True):
            min_rank = bisect_left(house_loads[house], value) + 1
            max_rank = bisect_right(house_loads[house], value)
            tolerance = 0.001 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * n <= max_rank + tolerance
            )


def test_approx_distinct_counts_are_within_tolerance(spark, any_dir):
    rows = estimates.approx_distinct_counts(spark, any_dir).collect()
    expected_rows = run_duckdb_query(
        any_dir, get_equivalent_sql("exact_distinct_counts")
    )
    for row, expected in zip(sorted(rows), sorted(expected_rows), strict=True):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_plug_reading_sample_has_no_time_bias(spark, any_dir):
    readings = run_duckdb_query(any_dir, "FROM readings")
    times_by_plug = defaultdict(list)
    for reading in sorted(readings, key=lambda row: row[1]):
        times_by_plug[reading[4:]].append(reading[1])

    sample = estimates.plug_reading_sample(spark, any_dir).collect()
    assert Counter(repr(row[:7]) for row in sample) <= Counter(map(repr, readings))
    expected_sizes = {
        (*plug, len(times)): min(len(times), 100)
        for plug, times in times_by_plug.items()
    }
    assert Counter(row[4:] for row in sample) == expected_sizes

    def compute_percentile_rank(row):
        times = times_by_plug[row[4:7]]
        timestamp = row.timestamp
        return (
            (bisect_left(times, timestamp) + bisect_right(times, timestamp))
            / 2
            / len(times)
        )

    assert mean(map(compute_percentile_rank, sample)) == pytest.approx(
        0.5, abs=2 / sqrt(len(sample))
    )
