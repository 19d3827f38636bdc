"""Test each named query against its equivalent SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import wattmill
from tests.compare import assert_matches_sql
from wattmill.catalog import QUERIES
from wattmill.sql import get_equivalent_sql

SQL_STATEMENT_NAMES = {
    path.stem for path in Path(wattmill.__file__).parent.glob("*/sql/*.sql")
}
QUERIES_WITH_SQL = [name for name in QUERIES if name in SQL_STATEMENT_NAMES]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in SQL_STATEMENT_NAMES]

# Queries whose execution strategy depends on the size of a group or a join input.
SIZE_DEPENDENT_QUERIES = [
    "csv_load_documents",
    "csv_publish_head",
    "docs_duplicates",
    "docs_record_counts",
    "house_high_load_share",
    "house_peak_contribution",
    "load_outliers",
    "plug_clipped_load",
    "plug_load_statistics",
    "plug_power_levels",
    "readings_export_sorted_csv",
    "readings_upsert_messages",
    "stream_load_alerts",
    "top_plugs_per_house",
    "topic_land_first_twelve",
    "topic_offset_gaps",
    "trial_log_parse",
    "trial_normal_cdf",
    "trial_statistics",
    "trial_time_curves",
    "work_load_pairs",
]


def check(spark, name, data_dir):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_equivalent_sql(name), data_dir
    )


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def comparisons(request, session):
    """Return a future per selected comparison. Small jobs mostly wait, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    tests = (
        test for test in request.session.items if "comparisons" in test.fixturenames
    )
    query_names = sorted({test.callspec.params["name"] for test in tests})
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(check, session, name, data_dir) for name in query_names
        }


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_table_strategies_match_sql(spark, as_if_huge, odd_dir, name):
    check(spark, name, odd_dir)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_accept_empty_tables(spark, empty_dir, name):
    expected_counts = {"approx_distinct_counts": 1, "parallelism_sweep": 30}
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_counts.get(
        name, 0
    )


def test_unknown_query_name_raises_key_error():
    with pytest.raises(KeyError):
        get_equivalent_sql("no_such_query")
