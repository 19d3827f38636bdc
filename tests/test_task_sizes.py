"""Test that stages buffering rows in memory scale task count, not task size, with their input."""

import re

import pytest

from tests.compare import assert_same_rows
from tests.odd_tables import EPOCH, MIDNIGHT
from wattmill.jobs import backfill, upsert
from wattmill.operators.lookups import BROADCAST_LIMIT_SETTING
from wattmill.operators.partitioning import TASK_ROWS_SETTING
from wattmill.plans.meters import reconcile_meters
from wattmill.schemas import LOAD, MESSAGES_SCHEMA, READINGS_SCHEMA, TABLE_SCHEMAS, WORK
from wattmill.session import materialize
from wattmill.sources.tables import create_local_dataframe

ROWS_PER_TASK = 20


@pytest.fixture(params=[240, 720])
def n_rows(request, configure):
    configure(TASK_ROWS_SETTING, ROWS_PER_TASK)
    configure(BROADCAST_LIMIT_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return request.param


def explained(df):
    df.explain()
    return df


def assert_shuffles_sized_by_rows(plan, key, n_rows):
    """Assert that each shuffle on ``key`` has enough partitions and cannot be coalesced by AQE."""
    shuffles = re.findall(
        rf"Exchange hashpartitioning\(.*\b{key}#.*, (\d+)\), (\w+)", plan
    )
    assert {origin for _, origin in shuffles} == {"REPARTITION_BY_NUM"}
    assert all(int(n_tasks) * ROWS_PER_TASK >= n_rows for n_tasks, _ in shuffles)


def test_upsert_id_lookup_bounds_task_size(
    spark, n_rows, tmp_path, monkeypatch, capsys
):
    store = f"{tmp_path}/readings"
    stored_ids = range(n_rows)
    incoming_ids = range(0, n_rows + 9, 2)
    rows = [(n, 0, 1.0, 1, 0, 0, 0) for n in [*stored_ids, *[0, 1] * 50]]
    messages = [(0, n, EPOCH, f"[{n},0,2,1,0,0,0]".encode()) for n in incoming_ids]
    upsert.create_reading_store(
        create_local_dataframe(spark, rows, READINGS_SCHEMA).repartition(3), store
    )

    monkeypatch.setattr(upsert, "materialize", lambda df: materialize(explained(df)))
    upsert.upsert_messages(
        create_local_dataframe(spark, messages, MESSAGES_SCHEMA),
        store,
        f"{tmp_path}/bad",
    )
    assert_shuffles_sized_by_rows(capsys.readouterr().out, "id", n_rows)
    assert_same_rows(
        upsert.read_stored_readings(spark, store).select("id", "value", "action"),
        [(n, 1.0, "kept") for n, *_ in rows if n not in incoming_ids]
        + [
            (n, 2.0, "updated" if n in stored_ids else "inserted") for n in incoming_ids
        ],
    )


def test_backfill_id_lookup_bounds_task_size(
    spark, n_rows, tmp_path, monkeypatch, capsys
):
    store = str(tmp_path)
    stored_ids = [*range(0, 2 * n_rows, 2), *[2] * 50]
    readings = create_local_dataframe(
        spark, [(n, 0, 10.0, 1, 0, 0, 0) for n in stored_ids], READINGS_SCHEMA
    )
    records = [
        f"{n},0,40,1,0,0,0".split(",") for n in [*range(2 * n_rows), *[1, 2] * 50]
    ]
    documents = [(str(n), records[n::3]) for n in range(3)]
    archive = create_local_dataframe(spark, documents, TABLE_SCHEMAS["reading_docs"])
    backfill.store_daily_averages(readings, store)

    monkeypatch.setattr(backfill, "materialize", lambda df: materialize(explained(df)))
    backfill.backfill_daily_averages(readings, archive, store)
    assert_shuffles_sized_by_rows(capsys.readouterr().out, "id", n_rows)
    stored = backfill.read_daily_averages(spark, store).select(
        "n_readings", "load", "rewritten"
    )
    assert_same_rows(stored, [(2 * len(stored_ids), 25.0, True)])


def test_meter_reconciliation_bounds_task_size(spark, n_rows, capsys):
    n_hours, plugs = 20, range(n_rows // 40)
    valid = [
        (0, MIDNIGHT + hour * 3_600, value, measure, plug, 0, 0)
        for plug in plugs
        for hour in range(n_hours)
        for measure, value in [(LOAD, 1_000.0), (WORK, float(hour))]
    ]
    invalid = [(0, MIDNIGHT, None, LOAD, plug, 0, 0) for plug in (-1, 0)] * 50
    readings = create_local_dataframe(
        spark, valid + invalid, READINGS_SCHEMA
    ).repartition(3)

    result_df = explained(reconcile_meters(readings))
    plan = capsys.readouterr().out
    assert_shuffles_sized_by_rows(plan, "week", n_rows)
    assert_shuffles_sized_by_rows(plan, "second", n_rows)
    assert_same_rows(
        result_df.select("plug_id", "compared_s", "ratio", "status"),
        [
            (-1, 0, None, "no_counter"),
            *((n, (n_hours - 1) * 3_600, 1.0, "agrees") for n in plugs),
        ],
    )
