"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import functions as F

from wattmill.catalog import QUERIES
from wattmill.functions.records import decode_payload
from wattmill.jobs.producer import take_first_lines
from wattmill.operators import sampling
from wattmill.operators.groups import first_per_group, first_per_group_wide
from wattmill.plans.averages import average_of_measure, average_per_plug
from wattmill.plans.decoding import validate_messages, valid_readings
from wattmill.plans.demand import high_load_shares
from wattmill.plans.readings import loads
from wattmill.session import stage
from wattmill.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def nodes(plan, node_type):
    return len(re.findall(rf"^\(\d+\) {node_type}\b", plan, re.MULTILINE))


def test_plug_averages_use_column_pruning_and_partial_aggregation(
    spark, sample_dir, plan_of
):
    plan = plan_of(QUERIES["plug_averages"](spark, sample_dir))
    assert "ReadSchema: struct<value:float,property:int,plug_id:" in plan
    assert nodes(plan, "Exchange") == 1 and "partial_avg" in plan


def test_property_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    readings = read_table(spark, sample_dir, "readings")
    assert "EqualTo(property,0)" in plan_of(average_of_measure(readings, "work"))
    assert re.search(
        r"EqualTo\(property,1\).*LessThan\(value,Infinity\)", plan_of(loads(readings))
    )


def test_messages_are_decoded_once_without_python_udfs(spark, sample_dir, plan_of):
    messages = read_table(spark, sample_dir, "topic_messages")
    plan = plan_of(average_per_plug(valid_readings(validate_messages(messages))))
    single_decode_plan = plan_of(
        messages.select(decode_payload(F.col("payload")).alias("record"))
    )
    assert (
        plan.count("from_json(") == single_decode_plan.count("from_json(") > 0
        and "Python" not in plan
    )
    assert nodes(plan, "Exchange") == 1


def test_first_per_group_applies_partial_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    messages = read_table(spark, sample_dir, "topic_messages")
    plan = plan_of(first_per_group(messages, ["partition_id"], ["msg_offset"], 12))
    assert "12, Partial" in plan


def test_first_per_group_wide_pushes_down_offset_filter(spark, sample_dir, plan_of):
    messages = read_table(spark, sample_dir, "topic_messages")
    plan = plan_of(first_per_group_wide(messages, "partition_id", "msg_offset", 12))
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(msg_offset,", plan)
    assert nodes(plan, "Exchange") == nodes(plan, "Sort") == 0


@pytest.mark.parametrize(
    "kept", ["true", "line_no % 3 > 0"], ids=["dense", "with gaps"]
)
def test_take_first_lines_pushes_down_line_number_filter(
    spark, sample_dir, plan_of, kept
):
    plan = plan_of(
        take_first_lines(
            read_table(spark, sample_dir, "reading_csv_lines").filter(kept), 5
        )
    )
    assert re.search(r"PushedFilters: .*LessThan(OrEqual)?\(line_no,", plan)
    assert nodes(plan, "Exchange") == nodes(plan, "Sort") == 0


def test_high_load_shares_scan_the_readings_once(spark, odd_dir):
    readings = read_table(spark, odd_dir, "readings")
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    assert high_load_shares(readings.mapInArrow(count_rows, readings.schema)).collect()
    assert rows_scanned.value == readings.count()


def test_sampling_prefilters_rows_before_shuffle(
    spark, sample_dir, plan_of, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        sampling, "stage", lambda df: plans.append(plan_of(df)) or stage(df)
    )
    QUERIES["plug_reading_sample"](spark, sample_dir)
    [plan] = plans
    assert nodes(plan, "Exchange") == 1 and plan.index("<= 140.0") < plan.index(
        ") Exchange"
    )


def test_csv_export_is_read_back_without_shuffle(spark, odd_dir, plan_of):
    assert (
        nodes(
            plan_of(QUERIES["readings_export_sorted_csv"](spark, odd_dir)), "Exchange"
        )
        == 0
    )


@pytest.mark.parametrize("name", ["load_outliers", "trial_normal_cdf"])
def test_small_lookup_uses_broadcast_join_without_shuffle(
    spark, odd_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, odd_dir))
    assert (nodes(plan, "BroadcastHashJoin"), nodes(plan, "Exchange")) == (1, 0)


@pytest.mark.parametrize("name", ["load_outliers", "trial_normal_cdf"])
def test_large_lookup_is_not_broadcast(spark, as_if_huge, odd_dir, plan_of, name):
    assert "Broadcast" not in plan_of(QUERIES[name](spark, odd_dir))
