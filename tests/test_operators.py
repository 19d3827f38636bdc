"""The general operators against brute force, with ordinary limits and with tiny ones."""

from collections import Counter
from itertools import accumulate, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from wattmill.operators.as_of import as_of_join
from wattmill.operators.groups import (
    GROUP_LIMIT_SETTING,
    first_per_group,
    split_by_size,
)
from wattmill.operators.lookups import BROADCAST_LIMIT_SETTING, measure_lookup
from wattmill.operators.numbering import number_rows, number_within, running_totals
from wattmill.operators.percentiles import exact_percentiles
from wattmill.operators.periods import merge_periods
from wattmill.operators.salting import salted_join
from wattmill.operators.sampling import sample_identified_rows, sample_per_group
from wattmill.sources.tables import create_local_dataframe


def generate_skewed_pairs():
    """Return sorted (key, unique position) pairs where one hot key has over a third of the rows."""
    rng = Random(5)
    positions = rng.sample(range(-500, 500), 300)
    return sorted(
        (rng.choice([0, rng.randrange(40)]), position) for position in positions
    )


def table(spark, rows, schema="key int, position bigint"):
    return create_local_dataframe(spark, rows, schema).repartition(5)


def group_by_key(pairs):
    return [
        (key, [pair[1] for pair in group])
        for key, group in groupby(pairs, lambda p: p[0])
    ]


def test_rows_are_numbered_without_gaps(spark, any_limits):
    pairs = sorted(generate_skewed_pairs() + [(3, 3)] * 200)
    numbered_df = number_rows(table(spark, pairs), ["key", "position"], "idx")
    assert_same_rows(numbered_df, [(*pair, idx) for idx, pair in enumerate(pairs)])


def test_number_rows_distributes_duplicates_across_partitions(spark, as_if_huge):
    duplicates_df = spark.range(8_000, numPartitions=8).select(
        (F.col("id") * 0).alias("key")
    )
    partition_sizes = (
        number_rows(duplicates_df, ["key"], "idx")
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] <= 2_000


def test_rows_are_numbered_within_groups(spark, any_limits):
    pairs = generate_skewed_pairs()
    expected = [
        (key, pos, idx)
        for key, group in group_by_key(pairs)
        for idx, pos in enumerate(group)
    ]
    assert_same_rows(
        number_within(table(spark, pairs), ["key"], "position", "idx"), expected
    )


def test_running_totals(spark, any_limits):
    pairs = generate_skewed_pairs()
    amounts = {"total": F.col("position")}
    assert_same_rows(
        running_totals(table(spark, pairs), ["key", "position"], amounts),
        [
            (*pair, total)
            for pair, total in zip(pairs, accumulate(pos for _, pos in pairs))
        ],
    )
    assert_same_rows(
        running_totals(table(spark, pairs), ["position"], amounts, within=["key"]),
        [
            (key, *pos_and_total)
            for key, group in group_by_key(pairs)
            for pos_and_total in zip(group, accumulate(group))
        ],
    )


def test_first_per_group_returns_top_n_rows(spark, any_limits):
    pairs = generate_skewed_pairs()
    expected = [
        (key, pos, rank)
        for key, group in group_by_key(pairs)
        for rank, pos in enumerate(group[:4], 1)
    ]
    assert_same_rows(
        first_per_group(table(spark, pairs), ["key"], ["position"], 4), expected
    )


def test_percentiles_are_exact(spark, any_limits):
    pairs = [
        (key, (position // 30) ** 3 / 7) for key, position in generate_skewed_pairs()
    ]
    probabilities = {"least": 0, "median": 0.5, "p99": 0.99, "greatest": 1}
    result_df = exact_percentiles(
        table(spark, pairs, "key int, x double"), ["key"], "x", probabilities
    )
    expected = [
        (key, len(values), *np.quantile(values, list(probabilities.values())).tolist())
        for key, values in group_by_key(pairs)
    ]
    assert_same_rows(result_df, expected)


def test_only_groups_over_the_limit_count_as_large(spark, configure):
    df = table(spark, [(1, n) for n in range(4)] + [(2, n) for n in range(3)])
    assert split_by_size(df, ["key"])[1] is None
    configure(GROUP_LIMIT_SETTING, 3)
    small_df, large_df = split_by_size(df, ["key"])
    assert_same_rows(small_df, [(2, n) for n in range(3)])
    assert_same_rows(large_df, [(1, n, 4) for n in range(4)])


def test_lookup_is_broadcast_only_below_size_limit(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, 1_000)
    assert measure_lookup(
        create_local_dataframe(spark, [("x" * 10,), (None,)], "name string")
    ).is_small
    assert not measure_lookup(
        create_local_dataframe(spark, [("x" * 1_000,)], "name string")
    ).is_small
    assert not measure_lookup(spark.range(200)).is_small


@pytest.mark.parametrize("tolerance", [0, 7_200, 200_000])
def test_as_of_join(spark, any_limits, tolerance):
    rng = Random(9)

    def generate_row():
        return rng.choice([0, 0, 1]), 3_600 * rng.randint(-60, 60) - rng.randint(0, 1)

    probes = [generate_row() for _ in range(300)] + [(0, 86_400)] * 50 + [(2, 0)]
    events = {generate_row() for _ in range(120)}

    def find_latest_match(key, timestamp):
        return max(
            (t for k, t in events if k == key and 0 <= timestamp - t <= tolerance),
            default=None,
        )

    input_dfs = (
        table(spark, list(rows), "key int, at int") for rows in (probes, events)
    )
    joined_df = as_of_join(*input_dfs, ["key"], "at", tolerance, "event").select(
        "key", "at", "event.at"
    )
    assert_same_rows(
        joined_df, [(*probe, find_latest_match(*probe)) for probe in probes]
    )


def test_periods_merge_when_overlapping_or_within_max_gap(spark):
    mergeable = [(1, 0, 100, 5), (1, 0, 1, 1), (1, 20, 30, 2), (1, 110, 110, 1)]
    isolated = [(1, 121, 130, 2), (2, 5, 5, 1)]
    schema = "key int, period_start bigint, period_end bigint, n_readings bigint"
    merged_df = merge_periods(table(spark, mergeable + isolated, schema), ["key"], 10)
    assert_same_rows(merged_df, [(1, 0, 110, 9), *isolated])


def test_sample_depends_on_seed_but_not_row_order_or_partitioning(spark, any_limits):
    pairs = generate_skewed_pairs() + [(0, 7)] * 100

    def collect_sample(df, seed):
        return sorted(sample_per_group(df, ["key"], 5, seed).collect())

    sample = collect_sample(table(spark, pairs), 1)
    assert sample == collect_sample(table(spark, pairs[::-1]).repartition(2), 1)
    assert sample != collect_sample(table(spark, pairs), 2)
    assert Counter((key, position) for key, position, _ in sample) <= Counter(pairs)
    expected_sizes = {
        (key, n): min(n, 5) for key, n in Counter(key for key, _ in pairs).items()
    }
    assert Counter((key, n) for key, _, n in sample) == expected_sizes


def test_duplicate_rows_are_sampled_independently(spark):
    # Each group has ten identical and ten unique rows, so the duplicate count is hypergeometric.
    df = spark.range(20 * 4_000).selectExpr(
        "id div 20 AS key", "greatest(id % 20, 9) AS item"
    )
    sample_df = sample_per_group(df, ["key"], 4, seed=3)
    duplicate_counts = sample_df.groupBy("key").agg(
        F.count_if(F.col("item") == 9).alias("n")
    )
    frequencies = {
        n: count / 4_000 for n, count in duplicate_counts.groupBy("n").count().collect()
    }
    expected = {
        n: combinations / 4_845
        for n, combinations in enumerate([210, 1_200, 2_025, 1_200, 210])
    }
    assert frequencies == pytest.approx(expected, abs=0.025)


@pytest.mark.parametrize("margin", [4, -1], ids=["ample cut", "groups come up short"])
def test_prefiltering_does_not_change_sample(spark, any_limits, margin):
    df = spark.range(900).selectExpr("least(id div 3 % 40, 25) AS key", "id")

    def collect_sample(margin):
        return sorted(
            sample_identified_rows(df, ["key"], 5, 1, F.col("id"), margin).collect()
        )

    assert len(sample := collect_sample(margin)) == 5 * 26 and sample == collect_sample(
        1_000
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_keys_and_matches_unsalted_join(
    spark, as_if_huge, how
):
    df = spark.range(300).selectExpr(
        "if(id % 3 = 0, nullif(id, 3), id % 2) AS key", "id"
    )
    lookup_df = spark.range(0, 300, 2).selectExpr("id AS key", "-id AS found")
    joined_df = salted_join(df, lookup_df, ["key"], "id", how)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    assert (
        len({partition_id for key, partition_id in key_partitions if key in (0, 1)}) > 2
    )
