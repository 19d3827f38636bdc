"""Exact percentiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. Here, only groups
within the size limit are collected into arrays; larger groups are ranked across partitions.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.functions.stats import exact_mean, sample_stddev
from wattmill.operators.groups import split_by_size
from wattmill.operators.lookups import compute_lookup
from wattmill.operators.numbering import running_totals
from wattmill.session import materialize

UPPER_PERCENTILES = {"p90": 0.9, "p95": 0.95, "p99": 0.99}


def exact_percentiles(
    df: DataFrame,
    keys: list[str],
    value_col: str,
    probabilities: Mapping[str, float],
    *extra_aggs: Column
) -> DataFrame:
    """Compute ``group_size``, the named percentiles and any ``extra_aggs`` for each group.

    The percentile for a probability p is interpolated linearly at position p * (n - 1) among the n
    sorted values. Keys must not be null, and values must be finite.
    """
    small_groups, large_groups = split_by_size(df.select(*keys, value_col), keys)
    small_result = _small_group_percentiles(
        small_groups, keys, value_col, probabilities, extra_aggs
    )
    if large_groups is None:
        return small_result
    counts = large_groups.groupBy(*keys, "group_size", value_col).count()
    large_result = _weighted_percentiles(counts, keys, value_col, probabilities)
    if extra_aggs:
        large_result = large_result.join(
            large_groups.groupBy(keys).agg(*extra_aggs), keys
        )
    return small_result.unionByName(large_result)


def percentiles_of_counts(
    df: DataFrame, keys: list[str], value_col: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Like ``exact_percentiles``, with each row weighted by its frequency in ``count``."""
    counts = materialize(
        df.groupBy(*keys, value_col).agg(F.sum("count").alias("count"))
    )
    sizes = compute_lookup(counts.groupBy(keys).agg(F.sum("count").alias("group_size")))
    return _weighted_percentiles(
        counts.join(sizes.table, keys), keys, value_col, probabilities
    )


def describe_groups(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Compute ``n``, ``mean``, ``sd``, ``least``, ``greatest`` and upper percentiles per group."""
    value = F.col(value_col).cast("double")
    summary_aggs = [
        exact_mean(value).alias("mean"),
        sample_stddev(value).alias("sd"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
    ]
    summary = exact_percentiles(df, keys, value_col, UPPER_PERCENTILES, *summary_aggs)
    return summary.withColumnRenamed("group_size", "n")


def _small_group_percentiles(
    df: DataFrame,
    keys: list[str],
    value_col: str,
    probabilities: Mapping[str, float],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    sorted_values = F.sort_array(F.collect_list(value_col)).alias("_sorted")
    grouped = df.groupBy(keys).agg(
        F.count("*").alias("group_size"), *extra_aggs, sorted_values
    )
    percentiles = _interpolate(
        probabilities, lambda rank: F.get("_sorted", rank.cast("int"))
    )
    return grouped.select("*", *percentiles).drop("_sorted")


def _weighted_percentiles(
    counts: DataFrame,
    keys: list[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    ranked = running_totals(
        counts, [value_col], {"_at_or_below": F.col("count")}, within=keys
    )
    percentiles = _interpolate(
        probabilities,
        lambda rank: F.min(F.when(F.col("_at_or_below") > rank, F.col(value_col))),
    )
    return ranked.groupBy(*keys, "group_size").agg(*percentiles)


def _interpolate(
    probabilities: Mapping[str, float], value_at_rank: Callable[[Column], Column]
) -> list[Column]:
    def percentile(probability: float) -> Column:
        position = (F.col("group_size") - 1) * float(probability)
        lower = value_at_rank(F.floor(position)).cast("double")
        upper = value_at_rank(F.ceil(position)).cast("double")
        return lower + (upper - lower) * (position - F.floor(position))

    return [
        percentile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
