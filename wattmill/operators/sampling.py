"""Uniform per-group sampling that is independent of partitioning and task retries.

Each row gets a pseudorandom priority derived from the seed, and the rows with the lowest values in
each group are selected (bottom-k sampling). Duplicate rows need independent priorities, so they are
either distinguished by a row ID or counted.
"""

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.functions.stats import uniform_hash
from wattmill.operators.groups import first_per_group
from wattmill.operators.lookups import compute_lookup
from wattmill.operators.salting import join_lookup
from wattmill.session import stage


def sample_identified_rows(
    rows: DataFrame,
    keys: list[str],
    size: int,
    seed: int,
    row_id: Column,
    margin: float = 4,
) -> DataFrame:
    """Like ``sample_per_group``, but use a unique ``row_id`` to avoid shuffling the full table.

    Rows above a priority threshold, estimated from the group size, are filtered out during the
    scan. The threshold oversamples by ``margin`` standard deviations; any group that still has too
    few rows is resampled without it.
    """
    sizes = compute_lookup(rows.groupBy(keys).agg(F.count("*").alias("group_size")))
    with_priority = rows.withColumn("_finish", uniform_hash(F.lit(seed), row_id))
    candidates = join_lookup(with_priority, sizes, keys, "_finish")
    pruned = candidates.filter(
        F.col("_finish") * F.col("group_size") <= size + margin * sqrt(size)
    )
    sampled = stage(first_per_group(pruned, keys, ["_finish"], size))

    is_last = F.col("place") == F.least(F.col("group_size"), F.lit(size))
    undersampled = compute_lookup(
        sizes.rows.join(sampled.filter(is_last), keys, "left_anti").select(keys)
    )
    if undersampled.n_rows:
        resampled = first_per_group(
            candidates.join(undersampled.table, keys), keys, ["_finish"], size
        )
        sampled = sampled.join(undersampled.table, keys, "left_anti").unionByName(
            resampled
        )
    return sampled.select(*rows.columns, "group_size")


def sample_per_group(
    rows: DataFrame, keys: list[str], size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` rows per group without replacement, and add ``group_size``.

    For a given seed, the sample depends only on row content. This requires a full shuffle to count
    duplicates.
    """
    columns = rows.columns
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))
    candidates = (
        _count_copies(rows)
        .select(
            *columns,
            _sampling_priorities(row_hash, F.col("_copies"), size).alias("_finishes"),
        )
        .select(*columns, F.explode_outer("_finishes").alias("_finish"))
    )
    sampled = first_per_group(candidates, keys, ["_finish"], size)
    sizes = rows.groupBy(keys).agg(F.count("*").alias("group_size"))
    return sampled.join(sizes, keys).select(*columns, "group_size")


def _sampling_priorities(row_hash: Column, n_copies: Column, size: int) -> Column:
    """Return up to ``size`` of the lowest independent priorities among a row's copies.

    These are exponential order statistics: for c copies, the k-th value exceeds the previous one by
    Exp(1) / (c - k + 1) (Renyi, 1953).
    """

    def spacing(k: Column) -> Column:
        return -F.log(uniform_hash(row_hash, k)) / (n_copies - k + 1)

    def priority(k: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), k), F.lit(0.0), lambda acc, j: acc + spacing(j)
        )

    ranks = F.sequence(F.lit(1), F.least(n_copies, F.lit(size)).cast("int"))
    return F.when(n_copies == 1, F.array(spacing(F.lit(1)))).otherwise(
        F.transform(ranks, priority)
    )


def _count_copies(rows: DataFrame) -> DataFrame:
    # Grouping normalizes -0.0 to 0.0, so take floating-point values from a row instead of the key.
    float_cols = [name for name, dtype in rows.dtypes if dtype in ("float", "double")]
    keys = [
        F.col(name).alias(f"_{name}") if name in float_cols else name
        for name in rows.columns
    ]
    float_values = (F.first(name).alias(name) for name in float_cols)
    return rows.groupBy(keys).agg(F.count("*").alias("_copies"), *float_values)
