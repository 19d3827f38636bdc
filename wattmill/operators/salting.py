"""Many-to-one joins that handle skew by salting hot keys across tasks."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.operators.groups import get_group_limit
from wattmill.operators.lookups import Lookup

# Caps the hot key list in the query plan. Any key beyond the cap has under 0.01% of the rows.
_MAX_HOT_KEYS = 10_000


def join_lookup(
    df: DataFrame, lookup: Lookup, keys: list[str], salt_by: Column | str
) -> DataFrame:
    """Broadcast-join a small lookup, or use a salted join based on the lookup's ``group_size``."""
    if lookup.is_small:
        return df.join(lookup.table, keys)
    return salted_join(df, lookup.rows, keys, salt_by, sizes=lookup.rows)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    salt_by: Column | str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per key, salting keys above the group size limit.

    Rows with a hot key are assigned to salt buckets by hashing ``salt_by``, and the lookup row is
    replicated to each bucket. ``sizes`` may provide each key's ``group_size``; otherwise ``df`` is
    scanned once more to compute it. ``how`` must not preserve unmatched lookup rows.
    """
    if sizes is None:
        sizes = df.groupBy(keys).agg(F.count("*").alias("group_size"))
    n_buckets = _salt_bucket_count(sizes, keys)
    if n_buckets is None:
        return df.join(lookup, keys, how)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), n_buckets))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _salt_bucket_count(sizes: DataFrame, keys: list[str]) -> Column | None:
    """Return each key's salt bucket count (a power of two), or ``None`` if no key is hot."""
    limit = get_group_limit(sizes)
    size = F.col("group_size")
    key_hash = f"xxhash64({', '.join(keys)})"
    hot_keys = (
        sizes.filter(size > limit).select(size, F.expr(key_hash)).orderBy(size.desc())
    )
    by_bucket_count = defaultdict(list)
    for n_rows, hash_value in hot_keys.take(_MAX_HOT_KEYS):
        by_bucket_count[1 << ((n_rows - 1) // limit).bit_length()].append(
            f"{hash_value}L"
        )
    cases = [
        f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {n}L"
        for n, hashes in by_bucket_count.items()
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE 1L END") if cases else None
