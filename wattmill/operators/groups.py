"""Operators for groups with heavily skewed sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmill.operators.lookups import Lookup, compute_lookup

GROUP_LIMIT_SETTING = "spark.wattmill.groupLimitRows"
_DEFAULT_GROUP_LIMIT = 200_000

# Maximum number of groups listed individually in a pushdown filter.
MAX_NAMED_GROUPS = 32


def get_group_limit(df: DataFrame) -> int:
    """Return the maximum number of rows from one group that an operator may send to a single task."""
    return int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(_DEFAULT_GROUP_LIMIT)))


def find_large_groups(df: DataFrame, keys: list[str]) -> Lookup:
    """Return the groups that exceed the row limit, with their ``group_size``."""
    sizes_df = df.groupBy(keys).agg(F.count("*").alias("group_size"))
    return compute_lookup(sizes_df.filter(F.col("group_size") > get_group_limit(df)))


def split_by_size(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and groups that must stay distributed.

    The large-group DataFrame gains a ``group_size`` column, or is ``None`` if no group is large.
    """
    large_groups = find_large_groups(df, keys)
    if not large_groups.n_rows:
        return df, None
    return df.join(large_groups.table, keys, "left_anti"), df.join(
        large_groups.table, keys
    )


def first_per_group(
    df: DataFrame, keys: list[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    A group's task receives at most ``n`` rows from each input partition. Spark's window group limit
    optimisation ensures this for small ``n``; larger ``n`` needs an explicit per-partition limit.
    """

    def keep_top_n(candidates_df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn("place", row_number).filter(F.col("place") <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        tagged_df = df.withColumn("_origin", F.spark_partition_id())
        df = keep_top_n(tagged_df, *keys, "_origin").drop("_origin")
    return keep_top_n(df, *keys)


def first_per_group_wide(
    df: DataFrame, key: str, position_col: str, n: int
) -> DataFrame:
    """Like ``first_per_group``, but for wide rows. ``position_col`` must be unique within each group.

    Only keys and positions are sorted. The selected rows are then fetched with a pushdown filter so
    the scan can skip the rest.
    """
    top_n = compute_lookup(
        first_per_group(df.select(key, position_col), [key], [position_col], n)
    )
    cutoffs_df = top_n.rows.groupBy(key).agg(F.max(position_col).alias("end"))
    largest_cutoffs = cutoffs_df.orderBy(F.desc("end")).take(MAX_NAMED_GROUPS)
    predicate = F.lit(False)
    if largest_cutoffs:
        # The smallest collected cutoff is an upper bound for every group not listed individually.
        predicate = F.col(position_col) <= largest_cutoffs[-1].end
        for group, cutoff in largest_cutoffs[:-1]:
            predicate |= (F.col(key) == group) & (F.col(position_col) <= cutoff)
    return df.filter(predicate).join(top_n.table, [key, position_col])


def collect_in_order(item: Column | str, position: Column | str) -> Column:
    """Aggregate a group's items into an array sorted by ``position``. Group size must be bounded."""
    pairs = F.named_struct(F.lit("position"), position, F.lit("item"), item)
    return F.sort_array(F.collect_list(pairs))["item"]
