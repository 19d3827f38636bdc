"""As-of join: match each row to the latest event with the same key at or before its timestamp."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattmill.functions.clock import SECONDS_PER_DAY, period_start
from wattmill.operators.groups import get_group_limit, find_large_groups


def as_of_join(
    df: DataFrame,
    events_df: DataFrame,
    keys: list[str],
    time_col: str,
    tolerance: int,
    output_col: str,
) -> DataFrame:
    """Join each row to the latest event with the same key that is 0 to ``tolerance`` seconds older.

    The event's non-key columns are added as the struct ``output_col``, which is null if there is no
    match. ``events_df`` must contain at most one row per key and second.

    Rows and events are unioned and sorted per key and time bucket to avoid generating candidate
    pairs. Events near the end of a bucket are replicated into the next. Rows in skewed buckets are
    salted, and those buckets' events are replicated for every salt value.
    """
    bucket_seconds = max(SECONDS_PER_DAY, tolerance)
    seconds = F.col(time_col).cast("bigint")
    bucket_start = period_start(seconds, bucket_seconds)
    overlapping_buckets = F.sequence(
        bucket_start,
        period_start(seconds + tolerance, bucket_seconds),
        F.lit(bucket_seconds).cast("bigint"),
    )
    event = F.struct(*(column for column in events_df.columns if column not in keys))

    left_df = df.withColumn("_stretch", bucket_start)
    right_df = events_df.select(*keys, time_col, event.alias(output_col))
    right_df = right_df.withColumn("_stretch", F.explode(overlapping_buckets))
    left_df, right_df = _add_salt(left_df, right_df, [*keys, "_stretch"], time_col)

    union_df = right_df.withColumn("_is_probe", F.lit(False)).unionByName(
        left_df.withColumn("_is_probe", F.lit(True)), allowMissingColumns=True
    )
    window = Window.partitionBy(*keys, "_stretch", "_lane").orderBy(
        time_col, "_is_probe"
    )
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched_df = union_df.withColumn(
        output_col, F.last(output_col, ignorenulls=True).over(window)
    )
    recent_event = F.when(
        seconds - F.col(output_col)[time_col] <= tolerance, F.col(output_col)
    )
    return matched_df.filter("_is_probe").select(
        *df.columns, recent_event.alias(output_col)
    )


def _add_salt(
    left_df: DataFrame, right_df: DataFrame, bucket_keys: list[str], time_col: str
) -> tuple[DataFrame, DataFrame]:
    skewed_buckets = find_large_groups(left_df, bucket_keys)
    if not skewed_buckets.n_rows:
        return left_df.withColumn("_lane", F.lit(0)), right_df.withColumn(
            "_lane", F.lit(0)
        )
    n_salts = F.coalesce(
        F.ceil(F.col("group_size") / get_group_limit(left_df)), F.lit(1)
    )
    salt = F.pmod(F.xxhash64(time_col, F.spark_partition_id()), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    return (
        left_df.join(skewed_buckets.table, bucket_keys, "left").withColumn(
            "_lane", salt
        ),
        right_df.join(skewed_buckets.table, bucket_keys, "left").withColumn(
            "_lane", all_salts
        ),
    )
