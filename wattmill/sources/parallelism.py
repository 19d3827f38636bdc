"""Repartition small inputs so that expensive per-row processing uses all cores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattmill.files import get_total_bytes
from wattmill.operators.numbering import row_index_in_partition

# Spark's default minimum and maximum split size for a scan task.
_MIN_SPLIT_BYTES = 4 << 20
_MAX_SPLIT_BYTES = 128 << 20


def ensure_parallelism(df: DataFrame, path: str, key: str) -> DataFrame:
    """Repartition ``df`` by ``key`` if its scan of ``path`` leaves at least half the cores idle.

    Each Parquet row group is read by a single task, so a table with few row groups would also be
    decoded by few tasks. Large tables are never shuffled here.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    total_bytes = get_total_bytes(spark, path)
    if total_bytes >= n_cores * _MAX_SPLIT_BYTES:
        return df
    if (
        2 * total_bytes <= n_cores * _MIN_SPLIT_BYTES
        or 2 * _count_non_empty_splits(spark, path) <= n_cores
    ):
        return df.repartition(n_cores, key)
    return df


def _count_non_empty_splits(spark: SparkSession, path: str) -> int:
    # With an empty schema, the scan reads only the Parquet footers.
    scan_df = spark.read.schema(StructType()).parquet(path, recursiveFileLookup=True)
    return len(
        scan_df.select(row_index_in_partition().alias("place"))
        .filter("place = 0")
        .collect()
    )
