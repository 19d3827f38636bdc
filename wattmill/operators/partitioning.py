"""Repartitioning helpers that derive the partition count from the row count.

Spark sizes tasks by compressed bytes. A reading compresses to a few bytes, so one task gets many
millions of rows, and hashing or sorting them takes twenty times their compressed size in memory.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TASK_ROWS_SETTING = "spark.wattmill.taskRows"
_DEFAULT_TASK_ROWS = 500_000


def repartition_by_keys(df: DataFrame, keys: list[str], n_rows: int) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into enough partitions to process ``n_rows`` rows.

    A subsequent aggregation, window or join on these keys reuses the partitioning; pass the same
    ``n_rows`` for both sides of a join. Semi and anti joins are the exception, because Catalyst
    pushes them below the shuffle.
    """
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / rows_per_task)
    )
    return df.repartition(n_partitions, *keys)


def repartition_by_origin(df: DataFrame, keys: list[str], n_rows: int) -> DataFrame:
    """Like ``repartition_by_keys``, with the current partition ID as an extra key, ``origin``.

    Grouping by ``keys`` and ``origin`` pre-aggregates a hot key in small tasks, much like a partial
    aggregate.
    """
    return repartition_by_keys(
        df.withColumn("origin", F.spark_partition_id()), [*keys, "origin"], n_rows
    )
