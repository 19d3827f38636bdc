"""Plain Parquet outputs. Writing fails if the destination already exists."""

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

ACCEPTED = "accepted"
QUARANTINED = "quarantined"

_SALTS_PER_PARTITION = 16


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitioned_writer(df: DataFrame, partition_col: str) -> DataFrameWriter:
    """Return a partitioned writer that limits small files and splits large partitions over tasks."""
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        return df.hint("rebalance", partition_col).write.partitionBy(partition_col)
    # The rebalance hint requires AQE, which stateful streaming disables, so fall back to salting.
    salt = F.pmod(F.xxhash64(*df.columns), _SALTS_PER_PARTITION)
    return df.repartition(partition_col, salt).write.partitionBy(partition_col)


def outcome(is_accepted: Column) -> Column:
    """A partition column that sends each row to ``outcome=accepted`` or ``outcome=quarantined``.

    One write then fills a table and its quarantine, so the input is decoded once and every row
    lands in exactly one of the two.
    """
    return F.when(is_accepted, ACCEPTED).otherwise(QUARANTINED).alias("outcome")
