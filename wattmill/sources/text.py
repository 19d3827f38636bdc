"""Line-based readers for text and CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.operators.numbering import number_consecutive_blocks
from wattmill.session import changed_settings, stage

_MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every ``line`` of the text files under ``path``."""
    return spark.read.text(path, recursiveFileLookup=True).withColumnRenamed(
        "value", "line"
    )


def read_numbered_lines(
    spark: SparkSession, path: str, cap: int | None = None
) -> DataFrame:
    """Read every ``line`` with its ``file_name`` (the full path) and zero-based ``line_no``.

    Large files are read in parallel splits; a line's number is its index within its split plus the
    number of lines in the file's earlier splits. The result is staged in the shared directory. If
    ``cap`` is set, only the first ``cap`` lines of each file are staged.
    """
    scan_df = spark.read.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("scan_no"),
        F.col("value").alias("line"),
    )
    if cap is None:
        return _add_line_numbers(stage(scan_df))
    # The files are scanned twice, and the splits must match even if the executor count changes.
    n_splits = (
        spark.conf.get(_MIN_SPLITS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    with changed_settings(spark, {_MIN_SPLITS_SETTING: n_splits}):
        return stage(_add_line_numbers(scan_df).filter(F.col("line_no") < cap))


def _add_line_numbers(scan_df: DataFrame) -> DataFrame:
    numbered_df = number_consecutive_blocks(
        scan_df, ["file_name"], "split_start", "scan_no", "line_no"
    )
    return numbered_df.select("file_name", "line_no", "line")
