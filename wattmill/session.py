"""Spark session setup, and checkpointing and staging of intermediate results in shared storage."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wattmill.files import resolve_hadoop_path

# These settings do not affect results; they only improve performance and cleanup on large runs.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single row of a document table can hold thousands of records.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    config = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("wattmill").config(map=config).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that the whole cluster shares"
        )
    return _local_temp_root()


@cache
def _local_temp_root() -> str:
    return tempfile.mkdtemp(prefix="wattmill-")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory, for output with no explicit destination."""
    return f"{get_shared_root(spark)}/wattmill/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_root(rows.sparkSession))
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` as Parquet and read them back.

    Prefer this to ``materialize`` for large data that downstream steps read only in part.
    """
    return rows.sparkSession.read.schema(rows.schema).parquet(stage_files(rows))


def stage_files(rows: DataFrame) -> str:
    """Write ``rows`` as Parquet to a new staging directory that is deleted on application exit."""
    staging_dir = new_output_path(rows.sparkSession, "staged")
    rows.write.parquet(staging_dir)
    fs, hadoop_path = resolve_hadoop_path(rows.sparkSession, staging_dir)
    fs.deleteOnExit(hadoop_path)
    return staging_dir
