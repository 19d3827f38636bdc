"""Session helpers for the operators: executor setup and materialization of intermediate tables."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from wattmill.files import resolve_hadoop_path
from wattmill.session import changed_settings, new_output_path, stage

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_STORAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")
    package_dir = Path(__file__).parents[1]
    # If the package is not a directory, it came from an archive that Spark already distributes.
    if spark.sparkContext not in _prepared_contexts and package_dir.is_dir():
        spark.sparkContext.addPyFile(_write_archive(spark, package_dir))
        _prepared_contexts.add(spark.sparkContext)


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back to truncate its lineage.

    The upstream shuffle files are never needed again, so Spark is set to delete them immediately.
    """
    with changed_settings(df.sparkSession, _STORAGE_SETTINGS):
        return stage(df)


def _write_archive(spark: SparkSession, package_dir: Path) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_output_path(spark, 'library')}.zip"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    fs.deleteOnExit(hadoop_path)
    return path
