"""Utilities for any Hadoop file system, including atomic file and directory writes."""

import logging
from collections.abc import Callable
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create the folder {path}")


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the basenames of the paths that match a glob pattern."""
    return [path.rpartition("/")[2] for path in glob_paths(spark, pattern)]


def atomic_write_if_absent(
    spark: SparkSession, target: str, write: Callable[[str], None]
) -> bool:
    """Call ``write`` on a hidden staging path, then atomically rename it to ``target``.

    Readers never see partial output. If ``target`` already exists, skip the write and return
    False, which makes retries idempotent.
    """
    fs, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        log.info("%s is already there and is left as it is", target)
        return False
    staging_path = f"{target_path.getParent().toString()}/_staging-{uuid4().hex}"
    write(staging_path)
    if fs.exists(target_path) or not fs.rename(
        resolve_hadoop_path(spark, staging_path)[1], target_path
    ):
        raise OSError(f"could not publish {staging_path} as {target}")
    return True


def publish_note(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically write a small text file, unless it already exists."""

    def write_text(staging_path: str) -> None:
        fs, hadoop_path = resolve_hadoop_path(spark, staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    return atomic_write_if_absent(spark, path, write_text)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
