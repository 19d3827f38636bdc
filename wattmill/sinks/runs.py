"""Append-only stores with one directory per run.

A store is an ordinary Parquet table partitioned by ``run_id``. It is created on the first write.
"""

import re
from datetime import UTC, datetime
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wattmill.files import exists, glob_names, atomic_write_if_absent


class SavedRun(NamedTuple):
    """A run's ID and its rows as read back from the store."""

    run_id: str
    rows: DataFrame


def new_run_id() -> str:
    """Generate a unique run ID that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"


def run_folder(store_path: str, run_id: str) -> str:
    """Validate ``run_id`` and return the path of its partition directory."""
    if not re.fullmatch(r"[\w.-]+", run_id, re.ASCII):
        raise ValueError(
            f"a run id takes only letters, digits, '_', '.' and '-': {run_id!r}"
        )
    return f"{store_path}/run_id={run_id}"


def save_run(df: DataFrame, store_path: str, run_id: str | None = None) -> SavedRun:
    """Append ``df`` as one run, skipping the write if ``run_id`` already exists in the store."""
    spark = df.sparkSession
    run_id = run_id or new_run_id()
    run_dir = run_folder(store_path, run_id)
    atomic_write_if_absent(spark, run_dir, df.write.parquet)
    return SavedRun(run_id, spark.read.schema(df.schema).parquet(run_dir))


def list_runs(spark: SparkSession, store_path: str) -> list[str]:
    """Return the sorted run IDs in a store, or an empty list if the store does not exist."""
    return [
        name.removeprefix("run_id=")
        for name in glob_names(spark, f"{store_path}/run_id=*")
    ]


def read_run(spark: SparkSession, store_path: str, run_id: str) -> DataFrame:
    """Read the rows of one run."""
    return spark.read.parquet(run_folder(store_path, run_id))


def read_all_runs(spark: SparkSession, store_path: str, schema: str) -> DataFrame:
    """Read all runs into one DataFrame, which is empty if the store does not exist."""
    paths = [store_path] if exists(spark, store_path) else []
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
