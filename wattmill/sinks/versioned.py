"""Versioned Parquet tables that support atomically replacing multiple files or partitions.

Spark's overwrite mode deletes before it renames, so a failure in between loses data. Here every
commit writes to a new directory, then publishes a small manifest of file or partition locations::

    data-<id>/part-*.parquet            the data files of a VersionedTable
    data-<id>/part=<value>/             the partitions of a PartitionedTable
    versions/<number>.json
"""

import json
import logging
from collections import deque
from collections.abc import Callable, Collection
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattmill.files import resolve_hadoop_path, glob_names, publish_note, read_text_file
from wattmill.sinks.tables import partitioned_writer

log = logging.getLogger(__name__)

# Number of versions to retain, so that in-flight queries can finish while a stream commits.
KEPT_VERSIONS = 10


class VersionedTable:
    """The latest snapshot of a file-based table. Supports concurrent readers and a single writer.

    ``version`` is -1 until the first commit.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        manifest_names = glob_names(spark, f"{path}/versions/*.json")
        self.version = max(
            (int(name.removesuffix(".json")) for name in manifest_names), default=-1
        )
        self._manifest = {"folders": {}}
        if self.exists:
            self._manifest = json.loads(
                read_text_file(spark, f"{path}/{_manifest_name(self.version)}")
            )
        self._made_here: set[str] = set()
        self._needed_lately: deque[set[str]] = deque(maxlen=KEPT_VERSIONS)

    @property
    def exists(self) -> bool:
        """Whether a version has been committed."""
        return self.version >= 0

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the files or partitions in ``parts`` that exist."""
        if not self.exists:
            raise FileNotFoundError(f"there is no table at {self._path}")
        dir_by_part = self._manifest["folders"]
        schema = StructType.fromJson(self._manifest["schema"])
        selected_parts = (
            dir_by_part if parts is None else dir_by_part.keys() & set(parts)
        )
        paths = (
            f"{self._path}/{dir_by_part[part]}/{part}"
            for part in sorted(selected_parts)
        )
        return self._spark.read.schema(schema).parquet(*paths)

    def commit(
        self,
        rows: DataFrame,
        replacing: Collection[str] = (),
        version: int | None = None,
    ) -> None:
        """Atomically add ``rows`` and remove the files or partitions listed in ``replacing``."""
        version = self.version + 1 if version is None else version
        commit_dir = f"data-{uuid4().hex}"
        manifest_name = _manifest_name(version)
        self._write(rows, f"{self._path}/{commit_dir}")

        dir_by_part = dict(self._manifest["folders"])
        for part in replacing:
            dir_by_part.pop(part, None)
        for part in glob_names(self._spark, f"{self._path}/{commit_dir}/part*"):
            dir_by_part[part] = commit_dir
        manifest = {"schema": rows.schema.jsonValue(), "folders": dir_by_part}
        if not publish_note(
            self._spark, f"{self._path}/{manifest_name}", json.dumps(manifest)
        ):
            raise FileExistsError(
                f"another writer committed version {version} of {self._path}"
            )
        self.version, self._manifest = version, manifest
        log.info("committed version %d of %s", version, self._path)

        self._made_here |= {commit_dir, manifest_name}
        self._needed_lately.append({manifest_name, *dir_by_part.values()})
        self._remove_own_superseded_files()

    def _write(self, rows: DataFrame, output_dir: str) -> None:
        rows.write.parquet(output_dir)

    def _remove_own_superseded_files(self) -> None:
        """Delete files written by this instance that no retained version references.

        This keeps a long-running stream from filling the disk.
        """
        for relative_path in self._made_here.difference(*self._needed_lately):
            fs, hadoop_path = resolve_hadoop_path(
                self._spark, f"{self._path}/{relative_path}"
            )
            fs.delete(hadoop_path, True)
            self._made_here.remove(relative_path)


class PartitionedTable(VersionedTable):
    """A versioned table in which each commit overwrites only the partitions it has rows for.

    ``partition`` is the expression that derives a row's partition value. It must be a date, an
    integer or a short string, with bounded cardinality.
    """

    def __init__(self, spark: SparkSession, path: str, partition: Column) -> None:
        super().__init__(spark, path)
        self._partition = partition

    def merge(
        self,
        updates_df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        version: int,
    ) -> None:
        """Overwrite the affected partitions with ``combine(existing_df, updates_df)``.

        A version that the table has already reached is skipped, so replaying a batch is idempotent.
        """
        if version <= self.version:
            return
        if not self.exists:
            self.commit(updates_df, version=version)
            return
        updates_df.persist()
        try:
            affected_partitions = (
                updates_df.select(self._partition.cast("string")).distinct().collect()
            )
            existing_df = self.read(
                [f"part={value}" for (value,) in affected_partitions]
            )
            self.commit(combine(existing_df, updates_df), version=version)
        finally:
            updates_df.unpersist()

    def _write(self, rows: DataFrame, output_dir: str) -> None:
        partitioned_writer(rows.withColumn("part", self._partition), "part").parquet(
            output_dir
        )


def _manifest_name(version: int) -> str:
    return f"versions/{version}.json"
