import os
import sys
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import odd_tables, write_tables
from wattmill.operators.groups import GROUP_LIMIT_SETTING
from wattmill.operators.lookups import BROADCAST_LIMIT_SETTING
from wattmill.schemas import TABLE_SCHEMAS
from wattmill.session import build_session
from wattmill.streaming.runner import BATCH_INTERVAL_SETTING

# This zone has a DST transition on 10 March 2024, which must not affect any result.
TIME_ZONE = "America/Los_Angeles"

JAVA_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=1g",
    "-XX:+UseParallelGC",
]
if sys.platform == "linux":
    # Hadoop spawns a subprocess for every file it creates.
    JAVA_OPTIONS.append("-Djdk.lang.Process.launchMechanism=VFORK")


@pytest.fixture(scope="session")
def session(tmp_path_factory) -> Iterator[SparkSession]:
    spark = build_session(
        {
            "spark.master": "local[*, 2]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            # Thousands of tiny jobs gain nothing from large pages, JIT optimisation or checksums.
            "spark.buffer.pageSize": "2m",
            "spark.driver.extraJavaOptions": " ".join(JAVA_OPTIONS),
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.session.timeZone": TIME_ZONE,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            BATCH_INTERVAL_SETTING: "0 seconds",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    yield spark
    spark.stop()


@pytest.fixture
def configure(session) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, session.conf.get(key, None))
        session.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            session.conf.unset(key)
        else:
            session.conf.set(key, value)


@pytest.fixture
def spark(session, configure) -> SparkSession:
    """Return the shared session, restoring its time zone if the command under test changes it."""
    configure("spark.sql.session.timeZone", TIME_ZONE)
    return session


@pytest.fixture
def as_if_huge(configure) -> None:
    """Force the large-table code paths on small tables: many ranges and no broadcast joins."""
    configure(GROUP_LIMIT_SETTING, 7)
    configure(BROADCAST_LIMIT_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.optimizer.windowGroupLimitThreshold", 1)


@pytest.fixture(params=["ordinary limits", "tiny limits"])
def any_limits(request) -> None:
    if request.param == "tiny limits":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(params=["sample_dir", "odd_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds the sample data folders"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLE_SCHEMAS, ())
    )
