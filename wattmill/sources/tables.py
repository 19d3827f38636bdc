"""Read the Parquet tables in a data directory using their declared schemas."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattmill.schemas import READINGS_SCHEMA, TABLE_SCHEMAS
from wattmill.sources.parallelism import ensure_parallelism

# An evenly distributed column to repartition each raw text table by.
_REPARTITION_KEYS = {
    "reading_csv_lines": "line_no",
    "topic_messages": "msg_offset",
    "reading_docs": "doc_id",
    "landed_docs": "doc_id",
    "result_docs": "doc_no",
    "trial_log_lines": "line_no",
    "trial_sheet_lines": "line_no",
    "documents": "doc_id",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables listed in ``wattmill.schemas.TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_raw_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw text table for full decoding, repartitioning it for parallelism if it is small."""
    df = read_table(spark, data_dir, table_name)
    return ensure_parallelism(
        df, table_path(data_dir, table_name), _REPARTITION_KEYS[table_name]
    )


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read typed readings from any Parquet table that has the seven reading columns."""
    return spark.read.schema(READINGS_SCHEMA).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid running Python on executors."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
