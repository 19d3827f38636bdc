"""Lookup tables that are broadcast only if their measured size is within the limit."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from wattmill.session import materialize

BROADCAST_LIMIT_SETTING = "spark.wattmill.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_WORD = 8


class Lookup(NamedTuple):
    """A DataFrame with its row count and whether it is small enough to broadcast."""

    rows: DataFrame
    n_rows: int
    is_small: bool

    @property
    def table(self) -> DataFrame:
        """The DataFrame to join against, with a broadcast hint if it is small enough.

        Otherwise the join shuffles, and adaptive query execution splits skewed partitions.
        """
        return F.broadcast(self.rows) if self.is_small else self.rows


def measure_lookup(df: DataFrame) -> Lookup:
    """Measure the size of a DataFrame that is cheap to scan. Supports scalars and fixed-width structs."""
    row_bytes = F.lit(_fixed_bytes(df.schema))
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
    n_rows, n_bytes = df.agg(F.count("*"), F.sum(row_bytes)).first()
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
    )
    return Lookup(df, n_rows, is_small=(n_bytes or 0) <= int(limit))


def compute_lookup(df: DataFrame) -> Lookup:
    """Materialize ``df`` and measure its size."""
    return measure_lookup(materialize(df))


def _fixed_bytes(schema: StructType) -> int:
    nested_schemas = [
        field.dataType for field in schema if isinstance(field.dataType, StructType)
    ]
    return _WORD * (len(schema) + 1) + sum(map(_fixed_bytes, nested_schemas))
