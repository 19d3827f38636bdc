"""Projections that are too expensive to evaluate more than once."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but downstream filters reuse the computed values.

    Predicate pushdown inlines projected expressions into the filter, which would re-parse a record
    for every reference. Catalyst cannot push a filter below the generator that produces its
    columns, so a single-row generator serves as an optimization barrier.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.withColumn("_values", values).select(
        *passthrough_cols, F.inline(F.array("_values"))
    )
