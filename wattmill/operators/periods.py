"""Group consecutive rows into periods (gaps and islands)."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LagFunction = Callable[[Column | str], Column]


def number_periods(
    df: DataFrame,
    keys: list[str],
    order_by: str,
    continues_period: Callable[[LagFunction], Column],
) -> DataFrame:
    """Add a ``period_no`` that increments whenever a row starts a new period.

    ``continues_period`` receives a lag function and returns whether a row belongs to the same
    period as the previous row. The caller must keep each group small, by pre-aggregating it or
    splitting it into time buckets.
    """
    window = Window.partitionBy(*keys).orderBy(order_by)
    is_continuation = continues_period(lambda column: F.lag(column).over(window))
    return _assign_period_numbers(df, keys, order_by, is_continuation)


def merge_periods(periods: DataFrame, keys: list[str], max_gap: int) -> DataFrame:
    """Merge periods within each group that overlap or are at most ``max_gap`` seconds apart.

    ``periods`` must have the columns ``period_start``, ``period_end`` and ``n_readings``.
    """
    window = Window.partitionBy(*keys).orderBy("period_start")
    max_prior_end = F.max("period_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = F.col("period_start") - max_prior_end <= max_gap
    numbered = _assign_period_numbers(periods, keys, "period_start", is_continuation)
    return numbered.groupBy(*keys, "period_no").agg(*period_extent()).drop("period_no")


def period_extent() -> list[Column]:
    """Return aggregate expressions for a merged period's start, end and reading count."""
    return [
        F.min("period_start").alias("period_start"),
        F.max("period_end").alias("period_end"),
        F.sum("n_readings").alias("n_readings"),
    ]


def _assign_period_numbers(
    df: DataFrame, keys: list[str], order_by: str, is_continuation: Column
) -> DataFrame:
    flagged = df.withColumn("_break", F.when(is_continuation, 0).otherwise(1))
    window = Window.partitionBy(*keys).orderBy(order_by)
    return flagged.withColumn("period_no", F.sum("_break").over(window)).drop("_break")
