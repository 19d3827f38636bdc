"""Aggregate expressions for the two reading measures, work and load."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattmill.functions.stats import finite_or_null
from wattmill.schemas import MEASURES

_TOTAL_COLUMNS = ["n_readings", "n_work", "n_load", "work_sum", "load_sum"]


def measure_value(measure: str, finite_only: bool = False) -> Column:
    """Return a reading's value if its property matches ``measure``, otherwise null."""
    value = finite_or_null(F.col("value")) if finite_only else F.col("value")
    return F.when(F.col("property") == MEASURES[measure], value)


def measure_means(finite_only: bool = False) -> list[Column]:
    """Compute double-precision ``work`` and ``load`` means in one pass, ignoring nulls."""
    return [
        F.avg(measure_value(measure, finite_only)).alias(measure)
        for measure in MEASURES
    ]


def measure_totals(finite_only: bool = False) -> list[Column]:
    """Return partial aggregates (counts and sums) that, unlike means, can be merged later."""
    values = {measure: measure_value(measure, finite_only) for measure in MEASURES}
    return [
        F.count("*").alias("n_readings"),
        *(F.count(value).alias(f"n_{measure}") for measure, value in values.items()),
        *(F.sum(value).alias(f"{measure}_sum") for measure, value in values.items()),
    ]


def sum_measure_totals() -> list[Column]:
    """Merge the partial aggregates produced by ``measure_totals``."""
    return [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]


def means_from_totals() -> list[Column]:
    """Compute the ``work`` and ``load`` means from the ``measure_totals`` columns."""
    return [
        F.try_divide(f"{measure}_sum", f"n_{measure}").alias(measure)
        for measure in MEASURES
    ]
