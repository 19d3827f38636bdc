"""Array expressions that are not built into Spark."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def cumulative_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending to an array copies it, so a single pass would take quadratic time. This uses a
    Hillis-Steele scan instead, which doubles the offset on each pass.
    """

    def add_shifted_sums(acc: Column, pass_index: Column) -> Column:
        offset = F.pow(2, pass_index).cast("int")
        return F.transform(acc, lambda x, i: x + F.zeroifnull(F.get(acc, i - offset)))

    def compute_prefix_sums(values: Column) -> Column:
        pass_indices = F.sequence(
            F.lit(0), F.log2(F.array_size(values) + 1).cast("int")
        )
        return F.aggregate(pass_indices, values, add_shifted_sums)

    return evaluate_once(numbers, compute_prefix_sums)


def array_mean(numbers: Column) -> Column:
    """Return the mean of an array, or null if it is empty. Elements must be non-null."""
    return F.try_divide(
        F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x), F.array_size(numbers)
    )


def array_median(numbers: Column) -> Column:
    """Return the median of an array, or null if it is empty. Elements must be non-null."""

    def compute_median(sorted_values: Column) -> Column:
        n = F.array_size(sorted_values)
        return (
            F.get(sorted_values, F.shiftright(n - 1, 1))
            + F.get(sorted_values, F.shiftright(n, 1))
        ) / 2

    return evaluate_once(F.sort_array(numbers), compute_median)
