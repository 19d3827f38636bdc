"""Iteratively refine a per-group estimate without rescanning the input.

Groups that fit in one task run all iterations on an array after a single shuffle. Larger groups
stay distributed as (value, count) rows, with one aggregation per iteration.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.operators.groups import split_by_size
from wattmill.operators.lookups import compute_lookup
from wattmill.session import materialize


@dataclass(frozen=True)
class Refinement:
    """An iterative algorithm, defined as column expressions shared by both execution paths.

    Attributes:
        start: The initial state fields, including the boolean ``done``.
        terms: Maps the state and a value to that value's non-null contributions to the sums.
        update: Maps the state and one iteration's sums to all fields of the next state.
        max_passes: The maximum number of iterations for a group that never reaches ``done``.
    """

    start: Mapping[str, Column]
    terms: Callable[[Column, Column], Mapping[str, Column]]
    update: Callable[[Column, Column], Mapping[str, Column]]
    max_passes: int

    def advance(self, state: Column, sums: Column) -> Column:
        """Compute the next state from one iteration's sums."""
        fields = self.update(state, sums)
        return _struct({name: fields[name] for name in self.start})


def refine(
    df: DataFrame, keys: list[str], value_col: str, method: Refinement
) -> DataFrame:
    """Return one row per group with its final state fields as columns. Keys must not be null."""
    values = df.select(*keys, F.col(value_col).cast("double").alias("value"))
    small_groups, large_groups = split_by_size(values, keys)
    states = _refine_in_arrays(small_groups, keys, method)
    if large_groups is not None:
        states = states.unionByName(_refine_distributed(large_groups, keys, method))
    # Unpack through a generator so that predicate pushdown cannot re-evaluate the iterations.
    return states.select(*keys, F.inline(F.array("state")))


def _refine_in_arrays(df: DataFrame, keys: list[str], method: Refinement) -> DataFrame:
    def run_iteration(state: Column, _iteration: Column) -> Column:
        def add_terms(sums: Column, value: Column) -> Column:
            terms = method.terms(state, value).items()
            return _struct({name: sums[name] + term for name, term in terms})

        zero = F.lit(0.0)
        zeros = _struct(dict.fromkeys(method.terms(state, zero), zero))
        next_state = F.aggregate(
            "values", zeros, add_terms, lambda sums: method.advance(state, sums)
        )
        return F.when(state["done"], state).otherwise(next_state)

    # The cast makes every field nullable; otherwise a null from an iteration would become zero.
    [(_, state_type)] = df.select(_struct(method.start)).dtypes
    iterations = F.sequence(F.lit(1), F.lit(method.max_passes))
    final_state = F.aggregate(
        iterations, _struct(method.start).cast(state_type), run_iteration
    )
    grouped = df.groupBy(keys).agg(F.collect_list("value").alias("values"))
    return grouped.select(*keys, final_state.alias("state"))


def _refine_distributed(
    df: DataFrame, keys: list[str], method: Refinement
) -> DataFrame:
    state = F.col("state")
    counts = materialize(df.groupBy(*keys, "value").count())
    terms = method.terms(state, F.col("value")).items()
    sums = _struct({name: F.sum(term * F.col("count")) for name, term in terms}).alias(
        "sums"
    )
    next_state = method.advance(state, F.col("sums")).alias("state")

    groups = counts.select(keys).distinct()
    active = compute_lookup(groups.withColumn("state", _struct(method.start)))
    finished = []
    for _ in range(method.max_passes):
        totals = counts.join(active.table, keys).groupBy(*keys, "state").agg(sums)
        states = materialize(totals.select(*keys, next_state))
        finished.append(states.filter(state["done"]))
        # States are fixed-width and never grow in number, so the initial size stays an upper bound.
        active = active._replace(rows=states.filter(~state["done"]))
        if active.rows.isEmpty():
            break
    return reduce(DataFrame.unionByName, finished, active.rows)


def _struct(fields: Mapping[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
