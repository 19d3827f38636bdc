"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmill.llm.runtime import store
from wattmill.operators.salting import salted_join


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two integer columns. Root nodes get no row of their own. No step increases
    the edge count or collects a node's neighbours, and the number of iterations is logarithmic in
    the component size.
    """
    columns = edges.columns
    parents = edges.select(
        F.greatest(*columns).alias("node"), F.least(*columns).alias("parent")
    )
    parents = store(parents.filter("node != parent").distinct())
    while not _is_star_forest(parents):
        parents = store(_large_star(store(_small_star(parents))))
    return parents.withColumnRenamed("parent", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each node's parent with that parent's smallest parent, if it has one."""
    grandparents = _find_min_parents(edges).withColumnRenamed("node", "parent")
    joined = salted_join(edges, grandparents, ["parent"], "node", "left")
    return joined.select(
        "node", F.coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and link its other parents to that parent."""
    joined = salted_join(edges, _find_min_parents(edges), ["node"], "parent")
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(
        child.alias("node"), F.col("smallest").alias("parent")
    ).distinct()


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) as (node, child, parent)"
    )
    role_counts = roles.groupBy("node").agg(
        (F.sum("child") + F.max("parent")).alias("n_roles")
    )
    return role_counts.filter("n_roles > 1").count() == 0
