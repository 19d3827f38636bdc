"""Partition the pairwise comparisons of a similarity join into tiles of bounded size.

Nodes with the same band hash form a bucket. Each node that shares a bucket is assigned to one
block, together with its likely matches. Two blocks that have a bucket in common form a tile.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.llm.components import find_component_roots
from wattmill.llm.runtime import store
from wattmill.operators.salting import salted_join

TILE_KEYS = ["left_block", "right_block"]

# Takes each ``node`` with its ``block`` and the blocks to compare it against (``partners``).
# Returns, per tile, each linked ``node`` and the ``root`` it is connected to.
Verifier = Callable[[DataFrame], DataFrame]

# A node occupies one slot in its block per this many n-grams.
_NGRAMS_PER_SLOT = 2048
# A family is a large set of nodes already known to be connected, identified by its root.
_NO_FAMILY = -1
# Up to this many blocks, verifying all tiles of a home bucket is cheaper than finding its families.
_SMALL_HOME_BLOCKS = 64


def find_candidates(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket, given ``node``, ``set_id``, ``n_grams`` and ``bands``.

    A node's ``home`` is the largest bucket of any node it shares a bucket with. This co-locates
    near-duplicates in one home bucket that can be split into full blocks, and fewer blocks mean
    fewer tiles.
    """
    bucketed_nodes = _find_shared_buckets(nodes)
    memberships = bucketed_nodes.select(
        "node", "home", F.explode("buckets").alias("bucket")
    )
    bucket_homes = memberships.groupBy("bucket").agg(F.max("home").alias("home"))
    candidate_homes = salted_join(
        memberships.drop("home"), bucket_homes, ["bucket"], "node"
    )
    node_homes = candidate_homes.groupBy("node").agg(
        F.max("home")["bucket"].alias("home")
    )

    n_slots = F.ceil(F.col("n_grams") / _NGRAMS_PER_SLOT).alias("places")
    candidates = bucketed_nodes.drop("home").join(
        nodes.select("node", "set_id", n_slots), "node"
    )
    return store(
        candidates.join(node_homes, "node").withColumn("family", F.lit(_NO_FAMILY))
    )


def all_links(candidates: DataFrame, verify: Verifier, block_size: int) -> DataFrame:
    """Verify every pair of candidates that share a bucket, each pair in exactly one tile."""
    return verify(_add_partner_blocks(_assign_blocks(candidates, block_size)))


def connecting_links(
    candidates: DataFrame, verify: Verifier, block_size: int
) -> DataFrame:
    """Return links with the same connected components as ``all_links``, skipping redundant ones.

    Each block of a large home bucket is first compared with at most three others to find families.
    All pairs are then verified except those within a family. The cost is therefore linear for
    well-connected near-duplicates; only the outliers are compared with every block.
    """
    blocks = _assign_blocks(candidates, block_size)
    large_home_blocks = blocks.filter(F.col("n_blocks") > _SMALL_HOME_BLOCKS)
    if large_home_blocks.isEmpty():
        return verify(_add_partner_blocks(blocks))

    roots = find_component_roots(
        verify(_add_neighbour_blocks(large_home_blocks)).select("node", "root")
    )
    component_sizes = roots.groupBy("root").agg(F.count("*").alias("group_size"))
    large_components = store(component_sizes.filter(F.col("group_size") >= block_size))

    with_roots = candidates.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    with_sizes = salted_join(
        with_roots, large_components, ["root"], "node", "left", sizes=large_components
    )
    family = F.when(F.col("group_size").isNull(), _NO_FAMILY).otherwise(F.col("root"))
    regrouped = store(
        with_sizes.withColumn("family", family).select(candidates.columns)
    )
    return all_links(regrouped, verify, block_size).unionByName(
        roots, allowMissingColumns=True
    )


def replicate_to_tiles(df: DataFrame) -> DataFrame:
    """Replicate each row to every tile formed by its ``block`` and one of its ``partners``.

    Adds the ``TILE_KEYS`` columns and the ``is_left`` and ``is_right`` flags. Both flags are true
    when a block is paired with itself.
    """
    block, partner = F.col("block"), F.col("partner")
    replicated = df.withColumn("partner", F.explode("partners")).withColumns(
        {
            "left_block": F.least(block, partner),
            "right_block": F.greatest(block, partner),
            "is_left": block <= partner,
            "is_right": block >= partner,
        }
    )
    return replicated.drop("block", "partner", "partners")


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with its shared ``buckets``, and the largest of them as its ``home``."""
    memberships = nodes.select("node", F.explode("bands").alias("bucket"))
    bucket_sizes = memberships.groupBy("bucket").agg(F.count("*").alias("group_size"))
    shared_buckets = store(bucket_sizes.filter("group_size > 1"))
    joined = salted_join(
        memberships, shared_buckets, ["bucket"], "node", sizes=shared_buckets
    )
    home = F.max(F.struct("group_size", "bucket")).alias("home")
    return store(
        joined.groupBy("node").agg(home, F.collect_list("bucket").alias("buckets"))
    )


def _assign_blocks(candidates: DataFrame, block_size: int) -> DataFrame:
    """Add each node's ``block`` and its ``number`` among the ``n_blocks`` per home and family."""
    keys = ["home", "family"]
    block_counts = candidates.groupBy(keys).agg(
        F.ceil(F.sum("places") / block_size).alias("n_blocks")
    )
    number = F.pmod(F.xxhash64("set_id"), "n_blocks")
    joined = salted_join(candidates, block_counts, keys, "node")
    return store(
        joined.withColumns({"number": number, "block": _block_id(number)}).drop(
            "set_id"
        )
    )


def _block_id(number: Column) -> Column:
    return F.xxhash64("home", "family", number)


def _add_neighbour_blocks(blocks: DataFrame) -> DataFrame:
    """Set ``partners`` to the block, its parent and its children in a per-home binary tree."""
    number = F.col("number")
    neighbours = F.array(
        number, F.shiftright(number - 1, 1), 2 * number + 1, 2 * number + 2
    )
    valid_neighbours = F.filter(
        neighbours, lambda i: i.between(0, F.col("n_blocks") - 1)
    )
    partners = F.transform(valid_neighbours, _block_id).alias("partners")
    return blocks.select("node", "block", partners)


def _add_partner_blocks(blocks: DataFrame) -> DataFrame:
    """Set ``partners`` to the blocks that share a bucket with the node, excluding its family's."""

    def is_outside_family(other: Column) -> Column:
        return (other["family"] == _NO_FAMILY) | (other["family"] != F.col("family"))

    memberships = blocks.select(
        "node", "family", "block", F.explode("buckets").alias("bucket")
    )
    bucket_blocks = memberships.groupBy("bucket").agg(
        F.collect_set(F.struct("family", "block")).alias("met")
    )
    bucket_partners = bucket_blocks.withColumn(
        "family", F.explode(F.array_distinct("met.family"))
    ).select(
        "bucket", "family", F.filter("met", is_outside_family)["block"].alias("reached")
    )
    joined = salted_join(
        memberships,
        bucket_partners.filter("size(reached) > 0"),
        ["bucket", "family"],
        "node",
    )
    partners = F.array_distinct(F.flatten(F.collect_list("reached"))).alias("partners")
    return joined.groupBy("node", "block").agg(partners)
