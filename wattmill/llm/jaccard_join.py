"""Cluster near-duplicate documents by the Jaccard similarity of their word n-gram sets.

1. Documents with identical sets collapse into one node, so exact duplicates add no further work.
2. Nodes are shuffled by MinHash band hash; nodes that share a hash form an LSH bucket.
3. Each node that shares a bucket is assigned to one size-bounded block with its likely matches.
   Two blocks that share a bucket form a tile, which is verified against the full n-gram sets.

Every node pair belongs to one tile, so no pair is verified or counted twice, and a large cluster of
near-duplicates is spread over many tasks. A tile emits one row per node rather than one per pair.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmill.llm.arrays import (
    to_binary_array,
    flatten_lists,
    offsets_to_segment_ids,
    split_batches_by_bytes,
    slice_texts_by_bytes,
)
from wattmill.llm.components import find_component_roots
from wattmill.llm.corpus import KEY_TYPE, select_one_row_per_key, select_keyed_texts
from wattmill.llm.hashing import fingerprint_strings
from wattmill.llm.minhash import (
    Banding,
    compute_band_hashes,
    choose_banding,
    compute_ngram_sets,
)
from wattmill.llm.runtime import prepare_executors, store
from wattmill.llm.tiling import (
    TILE_KEYS,
    Verifier,
    all_links,
    connecting_links,
    replicate_to_tiles,
    find_candidates,
)
from wattmill.operators.salting import salted_join

# Bytes of text hashed per batch, sized so that the n-grams fit in the CPU cache.
_BATCH_BYTES = 512 << 10
_MAX_MATRIX_CELLS = 4 << 20


def find_jaccard_clusters(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    block_size: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for every input row.

    Two rows are linked if the Jaccard similarity of their lowercased word ``n``-gram sets is at
    least ``threshold``. There are no false positives. A pair exactly at the threshold is found with
    probability ``recall``, and more similar pairs with higher probability. A cluster is a connected
    component of the link graph, and its ``class_id`` is its smallest document id.

    A text with fewer than ``n`` words only matches texts with the same words, so null, empty and
    blank texts form one cluster. Long texts are not truncated. Duplicate rows are linked to each
    other like any other match. Null ids sort last. Other columns are ignored, regardless of their
    names. Empty input returns an empty result.
    """
    clusters = _cluster_documents(
        docs, n, threshold, recall, partial(all_links, block_size=block_size)
    )
    id_columns = [F.col("doc.id").alias("doc_id"), F.col("first.id").alias("class_id")]
    return clusters.select(*id_columns, "class_size", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    block_size: int = 128,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, preserving all columns.

    Clusters are defined as in ``find_jaccard_clusters``. Links are not counted, so near-duplicates
    already known to share a cluster are not compared again.
    """
    find_links = partial(connecting_links, block_size=block_size)
    clusters = _cluster_documents(docs, n, threshold, recall, find_links)
    return select_one_row_per_key(
        docs, clusters.select(F.col("first").alias("doc")).distinct()
    )


def _cluster_documents(
    docs: DataFrame,
    n: int,
    threshold: float,
    recall: float,
    find_links: Callable[[DataFrame, Verifier], DataFrame],
) -> DataFrame:
    prepare_executors(docs.sparkSession)
    texts = select_keyed_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    compute_signatures = partial(
        _compute_signatures, n=n, banding=choose_banding(threshold, recall)
    )
    schema = f"doc {KEY_TYPE}, set_id binary, n_grams int, bands array<bigint>"
    signatures = store(texts.mapInArrow(compute_signatures, schema))
    distinct_sets = signatures.groupBy("set_id").agg(
        F.min("doc").alias("doc"),
        F.count("*").alias("group_size"),
        F.first("n_grams").alias("n_grams"),
        F.first("bands").alias("bands"),
    )
    nodes = store(distinct_sets.withColumn("node", F.monotonically_increasing_id()))

    candidates = find_candidates(nodes)
    candidate_docs = nodes.select("node", "doc", "group_size").join(
        candidates, "node", "left_semi"
    )
    candidate_texts = (
        texts.join(candidate_docs.hint("shuffle_hash"), "doc")
        .drop("doc")
        .dropDuplicates(["node"])
    )
    links = find_links(
        candidates,
        partial(
            _verify_candidates, texts=store(candidate_texts), n=n, threshold=threshold
        ),
    )

    members = signatures.select("doc", "set_id")
    return salted_join(
        members, _compute_cluster_stats(nodes, links), ["set_id"], "doc", sizes=nodes
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], n: int, banding: Banding
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
        ngram_sets = compute_ngram_sets(batch["text"], n)
        ngrams, offsets = flatten_lists(ngram_sets)
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "set_id": fingerprint_strings(
                    to_binary_array(ngrams, offsets * ngrams.itemsize)
                ),
                "n_grams": ngram_sets.value_lengths(),
                "bands": compute_band_hashes(ngram_sets, banding),
            }
        )


def _verify_candidates(
    partnered: DataFrame, texts: DataFrame, n: int, threshold: float
) -> DataFrame:
    @F.arrow_udf("array<bigint>")
    def extract_ngrams(texts: pa.Array) -> pa.Array:
        slices = slice_texts_by_bytes(texts, _BATCH_BYTES)
        return pa.concat_arrays([compute_ngram_sets(texts[rows], n) for rows in slices])

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _find_links_in_tile(tile, Fraction(threshold).limit_denominator())

    with_texts = texts.join(partnered.hint("shuffle_hash"), "node")
    tiles = replicate_to_tiles(
        with_texts.withColumn("grams", extract_ngrams("text")).drop("text")
    ).groupBy(TILE_KEYS)
    return store(
        tiles.applyInArrow(verify_tile, "node bigint, root bigint, n_links bigint")
    )


def _find_links_in_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked node with its count of linked rows and its smallest reachable node."""
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    ngrams, offsets = flatten_lists(tile["grams"].combine_chunks())
    sizes = np.diff(offsets)
    intersection = _count_shared_ngrams(ngrams, offsets, left, right)
    union = sizes[left, None] + sizes[right] - intersection
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[np.ix_(left, right)] = (
        intersection * threshold.denominator >= union * threshold.numerator
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)

    nodes = tile["node"].to_numpy()
    n_links = adjacency @ tile["group_size"].to_numpy()
    roots = nodes
    while (
        (new_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) < roots
    ).any():
        roots = new_roots
    return pa.table({"node": nodes, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _count_shared_ngrams(
    ngrams: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the n-grams shared by each left-right pair of sets using binary matrix products."""
    codes = pa.array(ngrams).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    rows = offsets_to_segment_ids(offsets)[shared_mask]
    columns = np.cumsum(is_shared)[codes[shared_mask]] - 1
    n_sets = len(offsets) - 1
    n_columns = int(is_shared.sum())
    chunk_width = max(1, min(n_columns, _MAX_MATRIX_CELLS // n_sets))
    intersection = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_columns, chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        incidence = np.zeros((n_sets, chunk_width), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersection


def _compute_cluster_stats(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Map each ``set_id`` to its cluster's ``first`` document, size and per-row ``n_links``."""
    roots = find_component_roots(links.select("node", "root"))
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    joined = nodes.join(roots, "node", "left").join(degrees, "node", "left")
    with_roots = store(
        joined.select(
            "set_id",
            "doc",
            "group_size",
            F.coalesce("root", "node").alias("root"),
            (F.coalesce("n_links", F.lit(0)) + F.col("group_size") - 1).alias(
                "n_links"
            ),
        )
    )
    clusters = with_roots.groupBy("root").agg(
        F.min("doc").alias("first"), F.sum("group_size").alias("class_size")
    )
    with_stats = salted_join(with_roots, clusters, ["root"], "set_id")
    return with_stats.select("set_id", "first", "class_size", "n_links")
