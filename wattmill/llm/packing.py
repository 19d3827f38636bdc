"""Pack tokenized documents into full training sequences with balanced compute cost.

With per-document attention, a segment of n tokens costs about n + n^2 / ``parity``, where
``parity`` is the length at which attention costs as much as the rest of the model: roughly six
times the hidden size. Balancing sequence costs avoids stragglers among data-parallel workers.
"""

import math
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.llm.arrays import to_list_array, lengths_to_offsets, flatten_lists
from wattmill.llm.corpus import select_keyed_texts
from wattmill.llm.runtime import prepare_executors, store
from wattmill.llm.tokenizer import broadcast_tokenizer

# Per-row overhead added to the text size, so that buckets of tiny documents are also bounded.
_ROW_BYTES = 64
_MAX_HEAVY_ROWS = 1000


class PackedSegment(NamedTuple):
    """``length`` tokens of a document from ``start``, placed in a sequence at ``offset``."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
    eos_id: int = 0,
    parity: float = 4096,
    lot_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize the documents, append ``eos_id`` to each, and pack the tokens into sequences.

    The result has one row per segment: ``doc_id``, ``doc_tokens``, ``start``, ``length``, ``ids``,
    ``sequence_id``, ``offset`` and ``cost``. Documents are hashed into buckets of about
    ``lot_bytes``, so each bucket is an unbiased sample of the corpus. Each bucket is packed into
    the minimum number of sequences. Sequence ids are unique but not consecutive.

    A null or empty text yields only ``eos_id``, and a long text spans multiple sequences. Every row
    is packed, including duplicate rows and rows with null or duplicate ids. Ties on length are
    broken by id. Other columns are ignored, regardless of their names. Empty input returns an empty
    result.
    """
    if capacity < 1:
        raise ValueError("a sequence must have room for a token")
    prepare_executors(docs.sparkSession)
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids, offsets = flatten_lists(
            tokenizer().encode(bucket["text"].combine_chunks())
        )
        n_tokens = np.diff(offsets) + 1
        segments = PackedSegment(
            *np.array(sorted(pack_segments(n_tokens.tolist(), capacity, parity))).T
        )
        return pa.table(
            {
                "doc_id": bucket["doc_id"].take(segments.document),
                "doc_tokens": n_tokens[segments.document],
                "start": segments.start,
                "length": segments.length,
                "ids": to_list_array(
                    np.insert(ids, offsets[1:], eos_id),
                    lengths_to_offsets(segments.length),
                ),
                "sequence_id": (bucket["lot"][0].as_py() << 32) + segments.sequence,
                "offset": segments.offset,
            }
        )

    texts = select_keyed_texts(docs)
    bucketed_texts = texts.select(
        _assign_bucket(texts, lot_bytes).alias("lot"),
        F.col("doc.id").alias("doc_id"),
        F.make_valid_utf8("text").alias("text"),
    )
    # Buckets are few and similar in size, so round-robin balances tasks better than hashing.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = bucketed_texts.repartitionById(n_partitions, "lot").groupBy("lot")
    packed = buckets.applyInArrow(
        pack_bucket,
        "doc_id bigint, doc_tokens bigint, start bigint, length bigint, ids array<int>, "
        "sequence_id bigint, offset bigint",
    )
    return packed.withColumn("cost", estimate_segment_cost(F.col("length"), parity))


def assemble_sequences(
    segments: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return the padded ``ids``, segment ``lengths`` and total ``cost`` per ``sequence_id``."""
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    sequences = segments.groupBy("sequence_id").agg(
        sorted_segments, F.sum("cost").alias("cost")
    )
    ids = F.flatten("pieces.ids")
    padded = F.concat(ids, F.array_repeat(F.lit(pad_id), capacity - F.size(ids)))
    lengths = F.col("pieces.length").alias("lengths")
    return sequences.select("sequence_id", padded.alias("ids"), lengths, "cost")


def estimate_segment_cost(length: int | Column, parity: float) -> float | Column:
    """Estimate a segment's training cost as a linear token term plus a quadratic attention term."""
    return length + length * length / parity


def pack_segments(
    n_tokens: list[int], capacity: int, parity: float
) -> Iterator[PackedSegment]:
    """Greedily assign documents, longest first, to the lowest-cost sequence with enough space.

    A document that fits in no sequence is split: it fills the sequence with the most free space,
    and the remainder is requeued.
    """
    pending = [(-length, document, 0) for document, length in enumerate(n_tokens)]
    heapify(pending)
    # Lengths are non-increasing, so a sequence that fits one document also fits any later one.
    cost_heap: list[tuple[float, int, int]] = []
    space_heap = [
        (0, 0.0, sequence) for sequence in range(math.ceil(sum(n_tokens) / capacity))
    ]
    while pending:
        neg_length, document, start = heappop(pending)
        length = -neg_length
        while space_heap and space_heap[0][0] + length <= capacity:
            used, cost, sequence = heappop(space_heap)
            heappush(cost_heap, (cost, sequence, used))
        if cost_heap:
            cost, sequence, used = heappop(cost_heap)
        else:
            used, cost, sequence = heappop(space_heap)
            length = capacity - used
            heappush(pending, (neg_length + length, document, start + length))
        yield PackedSegment(document, start, length, sequence, used)
        heappush(
            space_heap,
            (used + length, cost + estimate_segment_cost(length, parity), sequence),
        )


def _assign_bucket(texts: DataFrame, lot_bytes: int) -> Column:
    """Return each row's hash bucket, salting duplicates that overflow one by input partition id."""
    key = F.xxhash64("doc")
    size_bytes = F.sum(F.octet_length("text") + _ROW_BYTES).alias("weight")
    key_sizes = store(
        texts.groupBy(key.alias("key")).agg(size_bytes, F.count("*").alias("copies"))
    )
    n_buckets = max(
        1, math.ceil((key_sizes.agg(F.sum("weight")).first()[0] or 0) / lot_bytes)
    )
    skewed_keys = key_sizes.filter(
        (F.col("copies") > 1) & (F.col("weight") > lot_bytes)
    )
    top_skewed_keys = (
        skewed_keys.orderBy(F.desc("weight")).limit(_MAX_HEAVY_ROWS).collect()
    )
    salt = F.when(
        key.isin([row.key for row in top_skewed_keys]), F.spark_partition_id()
    )
    return F.pmod(F.xxhash64(key, salt), F.lit(n_buckets)).cast("int")
