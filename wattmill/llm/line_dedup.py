"""Deduplicate lines repeated across documents, such as menus, notices and licence lines.

Only line hashes are sorted. The output is a run-length encoded keep bitmap for each document with
dropped lines, which can be stored, inspected, or applied to the texts.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from wattmill.functions.arrays import evaluate_once
from wattmill.llm.arrays import flag_run_starts
from wattmill.llm.corpus import (
    KEY_TYPE,
    document_key,
    select_keyed_texts,
    text_or_empty,
    join_document_results,
)
from wattmill.llm.runtime import prepare_executors, store

# The 128-bit line hash is stored as two integers, which sort faster than binary values.
_HASH_COLUMNS = ["hash_high", "hash_low"]
_OCCURRENCE_SCHEMA = f"hash_high bigint, hash_low bigint, doc {KEY_TYPE}, position int"


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Deduplicate lines, keeping each only in the highest-id document that contains it.

    Texts are split on line feeds. Lines are normalized for comparison by trimming ASCII whitespace
    and lowercasing A-Z. A normalized line is a duplicate if it has at least ``min_chars`` code
    points and occurs in at least ``min_documents`` documents. Every row is returned with its
    deduplicated ``text``, ``n_lines`` (the original line count) and ``n_dropped``.

    A null or empty text counts as one empty line and is unchanged; long texts are not truncated.
    Rows with the same id and text count as one document and get the same result. Null ids compare
    as largest, and ties on id are broken by text hash. Other columns pass through unless an output
    column overwrites them. Empty input returns an empty result.
    """
    return apply_keep_bitmaps(docs, build_keep_bitmaps(docs, min_chars, min_documents))


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return the key ``doc`` and the bitmap ``flips`` for every document with dropped lines.

    A bitmap starts as "keep" and toggles at each listed line number: [2, 4, 7, 8] drops lines 2, 3
    and 7. The range partitioning key includes the document to avoid skew: a very frequent line is
    spread over tasks in proportion to its share of the rows.
    """
    prepare_executors(docs.sparkSession)
    hash_lines = partial(_hash_lines, min_chars=min_chars)
    occurrences = store(
        select_keyed_texts(docs).mapInArrow(hash_lines, _OCCURRENCE_SCHEMA)
    )
    sort_keys = [*_HASH_COLUMNS, F.desc("doc")]
    sorted_occurrences = occurrences.repartitionByRange(
        *sort_keys
    ).sortWithinPartitions(*sort_keys, "position")
    scan_partition = partial(_scan_duplicate_lines, min_documents=min_documents)
    scanned = store(
        sorted_occurrences.mapInArrow(
            scan_partition, f"{_OCCURRENCE_SCHEMA}, undecided boolean"
        )
    )
    boundary_duplicates = _resolve_boundary_duplicates(
        scanned.filter("undecided"), min_documents
    )
    dropped = scanned.filter("not undecided").unionByName(boundary_duplicates)
    positions = dropped.groupBy("doc").agg(
        F.collect_list("position").alias("positions")
    )
    return positions.select(
        "doc", _encode_bitmap_flips(F.col("positions")).alias("flips")
    )


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter the lines of each ``text`` by its bitmap, and add ``n_lines`` and ``n_dropped``."""
    text = text_or_empty()
    n_newlines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))

    def apply_bitmap(bitmap: Column) -> dict[str, Column]:
        flips = bitmap["flips"]
        kept_lines = evaluate_once(
            F.split(text, "\n"), lambda lines: _filter_lines_by_bitmap(lines, flips)
        )
        n_dropped = F.aggregate(flips, F.lit(0), lambda acc, flip: flip - acc)
        return {
            "text": F.when(flips.isNull(), F.col("text")).otherwise(
                F.array_join(kept_lines, "\n")
            ),
            "n_lines": n_newlines.cast("bigint") + 1,
            "n_dropped": F.coalesce(n_dropped, F.lit(0)).cast("bigint"),
        }

    return join_document_results(docs, document_key(), bitmaps, apply_bitmap)


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = bytearray()
        row_indices = []
        positions = []
        # On bytes, lower() and strip() only affect ASCII characters.
        for row_index, text in enumerate(
            batch["text"].cast(pa.large_binary()).to_pylist()
        ):
            for position, line in enumerate(text.lower().split(b"\n")):
                key = line.strip()
                if (
                    len(key) >= 4 * min_chars
                    or len(key.decode(errors="replace")) >= min_chars
                ):
                    digests += xxh3_128_digest(key)
                    row_indices.append(row_index)
                    positions.append(position)
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        doc_keys = batch["doc"].take(pa.array(row_indices, pa.int32()))
        columns = [high, low, doc_keys, pa.array(positions, pa.int32())]
        yield pa.record_batch(columns, [*_HASH_COLUMNS, "doc", "position"])


def _scan_duplicate_lines(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Yield the occurrences to drop from a sorted partition, keeping each hash's first document.

    The partition's first and last hashes may span other partitions. Their first ``min_documents``
    documents are emitted as undecided; later ones are dropped regardless of the other partitions.
    """
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        is_new_hash = flag_run_starts(
            *(rows[name].to_numpy() for name in _HASH_COLUMNS)
        )
        key_parts = (
            part.cast(pa.int64()).fill_null(0) for part in rows["doc"].flatten()
        )
        is_new_doc = is_new_hash | flag_run_starts(
            *(part.to_numpy() for part in key_parts)
        )
        run_id = np.cumsum(is_new_hash) - 1
        doc_number = np.cumsum(is_new_doc)
        rank = doc_number - doc_number[is_new_hash][run_id]
        is_repeated = np.bincount(run_id[is_new_doc])[run_id] >= min_documents
        undecided = ((run_id == 0) | (run_id == run_id[-1])) & (rank < min_documents)
        pending = rows.filter(undecided)
        yield _with_undecided_flag(
            rows.filter(is_repeated & (rank > 0) & ~undecided), undecided=False
        )
    if pending is not None:
        yield _with_undecided_flag(pending, undecided=True)


def _with_undecided_flag(batch: pa.RecordBatch, undecided: bool) -> pa.RecordBatch:
    return batch.append_column("undecided", pa.repeat(undecided, len(batch)))


def _resolve_boundary_duplicates(undecided: DataFrame, min_documents: int) -> DataFrame:
    """Return the occurrences to drop among the few left undecided at partition boundaries."""
    line_window = Window.partitionBy(_HASH_COLUMNS)
    ranked = undecided.withColumn(
        "rank", F.dense_rank().over(line_window.orderBy(F.desc("doc")))
    )
    flagged = ranked.withColumn(
        "recurs", F.max("rank").over(line_window) >= min_documents
    )
    return flagged.filter("recurs and rank > 1").select(undecided.columns)


def _encode_bitmap_flips(positions: Column) -> Column:
    next_positions = F.transform(positions, lambda position: position + 1)
    starts = F.array_except(positions, next_positions)
    ends = F.array_except(next_positions, positions)
    return F.sort_array(F.concat(starts, ends))


def _filter_lines_by_bitmap(lines: Column, flips: Column) -> Column:
    def slice_run_before(flip_index: Column) -> Column:
        start = F.coalesce(F.get(flips, flip_index - 1), F.lit(0))
        end = F.coalesce(F.get(flips, flip_index), F.size(lines))
        return F.slice(lines, start + 1, end - start)

    return F.flatten(
        F.transform(F.sequence(F.lit(0), F.size(flips), F.lit(2)), slice_run_before)
    )
