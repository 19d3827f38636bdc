"""Exact substring deduplication: sort a corpus's suffixes to remove every repeated passage.

Suffixes only need to be sorted by their first ``min_bytes`` bytes, called a window. The first radix
pass is a shuffle on the window's anchor (see ``wattmill.llm.suffixes``). Most suffixes land in
singleton buckets and need no further passes, so their bytes are never fetched. The remaining
buckets are radix sorted on the actual bytes within each task.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.functions.arrays import evaluate_once
from wattmill.llm.arrays import (
    flatten_bytes,
    slice_by_size,
    concat_ranges,
    flag_run_starts,
    split_batches_by_bytes,
    rebatch_by_key,
)
from wattmill.llm.corpus import (
    KEY_TYPE,
    document_key,
    select_keyed_texts,
    text_or_empty,
    join_document_results,
)
from wattmill.llm.runtime import prepare_executors, store
from wattmill.llm.suffixes import anchor_width, find_duplicate_suffixes, find_segments
from wattmill.operators.lookups import measure_lookup
from wattmill.operators.salting import salted_join

_BATCH_BYTES = 1 << 20
_SEGMENT_COLUMNS = ["bucket", "start", "n_windows", "lead", "copies"]
_SEGMENT_SCHEMA = f"owner {KEY_TYPE}, bucket bigint, start int, n_windows int, lead int, copies bigint"
# Number of anchor offset ranges an oversized bucket is split into at each level of recursion.
_FAN_OUT = 7


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 400, max_bucket: int = 256
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within one document. Matches
    never cross document boundaries. Every row is returned with its removed ``spans`` (``start`` and
    ``end`` as UTF-8 byte offsets), its ``kept_bytes``, and ``text`` set to those bytes minus any
    character split by a span. ``max_bucket`` limits how much a task sorts at once and does not
    affect the result.

    Null, empty and short texts are unchanged; long texts are processed in full. IDs are not used,
    so they may be null or duplicated, and duplicate rows count as repeats of each other. Other
    columns pass through unless a result column replaces them. Empty input yields an empty result.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        is_unchanged = result.isNull()
        data = text_or_empty().cast("binary")
        strip_spans = partial(
            _remove_spans, F.when(~is_unchanged, data), result["spans"]
        )
        cleaned_text = strip_spans(whole_characters=True).cast("string")
        return {
            "text": F.when(is_unchanged, F.col("text")).otherwise(cleaned_text),
            "kept_bytes": F.when(is_unchanged, data).otherwise(
                strip_spans(whole_characters=False)
            ),
            "spans": F.coalesce(result["spans"], F.array()),
        }

    return join_document_results(
        docs,
        document_key(),
        find_repeated_spans(docs, min_bytes, max_bucket),
        build_output_columns,
    )


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, max_bucket: int = 256
) -> DataFrame:
    """Return the ``doc`` key and maximal repeated ``spans`` of each document that has any."""
    if min_bytes < 1 or max_bucket < 1:
        raise ValueError("min_bytes and max_bucket must be positive")
    prepare_executors(docs.sparkSession)
    segments = _find_candidate_segments(select_keyed_texts(docs), min_bytes)
    n_offsets = min_bytes - anchor_width(min_bytes) + 1
    runs = _find_repeated_windows(segments, min_bytes, max_bucket, n_offsets)
    last_copy_start = F.col("start") + (F.col("copies") - 1) * F.col("n_windows")
    span = F.struct(
        (F.col("start") + F.col("first")).alias("start"),
        (last_copy_start + F.col("last") + min_bytes).cast("int").alias("end"),
    )
    spans = runs.groupBy(F.col("owner").alias("doc")).agg(
        F.collect_set(span).alias("spans")
    )
    return store(
        spans.withColumn("spans", evaluate_once(F.sort_array("spans"), _merge_spans))
    )


def _find_candidate_segments(texts: DataFrame, depth: int) -> DataFrame:
    """Bucket all suffixes and fetch the ``bytes`` of the segments in non-singleton buckets."""
    segments = store(
        texts.mapInArrow(partial(_bucket_suffixes, depth=depth), _SEGMENT_SCHEMA)
    )
    bucket_sizes = segments.groupBy("bucket").agg(F.sum("copies").alias("group_size"))
    shared_buckets = store(bucket_sizes.filter("group_size > 1"))
    candidates = salted_join(
        segments, shared_buckets, ["bucket"], "owner", "left_semi", sizes=shared_buckets
    )
    # Duplicate rows share one list of positions, and each row extracts its own segments from it.
    positions = store(
        candidates.groupBy("owner").agg(
            F.collect_set(F.struct(_SEGMENT_COLUMNS)).alias("places")
        )
    )
    candidate_docs = texts.withColumnRenamed("doc", "owner").join(
        positions.hint("shuffle_hash"), "owner"
    )
    extract = partial(_extract_segments, depth=depth)
    return store(candidate_docs.mapInArrow(extract, f"{_SEGMENT_SCHEMA}, bytes binary"))


def _find_repeated_windows(
    segments: DataFrame, depth: int, max_bucket: int, n_offsets: int
) -> DataFrame:
    """Join each segment to its runs of repeated windows, from window ``first`` to ``last``.

    Identical segments are sorted only once. A bucket that is still oversized, such as one at the
    boundary of a very common passage, is recursively split on further digits and reshuffled until
    its parts are small or each holds a single window. ``n_offsets`` is the number of anchor
    offsets that one bucket spans.
    """
    digest = F.unhex(F.sha2("bytes", 256)).alias("digest")
    segment_counts = segments.groupBy("bucket", "lead", "bytes").agg(
        F.sum("copies").alias("copies")
    )
    distinct = store(segment_counts)
    sizes = distinct.groupBy("bucket").count().filter(F.col("count") > max_bucket)
    oversized = measure_lookup(store(sizes.select("bucket"))) if n_offsets > 1 else None

    if oversized is None or not oversized.n_rows:
        runs = _sort_buckets(distinct.select("*", digest), depth)
    else:
        unskewed = distinct.join(oversized.table, "bucket", "left_anti").select(
            "*", digest
        )
        skewed = distinct.join(oversized.table, "bucket", "left_semi").select(
            "*", digest
        )
        n_sub_offsets = math.ceil(n_offsets / _FAN_OUT)
        sub_runs = _find_repeated_windows(
            _split_segments(skewed, depth, n_sub_offsets),
            depth,
            max_bucket,
            n_sub_offsets,
        )
        skewed_runs = sub_runs.selectExpr("owner", "start + first", "start + last")
        runs = _sort_buckets(unskewed, depth).union(skewed_runs)

    runs_by_digest = runs.groupBy("digest").agg(
        F.collect_list(F.struct("first", "last")).alias("runs")
    )
    occurrences = segments.select("owner", "start", "n_windows", "copies", digest)
    digest_counts = distinct.select(digest, F.col("copies").alias("group_size"))
    joined = salted_join(
        occurrences, runs_by_digest, ["digest"], "owner", sizes=digest_counts
    )
    return joined.select("owner", "start", "n_windows", "copies", F.inline("runs"))


def _split_segments(segments: DataFrame, depth: int, n_offsets: int) -> DataFrame:
    """Split segments into parts whose anchor offsets fall in the same range of size ``n_offsets``.

    All windows in a range cover the same bytes around the anchor, so those bytes are hashed into
    the new bucket key.
    """
    lead = F.col("lead")
    min_offset = lead - (F.length("bytes") - depth)
    range_starts = F.sequence(
        min_offset - min_offset % n_offsets, lead, F.lit(n_offsets)
    )
    low = F.col("low")
    first_offset = F.least(lead, low + n_offsets - 1)
    last_offset = F.greatest(min_offset, low)
    start = lead - first_offset
    n_windows = first_offset - last_offset + 1
    common_bytes = F.substring("bytes", lead - low + 1, F.lit(depth - n_offsets + 1))
    return segments.withColumn("low", F.explode(range_starts)).select(
        F.col("digest").alias("owner"),
        F.xxhash64("bucket", low, common_bytes).alias("bucket"),
        start.alias("start"),
        n_windows.alias("n_windows"),
        first_offset.alias("lead"),
        "copies",
        F.substring("bytes", start + 1, n_windows + depth - 1).alias("bytes"),
    )


def _sort_buckets(segments: DataFrame, depth: int) -> DataFrame:
    ordered = segments.repartition("bucket").sortWithinPartitions("bucket")
    sort = partial(_sort_suffixes, depth=depth)
    return ordered.mapInArrow(sort, "digest binary, first int, last int")


def _bucket_suffixes(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
        text_indices, *segment_columns = find_segments(
            *flatten_bytes(batch["text"]), depth
        )
        yield pa.record_batch(
            [batch["doc"].take(text_indices), *segment_columns],
            ["owner", *_SEGMENT_COLUMNS],
        )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        buffer, text_indices = (
            data.tobytes(),
            batch["places"].value_parent_indices().to_numpy(),
        )
        segments = pa.RecordBatch.from_struct_array(batch["places"].flatten())
        segments = segments.add_column(0, "owner", batch["owner"].take(text_indices))
        starts = offsets[text_indices] + segments["start"].to_numpy()
        ends = starts + segments["n_windows"].to_numpy() + depth - 1
        for rows in slice_by_size(ends - starts, _BATCH_BYTES):
            segment_bytes = [
                buffer[start:end]
                for start, end in zip(starts[rows].tolist(), ends[rows].tolist())
            ]
            yield segments[rows].append_column(
                "bytes", pa.array(segment_bytes, pa.binary())
            )


def _sort_suffixes(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[i : i + 512] for batch in batches for i in range(0, len(batch), 512)
    )
    for batch in rebatch_by_key(chunks, "bucket"):
        data, offsets = flatten_bytes(batch["bytes"])
        n_windows = np.diff(offsets) - depth + 1
        suffixes = concat_ranges(offsets[:-1], n_windows)
        bucket_ids = np.cumsum(flag_run_starts(batch["bucket"].to_numpy()))
        bucket_and_offset = concat_ranges(
            bucket_ids * depth - batch["lead"].to_numpy(), n_windows
        )

        is_repeated = np.zeros(len(data), bool)
        is_repeated[suffixes] = np.repeat(batch["copies"].to_numpy() > 1, n_windows)
        is_repeated[
            find_duplicate_suffixes(data, suffixes, bucket_and_offset, depth)
        ] = True

        run_bounds = np.union1d(np.flatnonzero(flag_run_starts(is_repeated)), offsets)
        repeated_runs = np.flatnonzero(is_repeated[run_bounds[:-1]])
        segment_ids = np.searchsorted(offsets, run_bounds[repeated_runs], "right") - 1
        yield pa.record_batch(
            {
                "digest": batch["digest"].take(segment_ids),
                "first": pa.array(
                    run_bounds[repeated_runs] - offsets[segment_ids], pa.int32()
                ),
                "last": pa.array(
                    run_bounds[repeated_runs + 1] - 1 - offsets[segment_ids], pa.int32()
                ),
            }
        )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be in ascending order."""

    def has_gap_after(i: Column) -> Column:
        return F.coalesce(
            F.get(spans, i)["end"] < F.get(spans, i + 1)["start"], F.lit(True)
        )

    first_spans = F.filter(spans, lambda _, i: has_gap_after(i - 1))
    last_spans = F.filter(spans, lambda _, i: has_gap_after(i))
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _remove_spans(data: Column, spans: Column, whole_characters: bool) -> Column:
    def strip_spans(text: bytes, text_spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in text_spans)]
        ends = [*(span["start"] for span in text_spans), len(text)]
        pieces = (text[start:end] for start, end in zip(starts, ends))
        if whole_characters:
            pieces = (piece.decode(errors="ignore").encode() for piece in pieces)
        return b"".join(pieces)

    @F.arrow_udf("binary")
    def strip_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [text and strip_spans(text, text_spans) for text, text_spans in pairs],
            pa.binary(),
        )

    return strip_spans_udf(data, spans)
