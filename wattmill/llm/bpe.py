"""Encode documents as BPE token ids, tokenizing duplicated text only once.

Content-defined chunking with a rolling hash splits each text, so a passage produces the same chunks
regardless of its position. Chunks that occur more than once in the corpus are encoded once and
joined back to their documents. A chunk boundary may fall inside a token, so the text around each
boundary is re-encoded, expanding outward until the new tokens match the existing ones.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    split_batches_by_bytes,
)
from wattmill.llm.compression import compress_text, decompress_in_batches
from wattmill.llm.corpus import (
    KEY_TYPE,
    document_key,
    text_or_empty,
    join_document_results,
)
from wattmill.llm.hashing import fingerprint_strings, rolling_hashes
from wattmill.llm.runtime import prepare_executors, store
from wattmill.llm.tokenizer import ByteBpe, broadcast_tokenizer, word_bounds
from wattmill.llm.words import is_continuation
from wattmill.operators.salting import salted_join

_HASH_WINDOW_BYTES = 16
_HASH_BLOCK_BYTES = 128 << 10
_BATCH_BYTES = 2 << 20


def encode_documents(
    docs: DataFrame, tokenizer_file: str | None = None, chunk_bytes: int = 512
) -> DataFrame:
    """Replace each row's ``text`` with token ``ids`` that exactly match the tokenizers library.

    No special tokens are added, but any that appear literally in a text are mapped to their ids.
    ``chunk_bytes`` is the approximate mean chunk size and only affects how much work is reused.

    Null or empty text produces no token ids, and long text is not truncated. Document ids may be
    null or duplicated without affecting the result, and duplicate rows are preserved. Other columns
    pass through, except that an existing ``ids`` is overwritten. Empty input gives an empty result.
    """
    prepare_executors(docs.sparkSession)
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    text = F.make_valid_utf8(text_or_empty())
    texts = docs.select(document_key().alias("doc"), text.alias("text"))

    @F.arrow_udf("array<int>")
    def encode_udf(frames: pa.Array, chunks: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _assemble_token_ids(
                    tokenizer(), pa.array(batch, pa.large_binary()), chunks[rows]
                )
                for rows, batch in decompress_in_batches(frames, _BATCH_BYTES)
            ]
        )

    def derive_columns(result: Column) -> dict[str, Column]:
        return {"ids": encode_udf("text", result["chunks"])}

    reusable = _find_reusable_chunks(texts, tokenizer, chunk_bytes)
    encoded = join_document_results(
        docs, document_key(), reusable, derive_columns, {"text": compress_text(text)}
    )
    return encoded.drop("text")


def decode_documents(
    encoded: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, including special tokens.

    A null or empty list decodes to an empty string. Null and unknown ids are skipped, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    prepare_executors(encoded.sparkSession)
    tokenizer = broadcast_tokenizer(encoded.sparkSession, tokenizer_file)

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return tokenizer().decode(ids)

    return encoded.withColumn("text", decode_udf("ids"))


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return chunk offsets, splitting before characters where the rolling hash is low enough.

    Candidates too close to the previous one are skipped to avoid tiny chunks in repetitive text.
    """
    matches = [np.empty(0, np.int64)]
    for start in range(0, len(data) - _HASH_WINDOW_BYTES, _HASH_BLOCK_BYTES):
        block = data[:-1][start : start + _HASH_BLOCK_BYTES + _HASH_WINDOW_BYTES - 1]
        is_match = (
            rolling_hashes(block, _HASH_WINDOW_BYTES) <= 0xFFFFFFFF // chunk_bytes
        )
        matches.append(start + _HASH_WINDOW_BYTES + np.flatnonzero(is_match))
    candidates = np.concatenate(matches)
    text_starts = offsets[np.searchsorted(offsets, candidates, "right") - 1]
    valid = (candidates - text_starts >= _HASH_WINDOW_BYTES) & ~is_continuation(
        data[candidates]
    )
    candidates = np.union1d(candidates[valid], offsets)
    return np.union1d(
        candidates[np.diff(candidates, prepend=0) >= chunk_bytes // 8], offsets
    )


def repair_chunk_boundaries(
    tokenizer: ByteBpe,
    data: np.ndarray,
    offsets: np.ndarray,
    ids: np.ndarray,
    splits: np.ndarray,
) -> np.ndarray:
    """Correct the ``ids`` of separately encoded chunks to match encoding each text in full.

    Re-encode the word at each chunk boundary in ``splits``. If its tokens change, re-encode the
    adjacent words too, and repeat until the new tokens match the existing ones.
    """
    word_offsets = word_bounds(data, offsets)
    words = to_binary_array(data, word_offsets)
    pending = visited = np.unique(np.searchsorted(word_offsets, splits, "right") - 1)
    while len(pending):
        token_offsets = lengths_to_offsets(tokenizer.token_lengths[ids])
        starts, ends = (
            np.searchsorted(token_offsets, word_offsets[pending + i]) for i in (0, 1)
        )
        current = to_list_array(ids, _spans_to_offsets(starts, ends, len(ids)))
        reencoded = tokenizer.encode(words.take(pending))
        differs = pc.not_equal(_as_bytes(reencoded), _as_bytes(current[1::2]))
        changed = pending[differs.to_numpy(zero_copy_only=False)]
        if len(changed):
            ids = _interleave_token_ids(current[::2], reencoded)
        neighbours = np.clip(
            np.concatenate([changed - 1, changed + 1]), 0, len(words) - 1
        )
        pending = np.setdiff1d(neighbours, visited)
        visited = np.concatenate([visited, pending])
    return ids


def _find_reusable_chunks(
    texts: DataFrame, tokenizer: Callable[[], ByteBpe], chunk_bytes: int
) -> DataFrame:
    """Return each ``doc`` with duplicated ``chunks``, and their ``start``, ``end`` and ``ids``."""
    split = partial(_split_into_chunks, chunk_bytes=chunk_bytes)
    chunks = store(
        texts.mapInArrow(split, f"doc {KEY_TYPE}, start int, end int, chunk binary")
    )
    sizes = chunks.groupBy("chunk").agg(F.count("*").alias("group_size"))
    repeated = store(sizes.filter("group_size > 1"))
    usages = store(
        salted_join(chunks, repeated, ["chunk"], "doc", "left_semi", sizes=repeated)
    )

    first_usages = usages.groupBy("chunk").agg(
        F.min(F.struct("doc", "start", "end")).alias("use")
    )
    spans_to_encode = first_usages.groupBy("use.doc").agg(
        F.collect_list(F.struct("chunk", "use.start", "use.end")).alias("orders")
    )
    source_docs = texts.withColumn("text", compress_text(F.col("text")))
    source_docs = source_docs.join(spans_to_encode.hint("shuffle_hash"), "doc")
    encode = partial(_encode_chunks, tokenizer=tokenizer)
    encoded = source_docs.mapInArrow(encode, "chunk binary, ids array<int>")
    # Deduplicate, since each copy of a duplicate input row emits the same encoded chunks.
    encoded = store(encoded.dropDuplicates(["chunk"]))

    encoded_usages = salted_join(usages, encoded, ["chunk"], "doc", sizes=repeated)
    sorted_chunks = F.sort_array(F.collect_set(F.struct("start", "end", "ids")))
    return encoded_usages.groupBy("doc").agg(sorted_chunks.alias("chunks"))


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        chunk_offsets = find_chunk_boundaries(data, offsets, chunk_bytes)
        row_indices = np.searchsorted(offsets, chunk_offsets[:-1], "right") - 1
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(row_indices),
                "start": pa.array(
                    chunk_offsets[:-1] - offsets[row_indices], pa.int32()
                ),
                "end": pa.array(chunk_offsets[1:] - offsets[row_indices], pa.int32()),
                "chunk": fingerprint_strings(to_binary_array(data, chunk_offsets)),
            }
        )


def _encode_chunks(
    batches: Iterator[pa.RecordBatch], tokenizer: Callable[[], ByteBpe]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in decompress_in_batches(batch["text"], _BATCH_BYTES):
            spans = batch["orders"][rows]
            chunks = [
                text[span["start"] : span["end"]]
                for text, doc_spans in zip(texts, spans.to_pylist())
                for span in doc_spans
            ]
            ids = tokenizer().encode(pa.array(chunks, pa.large_binary()))
            yield pa.record_batch({"chunk": spans.flatten().field("chunk"), "ids": ids})


def _assemble_token_ids(
    tokenizer: ByteBpe, texts: pa.Array, chunks: pa.ListArray
) -> pa.ListArray:
    """Encode the gaps between pre-encoded chunks, merge both in order and repair the boundaries."""
    data, offsets = flatten_bytes(texts)
    flat_chunks = chunks.flatten()
    text_starts = np.repeat(
        offsets[:-1], chunks.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        text_starts + flat_chunks.field(name).to_numpy() for name in ("start", "end")
    )

    splits = np.unique(np.concatenate([offsets, starts, ends]))
    gaps = np.flatnonzero(~np.isin(splits[:-1], starts))
    gap_ids, gap_offsets = flatten_lists(
        tokenizer.encode(to_binary_array(data, splits).take(gaps))
    )
    run_offsets = np.concatenate(
        [[0], np.searchsorted(splits[gaps], starts), [len(gaps)]]
    )
    merged_ids = _interleave_token_ids(
        to_list_array(gap_ids, gap_offsets[run_offsets]), flat_chunks.field("ids")
    )

    ids = repair_chunk_boundaries(
        tokenizer, data, offsets, merged_ids, np.setdiff1d(splits, offsets)
    )
    return to_list_array(
        ids, np.searchsorted(lengths_to_offsets(tokenizer.token_lengths[ids]), offsets)
    )


def _spans_to_offsets(starts: np.ndarray, ends: np.ndarray, total: int) -> np.ndarray:
    """Return offsets that delimit alternating gaps and spans, starting and ending with a gap."""
    return np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [total]])


def _interleave_token_ids(outer: pa.ListArray, inner: pa.ListArray) -> np.ndarray:
    """Interleave n + 1 outer lists with n inner lists and return the flattened token ids."""
    positions = np.concatenate(
        [2 * np.arange(len(outer)), 2 * np.arange(len(inner)) + 1]
    )
    combined = pa.concat_arrays([outer, inner.cast(outer.type)])
    return combined.take(np.argsort(positions)).flatten().to_numpy()


def _as_bytes(lists: pa.ListArray) -> pa.Array:
    values, offsets = flatten_lists(lists)
    return to_binary_array(values, offsets * values.itemsize)
