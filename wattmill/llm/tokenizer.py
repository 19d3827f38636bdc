"""A vectorized byte-level BPE tokenizer for Arrow arrays, and a helper to broadcast it."""

import json
import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wattmill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    to_binary_array,
    segment_counts,
    flatten_bytes,
    flatten_lists,
    slice_texts_by_bytes,
)
from wattmill.llm.words import is_space

DEFAULT_FILE = "byte_bpe_50k.json"

_BATCH_BYTES = 4 << 20
# The tokenizer libraries use up to a few hundred bytes of memory per input byte in a call.
_CALL_BYTES = 64 << 10
_PLAIN_WORD_BYTES = 64

# The regex that the byte-level pre-tokenizer uses to split text.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that a byte-level vocabulary maps to themselves; the rest map to U+0100 and above.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class ByteBpe:
    """Produces the same IDs as ``tokenizers``, encoding each distinct word once per batch.

    Plain words take a fast path through ``tiktoken``, which applies the same merges several times
    faster.
    """

    def __init__(self, definition: str):
        self._general = Tokenizer.from_str(definition)
        self._general.no_truncation()
        self._general.no_padding()
        token_bytes = _token_bytes(self._general)
        added_tokens = self._general.get_added_tokens_decoder()
        ranks = {
            token: rank
            for rank, token in enumerate(token_bytes)
            if rank not in added_tokens
        }
        self._quick = tiktoken.Encoding(
            "plain words",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        # From U+0500 up, which characters count as letters depends on a library's Unicode version.
        self._is_delicate = np.arange(256) >= 0xD4
        self._is_delicate[[token_bytes[token_id][0] for token_id in added_tokens]] = (
            True
        )
        self._tokens = pa.array([*token_bytes, b""], pa.large_binary())
        self.token_lengths = np.array([len(token) for token in token_bytes])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each UTF-8 text as token IDs, without adding special tokens."""
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for rows in slice_texts_by_bytes(texts, _BATCH_BYTES):
            data, offsets = flatten_bytes(texts[rows])
            word_offsets = word_bounds(data, offsets)
            words = to_binary_array(data, word_offsets).dictionary_encode()
            ids, id_offsets = flatten_lists(
                self._encode_words(words.dictionary).take(words.indices)
            )
            encoded.append(
                to_list_array(ids, id_offsets[np.searchsorted(word_offsets, offsets)])
            )
        return pa.concat_arrays(encoded)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each ID list to text. Unknown IDs are skipped; invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        vocab_size = len(self.token_lengths)
        token_indices = np.where((ids >= 0) & (ids < vocab_size), ids, vocab_size)
        data, token_offsets = flatten_bytes(self._tokens.take(token_indices))
        list_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        raw_texts = to_binary_array(data, token_offsets[list_offsets]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        lengths = np.diff(offsets)
        # Words with leading but no trailing whitespace tokenize the same when concatenated.
        is_plain = (
            is_space(data[offsets[:-1]])
            & _follows_visible_character(data, is_space(data))[offsets[1:]]
            & (lengths <= _PLAIN_WORD_BYTES)
            & (segment_counts(self._is_delicate[data], offsets) == 0)
        )
        plain_words = words.filter(is_plain)
        fallback_words = words.filter(~is_plain).cast(pa.large_string())
        id_chunks = [np.empty(0, np.int32)]
        for rows in slice_texts_by_bytes(plain_words, _CALL_BYTES):
            concatenated = flatten_bytes(plain_words[rows])[0].tobytes().decode()
            id_chunks.append(
                self._quick.encode_to_numpy(concatenated, disallowed_special=())
            )
        for rows in slice_texts_by_bytes(fallback_words, _CALL_BYTES):
            (encoding,) = self._general.encode_batch_fast(
                [fallback_words[rows].to_pylist()],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            id_chunks.append(encoding.ids)

        ids = np.concatenate(id_chunks, dtype=np.int32, casting="unsafe")
        word_offsets = lengths_to_offsets(
            np.concatenate([lengths[is_plain], lengths[~is_plain]])
        )
        id_lists = to_list_array(
            ids,
            np.searchsorted(lengths_to_offsets(self.token_lengths[ids]), word_offsets),
        )
        positions = np.where(
            is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
        )
        return id_lists.take(positions - 1)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets at which the texts can be split without changing their tokens.

    These are the text boundaries and every position where ASCII whitespace follows a non-whitespace
    character. The pre-tokenizer always splits there and never looks across the split.
    """
    space_mask = is_space(data)
    is_boundary = _follows_visible_character(data, space_mask)
    is_boundary[:-1] &= space_mask
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def broadcast_tokenizer(
    spark: SparkSession, path: str | None = None
) -> Callable[[], ByteBpe]:
    """Broadcast a tokenizer file and return a function that loads the tokenizer inside a task.

    The file only needs to exist where the application is submitted. ``path`` defaults to
    ``byte_bpe_50k.json`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    definition = file.read_text(encoding="utf-8")
    if not _is_plain_byte_level(json.loads(definition)):
        raise ValueError(
            f"{file} is no byte-level BPE tokenizer that takes its text unchanged"
        )
    broadcast_definition = spark.sparkContext.broadcast(definition)
    return lambda: _load_tokenizer(broadcast_definition.value)


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> ByteBpe:
    # A task has one core, so the library's own threads would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ByteBpe(definition)


def _follows_visible_character(data: np.ndarray, space_mask: np.ndarray) -> np.ndarray:
    """Flag the offsets, including the end offset, that are guaranteed not to follow whitespace."""
    flags = np.concatenate([[False], ~space_mask])
    # Non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1 to E3.
    flags[2:] &= data[:-1] != 0xC2
    flags[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    return flags


def _is_plain_byte_level(config: dict) -> bool:
    """Check that ``word_bounds`` is valid for the tokenizer and its IDs increase in merge order."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")]
        for pair in model.get("merges", [])
    ]
    return (
        model.get("type") == "BPE"
        and merge_ids == sorted(set(merge_ids))
        and not model.get("dropout")
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config.get("added_tokens", [])
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
    to_latin_1 = {0x100 + i: byte for i, byte in enumerate(remapped_bytes)}
    vocabulary = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder()
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = (
            token.encode()
            if token_id in added_tokens
            else token.translate(to_latin_1).encode("latin-1")
        )
    return token_bytes
