"""Per-line statistics and classification features for a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattmill.llm.arrays import (
    lengths_to_offsets,
    segment_counts,
    flatten_bytes,
    offsets_to_segment_ids,
    segment_sums,
)
from wattmill.llm.words import in_range, is_continuation, is_space, split_words

SYMBOLS = b"#*$%&|<>"
_SENTENCE_END_CHARS = b".!?\"'"

FEATURE_NAMES = [
    "bias",
    "log_words",
    "is_short",
    "is_blank",
    "is_first",
    "is_last",
    "is_duplicate",
    "ends_sentence",
    "log_word_length",
    "symbol_share",
    "capital_share",
    "digit_share",
    "exclamation_share",
    "repeat_share",
]


class LineStats(NamedTuple):
    """Statistics with one value per line; ``bounds`` holds the line offsets of each text."""

    bounds: np.ndarray
    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_capitals: np.ndarray
    n_digits: np.ndarray
    n_exclamations: np.ndarray
    n_repeat_words: np.ndarray
    is_duplicate: np.ndarray
    ends_sentence: np.ndarray

    def per_text(self, counts: np.ndarray) -> np.ndarray:
        """Sum per-line counts for each text."""
        return segment_sums(counts, self.bounds)

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per line and columns as in ``FEATURE_NAMES``."""
        n_words = np.maximum(self.n_words, 1)
        n_chars = np.maximum(self.word_chars, 1)
        line_indices = np.arange(len(n_words))
        columns = {
            "bias": np.ones(len(n_words)),
            "log_words": np.log(n_words) / 4,
            "is_short": self.n_words < 16,
            "is_blank": self.n_words == 0,
            "is_first": np.isin(line_indices, self.bounds),
            "is_last": np.isin(line_indices + 1, self.bounds),
            "is_duplicate": self.is_duplicate,
            "ends_sentence": self.ends_sentence,
            "log_word_length": np.log(n_chars / n_words) / 2,
            "symbol_share": np.sqrt(self.n_symbols / n_chars),
            "capital_share": self.n_capitals / n_chars,
            "digit_share": self.n_digits / n_chars,
            "exclamation_share": np.sqrt(self.n_exclamations / n_chars),
            "repeat_share": self.n_repeat_words / n_words,
        }
        return np.column_stack([columns[name] for name in FEATURE_NAMES])


def compute_line_stats(texts: pa.Array) -> LineStats:
    """Split texts on line feeds and compute per-line statistics. Texts must not be null.

    A line is a duplicate if it is non-blank and equals an earlier line of the same text. A repeat
    word is part of a word trigram that occurs at least twice in its text; trigrams may span lines.
    """
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    offsets = lengths_to_offsets(line_lists.value_lengths().to_numpy())
    data, byte_offsets = flatten_bytes(lines)
    words = split_words(lines)
    n_words = np.diff(words.bounds)

    is_duplicate = n_words > 0
    line_codes = _factorize_pairs(
        offsets_to_segment_ids(offsets), lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate[np.unique(line_codes, return_index=True)[1]] = False

    vocab_bytes, vocab_offsets = flatten_bytes(words.vocabulary)
    last_words = words.codes[words.bounds[1:][n_words > 0] - 1]
    ends_sentence = np.zeros(len(lines), bool)
    ends_sentence[n_words > 0] = _matches_any_byte(
        vocab_bytes[vocab_offsets[last_words + 1] - 1], _SENTENCE_END_CHARS
    )

    def count_per_line(mask: np.ndarray) -> np.ndarray:
        return segment_counts(mask, byte_offsets)

    is_repeated = _flag_repeated_trigrams(words.codes, words.bounds[offsets])
    return LineStats(
        bounds=offsets,
        n_words=n_words,
        word_chars=np.diff(byte_offsets)
        - count_per_line(is_space(data) | is_continuation(data)),
        n_symbols=count_per_line(_matches_any_byte(data, SYMBOLS)),
        n_capitals=count_per_line(in_range(data, "A", "Z")),
        n_digits=count_per_line(in_range(data, "0", "9")),
        n_exclamations=count_per_line(data == ord("!")),
        n_repeat_words=segment_counts(is_repeated, words.bounds),
        is_duplicate=is_duplicate,
        ends_sentence=ends_sentence,
    )


def _flag_repeated_trigrams(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    text_ids = offsets_to_segment_ids(offsets)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    # Extend each prefix one word at a time, keeping only those repeated within the same text.
    prefix_ids = text_ids[starts]
    for position in range(3):
        prefix_ids = _factorize_pairs(prefix_ids, codes[starts + position])
        is_repeated = np.bincount(prefix_ids)[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    mask = np.zeros(len(codes), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode pairs of 32-bit integers as dense codes, one per distinct pair."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _matches_any_byte(data: np.ndarray, characters: bytes) -> np.ndarray:
    mask = np.zeros(len(data), bool)
    for character in characters:
        mask |= data == character
    return mask
