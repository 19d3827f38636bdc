"""Vectorised word tokenisation for batches of texts."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wattmill.llm.arrays import to_binary_array, flatten_bytes


class Words(NamedTuple):
    """The words in a batch of texts, in order, dictionary-encoded as indices into ``vocabulary``."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == ord(" ")) | in_range(data, "\t", "\r")


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def in_range(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of bytes between the ASCII characters ``low`` and ``high``, inclusive."""
    return (data >= ord(low)) & (data <= ord(high))


def is_space_or_punctuation(data: np.ndarray) -> np.ndarray:
    """Return a byte mask of non-alphanumeric ASCII, U+0080 to U+00BF, and U+2000 to U+2FFF."""
    mask = (data < 0x80) & ~in_range(data | 0x20, "a", "z") & ~in_range(data, "0", "9")
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = True
    return mask


def split_words(
    texts: pa.Array, is_separator: Callable[[np.ndarray], np.ndarray] = is_space
) -> Words:
    """Split each text into words, defined as maximal runs of non-separator bytes."""
    data, text_offsets = flatten_bytes(texts)
    separator_mask = is_separator(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = separator_mask[1:] != separator_mask[:-1]
    is_boundary[text_offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(~separator_mask[run_offsets[:-1]])
    encoded = to_binary_array(data, run_offsets).take(word_indices).dictionary_encode()
    return Words(
        encoded.indices.to_numpy(),
        encoded.dictionary,
        np.searchsorted(run_offsets[word_indices], text_offsets),
    )
