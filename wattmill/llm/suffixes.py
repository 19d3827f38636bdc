"""Bucketing and radix sorting of suffixes, compared only up to a fixed depth.

A window is the first ``depth`` bytes of a suffix. Its anchor is its minimizer, the fixed-width
substring with the smallest hash, so equal windows have the same anchor at the same offset.
Consecutive windows usually share an anchor and are processed together as one segment.
"""

from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from wattmill.llm.arrays import flag_run_starts
from wattmill.llm.hashing import rolling_hashes

# Number of windows hashed at a time, regardless of text length.
_BLOCK_BYTES = 64 << 10
_DIGIT_BYTES = 8


class Segments(NamedTuple):
    """Runs of ``n_windows`` windows from ``start``; ``lead`` is the first window's anchor offset.

    In periodic text, the same segment repeats many times in a row. It is stored once with its
    number of ``copies``, which start ``n_windows`` bytes apart.
    """

    text: np.ndarray
    bucket: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    lead: np.ndarray
    copies: np.ndarray


def anchor_width(depth: int) -> int:
    """Return the anchor width, trading fewer chance matches (wide) for fewer segments (narrow)."""
    return 1 << max(depth // 3, 1).bit_length() - 1


def find_segments(data: np.ndarray, offsets: np.ndarray, depth: int) -> Segments:
    """Group the windows of each text into segments, using the anchor's hash as the ``bucket``."""
    width = anchor_width(depth)
    buffer = data.tobytes()
    changes, anchors = _find_anchor_changes(data, depth, width)
    bounds = np.unique(
        np.concatenate([changes, offsets, np.maximum(offsets - depth + 1, 0)])
    )
    text_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
    within_text = bounds[:-1] + depth <= offsets[text_indices + 1]
    text_indices = text_indices[within_text]
    starts = bounds[:-1][within_text]
    n_windows = np.diff(bounds)[within_text]
    anchor_offsets = anchors[np.searchsorted(changes, starts, "right") - 1] - starts

    is_new = flag_run_starts(text_indices, n_windows, anchor_offsets)
    possible_repeats = np.flatnonzero(~is_new)
    is_new[possible_repeats] = [
        buffer[start - count : start + depth - 1]
        != buffer[start : start + count + depth - 1]
        for start, count in zip(
            starts[possible_repeats].tolist(), n_windows[possible_repeats].tolist()
        )
    ]
    first_indices = np.flatnonzero(is_new)
    buckets = [
        xxh3_64_intdigest(buffer[pos : pos + width])
        for pos in (starts + anchor_offsets)[first_indices].tolist()
    ]
    return Segments(
        text=text_indices[first_indices],
        bucket=np.array(buckets, np.uint64).view(np.int64),
        start=(starts - offsets[text_indices])[first_indices].astype(np.int32),
        n_windows=n_windows[first_indices].astype(np.int32),
        lead=anchor_offsets[first_indices].astype(np.int32),
        copies=np.diff(first_indices, append=len(starts)),
    )


def find_duplicate_suffixes(
    data: np.ndarray, suffixes: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Return the ``suffixes`` whose first ``depth`` bytes match another suffix in the same group.

    Uses a most-significant-digit radix sort with eight-byte digits. Each pass splits every group
    on its next digit and drops singletons. The groups that remain at full depth are exactly the
    repeated windows.
    """
    padded = np.concatenate([data, np.zeros(_DIGIT_BYTES, np.uint8)])
    digit_at = np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)
    order = np.argsort(groups)
    suffixes, is_group_start = _drop_singletons(
        suffixes[order], flag_run_starts(groups[order])
    )
    for offset in range(0, depth, _DIGIT_BYTES):
        digits = digit_at[offset:][suffixes]
        if (excess_bytes := offset + _DIGIT_BYTES - depth) > 0:
            digits >>= 8 * excess_bytes
        mismatches = np.flatnonzero(flag_run_starts(digits) & ~is_group_start)
        if len(mismatches):
            group_ids = np.cumsum(is_group_start, dtype=np.int32)
            needs_sort = np.zeros(group_ids[-1] + 1, bool)
            needs_sort[group_ids[mismatches]] = True
            to_sort = np.flatnonzero(needs_sort[group_ids])
            order = to_sort[np.lexsort((digits[to_sort], group_ids[to_sort]))]
            suffixes[to_sort], digits[to_sort] = suffixes[order], digits[order]
            suffixes, is_group_start = _drop_singletons(
                suffixes, is_group_start | flag_run_starts(digits)
            )
    return suffixes


def _drop_singletons(
    suffixes: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keep_mask = ~(is_group_start & np.roll(is_group_start, -1))
    return suffixes[keep_mask], is_group_start[keep_mask]


def _find_anchor_changes(
    data: np.ndarray, depth: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the anchor changes, and the new anchors' positions."""
    changes = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    for block_start in range(0, len(data) - depth + 1, _BLOCK_BYTES):
        hashes = rolling_hashes(
            data[block_start : block_start + _BLOCK_BYTES + depth - 1], width
        )
        # Pack the position into the low 32 bits so that hash ties resolve to the leftmost position.
        packed = hashes.astype(np.int64) << 32 | np.arange(len(hashes))
        minima = _sliding_minimum(packed, depth - width + 1)
        block_changes = np.flatnonzero(flag_run_starts(minima))
        changes.append(block_start + block_changes)
        anchors.append(block_start + (minima[block_changes] & 0xFFFFFFFF))
    is_new = flag_run_starts(np.concatenate(anchors))
    return np.concatenate(changes)[is_new], np.concatenate(anchors)[is_new]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
