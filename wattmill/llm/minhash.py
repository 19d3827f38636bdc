"""Word n-gram sets, MinHash band hashes, and LSH banding parameter selection."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattmill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    concat_ranges,
    flag_run_starts,
    segment_sums,
)
from wattmill.llm.hashing import hash_strings, generate_hash_multipliers, mix64
from wattmill.llm.words import split_words


class Banding(NamedTuple):
    """LSH parameters: two sets are candidates if all ``rows`` MinHashes match in any band."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become candidates."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int = 192) -> Banding:
    """Choose the banding that reaches ``recall`` at ``threshold`` with the fewest false positives.

    Longer bands are more selective, so this maximizes the rows per band within ``max_hashes``. If
    no banding fits, the recall target takes precedence over the limit.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")

    def build_banding(rows: int) -> Banding:
        match_prob = threshold**rows
        return Banding(
            (
                1
                if match_prob == 1
                else math.ceil(math.log1p(-recall) / math.log1p(-match_prob))
            ),
            rows,
        )

    best = build_banding(1)
    while math.prod(candidate := build_banding(best.rows + 1)) <= max_hashes:
        best = candidate
    return best


def compute_ngram_sets(texts: pa.Array, n: int) -> pa.ListArray:
    """Return each text's distinct lowercased word n-grams as sorted 64-bit hashes.

    A text with fewer than ``n`` words, including an empty one, yields one n-gram of all its words.
    """
    words = split_words(texts)
    lower_vocab = pc.utf8_lower(words.vocabulary.cast(pa.large_string())).cast(
        pa.large_binary()
    )
    n_words = np.diff(words.bounds)
    # Pad each text with n zeros so that no n-gram crosses into the next text.
    padded_offsets = lengths_to_offsets(n_words + n)
    padded = np.zeros(padded_offsets[-1] + n, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = hash_strings(lower_vocab)[
        words.codes
    ]
    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for position, multiplier in enumerate(generate_hash_multipliers("n-gram", n)):
        window_hashes += padded[position : position + len(window_hashes)] * multiplier

    ngram_counts = np.maximum(n_words - n + 1, 1)
    ngrams = mix64(window_hashes[concat_ranges(padded_offsets[:-1], ngram_counts)])
    offsets = lengths_to_offsets(ngram_counts)
    for text_ngrams in np.split(ngrams, offsets[1:-1]):
        text_ngrams.sort()
    is_new = flag_run_starts(ngrams)
    is_new[offsets[:-1]] = True
    return to_list_array(
        ngrams[is_new].view(np.int64), lengths_to_offsets(segment_sums(is_new, offsets))
    )


def compute_band_hashes(ngram_sets: pa.ListArray, banding: Banding) -> pa.ListArray:
    """Return one 64-bit hash per band of each set's MinHash signature."""
    ngrams, offsets = flatten_lists(ngram_sets)
    ngrams32 = ngrams.astype(np.uint32)
    permutations = generate_hash_multipliers("minhash", math.prod(banding)).astype(
        np.uint32
    )
    minhashes = [
        np.minimum.reduceat(ngrams32 * multiplier, offsets[:-1])
        for multiplier in permutations
    ]
    signatures = np.array(minhashes, np.uint64).reshape(
        banding.rows, banding.bands, len(ngram_sets)
    )
    hashes = generate_hash_multipliers("band", banding.bands)[:, None]
    for row in signatures:
        hashes = mix64(hashes + row)
    return to_list_array(
        hashes.T.ravel().view(np.int64), np.arange(len(ngram_sets) + 1) * banding.bands
    )
