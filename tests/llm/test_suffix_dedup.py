"""Tests for repeated passage removal, checked against a brute-force reference implementation."""

from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_unchanged,
    documents,
    edge_case_rows,
    generate_sentence,
    load_sample_texts,
    with_conflicting_columns,
)
from wattmill.llm.queries import repeated_passages
from wattmill.llm.suffix_dedup import remove_repeated_passages
from wattmill.llm.suffixes import find_duplicate_suffixes


def assert_matches_brute_force(actual, rows, min_bytes):
    all_spans = brute_force.find_repeated_spans([text for _, text in rows], min_bytes)
    assert_same_rows(
        [(row.doc_id, list(map(tuple, row.spans)), row.kept_bytes) for row in actual],
        [
            (doc_id, spans, brute_force.remove_spans(text, spans))
            for (doc_id, text), spans in zip(rows, all_spans)
        ],
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    expected = []
    all_spans = brute_force.find_repeated_spans(texts.values(), 400)
    for (doc_id, text), spans in zip(texts.items(), all_spans):
        size = len(text.encode())
        kept_bytes = brute_force.remove_spans(text, spans)
        expected.append(
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert_same_rows(repeated_passages(spark, sample_dir), expected)


def test_oversized_buckets_are_split_without_losing_matches(spark, as_if_huge):
    rng = Random(4)
    common = generate_sentence(rng, 90)

    def add_random_padding(passage):
        prefix, suffix = (
            "".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(2)
        )
        return prefix + passage + suffix

    texts = [add_random_padding(common) for _ in range(40)] + [
        add_random_padding(common[n:][:400]) for n in range(20)
    ]
    texts += ["x" * 400, "y" * 401, "Ha " * 900, common[:250], common[250:]]
    rows = list(enumerate(texts))
    actual = remove_repeated_passages(documents(spark, rows), max_bucket=3).collect()
    assert_matches_brute_force(actual, rows, 400)


@pytest.mark.parametrize("min_bytes", [3, 17])
def test_low_min_bytes_on_small_alphabet_matches_brute_force(spark, min_bytes):
    rng = Random(min_bytes)
    alphabet = "ab" if min_bytes > 8 else "abcdefghijklmnopqrstuvwxyzé"
    rows = [
        (n, "".join(rng.choices(alphabet, k=rng.randint(0, 500)))) for n in range(60)
    ]
    actual = remove_repeated_passages(documents(spark, rows), min_bytes).collect()
    assert_matches_brute_force(actual, rows, min_bytes)


@pytest.mark.parametrize("depth", [1, 7, 8, 9, 16])
def test_radix_sort_returns_exactly_the_duplicate_windows(depth):
    data = np.random.default_rng(depth).integers(0, 2, 3_000, np.uint8)
    suffixes = np.arange(len(data) - depth + 1)
    windows = [
        (offset % 2, data[offset : offset + depth].tobytes()) for offset in suffixes
    ]
    counts = Counter(windows)
    duplicates = find_duplicate_suffixes(data, suffixes, suffixes % 2, depth)
    assert [windows[offset] for offset in duplicates] == sorted(
        w for w in windows if counts[w] > 1
    )


def test_split_multibyte_character_is_dropped_from_text_but_not_bytes(spark):
    result_df = remove_repeated_passages(
        documents(spark, [(1, "a same é!"), (2, "b same è?")]), 5
    )
    assert_same_rows(
        result_df.select("text", "kept_bytes"), [("a!", b"a\xa9!"), ("b?", b"b\xa8?")]
    )


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(documents(spark, edge_case_rows()), "spans")
    actual = remove_repeated_passages(docs_df).collect()
    assert_conflicting_columns_unchanged(actual)
    assert_matches_brute_force(actual, edge_case_rows(), 400)
    assert [row.text for row in actual if row.doc_id in (1, 4) and row.text != ""] == [
        None
    ]


def test_empty_table_returns_no_rows(spark, empty_dir):
    assert repeated_passages(spark, empty_dir).collect() == []
