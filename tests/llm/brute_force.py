"""Brute-force reference implementations of the operators."""

import os
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import cache
from itertools import combinations, groupby

from pyspark.sql import Row
from tokenizers import Tokenizer

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def token_ids(text: str | None) -> list[int]:
    return library().encode(text or "", add_special_tokens=False).ids


def find_repeated_spans(
    texts: Sequence[str | None], length: int
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(d[i : i + length]) for i in range(len(d) - length + 1)] for d in encoded
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    spans_per_doc = []
    for doc_hashes in window_hashes:
        spans = []
        for i in (
            i for i, window_hash in enumerate(doc_hashes) if counts[window_hash] > 1
        ):
            start = spans.pop()[0] if spans and spans[-1][1] >= i else i
            spans.append((start, i + length))
        spans_per_doc.append(spans)
    return spans_per_doc


def remove_spans(text: str | None, spans: Sequence[tuple[int, int]]) -> bytes:
    data = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del data[start:end]
    return bytes(data)


def compute_quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeats = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeats),
    )


def find_jaccard_clusters(
    texts: dict[int, str], n: int, threshold: float
) -> list[tuple]:
    """Return (ID, lowest ID in cluster, cluster size, node degree) for each document."""
    shingles = {}
    for doc_id, text in texts.items():
        words = WORD_PATTERN.findall((text or "").lower())
        shingles[doc_id] = {
            tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))
        }
    edges = [
        (a, b)
        for a, b in combinations(texts, 2)
        if len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) >= threshold
    ]
    roots = {doc_id: doc_id for doc_id in texts} | find_component_roots(edges)
    sizes = Counter(roots.values())
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, root, sizes[root], degrees[doc_id]) for doc_id, root in roots.items()
    ]


def find_component_roots(edges: Sequence[tuple[int, int]]) -> dict[int, int]:
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_valid_packing(
    segments: Sequence[Row], texts: dict[int, str], capacity: int
) -> int:
    """Assert that each token is packed exactly once and that sequences have no gaps or overflow.

    Return the number of sequences.
    """
    tokens_by_doc = defaultdict(list)
    for seg in sorted(segments, key=lambda seg: seg.start):
        assert (
            seg.start == len(tokens_by_doc[seg.doc_id])
            and seg.length == len(seg.ids) > 0
        )
        tokens_by_doc[seg.doc_id] += seg.ids
    assert tokens_by_doc == {
        doc_id: [*token_ids(text), 0] for doc_id, text in texts.items()
    }
    assert all(seg.doc_tokens == len(tokens_by_doc[seg.doc_id]) for seg in segments)

    sorted_segments = sorted(segments, key=lambda seg: (seg.sequence_id, seg.offset))
    for _, sequence in groupby(sorted_segments, lambda seg: seg.sequence_id):
        n_tokens = 0
        for seg in sequence:
            assert seg.offset == n_tokens
            n_tokens += seg.length
        assert n_tokens <= capacity
    return len({seg.sequence_id for seg in segments})
