"""Test BPE encoding and decoding, using the tokenizers library as the reference."""

import os
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.brute_force import library, token_ids
from tests.llm.corpora import (
    assert_conflicting_columns_unchanged,
    documents,
    edge_case_rows,
    generate_sentence,
    load_sample_texts,
    with_conflicting_columns,
)
from wattmill.llm.arrays import to_binary_array, flatten_bytes, flatten_lists
from wattmill.llm.bpe import (
    find_chunk_boundaries,
    decode_documents,
    encode_documents,
    repair_chunk_boundaries,
)
from wattmill.llm.queries import bpe_round_trip
from wattmill.llm.tokenizer import ByteBpe, broadcast_tokenizer
from wattmill.sources.tables import create_local_dataframe

EDGE_CASE_FRAGMENTS = [
    *"   \n\n\t\r\v\f\x00\x1c\x85\xa0\u1680\u2003\u2028\u3000\ufeff''<|>.,!09²éßя配電😀\u0301",
    *("'s", "'ll", "the", " the", "ing", "<|endoftext|>", " <|endoftext|> ", "a" * 70),
]


def generate_edge_case_texts(n_texts, max_fragments):
    rng = Random(5)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, max_fragments)))
        for _ in range(n_texts)
    ]


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe(library().to_str())


def test_sample_corpus_matches_reference(spark, sample_dir):
    expected = []
    for doc_id, text in load_sample_texts(sample_dir).items():
        ids = np.array(token_ids(text), "<u4")
        expected.append(
            (doc_id, len(ids), *(sha256(x).hexdigest() for x in (ids, text.encode())))
        )
    assert_same_rows(bpe_round_trip(spark, sample_dir), expected)


def test_per_word_encoding_matches_reference(tokenizer):
    texts = generate_edge_case_texts(6_000, 12) + [
        f"a {chr(c)} x{chr(c)}y 1{chr(c)}" for c in range(0x3100)
    ]
    texts += [f"a {library().decode([token_id])}s" for token_id in range(0, 50_257, 5)]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(map(token_ids, texts))


@pytest.mark.parametrize("chunk_bytes", [1, 5, 40])
def test_repairs_chunk_boundaries_at_any_offset(tokenizer, chunk_bytes):
    texts = generate_edge_case_texts(200, 80)
    data, doc_bounds = flatten_bytes(pa.array(texts))
    chunk_bounds = find_chunk_boundaries(data, doc_bounds, chunk_bytes)
    chunk_tokens, _ = flatten_lists(
        tokenizer.encode(to_binary_array(data, chunk_bounds))
    )
    repaired = repair_chunk_boundaries(
        tokenizer,
        data,
        doc_bounds,
        chunk_tokens,
        np.setdiff1d(chunk_bounds, doc_bounds),
    )
    expected = [token for text in texts for token in token_ids(text)]
    assert repaired.tolist() == expected != chunk_tokens.tolist()


def test_chunking_is_shift_resistant():
    def get_chunks(text):
        data, bounds = flatten_bytes(pa.array([text]))
        return set(
            to_binary_array(data, find_chunk_boundaries(data, bounds, 64)).to_pylist()
        )

    passage = generate_sentence(Random(6), 2_000)
    assert len(
        b"".join(get_chunks(passage) & get_chunks(f"Before. {passage} After."))
    ) > 0.9 * len(passage)


def test_documents_with_shared_chunks_round_trip(spark, as_if_huge):
    rng = Random(7)
    parts = generate_edge_case_texts(12, 90)
    rows = [(n, "".join(rng.choices(parts, k=3)) + str(n)) for n in range(60)]
    encoded = encode_documents(documents(spark, rows), chunk_bytes=24)
    expected = [(doc_id, token_ids(text), text) for doc_id, text in rows]
    assert_same_rows(decode_documents(encoded), expected)


def test_decoding_arbitrary_ids_matches_reference(spark):
    rng = Random(8)
    id_lists = [rng.choices([*range(90, 200), 50_256, 60_000], k=9) for _ in range(300)]
    rows = [(ids, library().decode(ids, skip_special_tokens=False)) for ids in id_lists]
    rows += [(None, ""), ([], ""), ([None, -1, 0], "!")]
    encoded = create_local_dataframe(spark, [row[:1] for row in rows], "ids array<int>")
    assert_same_rows(decode_documents(encoded), rows)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="no byte-level BPE"):
        broadcast_tokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_edge_case_rows(spark):
    rows = [*edge_case_rows(), (9, "z" * 100_000)]
    actual = encode_documents(
        with_conflicting_columns(documents(spark, rows), "ids")
    ).collect()
    assert_conflicting_columns_unchanged(actual)
    assert_same_rows(
        [(row.doc_id, hash(tuple(row.ids))) for row in actual],
        [(doc_id, hash(tuple(token_ids(text)))) for doc_id, text in rows],
    )


def test_empty_table(spark, empty_dir):
    assert bpe_round_trip(spark, empty_dir).collect() == []
