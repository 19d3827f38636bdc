"""Test that sequence packing preserves every token, needs little padding and balances cost."""

from collections import Counter
from math import ceil
from random import Random
from statistics import pstdev
from zlib import crc32

import numpy as np
from pyspark.sql import Row

from tests.llm.brute_force import assert_valid_packing, token_ids
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_sentence,
    load_sample_texts,
    with_conflicting_columns,
)
from wattmill.llm.packing import (
    assemble_sequences,
    pack_documents,
    estimate_segment_cost,
    pack_segments,
)
from wattmill.llm.queries import sequence_packing


def test_packs_sample_corpus_losslessly_with_high_utilisation(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    segments = []
    tokens = {doc_id: [*token_ids(text), 0] for doc_id, text in texts.items()}
    for seg in sequence_packing(spark, sample_dir).collect():
        ids = tokens[seg.doc_id][seg.start :][: seg.length]
        assert seg.ids_crc32 == crc32(np.array(ids, "<u4"))
        segments.append(Row(ids=ids, **seg.asDict()))
    n_sequences = assert_valid_packing(segments, texts, 1024)
    assert sum(map(len, tokens.values())) > 0.995 * 1024 * n_sequences


def test_assigns_document_to_lowest_cost_sequence_with_capacity():
    # The 2-token segment fits both sequences and goes to the fuller one, because its two 4-token
    # segments cost less than a single 7-token segment.
    segments = pack_segments([2, 4, 7, 4], capacity=10, parity=1)
    assert [(seg.length, seg.sequence) for seg in segments] == [
        (7, 0),
        (4, 1),
        (4, 1),
        (2, 1),
    ]


def test_splits_document_when_no_sequence_has_capacity():
    segments = pack_segments([7, 7, 6], capacity=10, parity=1)
    assert list(segments)[2:] == [(2, 0, 3, 0, 7), (2, 3, 3, 1, 7)]


def test_balances_cost_better_than_sequential_packing():
    rng = Random(9)
    lengths = [rng.randint(5, 500) for _ in range(2_000)]
    balanced_costs = Counter()
    sequential_costs = Counter()
    n_packed = 0
    for seg in pack_segments(lengths, 1024, 1024):
        balanced_costs[seg.sequence] += estimate_segment_cost(seg.length, 1024)
    for remaining in lengths:
        while length := min(remaining, 1024 - n_packed % 1024):
            sequential_costs[n_packed // 1024] += estimate_segment_cost(length, 1024)
            remaining = remaining - length
            n_packed = n_packed + length
    assert pstdev(balanced_costs.values()) < pstdev(sequential_costs.values()) / 2


def test_packing_buckets_are_bounded_and_independent_of_partitioning(spark):
    rng = Random(10)
    texts = {n: generate_sentence(rng, rng.randint(1, 60)) for n in range(150)}
    docs = documents(spark, texts.items())
    input_dfs = (docs, docs.repartition(2))
    packed, repacked = (
        pack_documents(df, capacity=64, lot_bytes=5_000) for df in input_dfs
    )
    segments = packed.collect()
    assert sorted(segments) == sorted(repacked.collect())
    n_buckets = len({seg.sequence_id >> 32 for seg in segments})
    min_sequences = ceil(sum(seg.length for seg in segments) / 64)
    assert (
        n_buckets > 5
        and assert_valid_packing(segments, texts, 64) < min_sequences + n_buckets
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed, 64, -1).collect()
    }
    assert all(
        sequences[s.sequence_id].ids[s.offset :][: s.length] == s.ids for s in segments
    )
    assert all(row.ids.count(-1) == 64 - sum(row.lengths) for row in sequences.values())


def test_distributes_heavily_duplicated_row_across_buckets(spark):
    docs = spark.range(600, numPartitions=6).selectExpr(
        "1 AS doc_id", "'The same row.' AS text"
    )
    segments = pack_documents(docs, lot_bytes=2_000).collect()
    assert sum(seg.length for seg in segments) == 600 * 5
    assert len({seg.sequence_id >> 32 for seg in segments}) > 1


def test_edge_case_rows(spark):
    expected, actual = Counter(), Counter()
    for doc_id, text in edge_case_rows():
        expected[doc_id] += len(token_ids(text)) + 1
    docs = with_conflicting_columns(documents(spark, edge_case_rows()), "ids", "start")
    for seg in pack_documents(docs).drop("ids").collect():
        actual[seg.doc_id] += seg.length
    assert actual == expected


def test_empty_table(spark, empty_dir):
    assert sequence_packing(spark, empty_dir).collect() == []
