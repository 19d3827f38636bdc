"""Test quality counts against brute force, and line classification on held-out documents.

All low-quality text is synthetic.
"""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.brute_force import compute_quality_counts
from tests.llm.corpora import (
    assert_conflicting_columns_unchanged,
    documents,
    edge_case_rows,
    generate_sentence,
    load_sample_texts,
    with_conflicting_columns,
)
from wattmill.llm.crf import LinearChainCRF, fit_crf
from wattmill.llm.quality import (
    ALL_CONTENT_MODEL,
    fit_line_model,
    classify_quality,
    weak_line_labels,
)
from wattmill.llm.queries import quality_verdicts
from wattmill.llm.tables import read_documents, read_labels
from wattmill.sources.tables import create_local_dataframe

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def path_score(model, features, path):
    transition_score = sum(model.transitions[a][b] for a, b in pairwise(path))
    return features @ model.weights @ path + transition_score


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(13)
    for length in [1, 2, 3, 8] * 10:
        model = LinearChainCRF(
            tuple(rng.normal(size=2)), rng.normal(size=(2, 2)).tolist()
        )
        features = rng.normal(size=(length, 2))
        best = max(
            product((0, 1), repeat=length), key=lambda p: path_score(model, features, p)
        )
        assert tuple(model.decode(features, np.array([0, length]))) == best


def test_fit_crf_recovers_true_parameters():
    rng = np.random.default_rng(14)
    paths = list(product((0, 1), repeat=4))
    model = LinearChainCRF((1.5, -0.7), ((0.6, -0.6), (-0.6, 0.6)))
    sequences = rng.normal(size=(2_000, 4, 2))
    labels = []
    for features in sequences:
        potentials = np.exp([path_score(model, features, path) for path in paths])
        labels += paths[rng.choice(16, p=potentials / potentials.sum())]
    fitted = fit_crf(sequences.reshape(-1, 2), np.array(labels), np.arange(0, 8_001, 4))
    assert fitted.weights == pytest.approx(model.weights, abs=0.1)
    assert np.array(fitted.transitions) == pytest.approx(
        np.array(model.transitions), abs=0.1
    )


def test_sample_corpus_counts_match_reference(spark, sample_dir):
    expected = []
    for doc_id, text in load_sample_texts(sample_dir).items():
        counts = compute_quality_counts(text)
        expected.append((doc_id, *counts, counts[0] < 50 or 2 * counts[4] > counts[0]))
    actual = quality_verdicts(spark, sample_dir)
    assert_same_rows(actual.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected)


def test_predictions_match_labels_on_held_out_documents(spark, sample_dir):
    docs = read_documents(spark, sample_dir)
    labels = read_labels(spark, sample_dir)
    model = fit_line_model(weak_line_labels(docs, labels.filter("doc_id % 2 = 0")))
    classified_df = classify_quality(
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), model
    )
    predictions = classified_df.filter("not base_failed").selectExpr(
        "quality", "int(kept) AS kept"
    )
    keep_rates = dict(predictions.groupBy("quality").avg("kept").collect())
    assert keep_rates[0] < 0.1 and keep_rates[1] > 0.98


def test_classifies_documents_by_content_line_ratio(spark):
    rng = Random(15)

    def generate_page(n_menus):
        lines = [generate_sentence(rng, 20).replace(" ", " | ") for _ in range(n_menus)]
        lines += [generate_sentence(rng, 24) for _ in range(10 - n_menus)]
        return "\n".join(lines), [i >= n_menus for i in range(10)]

    examples = [generate_page(n % 9) for n in range(40)] + [
        ("one\ntwo", [True]),
        (None, None),
    ]
    model = fit_line_model(
        create_local_dataframe(
            spark, examples, "text string, is_content array<boolean>"
        )
    )
    pages = {n_menus: generate_page(n_menus) for n_menus in (0, 3, 7, 10)}
    classified_df = classify_quality(
        documents(spark, [(n, text) for n, (text, _) in pages.items()]), model
    )
    expected = [(n, line_labels, n < 5) for n, (_, line_labels) in pages.items()]
    assert_same_rows(classified_df.select("doc_id", "is_content", "kept"), expected)


def test_edge_case_text_counts_and_base_rule_thresholds(spark):
    rng = Random(16)
    words = [f"w{n}" for n in range(60)]
    fragments = [*"aab  \n\n\t\r\v#<é\xa0\x1c", "a b a\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(400)]
    boundary_cases = {49: words[:49], 50: words[:50]}
    boundary_cases |= {30: words[:45] + words[:15], 32: words[:44] + words[:16]}
    rows = [
        *((-1, text) for text in texts),
        *((n, " ".join(ws)) for n, ws in boundary_cases.items()),
    ]
    actual = classify_quality(documents(spark, rows), ALL_CONTENT_MODEL).collect()
    assert all(
        tuple(row[name] for name in COUNT_COLUMNS) == compute_quality_counts(row.text)
        for row in actual
    )
    assert sorted(row.doc_id for row in actual if row.kept) == [30, 50]


def test_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows()), "kept", "example", "line"
    )
    label_rows = [
        (1, 0),
        (2, 1),
        (4, 1),
        (5, 1),
        (5, 0),
        (-(2**63), 1),
        (None, 0),
        (3, None),
    ]
    labels = create_local_dataframe(spark, label_rows, "doc_id bigint, quality int")
    actual = classify_quality(
        docs, fit_line_model(weak_line_labels(docs, labels))
    ).collect()
    assert_conflicting_columns_unchanged(actual)
    assert_same_rows(
        [
            (row.doc_id, *(row[name] for name in COUNT_COLUMNS), row.kept)
            for row in actual
        ],
        [
            (doc_id, *compute_quality_counts(text), len(text or "") > 9)
            for doc_id, text in edge_case_rows()
        ],
    )


def test_empty_tables(spark):
    docs = documents(spark, [])
    labels = create_local_dataframe(spark, [], "doc_id bigint, quality int")
    assert fit_line_model(weak_line_labels(docs, labels)) == ALL_CONTENT_MODEL
    assert classify_quality(docs, ALL_CONTENT_MODEL).collect() == []
