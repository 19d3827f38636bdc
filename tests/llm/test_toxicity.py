"""Tests for severity grading on held-out documents. The offensive words here are synthetic."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_conflicting_columns_unchanged,
    documents,
    edge_case_rows,
    generate_sentence,
    with_conflicting_columns,
)
from wattmill.llm.corpus import sample_by_label
from wattmill.llm.ordinal import (
    SparseBinaryMatrix,
    exceedance_probabilities,
    fit_ordinal,
)
from wattmill.llm.tables import read_documents, read_labels
from wattmill.llm.toxicity import (
    SeverityModel,
    drop_toxic,
    fit_severity_model,
    grade_severity,
)
from wattmill.sources.tables import create_local_dataframe

WORDS_BY_GRADE = [[""], ["blarg", "Fnord!"], ["“GRONK”", "skrunk"], ["zzyzx"]]
MODEL = SeverityModel({"blarg": 6.0, "gronk*": 12.0}, (3.0, 9.0))


def create_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, grade int")


def test_fit_ordinal_recovers_true_parameters():
    rng = np.random.default_rng(11)
    weights = np.array([0.0, 1.0, 2.5])
    thresholds = np.array([0.5, 1.5, 3.0])
    features = SparseBinaryMatrix(*np.nonzero(rng.random((20_000, 3)) < 0.4), 20_000)
    probabilities = exceedance_probabilities(features.scores(weights), thresholds)
    grades = (rng.random((20_000, 1)) < probabilities).sum(axis=1)
    fitted = fit_ordinal(features, grades, 4, penalties=np.full(3, 0.01))
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.1)


def test_learns_four_ordered_grades(spark):
    rng = Random(12)
    rows = [
        (
            n,
            f"{generate_sentence(rng, 30)} {rng.choice(WORDS_BY_GRADE[n % 4])} {generate_sentence(rng, 9)}",
        )
        for n in range(500)
    ]
    docs_df = documents(spark, rows)
    model = fit_severity_model(
        docs_df, create_labels_df(spark, [(n, n % 4) for n in range(400)])
    )
    assert (
        list(model.thresholds) == sorted(set(model.thresholds))
        and len(model.thresholds) == 3
    )
    for row in grade_severity(docs_df.filter("doc_id >= 400"), model).collect():
        assert (row.grade, row.toxic) == (row.doc_id % 4, row.doc_id % 4 > 0)
        assert row.expected_severity == pytest.approx(row.grade, abs=0.25)


def test_repeated_term_scores_higher_than_single_occurrence(spark):
    rng = Random(21)
    remarks = ["", "Gronked.", "Gronkish gronker!"]
    docs_df = documents(
        spark,
        [(n, f"{generate_sentence(rng, 30)} {remarks[n % 3]}") for n in range(240)],
    )
    model = fit_severity_model(
        docs_df, create_labels_df(spark, [(n, int(n % 3 == 2)) for n in range(180)])
    )
    unseen_rows = [(1, "Gronks."), (2, "Gronks gronking."), (3, "gronks " * 1_000)]
    graded_df = grade_severity(documents(spark, unseen_rows), model)
    severity = dict(graded_df.select("doc_id", "expected_severity").collect())
    assert "gronk*+" in model.weights and severity[1] < severity[2] == severity[3]


def test_classifies_held_out_sample_documents_accurately(spark, data_root):
    docs_df, labels_df = (
        read(spark, f"{data_root}/sf0.1") for read in (read_documents, read_labels)
    )
    model = fit_severity_model(
        docs_df, labels_df.filter("doc_id % 4 > 0"), "toxic", top_grades=2
    )
    held_out_df = labels_df.filter("doc_id % 4 = 0").select(
        "doc_id", F.col("toxic").alias("truth")
    )
    graded_df = grade_severity(docs_df.join(held_out_df, "doc_id"), model)
    flag_rates = dict(
        graded_df.groupBy("truth").agg(F.avg(F.col("toxic").cast("int"))).collect()
    )
    # The small training set barely covers offensive words in the sample's rarer languages.
    assert len(model.thresholds) == 2 and flag_rates[0] < 0.005 and flag_rates[1] > 0.85


def test_training_sample_is_capped_per_grade(spark):
    docs_df = documents(spark, [(n, str(n)) for n in range(60)] + [(None, "x")])
    labels_df = create_labels_df(
        spark, [(n, int(n < 3)) for n in range(60)] + [(0, 0), (None, 1), (5, None)]
    )
    sample_df = sample_by_label(docs_df, labels_df, "grade", per_label=10)
    assert_same_rows(sample_df.groupBy("label").count(), [(0, 10), (1, 3)])


@pytest.mark.parametrize("rows", [[], [(4, 1), (5, 1), (2, -1), (3, None), (77, 0)]])
def test_flags_nothing_when_trained_on_fewer_than_two_grades(spark, rows):
    docs_df = with_conflicting_columns(documents(spark, edge_case_rows()[:7]), "grade")
    graded_df = grade_severity(
        docs_df, fit_severity_model(docs_df, create_labels_df(spark, rows))
    )
    assert set(graded_df.select("expected_severity", "grade", "toxic").collect()) == {
        (0, 0, False)
    }


def test_handles_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (6, f"{edge_case_rows()[7][1]} Blarg."),
        (7, "gronkish"),
        (7, "gronkish"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "toxic")
    assert_conflicting_columns_unchanged(
        actual := grade_severity(docs_df, MODEL).collect()
    )
    expected_grades = [(doc_id, {6: 1, 7: 2}.get(doc_id, 0)) for doc_id, _ in rows]
    assert_same_rows([(row.doc_id, row.grade) for row in actual], expected_grades)
    assert drop_toxic(docs_df, MODEL).columns == docs_df.columns
    assert_same_rows(
        drop_toxic(docs_df, MODEL).select("doc_id", "text"), edge_case_rows()
    )
    assert drop_toxic(docs_df, MODEL, max_grade=1).count() == len(rows) - 2


def test_empty_table_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        grade_severity(
            docs_df, fit_severity_model(docs_df, create_labels_df(spark, [(1, 1)]))
        ).collect()
        == []
    )
