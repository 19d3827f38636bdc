"""Test the corpus pipeline on injected toxic and duplicate content. The toxic word is made up."""

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.brute_force import assert_valid_packing
from tests.llm.corpora import (
    assert_conflicting_columns_unchanged,
    documents,
    edge_case_rows,
    generate_paragraphs,
    generate_sentence,
    with_conflicting_columns,
)
from wattmill.llm.runtime import store
from wattmill.sources.tables import create_local_dataframe


@pytest.fixture
def data_dir_with(spark, tmp_path):
    def write_inputs(docs, labels):
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        labels_df = create_local_dataframe(spark, labels, "doc_id bigint, toxic int")
        labels_df.write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return write_inputs


def test_removes_toxic_and_duplicate_content_and_preserves_clean_documents(
    spark, data_dir_with
):
    rng = Random(20)
    texts = {n: generate_paragraphs(rng, 3) for n in range(80)}
    expected = {n: text for n, text in texts.items() if n >= 20}
    texts |= {n: f"{texts[n]} Gronk!" for n in range(20)}

    texts |= {n: f"Subscribe to our newsletter today\n{texts[n]}" for n in (70, 71, 72)}
    expected[72] = texts[72]

    original = generate_sentence(rng, 300)
    passage = generate_sentence(rng, 51)
    texts |= {80: original, 81: f"Preface. {original}", 82: texts[73]}
    expected |= {80: original, 74: f"{texts[74]}<>", 75: f"[]{texts[75]}"}
    texts |= {74: f"{texts[74]}<{passage}>", 75: f"[{passage}]{texts[75]}"}

    labels = [(n, int(n < 20)) for n in range(5, 60)]
    data_dir = data_dir_with(documents(spark, texts.items()), labels)
    assert_valid_packing(corpus_pipeline.run(spark, data_dir).collect(), expected, 1024)


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, data_dir_with):
    boilerplate = "The very same notice on every page"
    rows = [*edge_case_rows(), *((n, f"{n}\n{boilerplate}") for n in (7, 8, 9))]
    docs = with_conflicting_columns(documents(spark, rows), "n_lines", "spans", "toxic")
    docs = docs.withColumn("n_chars", F.length("text").cast("bigint"))
    data_dir = data_dir_with(docs, [(4, 0), (None, 1), (5, None)])
    input_dtypes = docs.dtypes
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.PIPELINE_STAGES
    for _, stage in cleaning_stages:
        docs = store(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes

    assert_conflicting_columns_unchanged(actual := docs.collect())
    assert all(
        row[name] == name for row in actual for name in ("n_lines", "spans", "toxic")
    )
    expected = [*(rows[n] for n in (0, 3, 5, 6, 7, 8, 10, -1)), (7, "7"), (8, "8")]
    assert_same_rows(
        [(row.doc_id, row.text, row.n_chars) for row in actual],
        [(doc_id, text, text and len(text)) for doc_id, text in expected],
    )
    assert packing_stage(spark, docs, data_dir).filter("start = 0").count() == len(
        expected
    )


def test_empty_table(spark, data_dir_with):
    assert (
        corpus_pipeline.run(spark, data_dir_with(documents(spark, []), [])).collect()
        == []
    )
