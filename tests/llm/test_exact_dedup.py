"""Test exact deduplication against equivalent SQL and hand-computed results."""

from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    assert_conflicting_columns_unchanged,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)
from wattmill.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicate_groups
from wattmill.llm.queries import exact_dedup
from wattmill.sql import get_equivalent_sql


def test_sample_corpus_matches_sql(spark, sample_dir):
    assert_matches_sql(
        exact_dedup(spark, sample_dir), get_equivalent_sql("exact_dedup"), sample_dir
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, as_if_huge, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    texts = ["a b", "a\r\n\t b", "a\vb", "A b", "a c", " a b", "a\N{NO-BREAK SPACE}b"]
    rows = [(n, texts[n % 7]) for n in range(70)]
    groups = find_exact_duplicate_groups(
        documents(spark, rows),
        n_salts=2,
        digest=lambda text: F.length(text).cast("string"),
    )
    expected_groups = {n: (0, 30) if n % 7 < 3 else (n % 7, 10) for n in range(70)}
    expected = [(n, *group, n == group[0]) for n, group in expected_groups.items()]
    assert_same_rows(groups.drop("digest"), expected)


def test_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    min_id = -(2**63)
    max_id = 2**63 - 1
    assert_same_rows(
        find_exact_duplicate_groups(docs).drop("digest"),
        [
            *((doc_id, 1, 3, doc_id == 1) for doc_id in (1, 2, None)),
            *((doc_id, doc_id, 1, True) for doc_id in (3, 5, 5, min_id, None)),
            *((4, 4, 2, is_kept) for is_kept in (True, False)),
            *((doc_id, max_id, 2, doc_id == max_id) for doc_id in (max_id, None)),
        ],
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_conflicting_columns_unchanged(actual := deduped_df.collect())
    assert_same_rows(
        [row[:2] for row in actual],
        [edge_case_rows()[n] for n in (0, 2, 3, 5, 6, 7, 8, 10)],
    )


def test_empty_table(spark, empty_dir):
    assert exact_dedup(spark, empty_dir).collect() == []
