"""Test line deduplication against equivalent SQL and hand-computed results."""

from random import Random

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    assert_conflicting_columns_unchanged,
    documents,
    edge_case_rows,
    generate_sentence,
    with_conflicting_columns,
)
from tests.odd_tables import write_tables
from wattmill.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps
from wattmill.llm.queries import line_dedup
from wattmill.sql import get_equivalent_sql

BOILERPLATE_LINE = "All rights are reserved"


def test_sample_corpus_matches_sql(spark, sample_dir):
    assert_matches_sql(
        line_dedup(spark, sample_dir), get_equivalent_sql("line_dedup"), sample_dir
    )


def test_deduplicates_lines_across_batches_and_partitions(
    spark, as_if_huge, configure, tmp_path
):
    configure("spark.sql.shuffle.partitions", 24)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    rng = Random(1)
    line_pool = (
        [generate_sentence(rng, 9) for _ in range(40)]
        + [BOILERPLATE_LINE] * 20
        + ["short", ""]
    )
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 7))) for _ in range(50)]
    data_dir = write_tables(tmp_path, {"documents": list(enumerate(texts))})
    assert_matches_sql(
        line_dedup(spark, data_dir), get_equivalent_sql("line_dedup"), data_dir
    )


def test_line_normalisation_and_duplicate_thresholds(spark):
    retained_text = f"{'é' * 19}\n{'é' * 20}\n{'x' * 20}\n{'x' * 20}"
    rows = [
        (1, f"\v {BOILERPLATE_LINE.upper()}\r\n{retained_text}"),
        (2, f"{retained_text}\n{BOILERPLATE_LINE}\n"),
        (3, f"{BOILERPLATE_LINE}\n{'é' * 19}\n{'É' * 20}\n{BOILERPLATE_LINE}"),
        (4, f"\N{NO-BREAK SPACE}{BOILERPLATE_LINE}"),
    ]
    assert_same_rows(
        drop_repeated_lines(documents(spark, rows)),
        [
            (1, retained_text, 5, 1),
            (2, f"{retained_text}\n", 6, 1),
            (*rows[2], 4, 0),
            (*rows[3], 1, 0),
        ],
    )


def test_keep_bitmap_stores_run_boundaries(spark):
    text = "\n".join(BOILERPLATE_LINE if i in (2, 3, 7) else "" for i in range(8))
    bitmaps = build_keep_bitmaps(
        documents(spark, [(1, text), (2, BOILERPLATE_LINE), (3, BOILERPLATE_LINE)])
    )
    assert_same_rows(
        bitmaps.select("doc.id", "flips"), [(1, [2, 4, 7, 8]), (2, [0, 1])]
    )


def test_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (7, BOILERPLATE_LINE),
        (7, BOILERPLATE_LINE),
        (8, BOILERPLATE_LINE),
        (None, BOILERPLATE_LINE),
    ]
    actual = drop_repeated_lines(
        with_conflicting_columns(documents(spark, rows), "n_lines")
    ).collect()
    assert_conflicting_columns_unchanged(actual)
    unchanged = [
        (*row, (row[1] or "").count("\n") + 1, 0)
        for row in [*edge_case_rows(), rows[-1]]
    ]
    assert_same_rows(
        [(row.doc_id, row.text, row.n_lines, row.n_dropped) for row in actual],
        [*unchanged, (7, "", 1, 1), (7, "", 1, 1), (8, "", 1, 1)],
    )


def test_empty_table(spark, empty_dir):
    assert line_dedup(spark, empty_dir).collect() == []
