"""Small synthetic corpora for tests."""

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.sources.tables import create_local_dataframe, table_path

_SYLLABLES = "ka lo mi nu pe ra si to vu we dä é".split()

# Names that collide with the operators' internal columns, plus some that need careful quoting.
CONFLICTING_COLUMNS = [
    *(
        "doc",
        "_key",
        "_KEY_",
        "_found",
        "_value",
        "_place",
        "_salt",
        "others",
        "whole",
        "page",
    ),
    *(
        "digest",
        "bucket",
        "flips",
        "node",
        "lot",
        "label",
        "chunks",
        "count",
        "a.b",
        "two words",
    ),
]


def generate_sentence(rng: Random, n_words: int) -> str:
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words).capitalize() + "."


def generate_paragraphs(rng: Random, n_lines: int) -> str:
    return "\n".join(
        generate_sentence(rng, rng.randint(20, 40)) for _ in range(n_lines)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_dataframe(
        spark, list(rows), "doc_id bigint, text string"
    ).coalesce(3)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null/empty texts, null/duplicate IDs, a duplicate row and very long text."""
    rng = Random(0)
    duplicate_text = generate_paragraphs(rng, 4)
    shared_text = generate_paragraphs(rng, 4)
    return [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, duplicate_text),
        (4, duplicate_text),
        (5, generate_paragraphs(rng, 4)),
        (5, generate_paragraphs(rng, 4)),
        (-(2**63), generate_paragraphs(rng, 6_000)),
        (2**63 - 1, shared_text),
        (None, shared_text),
        (None, generate_paragraphs(rng, 4)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add conflicting columns, each set to its own name, and a null ``lang`` column."""
    columns = {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, *extra_names)}
    return df.withColumns(columns | {"lang": F.lit(None).cast("string")})


def assert_conflicting_columns_unchanged(rows: Sequence) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def load_sample_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def load_sample_texts(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] for row in load_sample_table(data_dir, "documents")
    }
