"""Document keys and helpers for joining per-document results back to the corpus."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmill.llm.runtime import store

KEY_TYPE = "struct<missing: boolean, id: bigint, content: bigint>"

ColumnDeriver = Callable[[Column], Mapping[str, Column]]


def text_or_empty(name: str = "text") -> Column:
    """Cast the named column to string, replacing nulls with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def row_key(id_column: str, *content: Column) -> Column:
    """Build a composite key from a row's id and content, so ids may be null or duplicated.

    Keys sort by id with nulls last, and the content hash breaks ties.
    """
    row_id = F.col(id_column).cast("bigint")
    digest = F.xxhash64(*content)
    return F.struct(
        row_id.isNull().alias("missing"), row_id.alias("id"), digest.alias("content")
    )


def document_key() -> Column:
    """Build the document key, which intermediate DataFrames store in the ``doc`` column."""
    return row_key("doc_id", text_or_empty())


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's ``doc`` key and ``text``, replacing null text with an empty string."""
    return docs.select(document_key().alias("doc"), text_or_empty().alias("text"))


def with_derived_columns(
    df: DataFrame, value: Column, derive: ColumnDeriver
) -> DataFrame:
    """Add the columns that ``derive`` builds from an expensive ``value``, evaluated only once."""
    temp_col = _unique_column_name(df, "value")
    return (
        df.withColumn(temp_col, value)
        .withColumns(dict(derive(F.col(temp_col))))
        .drop(temp_col)
    )


def join_document_results(
    df: DataFrame,
    join_key: Column,
    results: DataFrame,
    derive: ColumnDeriver,
    pre_shuffle_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Left join ``results`` and add the columns that ``derive`` builds from each result struct.

    The struct is null for unmatched rows. ``results`` must have at most one row per ``doc`` key. It
    grows with the corpus, so it is never broadcast, but using it as the build side of a shuffle
    hash join avoids sorting text. ``pre_shuffle_columns`` replaces columns just before the shuffle.
    """
    key_col = _unique_column_name(df, "key")
    result_col = _unique_column_name(df, "found")
    result_structs = results.select(
        F.col("doc").alias(key_col),
        F.struct(*results.drop("doc").columns).alias(result_col),
    )
    keyed = df.withColumns({key_col: join_key, **(pre_shuffle_columns or {})})
    joined = keyed.join(result_structs.hint("shuffle_hash"), key_col, "left")
    return joined.withColumns(dict(derive(F.col(result_col)))).drop(key_col, result_col)


def rewrite_texts(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Update ``text`` using ``operator``, without adding or replacing any other column."""
    passthrough = (
        F.struct("*").withField("text", F.lit(None).cast("string")).alias("others")
    )
    rewritten = operator(docs.select("doc_id", "text", passthrough))
    updated_row = F.col("others").withField("text", F.col("text")).alias("whole")
    return rewritten.select(updated_row).select("whole.*")


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``doc`` key in ``keys``, breaking ties on other columns."""
    key_col = _unique_column_name(docs, "key")
    rank_col = _unique_column_name(docs, "place")
    tiebreaker = F.to_json(F.struct("*").dropFields("text"))
    keyed = docs.withColumns({key_col: document_key(), rank_col: tiebreaker})
    ranked = keyed.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    )
    join_keys = keys.select(F.col("doc").alias(key_col)).hint("shuffle_hash")
    return (
        ranked.filter(F.col(rank_col) == 1)
        .join(join_keys, key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def sample_by_label(
    docs: DataFrame, labels: DataFrame, label_col: str, per_label: int
) -> DataFrame:
    """Sample up to ``per_label`` documents per label, as distinct ``text`` and ``label`` rows.

    Sampling is deterministic and depends only on the ids. Null ids and labels are ignored. An id
    with multiple labels uses the largest, and one with multiple texts uses the first in sort order.
    """
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    valid_labels = labels.select(
        doc_id, F.col(label_col).cast("int").alias("label")
    ).dropna()
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled = deduped_labels.limit(0)
    for (label,) in valid_labels.select("label").distinct().collect():
        hash_ordered = deduped_labels.filter(F.col("label") == label).orderBy(
            F.xxhash64("doc_id")
        )
        sampled = sampled.union(hash_ordered.limit(per_label))
    texts = docs.select(doc_id, text_or_empty().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    deduped_texts = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return store(deduped_texts.select("text", "label").distinct())


def _unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name
