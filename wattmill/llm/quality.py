"""Document quality filtering using a CRF that labels each line as content or boilerplate."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.llm.arrays import (
    to_list_array,
    flatten_lists,
    concat_ranges,
    split_batches_by_bytes,
    slice_texts_by_bytes,
)
from wattmill.llm.corpus import sample_by_label, text_or_empty, with_derived_columns
from wattmill.llm.crf import LinearChainCRF, fit_crf
from wattmill.llm.line_features import FEATURE_NAMES, compute_line_stats
from wattmill.llm.runtime import prepare_executors
from wattmill.operators.lookups import compute_lookup

_BATCH_BYTES = 256 << 10
_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_TRAINING_LINES = 64

ALL_CONTENT_MODEL = LinearChainCRF(
    (0.0,) * len(FEATURE_NAMES), ((0.0, 0.0), (0.0, 0.0))
)


def classify_quality(
    docs: DataFrame,
    model: LinearChainCRF,
    min_content_share: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Label every line as content or boilerplate, and flag the documents that pass as ``kept``.

    Adds ``is_content`` (one flag per line), ``content_share`` (the fraction of word characters in
    content lines), and the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``. A document with too few words or too many repeat words is flagged as
    ``base_failed``. The rest are kept if their content share is at least ``min_content_share``.

    A null or empty text counts as one blank line, with counts and share of 0; long texts are not
    truncated. Rows are classified independently, so ids may be null or non-unique and duplicate
    rows are preserved. A line with tied scores is labelled as content. Other columns pass through
    unless an output column overwrites them. Empty input returns an empty result.
    """
    count_schema = ", ".join(
        f"{name} bigint" for name in [*_COUNT_COLUMNS, "content_chars"]
    )

    @F.arrow_udf(f"{count_schema}, is_content array<boolean>")
    def label_lines(texts: pa.Array) -> pa.Array:
        slices = slice_texts_by_bytes(texts, _BATCH_BYTES)
        return pa.concat_arrays([_label_lines(texts[rows], model) for rows in slices])

    def build_quality_columns(stats: Column) -> dict[str, Column]:
        content_share = stats["content_chars"] / F.greatest(
            stats["word_chars"], F.lit(1)
        )
        is_repetitive = (
            100 * stats["n_repeat_words"] > max_repeat_percent * stats["n_words"]
        )
        base_failed = (stats["n_words"] < min_words) | is_repetitive
        return {
            **{name: stats[name] for name in [*_COUNT_COLUMNS, "is_content"]},
            "content_share": content_share,
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= min_content_share),
        }

    prepare_executors(docs.sparkSession)
    return with_derived_columns(
        docs, label_lines(text_or_empty()), build_quality_columns
    )


def fit_line_model(examples: DataFrame, max_sequences: int = 4000) -> LinearChainCRF:
    """Fit the line classifier on rows with ``text`` and ``is_content`` (one label per line).

    Long texts are split into sequences of 64 lines, and at most ``max_sequences`` are sampled by
    hash for training. Rows whose label count differs from their line count are ignored. Unless both
    classes are present, the returned model labels every line as content.
    """
    prepare_executors(examples.sparkSession)
    line_labels = F.array_compact("is_content").alias("is_content")
    valid_examples = examples.select(text_or_empty().alias("text"), line_labels).filter(
        F.size("is_content") == F.size(F.split("text", "\n"))
    )
    sequences = valid_examples.mapInArrow(
        _split_sequences, "features array<double>, labels array<boolean>"
    )
    table = (
        sequences.orderBy(F.xxhash64("features", "labels"))
        .limit(max_sequences)
        .toArrow()
    )
    labels, offsets = flatten_lists(table["labels"].combine_chunks())
    if labels.all() or not labels.any():
        return ALL_CONTENT_MODEL
    features, _ = flatten_lists(table["features"].combine_chunks())
    return fit_crf(features.reshape(len(labels), -1), labels, offsets)


def weak_line_labels(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_per_label: int = 2000,
    max_boilerplate_chars: int = 100,
    min_boilerplate_docs: int = 10,
) -> DataFrame:
    """Derive weakly labelled examples for ``fit_line_model`` from document-level 0/1 labels.

    Samples up to ``max_per_label`` documents per class. Every line of a low-quality document is
    boilerplate. Lines of a high-quality document are content, unless they have at most
    ``max_boilerplate_chars`` characters and occur in at least ``min_boilerplate_docs`` documents of
    the full corpus.
    """
    lines = F.split(text_or_empty(), "\n")
    short_lines = F.filter(
        lines, lambda line: F.length(line).between(1, max_boilerplate_chars)
    )
    occurrences = docs.select(F.explode(F.array_distinct(short_lines)).alias("line"))
    doc_frequencies = occurrences.groupBy(F.xxhash64("line").alias("line")).count()
    boilerplate = doc_frequencies.filter(F.col("count") >= min_boilerplate_docs)

    sample = sample_by_label(docs, labels, label_col, max_per_label)
    sample = sample.withColumn("example", F.xxhash64("text", "label"))
    line_hashes = F.transform(lines, lambda line: F.xxhash64(line))
    sample_lines = sample.select(
        "example", "label", F.posexplode(line_hashes).alias("place", "line")
    )
    is_content = ((F.col("label") > 0) & F.col("count").isNull()).alias("flag")
    line_labels = F.sort_array(F.collect_list(F.struct("place", is_content)))[
        "flag"
    ].alias("is_content")
    boilerplate_lookup = compute_lookup(
        boilerplate.join(sample_lines.select("line").distinct(), "line")
    )
    labelled = (
        sample_lines.join(boilerplate_lookup.table, "line", "left")
        .groupBy("example")
        .agg(line_labels)
    )
    return sample.join(labelled, "example").select("text", "is_content")


def _label_lines(texts: pa.Array, model: LinearChainCRF) -> pa.StructArray:
    stats = compute_line_stats(texts)
    is_content = model.decode(stats.features(), stats.bounds)
    fields = {
        "n_words": stats.per_text(stats.n_words),
        "word_chars": stats.per_text(stats.word_chars),
        "n_symbols": stats.per_text(stats.n_symbols),
        "n_dup_lines": stats.per_text(stats.is_duplicate),
        "n_repeat_words": stats.per_text(stats.n_repeat_words),
        "content_chars": stats.per_text(stats.word_chars * is_content),
        "is_content": to_list_array(is_content, stats.bounds),
    }
    return pa.record_batch(fields).to_struct_array()


def _split_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
        features = compute_line_stats(batch["text"]).features()
        labels, offsets = flatten_lists(batch["is_content"])
        positions = concat_ranges(np.zeros(len(batch), int), np.diff(offsets))
        sequence_offsets = np.append(
            np.flatnonzero(positions % _TRAINING_LINES == 0), len(labels)
        )
        yield pa.record_batch(
            {
                "features": to_list_array(
                    features.ravel(), sequence_offsets * len(FEATURE_NAMES)
                ),
                "labels": to_list_array(labels, sequence_offsets),
            }
        )
