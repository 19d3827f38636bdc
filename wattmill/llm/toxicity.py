"""Grade document toxicity with an ordinal regression on bag-of-words features.

A text's terms are its lowercased words and their stems. The second and third occurrences of each
are separate terms, which distinguishes isolated from repeated use. Term weights are non-negative,
so toxic content cannot be masked by padding it with benign text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.llm.arrays import (
    to_list_array,
    flatten_lists,
    offsets_to_segment_ids,
    flag_run_starts,
    split_batches_by_bytes,
    slice_texts_by_bytes,
)
from wattmill.llm.corpus import sample_by_label, text_or_empty, with_derived_columns
from wattmill.llm.ordinal import (
    SparseBinaryMatrix,
    exceedance_probabilities,
    fit_ordinal,
)
from wattmill.llm.runtime import prepare_executors
from wattmill.llm.words import is_space_or_punctuation, split_words

_BATCH_BYTES = 2 << 20
_STEM_CHARS = 5
_OCCURRENCE_SUFFIXES = ("", "+", "++")
_MAX_TERM_CHARS = 64
# Z-scores for a term's association with higher grades: to be selected, and for full confidence.
_MIN_Z_SCORE = 4.0
_CONFIDENT_Z_SCORE = 16.0
_NEGLIGIBLE_WEIGHT = 0.01


@dataclass(frozen=True)
class SeverityModel:
    """Term ``weights`` and the ascending ``thresholds`` between grades.

    Stems end in *. The second occurrence of a word or stem has the suffix +, and the third ++.
    """

    weights: dict[str, float]
    thresholds: tuple[float, ...]


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "grade",
    top_grades: int = 1,
    max_per_grade: int = 10_000,
    max_terms: int = 10_000,
    penalty: float = 2.0,
) -> SeverityModel:
    """Fit a model on ``labels``, which maps a subset of ``doc_id`` to grades from 0 (non-toxic) up.

    Training uses at most ``max_per_grade`` documents per grade and the ``max_terms`` terms most
    strongly associated with higher grades. To refine binary labels, ``top_grades`` splits the
    highest grade into that many quantiles, using the scores of an initial fit. Null labels,
    negative labels and labels with no matching document are ignored. If fewer than two distinct
    grades remain, the model grades every text as non-toxic.
    """
    prepare_executors(docs.sparkSession)
    valid_labels = labels.filter(F.col(label_col).cast("int") >= 0)
    sample = sample_by_label(docs, valid_labels, label_col, max_per_grade)
    sample = sample.withColumn("text", F.make_valid_utf8("text"))
    grade_counts = dict(sample.groupBy("label").count().collect())
    if len(grade_counts) < 2:
        return SeverityModel({}, (math.inf,))

    terms, z_scores = _select_terms(sample, grade_counts, max_terms)
    # Many rare terms are weakly associated by chance, so regularize low z-scores more strongly.
    penalties = penalty / np.minimum(z_scores, _CONFIDENT_Z_SCORE) ** 2
    (features, grades), max_grade = _collect_features(sample, terms), max(grade_counts)
    weights, thresholds = fit_ordinal(features, grades, max_grade + 1, penalties)
    if top_grades > 1:
        scores = features.scores(weights)
        quantiles = np.quantile(
            scores[grades == max_grade], np.arange(1, top_grades) / top_grades
        )
        grades = np.where(
            grades == max_grade, max_grade + np.searchsorted(quantiles, scores), grades
        )
        weights, thresholds = fit_ordinal(
            features, grades, max_grade + top_grades, penalties
        )
    term_weights = zip(terms, weights.tolist())
    retained_weights = {
        term: weight for term, weight in term_weights if weight > _NEGLIGIBLE_WEIGHT
    }
    return SeverityModel(retained_weights, tuple(thresholds.tolist()))


def grade_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add each text's ``expected_severity``, median ``grade`` and ``toxic`` flag (grade above 0).

    Null and empty texts have no terms and get the minimum severity; long texts are processed in
    full. Rows are graded independently, so IDs may be null or duplicated and duplicate rows are
    preserved. Other columns pass through unless a result column replaces them. Empty input yields
    an empty result.
    """

    def build_output_columns(probabilities: Column) -> dict[str, Column]:
        grade = F.size(F.filter(probabilities, lambda p: p > 0.5))
        expected = F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc + p)
        return {"expected_severity": expected, "grade": grade, "toxic": grade > 0}

    prepare_executors(docs.sparkSession)
    return with_derived_columns(
        docs, _exceedance_probabilities(model), build_output_columns
    )


def drop_toxic(docs: DataFrame, model: SeverityModel, max_grade: int = 0) -> DataFrame:
    """Return the rows that ``grade_severity`` grades at or below ``max_grade``, unchanged."""
    prepare_executors(docs.sparkSession)
    return docs.filter(
        F.coalesce(F.get(_exceedance_probabilities(model), max_grade), F.lit(0.0))
        <= 0.5
    )


def _exceedance_probabilities(model: SeverityModel) -> Column:
    terms = list(model.weights)
    weights = np.array(list(model.weights.values()))

    @F.arrow_udf("array<double>")
    def predict_probabilities_udf(texts: pa.Array) -> pa.Array:
        scores = _find_terms(texts, terms).scores(weights)
        probabilities = exceedance_probabilities(scores, np.array(model.thresholds))
        return to_list_array(
            probabilities.ravel(), np.arange(len(texts) + 1) * len(model.thresholds)
        )

    return predict_probabilities_udf(F.make_valid_utf8(text_or_empty()))


def _select_terms(
    sample: DataFrame, grade_counts: dict[int, int], max_terms: int
) -> tuple[list[str], np.ndarray]:
    """Return the terms most associated with grades above the lowest, and their z-scores."""
    n_texts = sum(grade_counts.values())
    min_grade = min(grade_counts)
    base_rate = 1 - grade_counts[min_grade] / n_texts
    flagged = sample.select("text", (F.col("label") > min_grade).alias("is_higher"))
    term_counts = flagged.mapInArrow(
        _count_terms, "term string, n_holding bigint, n_higher bigint"
    )
    doc_freq = F.sum("n_holding")
    std_error = F.sqrt(
        base_rate * (1 - base_rate) * doc_freq * (1 - doc_freq / n_texts)
    )
    z_score = F.try_divide(F.sum("n_higher") - doc_freq * base_rate, std_error).alias(
        "leaning"
    )
    term_scores = (
        term_counts.filter(F.length("term") <= _MAX_TERM_CHARS)
        .groupBy("term")
        .agg(z_score)
    )
    significant_terms = term_scores.filter(F.col("leaning") >= _MIN_Z_SCORE).orderBy(
        F.desc("leaning"), "term"
    )
    top_terms = significant_terms.limit(max_terms).collect()
    return [row.term for row in top_terms], np.array([row.leaning for row in top_terms])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
        text_indices, codes, vocabulary = _encode_words_and_stems(batch["text"])
        text_indices, term_ids = _encode_occurrences(
            np.tile(text_indices, len(codes)), np.concatenate(codes)
        )
        is_higher = batch["is_higher"].to_numpy(zero_copy_only=False)[text_indices]
        doc_freq = np.bincount(term_ids)
        higher_doc_freq = np.bincount(term_ids[is_higher], minlength=len(doc_freq))
        seen_ids = np.flatnonzero(doc_freq)
        vocab_indices, suffix_indices = np.divmod(seen_ids, len(_OCCURRENCE_SUFFIXES))
        parts = vocabulary.take(vocab_indices).cast(pa.string()), pa.array(
            _OCCURRENCE_SUFFIXES
        ).take(suffix_indices)
        terms = pc.binary_join_element_wise(*parts, "")
        yield pa.record_batch(
            {
                "term": terms,
                "n_holding": doc_freq[seen_ids],
                "n_higher": higher_doc_freq[seen_ids],
            }
        )


def _collect_features(
    sample: DataFrame, terms: list[str]
) -> tuple[SparseBinaryMatrix, np.ndarray]:
    @F.arrow_udf("array<int>")
    def find_term_indices_udf(texts: pa.Array) -> pa.Array:
        features = _find_terms(texts, terms)
        offsets = np.searchsorted(features.rows, np.arange(len(texts) + 1))
        return to_list_array(features.columns.astype(np.int32), offsets)

    sort_key = F.xxhash64("text", "label").alias("order")
    table = sample.select(
        find_term_indices_udf("text").alias("terms"), "label", sort_key
    ).toArrow()
    table = table.sort_by("order")
    columns, offsets = flatten_lists(table["terms"].combine_chunks())
    return (
        SparseBinaryMatrix(offsets_to_segment_ids(offsets), columns, len(table)),
        table["label"].to_numpy(),
    )


def _find_terms(texts: pa.Array, terms: list[str]) -> SparseBinaryMatrix:
    """Build a binary document-term matrix marking which ``terms`` occur in each text."""
    base_terms = pa.array(
        sorted({term.rstrip("+") for term in terms}), pa.large_string()
    )
    matched_rows, matched_codes = [], []
    for chunk in slice_texts_by_bytes(texts, _BATCH_BYTES):
        text_indices, word_and_stem_codes, vocabulary = _encode_words_and_stems(
            texts[chunk]
        )
        base_indices = pc.index_in(vocabulary, base_terms).fill_null(-1).to_numpy()
        for codes in word_and_stem_codes:
            matches = np.flatnonzero(base_indices[codes] >= 0)
            matched_rows.append(chunk.start + text_indices[matches])
            matched_codes.append(base_indices[codes[matches]])
    rows, term_ids = _encode_occurrences(
        np.concatenate(matched_rows), np.concatenate(matched_codes)
    )

    term_to_column = {term: column for column, term in enumerate(terms)}
    id_to_column = [
        term_to_column.get(base + suffix, -1)
        for base in base_terms.tolist()
        for suffix in _OCCURRENCE_SUFFIXES
    ]
    columns = np.array(id_to_column, np.int64)[term_ids]
    return SparseBinaryMatrix(rows[columns >= 0], columns[columns >= 0], len(texts))


def _encode_words_and_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each word's text index, its word and stem codes, and the vocabulary they refer to."""
    words = split_words(pc.utf8_lower(texts), is_space_or_punctuation)
    word_vocab = words.vocabulary.cast(pa.large_string())
    stems = pc.utf8_replace_slice(
        word_vocab, _STEM_CHARS, 2**31, "*"
    ).dictionary_encode()
    codes = np.array(
        [words.codes, len(word_vocab) + stems.indices.to_numpy()[words.codes]]
    )
    return (
        offsets_to_segment_ids(words.bounds),
        codes,
        pa.concat_arrays([word_vocab, stems.dictionary]),
    )


def _encode_occurrences(
    texts: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return text indices and term IDs for the first three occurrences of each code in each text.

    Results are sorted by text. A term ID combines the code with its occurrence suffix index.
    """
    pairs = np.sort(texts << 32 | codes)
    positions = np.arange(len(pairs))
    n_earlier = positions - np.maximum.accumulate(positions * flag_run_starts(pairs))
    is_term = n_earlier < len(_OCCURRENCE_SUFFIXES)
    pairs = pairs[is_term]
    suffix_indices = n_earlier[is_term]
    return (
        pairs >> 32,
        (pairs & 0xFFFFFFFF) * len(_OCCURRENCE_SUFFIXES) + suffix_indices,
    )
