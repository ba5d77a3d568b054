"""Threshold-based quality filtering using text statistics and a calibrated n-gram classifier.

The classifier is a logistic regression over hashed word unigrams, word bigrams and character
n-grams. Features are the relative frequencies of the hash buckets within each n-gram type. The
logit is therefore a sum of mean weights, so scoring uses weight lookups and never builds a feature
vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxscreen.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    offsets_to_row_ids,
    remaining_in_row,
    row_sums,
)
from rxscreen.llm.frames import add_text_columns
from rxscreen.llm.learning import (
    fit_platt_scaling,
    sample_labelled_documents,
    prior_logit,
    sigmoid,
)
from rxscreen.llm.texts import TextBuffer, WordSpans, to_code_points, split_batches
from rxscreen.runtime import materialize, scratch_scope

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

WORD_NGRAMS = (1, 2)
CHARACTER_NGRAMS = (2, 3)
BUCKET_BITS = 13
N_FEATURES = (len(WORD_NGRAMS) + len(CHARACTER_NGRAMS)) << BUCKET_BITS

MAX_TRAINING_ROWS = 6000
TRAINING_ROWS_PER_TASK = 1000


class QualityThresholds(NamedTuple):
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5


class NgramClassifier(NamedTuple):
    """Calibrated logistic regression with one weight per n-gram type and hash bucket."""

    weights: np.ndarray
    intercept: float

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return the log-odds of good quality, or the intercept for a text with no n-grams."""
        logits = np.full(len(texts), self.intercept)
        for feature_ids, offsets in _hash_ngrams(texts):
            weight_sums = row_sums(self.weights.take(feature_ids), offsets, float)
            logits += weight_sums / np.maximum(np.diff(offsets), 1)
        return logits


def fit_ngram_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    regularization: float = 0.1,
) -> NgramClassifier:
    """Fit the classifier on the full text of at most ``max_rows`` documents with a binary ``label``.

    A fifth of the sample is held out for Platt scaling. If the training split is missing a class,
    the model always predicts the smoothed positive rate, which is 0.5 when there are no labels.
    """
    with scratch_scope():
        sample = materialize(sample_labelled_documents(docs, labels, max_rows))
        train_df = sample.where("NOT calibrates")
        train_labels = train_df.select("label").toArrow()["label"].to_numpy()
        if len(np.unique(train_labels)) < 2:
            return NgramClassifier(np.zeros(N_FEATURES), prior_logit(train_labels))
        repartitioned = train_df.repartition(
            len(train_labels) // TRAINING_ROWS_PER_TASK + 1
        )
        schema = StructType.fromDDL("label double").add("features", VectorUDT())
        features_df = materialize(
            repartitioned.select("label", "text").mapInArrow(
                _build_sparse_vectors, schema
            )
        )
        model = LogisticRegression(regParam=regularization, maxIter=20, tol=1e-4).fit(
            features_df
        )
        uncalibrated = NgramClassifier(model.coefficients.toArray(), model.intercept)
        calibration_df = add_text_columns(
            sample.where("calibrates"),
            lambda texts: to_struct_array(x=uncalibrated.logits(texts)),
            "x double",
        )
        logits, targets = (
            c.to_numpy() for c in calibration_df.select("x", "label").toArrow()
        )
    slope, offset = fit_platt_scaling(logits, targets, with_offset=True)
    return NgramClassifier(
        slope * uncalibrated.weights, slope * uncalibrated.intercept + offset
    )


def apply_quality_rules(
    docs: DataFrame,
    classifier: NgramClassifier,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics on each full text and flag passing rows as ``kept``. Also adds:

    - ``n_words`` and ``word_chars``: number of words and of characters in those words
    - ``n_symbols``: number of characters that are in ``SYMBOLS``
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: number of words covered by an 8-gram that repeats within the text
    - ``base_failed``: whether the text has too few words or too many repeated words
    - ``quality_probability``: classifier score, used to filter texts that pass the base rules

    Rows are evaluated independently, so duplicates get the same result. A null or empty text has
    zero counts and fails.
    See :mod:`rxscreen.llm` for the handling of long texts, empty tables and other columns.
    """

    def compute_metrics(texts: pa.Array) -> pa.StructArray:
        return to_struct_array(
            **_compute_text_stats(texts),
            quality_probability=sigmoid(classifier.logits(texts)),
        )

    metrics_df = add_text_columns(
        docs,
        compute_metrics,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "quality_probability double",
    )
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    too_repetitive = 100 * n_repeated > thresholds.max_repeat_percent * n_words
    base_failed = (n_words < thresholds.min_words) | too_repetitive
    passes_classifier = F.col("quality_probability") >= thresholds.min_probability
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & passes_classifier}
    )


def _compute_text_stats(column: pa.Array) -> dict[str, np.ndarray]:
    texts = TextBuffer.of(column)
    words = WordSpans.of(texts)
    is_char_start = texts.data & 0xC0 != 0x80
    is_symbol = np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": row_sums(words.inside & is_char_start, texts.offsets),
        "n_symbols": row_sums(is_symbol, texts.offsets),
        "n_dup_lines": _count_duplicate_lines(column),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(column: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(column, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    row_ids = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    return np.bincount(
        row_ids[pd.Index(row_ids * len(line_ids) + line_ids).duplicated()],
        minlength=len(column),
    )


def _count_repeated_words(words: WordSpans) -> np.ndarray:
    """Count the words in each text that are covered by a repeated 8-gram.

    Prefix doubling assigns collision-free ids to 1-, 2-, 4- and 8-grams from the ids of their
    halves. Ids are never shared between texts, so an n-gram that crosses a text boundary cannot
    repeat.
    """
    n_words, width = len(words.starts), 1
    word_ids = words.to_arrow().dictionary_encode().indices.to_numpy()
    ngram_ids = pd.factorize(offsets_to_row_ids(words.offsets) * n_words + word_ids)[0]
    while width < REPEAT_WINDOW:
        ngram_ids = pd.factorize(ngram_ids[:-width] * n_words + ngram_ids[width:])[0]
        width *= 2
    repeat_starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    is_covered = np.zeros(n_words, bool)
    is_covered[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return row_sums(is_covered, words.offsets)


def _hash_ngrams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the feature index of every occurrence and the per-text offsets."""
    words = WordSpans.of(TextBuffer.of(column))
    feature_offset = 0
    code_points, code_point_offsets = to_code_points(column)
    for tokens, offsets, orders in (
        (words.hashes(), words.offsets, WORD_NGRAMS),
        (code_points.astype(np.uint64), code_point_offsets, CHARACTER_NGRAMS),
    ):
        remaining = remaining_in_row(offsets)
        hashes = np.zeros_like(tokens)
        for order in range(1, max(orders) + 1):
            hashes = (hashes + np.roll(tokens, 1 - order)) * GOLDEN_RATIO_64
            if order in orders:
                buckets = (hashes[remaining >= order] >> (64 - BUCKET_BITS)).view(
                    np.int64
                )
                counts = np.maximum(np.diff(offsets) - order + 1, 0)
                yield buckets + feature_offset, lengths_to_offsets(counts)
                feature_offset += 1 << BUCKET_BITS


def _build_sparse_vectors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        flat_indices, term_freqs = [], []
        for feature_ids, offsets in _hash_ngrams(batch["text"]):
            nonzero, counts = np.unique(
                offsets_to_row_ids(offsets) * N_FEATURES + feature_ids,
                return_counts=True,
            )
            flat_indices.append(nonzero)
            term_freqs.append(counts / np.diff(offsets)[nonzero // N_FEATURES])
        order = np.argsort(np.concatenate(flat_indices), kind="stable")
        row_ids, col_ids = np.divmod(np.concatenate(flat_indices)[order], N_FEATURES)
        offsets = np.searchsorted(row_ids, np.arange(len(batch) + 1))
        vectors = to_struct_array(
            type=np.zeros(len(batch), np.int8),
            size=np.full(len(batch), N_FEATURES, np.int32),
            indices=to_list_array(col_ids.astype(np.int32), offsets),
            values=to_list_array(np.concatenate(term_freqs)[order], offsets),
        )
        yield pa.record_batch({"label": batch["label"], "features": vectors})
