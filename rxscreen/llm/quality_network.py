"""Document quality classifier based on random indexing embeddings (Kanerva et al., 2000).

Each word has a fixed sparse *index vector* of a few +1 and -1 entries, derived from its hash. Its
*context vector* is the sum of its neighbours' index vectors across the corpus. Documents are
represented by the mean and standard deviation of their word embeddings, which a two-layer network
maps to a probability.

Words are hashed into a fixed number of rows, so the embedding table size is independent of the
vocabulary size. Suffixes have separate rows, which provide a signal for out-of-vocabulary words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxscreen.llm.arrays import (
    to_list_array,
    to_struct_array,
    from_list_array,
    offsets_to_row_ids,
    remaining_in_row,
)
from rxscreen.llm.frames import add_text_columns, sum_over_partitions, sanitize_text
from rxscreen.llm.learning import (
    Adam,
    fit_platt_scaling,
    sample_labelled_documents,
    prior_logit,
    sigmoid,
    split_weights,
)
from rxscreen.llm.texts import TextBuffer, WordSpans, split_batches

WORD_ROWS, ENDING_ROWS = 1 << 14, 1 << 11
SUFFIX_BYTES = 2
EMBEDDING_DIM = 64
INDEX_SIGNS = (1, -1, 1, -1)
CONTEXT_WORDS = 2

N_POOLED_FEATURES = 2 * (2 * EMBEDDING_DIM + 2) + 1
HIDDEN_UNITS = 32
MAX_TRAINING_ROWS = 20_000
TRAINING_STEPS, BATCH_ROWS = 2000, 128
LEARNING_RATE, WEIGHT_DECAY = 0.003, 0.01


class QualityNetwork(NamedTuple):
    """Fitted model: embeddings, feature standardization, layer weights and temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated log-odds of good quality for the pooled features."""
        return (
            _forward(self.weights, (features - self.centre) / self.spread)[1]
            / self.temperature
        )


def build_random_index_vectors(docs: DataFrame) -> np.ndarray:
    """Build the L2-normalized embedding table from all texts. Unseen rows are zero.

    Every word co-occurs with the most frequent words, so that common component is projected out.
    """
    table_size = (WORD_ROWS + ENDING_ROWS) * EMBEDDING_DIM

    def sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(table_size, np.int32)
        for batch in split_batches(batches):
            _accumulate_context_vectors(
                sums, WordSpans.of(TextBuffer.of(batch["text"]))
            )
        return sums

    vectors = sum_over_partitions(
        docs.select(sanitize_text()), sum_context_vectors, table_size
    )
    vectors = vectors.reshape(-1, EMBEDDING_DIM)
    common_component = _l2_normalize(vectors.sum(axis=0))
    return _l2_normalize(
        vectors - np.outer(vectors @ common_component, common_component)
    ).astype(np.float32)


def fit_quality_network(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, seed: int = 0
) -> QualityNetwork:
    """Learn embeddings from all ``docs`` and train the network on at most ``max_rows`` of them.

    ``labels`` has ``doc_id`` and a binary ``label``. A fifth of the sample is held out for
    temperature scaling. If the training split is missing a class, the model always predicts the
    smoothed positive rate, which is 0.5 when there are no labels.
    """
    vectors = build_random_index_vectors(docs)

    def extract_features(texts: pa.Array) -> pa.StructArray:
        offsets = np.arange(len(texts) + 1) * N_POOLED_FEATURES
        return to_struct_array(
            pooled=to_list_array(pool_embeddings(vectors, texts).ravel(), offsets)
        )

    sample = add_text_columns(
        sample_labelled_documents(docs, labels, max_rows),
        extract_features,
        "pooled array<float>",
    )
    sample = sample.drop("text").toArrow().sort_by("doc_id")
    features = from_list_array(sample["pooled"])[0].reshape(-1, N_POOLED_FEATURES)
    targets = sample["label"].to_numpy()
    is_train = ~sample["calibrates"].to_numpy()
    if len(np.unique(targets[is_train])) < 2:
        weights = np.zeros(_count_weights())
        weights[-1] = prior_logit(targets[is_train])
        return QualityNetwork(
            vectors, np.zeros(N_POOLED_FEATURES), np.ones(N_POOLED_FEATURES), weights
        )
    mean = features[is_train].mean(axis=0)
    std = features[is_train].std(axis=0) + 1e-3
    weights = _train((features[is_train] - mean) / std, targets[is_train], seed)
    network = QualityNetwork(vectors, mean, std, weights)
    slope, _ = fit_platt_scaling(
        network.logits(features[~is_train]), targets[~is_train], with_offset=False
    )
    return network._replace(temperature=1 / slope)


def score_quality(docs: DataFrame, network: QualityNetwork) -> DataFrame:
    """Add ``score``, the probability that the full text is good, and ``predicted`` (0 or 1).

    The score depends only on the text, so duplicate rows score the same. Null, empty and blank
    texts are scored as documents with no words. A score of exactly 0.5 predicts 1.
    See :mod:`rxscreen.llm` for the handling of long texts, empty tables and other columns.
    """

    def score_batch(texts: pa.Array) -> pa.StructArray:
        return to_struct_array(
            score=sigmoid(network.logits(pool_embeddings(network.vectors, texts)))
        )

    scored = add_text_columns(docs, score_batch, "score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def pool_embeddings(vectors: np.ndarray, column: pa.Array) -> np.ndarray:
    """Return each text's log word count and pooled statistics of its word and suffix embeddings.

    The statistics are the mean, the norm of the mean, the standard deviation and the distinct ratio.
    """
    words = WordSpans.of(TextBuffer.of(column))
    n_words = np.diff(words.offsets)
    text_ids = offsets_to_row_ids(words.offsets)
    features = [np.log1p(n_words)]
    for indices in _get_embedding_indices(words, words.hashes()):
        pair_keys, counts = np.unique(
            text_ids * len(vectors) + indices, return_counts=True
        )
        pair_text_ids, indices = np.divmod(pair_keys, len(vectors))
        term_freqs = (counts / n_words[pair_text_ids]).astype(np.float32)
        mean, mean_square = np.zeros((2, len(column), EMBEDDING_DIM), np.float32)
        bounds = np.searchsorted(pair_text_ids, np.arange(len(column) + 1)).tolist()
        for row, (start, end) in enumerate(pairwise(bounds)):
            embeddings = vectors.take(indices[start:end], axis=0)
            mean[row] = term_freqs[start:end] @ embeddings
            mean_square[row] = term_freqs[start:end] @ np.square(
                embeddings, out=embeddings
            )
        std = np.sqrt(np.maximum(mean_square - mean * mean, 0))
        distinct_ratio = np.diff(bounds) / np.maximum(n_words, 1)
        features += [mean, np.linalg.norm(mean, axis=1), std, distinct_ratio]
    return np.column_stack(features).astype(np.float32)


def _get_embedding_indices(
    words: WordSpans, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    suffix_buckets = (words.ending_hashes(SUFFIX_BYTES) >> 32).view(np.int64) & (
        ENDING_ROWS - 1
    )
    return (hashes >> 32).view(np.int64) & (WORD_ROWS - 1), WORD_ROWS + suffix_buckets


def _accumulate_context_vectors(sums: np.ndarray, words: WordSpans) -> None:
    hashes = words.hashes()
    remaining = remaining_in_row(words.offsets)
    row_starts = [
        indices * EMBEDDING_DIM for indices in _get_embedding_indices(words, hashes)
    ]
    for byte_index, sign in enumerate(INDEX_SIGNS):
        dimension = (hashes >> (8 * byte_index)).view(np.int64) & (EMBEDDING_DIM - 1)
        for distance in range(1, CONTEXT_WORDS + 1):
            masked_signs = (remaining[:-distance] > distance) * np.int32(sign)
            for starts in row_starts:
                np.add.at(sums, starts[:-distance] + dimension[distance:], masked_signs)
                np.add.at(sums, starts[distance:] + dimension[:-distance], masked_signs)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-6)


def _count_weights() -> int:
    return (N_POOLED_FEATURES + 2) * HIDDEN_UNITS + 1


def _unpack_layers(weights: np.ndarray) -> list[np.ndarray]:
    shapes = [(N_POOLED_FEATURES, HIDDEN_UNITS), (HIDDEN_UNITS,), (HIDDEN_UNITS,), (1,)]
    return split_weights(weights, shapes)


def _forward(weights: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = _unpack_layers(weights)
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _train(inputs: np.ndarray, labels: np.ndarray, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    weights = rng.normal(0, N_POOLED_FEATURES**-0.5, _count_weights())
    optimizer = Adam(weights)
    output_weights = _unpack_layers(weights)[2]
    for step in range(TRAINING_STEPS):
        batch_indices = rng.integers(len(labels), size=BATCH_ROWS)
        hidden, logits = _forward(weights, inputs[batch_indices])
        d_logits = (sigmoid(logits) - labels[batch_indices]) / BATCH_ROWS
        d_hidden = np.outer(d_logits, output_weights) * (hidden > 0)
        gradients = [
            (inputs[batch_indices].T @ d_hidden).ravel(),
            d_hidden.sum(axis=0),
            d_logits @ hidden,
            [d_logits.sum()],
        ]
        learning_rate = LEARNING_RATE * (1 - step / TRAINING_STEPS)
        optimizer.step(
            np.concatenate(gradients) + WEIGHT_DECAY * weights, learning_rate
        )
    return weights
