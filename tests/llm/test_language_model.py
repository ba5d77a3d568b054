"""Tests for the GRU's numerical correctness, and document scores against reference token counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from rxscreen.llm import jobs
from rxscreen.llm.arrays import lengths_to_offsets
from rxscreen.llm.gru import GRUNetwork
from rxscreen.llm.language_model import (
    LanguageModelConfig,
    fit_language_model,
    score_documents,
)
from rxscreen.llm.learning import Adam
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    records,
    read_table_rows,
    add_conflicting_columns,
    split_words,
)

N_SYMBOLS, END = 12, 3


@pytest.fixture
def network():
    untrained = GRUNetwork.untrained(
        np.arange(N_SYMBOLS, 0, -1.0), END, 5, n_classes=4, seed=0
    )
    return untrained._replace(
        weights=np.random.default_rng(1).normal(0, 0.7, len(untrained.weights))
    )


def assert_counts_match(rows, texts, train_texts):
    counts = Counter(
        token for text in train_texts for token in [*split_words(text, True), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for row, text in zip(rows, texts, strict=True):
        token_counts = [counts[token] for token in [*split_words(text, True), None]]
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((n + 0.5) / smoothed_total) for n in token_counts)
        )
        assert -math.inf < row["score"] < 0


def test_backpropagation_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    window = (*rng.integers(N_SYMBOLS, size=(2, 6, 4)), rng.normal(size=(5, 4)))
    gradient = np.zeros_like(network.weights)
    network.read_window(*window, gradient)

    def compute_loss(delta):
        return (
            -network._replace(weights=network.weights + delta)
            .read_window(*window)[0]
            .sum()
        )

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_two_level_softmax_sums_to_one(network):
    all_symbols = np.arange(N_SYMBOLS)[None]
    log_probs, _ = network.read_window(
        all_symbols * 0, all_symbols, np.full((5, N_SYMBOLS), 0.3)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_likelihood_is_invariant_to_windowing_and_batching(network):
    rng = np.random.default_rng(3)
    sequences = [
        np.append(rng.integers(4, N_SYMBOLS, n), END)
        for n in [9000, *range(60)] + [2] * 500
    ]
    batched_scores = network.log_likelihoods(
        np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
    )
    for sequence, score in zip(sequences, batched_scores):
        log_probs, _ = network.read_window(
            np.roll(sequence, 1)[:, None], sequence[:, None], np.zeros((5, 1))
        )
        assert score == pytest.approx(log_probs.sum())


def test_network_learns_long_range_dependency():
    first_symbols = np.random.default_rng(4).integers(2, size=30_000)
    symbols = np.concatenate(
        [[first, 2, 2, 2, 4 + first, END] for first in first_symbols]
    )
    network = GRUNetwork.untrained(np.ones(6), END, n_hidden=8, n_classes=2, seed=0)
    optimizer = Adam(network.weights)
    for _ in range(2):
        network.train(symbols, optimizer, 0.03)
    eval_symbols = np.array([0, 2, 2, 2, 4, END, 0, 2, 2, 2, 5, END])
    valid_prob, invalid_prob = np.exp(
        network.log_likelihoods(eval_symbols, np.array([0, 6, 12]))
    )
    assert valid_prob > 0.4 and invalid_prob < 0.02


def test_scores_edge_cases_with_joined_token_counts(spark, as_if_large):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 80) for n in range(40)),
        "x" * 5000,
        "x" * 5000,
    ]
    texts = [*train_texts, generate_text(99, 30_000), "unseen " * 2000, "ÀB ab AB"]
    model = fit_language_model(
        make_documents_df(spark, train_texts),
        LanguageModelConfig(n_words=20, max_listed=50),
    )
    docs = add_conflicting_columns(
        make_documents_df(spark, texts), "row", "score", "token"
    )
    assert_counts_match(records(score_documents(docs, model)), texts, train_texts)

    duplicate_docs = make_documents_df(
        spark, [generate_text(1, 80)] * 3, doc_id=[7, 7, None]
    )
    assert_counts_match(
        records(score_documents(duplicate_docs, model)),
        [generate_text(1, 80)] * 3,
        train_texts,
    )


def test_handles_empty_corpus(spark):
    model = fit_language_model(make_documents_df(spark, []))
    assert records(score_documents(make_documents_df(spark, []), model)) == []
    assert_counts_match(
        records(score_documents(make_documents_df(spark, EDGE_CASE_TEXTS), model)),
        EDGE_CASE_TEXTS,
        [],
    )


def test_job_beats_unigram_baseline_on_held_out_documents(spark, small_data):
    texts = [row["text"] for row in read_table_rows(small_data, "documents")]
    held_out = [zlib.crc32(str(n).encode()) % 5 == 1 for n in range(len(texts))]
    train_texts = [
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    ]
    rows = records(jobs.document_likelihoods(spark, small_data))
    assert_counts_match(rows, texts, train_texts)
    assert [row["held_out"] for row in rows] == held_out
    assert {row["train_tokens"] for row in rows} == {
        sum(len(split_words(t)) + 1 for t in train_texts)
    }
    assert (
        np.mean([row["score"] > row["base_score"] for row in rows if row["held_out"]])
        > 0.9
    )
