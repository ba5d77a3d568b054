"""Test quality metrics against a Python reference and both classifiers on held-out labels."""

from collections import Counter

import numpy as np
import pytest

from rxscreen.llm import jobs
from rxscreen.llm.learning import fit_platt_scaling, sample_labelled_documents, sigmoid
from rxscreen.llm.quality_network import (
    EMBEDDING_DIM,
    fit_quality_network,
    pool_embeddings,
    build_random_index_vectors,
    score_quality,
)
from rxscreen.llm.quality_rules import (
    N_FEATURES,
    NgramClassifier,
    apply_quality_rules,
    fit_ngram_classifier,
)
from rxscreen.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    passes_clashes_through,
    generate_text,
    records,
    read_table_rows,
    add_conflicting_columns,
    split_words,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
ZERO_WEIGHT_CLASSIFIER = NgramClassifier(np.zeros(N_FEATURES), 0.0)


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    n_chars = len("".join(words))
    n_dup_lines = len(lines) - len(set(lines))
    return len(words), n_chars, n_symbols, n_dup_lines, n_repeated, failed


def make_labels_df(spark, pairs):
    return create_local_df(spark, pairs, "doc_id long, label int")


def test_quality_counts_match_reference_on_edge_cases(spark):
    nine_words = "a b c d e f g h i"
    texts = [
        *EDGE_CASE_TEXTS,
        "w " * 8,
        "w " * 9,
        nine_words,
        nine_words,
        "a\n \n \na\r\na\n\n<a>|#",
    ]
    texts += [generate_text(0, 80_000)]
    texts += [
        f"{nine_words} {generate_text(1, n_between)} {nine_words}"
        for n_between in (41, 42)
    ]
    texts += [generate_text(2, 19), generate_text(2, 20)]
    docs = add_conflicting_columns(make_documents_df(spark, texts), "kept", "N_WORDS")
    rows = records(apply_quality_rules(docs, ZERO_WEIGHT_CLASSIFIER))
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == list(
        map(plain_counts, texts)
    )
    assert [row["kept"] for row in rows[-4:]] == [False, True, False, True]
    assert all(map(passes_clashes_through, rows))


def test_quality_verdicts_job_matches_reference_counts_and_labels(spark, small_data):
    rows = records(jobs.quality_verdicts(spark, small_data))
    expected = [
        plain_counts(row["text"]) for row in read_table_rows(small_data, "documents")
    ]
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == expected
    assert not any(row["kept"] and row["base_failed"] for row in rows)
    labelled_rows = [
        (rows[label["doc_id"]], label["quality"])
        for label in read_table_rows(small_data, "labels")
    ]
    assert (
        np.mean(
            [
                row["kept"] == quality
                for row, quality in labelled_rows
                if not row["base_failed"]
            ]
        )
        > 0.95
    )


def test_ngram_classifier_generalizes_to_held_out_labels(spark, small_data):
    docs = jobs.read_corpus_table(spark, small_data, "documents")
    pairs = [
        (label["doc_id"], label["quality"])
        for label in read_table_rows(small_data, "labels")
    ]
    classifier = fit_ngram_classifier(docs, make_labels_df(spark, pairs[::2]))
    rows = records(apply_quality_rules(docs, classifier))
    errors = np.array(
        [
            rows[doc_id]["quality_probability"] - quality
            for doc_id, quality in pairs[1::2]
        ]
    )
    assert np.mean(abs(errors) < 0.5) > 0.92
    assert np.mean(errors**2) < 0.07


def test_network_generalizes_without_held_out_label_leakage(
    spark, small_data, tmp_path
):
    rows = records(jobs.quality_scores(spark, small_data))
    labels = [
        (label["doc_id"], label["quality"])
        for label in read_table_rows(small_data, "labels")
    ]
    held_out = [
        (rows[doc_id], quality)
        for doc_id, quality in labels
        if rows[doc_id]["held_out"]
    ]
    assert np.mean([row["predicted"] == quality for row, quality in held_out]) > 0.92
    assert np.mean([(row["score"] - quality) ** 2 for row, quality in held_out]) < 0.07

    flipped_labels = [
        (doc_id, quality ^ rows[doc_id]["held_out"]) for doc_id, quality in labels
    ]
    make_labels_df(spark, flipped_labels).toDF("doc_id", "quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{small_data}/documents.parquet")
    assert records(jobs.quality_scores(spark, str(tmp_path))) == rows


def test_words_with_same_context_get_same_embedding(spark):
    texts = [
        "the fat cat purrs loudly",
        "the fat dog purrs loudly",
        "seven prime sums add up",
    ]
    docs = make_documents_df(spark, texts)
    words = (
        make_documents_df(spark, ["cat", "dog", "sums"])
        .toArrow()["text"]
        .combine_chunks()
    )
    cat_vec, dog_vec, sums_vec = pool_embeddings(
        build_random_index_vectors(docs), words
    )[:, 1 : 1 + EMBEDDING_DIM]
    assert cat_vec @ dog_vec == pytest.approx(1, abs=1e-5)
    assert cat_vec @ sums_vec < 0.5


@pytest.mark.parametrize(
    "pairs, share", [([], 0.5), ([(3, 1), (4, None), (None, 0)], 2 / 3)]
)
def test_classifiers_fall_back_to_prior_when_a_class_is_missing(spark, pairs, share):
    docs = add_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS), "score", "label"
    )
    labels = make_labels_df(spark, pairs)
    scored = score_quality(docs, fit_quality_network(docs, labels))
    for row in records(apply_quality_rules(scored, fit_ngram_classifier(docs, labels))):
        assert (row["score"], row["quality_probability"]) == pytest.approx(
            (share, share)
        )
        assert row["predicted"] == 1 and passes_clashes_through(row)


def test_classifiers_train_on_edge_case_long_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 50_000),
        *(generate_text(n, 40) for n in range(1, 20)),
    ]
    docs = make_documents_df(spark, texts * 2, doc_id=[*range(len(texts))] * 2)
    labels = make_labels_df(
        spark, [(n, int(n >= len(EDGE_CASE_TEXTS))) for n in range(len(texts))] * 2
    )
    scored = score_quality(docs, fit_quality_network(docs, labels))
    rows = records(apply_quality_rules(scored, fit_ngram_classifier(docs, labels)))
    for name in ("score", "quality_probability"):
        scores = [row[name] for row in rows]
        assert (
            scores[::2] == pytest.approx(scores[1::2])
            and 0 <= min(scores) < max(scores) <= 1
        )
        assert scores[0] == pytest.approx(scores[2]) and scores[0] < scores[-1]


def test_empty_corpus_returns_no_rows(spark):
    docs = make_documents_df(spark, [])
    labels = make_labels_df(spark, [(1, 1)])
    assert records(score_quality(docs, fit_quality_network(docs, labels))) == []
    assert records(apply_quality_rules(docs, fit_ngram_classifier(docs, labels))) == []


def test_sample_respects_limit_and_skips_invalid_or_conflicting_labels(spark):
    docs = make_documents_df(spark, list("abcdeff"), doc_id=[0, 1, 2, 3, 4, 5, 5])
    labels = make_labels_df(
        spark, [(0, 0), (0, 1), (1, 7), (2, None), (3, 1), (4, 0), (5, 1), (9, 1)]
    )
    assert [
        row["doc_id"] for row in records(sample_labelled_documents(docs, labels, 10))
    ] == [3, 4, 5]
    assert sample_labelled_documents(docs, labels, 2).count() == 2


def test_sample_selects_lowest_hashes_across_partitions(spark, as_if_large):
    docs = spark.range(0, 500, 1, 7).selectExpr("id AS doc_id", "string(id) AS text")
    sample = sample_labelled_documents(
        docs, docs.selectExpr("doc_id", "doc_id % 2 AS label"), 120
    )
    expected = records(docs.selectExpr("doc_id", "xxhash64(doc_id) AS place"), "place")[
        :120
    ]
    assert [row["doc_id"] for row in records(sample)] == sorted(
        row["doc_id"] for row in expected
    )


@pytest.mark.parametrize("offset", [0.0, 0.7])
def test_platt_scaling_recovers_true_parameters(offset):
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 8, 50_000)
    labels = (rng.random(len(logits)) < sigmoid(logits / 4 + offset)).astype(int)
    assert fit_platt_scaling(logits, labels, bool(offset)) == pytest.approx(
        (0.25, offset), abs=0.03
    )
