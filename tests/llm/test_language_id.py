"""Tests for Viterbi against brute force, and language ID on synthetic languages in two scripts."""

from itertools import product

import numpy as np
import pytest

from rxscreen.llm import jobs
from rxscreen.llm.arrays import lengths_to_offsets
from rxscreen.llm.language_id import (
    viterbi_spans,
    fit_language_profiles,
    identify_languages,
)
from tests.llm.corpus import (
    make_documents_df,
    passes_clashes_through,
    generate_text,
    records,
    read_table_rows,
    add_conflicting_columns,
)

SYLLABLES_BY_LANGUAGE = {
    "aa": ("ka", "lo", "mi", "ren", "tu"),
    "bb": ("sch", "ü", "ei", "ung", "pf"),
    "cc": ("да", "ни", "ко", "ве", "ст"),
}


@pytest.fixture(scope="module")
def profiles(spark):
    langs = ["aa", "aa", "bb", "cc"] * 10
    texts = [
        generate_text(seed, 100, SYLLABLES_BY_LANGUAGE[lang])
        for seed, lang in enumerate(langs)
    ]
    return fit_language_profiles(
        make_documents_df(spark, [*texts, None, "qq"], lang=[*langs, "bb", None])
    )


def test_viterbi_matches_brute_force():
    rng, penalty = np.random.default_rng(0), 1.5
    offsets = lengths_to_offsets(rng.integers(7, size=40))
    scores = rng.normal(0, 2, (3, offsets[-1]))
    scores[0, ::4] = -np.inf
    span_starts, languages = viterbi_spans(scores, offsets, penalty)
    labels = np.repeat(languages, np.diff(span_starts, append=offsets[-1]))
    for start, end in zip(offsets, offsets[1:]):
        path_scores = {
            path: scores[path, range(start, end)].sum()
            - penalty * np.count_nonzero(np.diff(path))
            for path in product(range(3), repeat=end - start)
            if path
        }
        assert tuple(labels[start:end]) == max(
            path_scores, key=path_scores.get, default=()
        )


def test_detects_spans_in_mixed_language_text(spark, profiles):
    parts = [
        (lang, generate_text(70, n, SYLLABLES_BY_LANGUAGE[lang]))
        for lang, n in zip(SYLLABLES_BY_LANGUAGE, (20, 60, 1))
    ]
    text = " — ".join(part.upper() for _, part in parts)
    text_with_foreign_word = f"{parts[0][1]} ei {parts[0][1]}"
    mixed, monolingual = records(
        identify_languages(
            make_documents_df(spark, [text, text_with_foreign_word]), profiles
        )
    )
    spans = [
        (s["lang"], text[s["start"] : s["end"]].lower())
        for s in mixed["language_spans"]
    ]
    assert spans == parts
    assert mixed["lang_pred"] == "bb" and 0.6 < mixed["score"] < 0.85
    assert (len(monolingual["language_spans"]), monolingual["score"]) == (
        1,
        pytest.approx(1),
    )


@pytest.mark.parametrize("n_partitions", [1, 8])
def test_handles_edge_case_texts(spark, profiles, n_partitions):
    long_text = generate_text(1, 50_000, SYLLABLES_BY_LANGUAGE["cc"])
    texts = [
        None,
        "",
        " \n",
        "12 ?! 🙂 \U0010ffff",
        "日本語",
        "ungei",
        "ungei",
        long_text,
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, texts), "score", "lang"
    ).repartition(n_partitions)
    rows = records(identify_languages(docs, profiles))
    assert [row["lang_pred"] for row in rows] == ["und"] * 4 + ["aa", "bb", "bb", "cc"]
    assert [row["score"] for row in rows] == pytest.approx([0] * 5 + [1] * 3, abs=1e-3)
    assert all(map(passes_clashes_through, rows))


def test_empty_training_corpus_predicts_undetermined(spark):
    empty_df = make_documents_df(spark, [], lang=[])
    profiles = fit_language_profiles(empty_df)
    assert records(identify_languages(empty_df, profiles)) == []
    [row] = records(identify_languages(make_documents_df(spark, ["kalo"]), profiles))
    assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_job_is_accurate_on_held_out_documents(spark, small_data):
    rows = records(jobs.document_languages(spark, small_data))
    pairs = zip(rows, read_table_rows(small_data, "documents"), strict=True)
    is_correct = [
        row["lang_pred"] == doc["lang"] for row, doc in pairs if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.96
    assert all(0 <= row["score"] <= 1 for row in rows)
