"""Tests for near-duplicate groups against brute force, and HyperMinHash against expected values."""

import random
from itertools import combinations

import numpy as np
import pytest

from rxscreen.llm import jobs
from rxscreen.llm.arrays import lengths_to_offsets
from rxscreen.llm.hyperminhash import (
    densify,
    build_densification_order,
    estimate_jaccard,
    expected_collisions,
    compute_sketches,
)
from rxscreen.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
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


def brute_force_near_duplicates(texts, threshold_percent):
    word_lists = [split_words(text, lower=True) for text in texts]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for w in word_lists
    ]
    groups = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        n_common = len(a & b)
        if n_common and 100 * n_common >= threshold_percent * (
            len(a) + len(b) - n_common
        ):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return [
        {
            "doc_id": i,
            "n_shingles": len(shingle_sets[i]),
            "component_id": group,
            "kept": i == group,
        }
        for i, group in enumerate(groups)
    ]


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def sketches_of(*hash_sets):
    hashes = np.concatenate([np.sort(hash_set) for hash_set in hash_sets])
    return compute_sketches(
        hashes, lengths_to_offsets([len(hash_set) for hash_set in hash_sets])
    )


@pytest.mark.parametrize("size", [40, 400, 40_000])
def test_sketches_estimate_jaccard_similarity(size):
    rng = np.random.default_rng(0)
    estimates = []
    match_rates = []
    for _ in range(40):
        hashes = rng.integers(2**64, size=size * 5 // 4, dtype=np.uint64)
        registers = sketches_of(hashes[:size], hashes[-size:])
        estimates += [
            estimate_jaccard(registers[0], size, registers[1:], np.array([size]))[0]
        ]
        match_rates += [
            np.equal(*densify(registers, build_densification_order())).mean()
        ]
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.02)
    assert np.mean(match_rates) == pytest.approx(0.6, abs=0.02)


def test_observed_collisions_match_expected():
    disjoint_sets = np.random.default_rng(0).integers(
        2**64, size=(300, 3000), dtype=np.uint64
    )
    collision_counts = [
        (a == b).sum() for a, b in combinations(sketches_of(*disjoint_sets), 2)
    ]
    assert np.mean(collision_counts) == pytest.approx(
        expected_collisions(3000, np.array([3000]))[0], rel=0.1
    )


def test_similarity_threshold_is_exact(spark):
    first, second = ([f"{letter}{n}" for n in range(104)] for letter in "ab")
    texts = [" ".join(words) for words in (first, first[:89], second, second[:88])]
    rows = records(find_near_duplicate_groups(make_documents_df(spark, texts), 0.85))
    assert [row["component_id"] for row in rows] == [0, 0, 2, 3]


@pytest.mark.parametrize("percent", [80, 85])
def test_handles_large_clusters_edit_chains_and_boilerplate_across_tiles(
    spark, as_if_large, percent
):
    texts = [
        apply_random_edits(generate_text(0, 150), 1 + n % 3, n) for n in range(120)
    ]
    texts += [
        f"{generate_text(1, 100)} {generate_text(1000 + n, n % 30)}" for n in range(90)
    ]
    texts += [generate_text(2, 150)] * 30
    for step in range(40):
        texts.append(apply_random_edits(texts[-1], 2, step))
    random.Random(0).shuffle(texts)
    groups = find_near_duplicate_groups(
        make_documents_df(spark, texts), percent / 100, tile_shingles=8000
    )
    assert records(groups) == brute_force_near_duplicates(texts, percent)


def test_handles_edge_case_texts(spark):
    long_text = generate_text(3, 60_000)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A b\nC", "a  B c", "a b", "É", "é"]
    texts += [long_text, apply_random_edits(long_text, 9, 1)]
    docs = add_conflicting_columns(
        make_documents_df(spark, texts), "kept", "digest", "component"
    )
    assert records(find_near_duplicate_groups(docs)) == brute_force_near_duplicates(
        texts, 80
    )


def test_deduplication_keeps_one_row_per_group(spark):
    texts = [
        generate_text(1, 90),
        generate_text(1, 90),
        apply_random_edits(generate_text(1, 90), 1, 0),
        generate_text(2, 90),
        generate_text(2, 90),
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, texts, doc_id=[-4, -4, 7, 8, None]), "kept"
    )
    rows = records(drop_near_duplicates(docs))
    assert [(row["doc_id"], row["kept"]) for row in rows] == [
        (i, "mine") for i in (-4, 8, None)
    ]
    assert all(map(passes_clashes_through, rows))
    assert records(drop_near_duplicates(make_documents_df(spark, []))) == []


def test_job_matches_brute_force(spark, small_data):
    texts = [row["text"] for row in read_table_rows(small_data, "documents")]
    assert records(
        jobs.near_duplicates(spark, small_data)
    ) == brute_force_near_duplicates(texts, 85)
