"""Test substring deduplication and suffix array construction against brute force."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rxscreen.llm import jobs, repeats
from rxscreen.llm.prefix_free import Phrases, suffix_order
from rxscreen.llm.repeats import remove_repeated_substrings
from rxscreen.llm.texts import TextBuffer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    passes_clashes_through,
    generate_text,
    records,
    read_table_rows,
    add_conflicting_columns,
)


def brute_force_remove_repeats(texts, width):
    """Yield the removed spans and the remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    hashes_by_doc = [
        [hash(data[i : i + width]) for i in range(len(data) - width + 1)]
        for data in encoded_texts
    ]
    counts = Counter(
        window_hash for doc_hashes in hashes_by_doc for window_hash in doc_hashes
    )
    for data, doc_hashes in zip(encoded_texts, hashes_by_doc):
        removed_mask = bytearray(len(data))
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                removed_mask[start : start + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        yield spans, bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )


def assert_matches_brute_force(docs, texts, width=400, **options):
    rows = records(remove_repeated_substrings(docs, width, **options))
    actual = [
        ([(s["start"], s["end"]) for s in r["removed"]], r["kept_bytes"]) for r in rows
    ]
    assert actual == list(brute_force_remove_repeats(texts, width))
    return rows


@pytest.mark.parametrize("seed", range(4))
def test_prefix_free_parsing_builds_correct_suffix_array(seed):
    rng = random.Random(seed)
    base = generate_text(seed, 150)
    variants = [
        base[: rng.randrange(900)] + "#" + base[rng.randrange(900) :] for _ in range(6)
    ]
    texts = [
        *variants,
        base,
        base,
        "",
        "ab" * 200,
        "\0" * 70,
        "word salad and more " * 30,
        "a",
    ]
    buffer = TextBuffer.of(pa.array(texts))
    assert Phrases.of(buffer).closed.sum() > 50
    suffixes = [text.encode()[i:] for text in texts for i in range(len(text.encode()))]
    suffix_array = suffix_order(buffer, np.arange(len(suffixes)))
    assert [suffixes[i] for i in suffix_array] == sorted(suffixes)


def test_matches_respect_min_length_and_document_boundaries(spark):
    ascii_texts = [
        generate_text(seed, 120).encode("ascii", "ignore").decode() for seed in range(4)
    ]
    long_enough = ascii_texts[0][:400]
    too_short = ascii_texts[1][:399]
    split_text = ascii_texts[2][:500]
    texts = [f"<{long_enough}>", f"[{long_enough}]", f"<{too_short}>", f"[{too_short}]"]
    texts += [
        split_text,
        split_text[:250],
        split_text[250:],
        "a" * 400,
        "b" * 401,
        ascii_texts[3] + "|" + ascii_texts[3],
    ]
    rows = assert_matches_brute_force(make_documents_df(spark, texts), texts)
    assert [len(row["removed"]) for row in rows] == [1, 1, 0, 0, 0, 0, 0, 0, 1, 2]


@pytest.mark.parametrize("width", [16, 60, 400])
def test_splitting_anchors_preserves_all_matches(spark, as_if_large, width):
    rng = random.Random(1)
    passage = generate_text(1, 110)
    affixes = ["".join(rng.choices("ab", k=60)) for _ in range(240)]
    texts = [
        a + passage[rng.randrange(3) * 90 :] + b
        for a, b in zip(affixes[::2], affixes[1::2])
    ]
    texts += [
        "".join(f"{generate_text(n, 1)} " * rng.randrange(200) for n in range(4))
        for _ in range(20)
    ]
    assert_matches_brute_force(
        make_documents_df(spark, texts), texts, width, block_bytes=2000
    )


def test_skewed_anchor_is_distributed_across_buckets(spark):
    texts = [
        generate_text(n, 30) + generate_text(-1, 100) + generate_text(1000 + n, 30)
        for n in range(200)
    ]
    binary_docs = make_documents_df(spark, texts).selectExpr(
        "doc_id", "binary(text) AS text"
    )
    segments = repeats._deduplicate_segments(
        binary_docs, repeats._find_candidate_windows(binary_docs, 400), 400
    )
    matches = repeats._search_blocks(segments.cache(), 400, 1000)
    assert matches.select("bucket").distinct().count() > 10


def test_handles_edge_case_rows(spark):
    shared_text = generate_text(5, 90)
    large_text = generate_text(6, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"é{shared_text}é",
        f"©{shared_text}è",
        large_text + large_text[1000:9000],
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, texts), "removed", "kept_bytes", "KEPT_TEXT"
    )
    rows = assert_matches_brute_force(docs, texts)
    assert [row["kept_text"] for row in rows[:-1]] == [*EDGE_CASE_TEXTS, "", ""]
    assert all(map(passes_clashes_through, rows))


def test_removes_thousands_of_spans_from_large_document(spark):
    passage = generate_text(7, 70)
    texts = ["".join(f"{passage}{generate_text(100 + n, 40)}" for n in range(3000))]
    [row] = assert_matches_brute_force(make_documents_df(spark, texts), texts)
    assert len(row["removed"]) == 3000


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    texts = [
        generate_text(1, 99),
        generate_text(1, 99),
        generate_text(2, 99),
        generate_text(2, 99),
    ]
    rows = records(
        remove_repeated_substrings(
            make_documents_df(spark, texts, doc_id=[1, 1, 2, None])
        )
    )
    assert [row["kept_text"] for row in rows] == ["", "", *texts[2:]]
    assert records(remove_repeated_substrings(make_documents_df(spark, []))) == []


def test_job_matches_brute_force(spark, small_data):
    texts = [row["text"] for row in read_table_rows(small_data, "documents")]
    expected = [
        (
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (spans, kept_bytes) in zip(
            texts, brute_force_remove_repeats(texts, 400)
        )
    ]
    rows = records(jobs.repeated_passages(spark, small_data))
    assert [(r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in rows] == expected
