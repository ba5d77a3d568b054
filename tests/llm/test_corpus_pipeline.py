"""Tests that each pipeline stage handles injected bad documents and preserves clean ones."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rxscreen.runtime import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    passes_clashes_through,
    generate_text,
    records,
    add_conflicting_columns,
)


def test_each_stage_handles_injected_cases(spark):
    clean = [generate_text(n, 150) for n in range(12)]
    passage = generate_text(50, 90)
    injected = [None, "", "12 34", clean[0], clean[1] + " one more", passage]
    injected += [
        f"{generate_text(51, 90)}:{passage}",
        f"{passage};{generate_text(52, 9000)}",
    ]
    sources = ["web", "books", None, "web"] * 5
    docs = make_documents_df(
        spark, clean + injected, lang=["aa", None] * 10, source=sources
    )
    docs = add_conflicting_columns(
        docs.withColumn("n_chars", F.length("text").cast("long")), "score", "epoch"
    )
    results = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        results.append(materialize(stage(spark, results[-1] if results else docs, "")))
    assert [result.dtypes for result in results[:-1]] == [docs.dtypes] * 4
    filtered, deduplicated, trimmed, mixed, tokenized = map(records, results)

    assert [row["doc_id"] for row in filtered] == [*range(12), *range(15, 20)]
    assert [row["doc_id"] for row in deduplicated] == [*range(12), 17, 18, 19]
    assert [row["text"] for row in trimmed] == [
        *clean,
        f"{generate_text(51, 90)}:",
        f";{generate_text(52, 9000)}",
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in trimmed)
    assert all(row in trimmed and passes_clashes_through(row) for row in mixed)
    assert {(row["score"], row["epoch"]) for row in mixed} == {("mine", "mine")}
    assert max(Counter(row["doc_id"] for row in mixed).values()) == 2
    assert [row["doc_id"] for row in tokenized] == [row["doc_id"] for row in mixed]
    assert all(row["round_trip"] for row in tokenized)


@pytest.mark.parametrize(
    "stage", [stage for _, stage in corpus_pipeline.PIPELINE_STAGES[1:]]
)
def test_downstream_stages_preserve_null_and_empty_texts(spark, stage):
    nulls = [None] * len(EDGE_CASE_TEXTS)
    docs = add_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS, lang=nulls, source=nulls), "removed"
    )
    rows = records(stage(spark, docs, ""))
    assert {row["doc_id"] for row in rows} == set(range(len(EDGE_CASE_TEXTS)))
    assert all(
        row.get("round_trip") or row["text"] == EDGE_CASE_TEXTS[row["doc_id"]]
        for row in rows
    )


def test_pipeline_end_to_end(spark, tiny_data):
    rows = records(corpus_pipeline.run(spark, tiny_data))
    assert 200 < len(rows) < 400
    assert all(row["round_trip"] and row["n_tokens"] for row in rows)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents_df(spark, [], lang=[], source=[]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
