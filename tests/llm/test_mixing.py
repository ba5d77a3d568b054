"""Tests for per-source targets against a reference water-filling algorithm, and document sampling."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest

from rxscreen.llm import jobs
from rxscreen.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    plan_mix,
    allocate_capped_budget,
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


def compute_expected_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda s: (s is None, s or "")), cycle((3, 1, 2)))
    )
    targets, budget = {}, 1.5 * sum(sizes.values())
    while weights:
        allocations = {
            s: budget * weight / sum(weights.values()) for s, weight in weights.items()
        }
        capped_sources = [
            source for source in allocations if allocations[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets


def assert_valid_mixing_plan(rows, texts, sources):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for row, text, source in zip(rows, texts, sources, strict=True):
        assert row["size"] == len(split_words(text)) and row["taken"] <= 2 * row["size"]
        sizes[source] += row["size"]
        rows_by_source[source].append(row)
    for source, target in compute_expected_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert [row["target"] for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert (
            abs(sum(r["taken"] for r in source_rows) - target)
            <= max(r["size"] for r in source_rows) / 2 + 1e-6
        )


@pytest.mark.parametrize(
    "budget, targets", [(30, [10, 10, 10]), (90, [20, 32, 38]), (999, [20, 32, 200])]
)
def test_redistributes_excess_budget_from_capped_sources(spark, budget, targets):
    sources = create_local_df(
        spark, [(10, 1), (16, 1), (100, 1)], "source_size long, weight double"
    )
    allocations = records(allocate_capped_budget(sources, budget, 2), "source_size")
    assert [row["target"] for row in allocations] == pytest.approx(targets)


def test_plan_handles_skew_edge_cases_and_repartitioning(spark, as_if_large):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 40_000),
        *(generate_text(n, 20 + n % 300) for n in range(600)),
    ]
    source_names = cycle(["hot", None, "hot", "", "hot", "Z", "hot", "￿", "🙂", "null"])
    sources = ["blank"] * 3 + [next(source_names) for _ in texts[3:]]
    docs = add_conflicting_columns(
        make_documents_df(spark, texts, source=sources), "size", "weight", "target"
    )
    rows = records(plan_mix(docs, assign_cyclic_weights(docs)))
    assert_valid_mixing_plan(rows, texts, sources)
    assert records(plan_mix(docs.repartition(5), assign_cyclic_weights(docs))) == rows
    assert records(plan_mix(docs, assign_cyclic_weights(docs), seed=1)) != rows


def test_rows_are_repeated_as_planned(spark):
    docs = make_documents_df(
        spark, ["a b"] * 5, doc_id=[1, 1, 2, 3, None], source=list("xxyzz")
    )
    weights = create_local_df(spark, [("x", 4), ("y", 1)], "source string, weight int")
    plan = plan_mix(docs, weights, total_epochs=1.25)
    assert [(row["size"], row["n_copies"]) for row in records(plan)] == [
        (4, 2),
        (2, 1),
        (2, 0),
    ]
    rows = records(
        apply_mix(add_conflicting_columns(docs, "epoch"), plan), "doc_id", "epoch"
    )
    assert [(r["doc_id"], r["epoch"]) for r in rows] == [
        (1, 0),
        (1, 0),
        (1, 1),
        (1, 1),
        (2, 0),
    ]
    assert all(map(passes_clashes_through, rows))


def test_handles_empty_corpus(spark):
    docs = make_documents_df(spark, [], source=[])
    assert records(apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs)))) == []


def test_job_meets_targets_within_tolerance(spark, small_data):
    docs = read_table_rows(small_data, "documents")
    rows = records(jobs.source_mix(spark, small_data))
    assert_valid_mixing_plan(
        rows, [doc["text"] for doc in docs], [doc["source"] for doc in docs]
    )
