"""Tests for random forest histogram passes and batch scoring against brute force, on synthetic data."""

import gc
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from rxscreen.models import tree_growth, trees
from rxscreen.models.scaling import TrainingExamples
from rxscreen.models.tree_nodes import N_BINS
from rxscreen.models.trees import RandomForest, fit_random_forest
from rxscreen.runtime import session_settings
from tests.test_tree_growth import jobs_run

N_ROWS = 6001


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(2)
    features = dict(zip("abcde", rng.normal(size=(5, N_ROWS))))
    risk = features["a"] * features["b"] + features["e"] + 2 * rng.normal(size=N_ROWS)
    table = pa.table(
        {**features, "npi": range(N_ROWS), "is_fraud": (risk > 1).astype(np.int32)}
    )
    return TrainingExamples.from_rows(spark.createDataFrame(table), list(features))


def test_histogram_pass_skips_larger_child_of_large_node(spark, examples, monkeypatch):
    rows_counted = spark.sparkContext.accumulator(0)
    original_class_counts = tree_growth._class_counts

    def class_counts_spy(*args):
        for key, counts in original_class_counts(*args):
            rows_counted.add(int(counts.sum()))
            yield key, counts

    monkeypatch.setattr(tree_growth, "_class_counts", class_counts_spy)
    forest = fit_random_forest(
        TrainingExamples.from_rows(examples.rows, ["e"]), 1, 5, positive_weight=1
    )
    assert forest.model.trees[0].depth == 5
    assert N_ROWS < rows_counted.value < 3 * N_ROWS


def test_histogram_subtraction_and_direct_counting_produce_same_trees(
    examples, monkeypatch
):
    monkeypatch.setattr(tree_growth, "FOREST_ROWS_PER_TASK", (3500, 3500))
    monkeypatch.setattr(tree_growth, "BLOCK_ROWS", 999)

    def fit_tree_nodes(retention_threshold):
        monkeypatch.setattr(tree_growth, "KEPT_SHARE", retention_threshold)
        return [
            tree.nodes.tolist()
            for tree in fit_random_forest(examples, 2, 8, 3).model.trees
        ]

    assert (
        fit_tree_nodes(tree_growth.KEPT_SHARE)
        == fit_tree_nodes(np.inf)
        == fit_tree_nodes(0)
    )


def test_histogram_pass_excludes_most_worker_objects_from_gc(
    spark, examples, monkeypatch
):
    frozen_minus_tracked = spark.sparkContext.accumulator(0)
    original_class_counts = tree_growth._class_counts

    def class_counts_spy(*args):
        yield from original_class_counts(*args)
        frozen_minus_tracked.add(gc.get_freeze_count() - len(gc.get_objects()))

    monkeypatch.setattr(tree_growth, "_class_counts", class_counts_spy)
    fit_random_forest(examples, n_trees=1, max_depth=1)
    assert frozen_minus_tracked.value > 0


def test_merged_batch_scores_match_row_by_row_tree_traversal(
    spark, examples, monkeypatch
):
    forest = fit_random_forest(examples, n_trees=2, max_depth=13, positive_weight=2)
    assert min((tree.nodes["cut"] == N_BINS).sum() for tree in forest.model.trees) > 256
    monkeypatch.setattr(trees, "SCORED_ROWS", 250)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "99"}
    ):
        rows = forest.score(examples.rows).collect()

    def traverse_tree(row, nodes):
        feature, split_bin, left, value, _ = nodes[0]
        while split_bin < N_BINS:
            goes_right = (
                row[forest.features[feature]] > forest.model.edges[feature, split_bin]
            )
            feature, split_bin, left, value, _ = nodes[left + goes_right]
        return value

    node_lists = [tree.nodes.tolist() for tree in forest.model.trees]
    assert len(rows) == N_ROWS
    assert [row.score for row in rows] == [
        sum(map(partial(traverse_tree, row), node_lists)) / 2 for row in rows
    ]


def _count_scored_batches(examples):
    """Count scoring batches using a stub model whose scores sum to 1 per batch."""

    def score_batch(columns):
        return np.full(len(columns[0]), 1 / len(columns[0]))

    forest = RandomForest(
        SimpleNamespace(trees=[None], total=score_batch), examples.features
    )
    return round(forest.score(examples.rows).selectExpr("sum(score)").first()[0])


def test_small_batches_are_merged_before_scoring(spark, examples, monkeypatch):
    monkeypatch.setattr(trees, "task_count", lambda _: 2)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "99"}
    ):
        assert _count_scored_batches(examples) == 2


def test_many_shuffle_partitions_do_not_reduce_scoring_batch_size(
    spark, examples, monkeypatch
):
    n_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(trees, "task_count", lambda _: 5 * n_cores)
    assert _count_scored_batches(examples) == 2 * n_cores


def test_small_forest_uses_one_pass_per_level_and_grouping_preserves_trees(
    spark, examples, monkeypatch
):
    def fit_and_count_jobs():
        with jobs_run(spark) as jobs:
            forest = fit_random_forest(examples, n_trees=16, max_depth=2)
        return len(jobs), [tree.nodes.tolist() for tree in forest.model.trees]

    n_jobs, single_group_trees = fit_and_count_jobs()
    assert n_jobs < 8
    monkeypatch.setattr(tree_growth, "TREES_PER_GROUP", 8)
    assert fit_and_count_jobs() == (n_jobs + 2, single_group_trees)
