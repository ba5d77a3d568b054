"""Compare histogram-based tree training with MLlib and brute force on synthetic data."""

import uuid
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array

from rxscreen.models import tree_growth
from rxscreen.models.scaling import TrainingExamples
from rxscreen.models.tree_nodes import N_BINS, find_best_splits
from rxscreen.models.trees import fit_gbt, fit_random_forest

N_ROWS = 1500


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(N_ROWS, 3)), columns=["a", "b", "noise"])
    pdf["few"], pdf["npi"] = rng.integers(5, size=N_ROWS), range(N_ROWS)
    risk = pdf.a * (1 + pdf.b) + pdf.few / 4 + rng.normal(size=N_ROWS)
    pdf["is_fraud"] = (risk > 1.5).astype(np.int32)
    df = spark.createDataFrame(pa.Table.from_pandas(pdf))
    return TrainingExamples.from_rows(df, ["a", "b", "noise", "few"])


@contextmanager
def jobs_run(spark):
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def _scores(model, examples):
    return model.score(examples.rows).toArrow().sort_by("npi")["score"].to_numpy()


def test_distributed_gbt_matches_mllib_scores_with_fewer_jobs(
    spark, examples, monkeypatch
):
    monkeypatch.setattr(tree_growth, "BOOSTING_ROWS_PER_TASK", (500, 500))
    monkeypatch.setattr(tree_growth, "BLOCK_ROWS", 200)
    monkeypatch.setattr(tree_growth, "ROUNDS_PER_CHECKPOINT", 8)
    with jobs_run(spark) as job_ids:
        model = fit_gbt(examples, n_trees=14, max_depth=3)
    assert 0 < len(job_ids) < 14 * 3

    vectors_df = examples.vectors(N_ROWS, N_ROWS)
    mllib_df = (
        GBTClassifier(maxIter=14, maxDepth=3, stepSize=0.01)
        .fit(vectors_df)
        .transform(vectors_df)
    )
    expected = (
        mllib_df.select(vector_to_array("probability")[1]).toArrow()[0].to_numpy()
    )
    assert _scores(model, examples) == pytest.approx(expected, abs=1e-8)


def test_gbt_is_invariant_to_histogram_aggregation_order(examples, monkeypatch):
    single_task = fit_gbt(examples, n_trees=2, max_depth=2).model
    monkeypatch.setattr(tree_growth, "BOOSTING_ROWS_PER_TASK", (250, 250))
    monkeypatch.setattr(tree_growth, "FAN_IN", 2)
    multi_task = fit_gbt(examples, n_trees=2, max_depth=2).model
    assert [t.nodes.tolist() for t in multi_task.trees] == [
        t.nodes.tolist() for t in single_task.trees
    ]


def test_best_split_maximizes_weighted_gini_gain_with_min_two_rows_per_child():
    negatives, positives = np.random.default_rng(1).poisson(0.4, (2, 20, 3, N_BINS))
    weighted_pos = 20.0 * positives
    splits = find_best_splits(
        negatives + positives, negatives + weighted_pos, weighted_pos, min_rows=2
    )

    def compute_impurity(*index):
        n_neg = negatives[index].sum()
        n_pos = positives[index].sum()
        return (
            2 * n_neg * 20 * n_pos / (n_neg + 20 * n_pos)
            if n_neg + n_pos >= 2
            else np.inf
        )

    for node, split in enumerate(splits):
        gains = {
            (feature, split_bin): compute_impurity(node, feature)
            - compute_impurity(node, feature, slice(split_bin + 1))
            - compute_impurity(node, feature, slice(split_bin + 1, None))
            for feature, split_bin in np.ndindex(3, N_BINS)
        }
        actual_gains = [gains[split["feature"], split["cut"]], 2 * split["gain"]]
        assert actual_gains == pytest.approx([max(gains.values())] * 2)


def test_each_tree_draws_independent_bootstrap_sample_across_partitions(
    examples, monkeypatch
):
    monkeypatch.setattr(tree_growth, "FOREST_ROWS_PER_TASK", (500, 500))
    monkeypatch.setattr(tree_growth, "BLOCK_ROWS", 200)
    forest = fit_random_forest(examples, n_trees=200, max_depth=2, positive_weight=1)
    root_values = [tree.nodes["value"][0] for tree in forest.model.trees]
    fraud_rate = examples.count(1) / N_ROWS
    assert np.mean(root_values) == pytest.approx(fraud_rate, abs=0.003)
    assert np.std(root_values) == pytest.approx(
        (fraud_rate * (1 - fraud_rate) / N_ROWS) ** 0.5, rel=0.15
    )
    assert _scores(forest, examples).mean() == pytest.approx(fraud_rate, abs=0.003)
    importances = forest.model.importances()
    assert (importances.argmax(), importances.argmin(), importances.sum()) == (
        0,
        2,
        pytest.approx(1),
    )


def test_upweighted_positives_are_split_into_equal_weight_bins(spark):
    df = spark.range(30_000).selectExpr(
        "id AS npi", "INT(id < 320) AS is_fraud", "id AS x"
    )
    forest = fit_random_forest(
        examples := TrainingExamples.from_rows(df, ["x"]), 1, 1, 1e6
    )
    positives = examples.rows.where("is_fraud = 1").toArrow()["x"].to_numpy()
    assert (
        np.bincount(forest.model.edges[0].searchsorted(positives)).tolist()
        == [10] * N_BINS
    )
