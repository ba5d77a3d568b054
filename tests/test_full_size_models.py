"""Tests for the single-classifier training jobs with production-size models."""

import numpy as np
import pytest

from rxscreen.columns import MODEL_FEATURES
from rxscreen.plans import training
from rxscreen.plans.common import load_training_set
from rxscreen.plans.sql import build_equivalent_sql
from tests.comparison import run_sql

JOBS = {
    "logistic": training.logistic_scores,
    "random_forest": training.random_forest_scores,
    "boosted_trees": training.boosted_trees_scores,
}
SETTINGS = {
    "logistic": {"c": 100_000, "positive_weight": 2000},
    "random_forest": {
        "n_trees": 500,
        "max_depth": 10,
        "positive_weight": 2000,
        "seed": 42,
    },
    "boosted_trees": {
        "n_trees": 300,
        "max_depth": 6,
        "learning_rate": 0.01,
        "seed": 42,
    },
}


@pytest.fixture(scope="module")
def providers(spark, medium_data):
    return load_training_set(spark, medium_data).providers


@pytest.fixture(scope="module")
def naive_bayes(medium_data):
    return run_sql(build_equivalent_sql("naive_bayes_scores"), medium_data).sort_by(
        "npi"
    )


def test_logistic_coefficients_reproduce_scores(spark, medium_data, providers):
    coefficients_pdf = training.logistic_coefficients(spark, medium_data).toPandas()
    assert coefficients_pdf.term.tolist() == ["intercept", *MODEL_FEATURES]
    intercept, *weights = coefficients_pdf.coefficient
    log_odds = (
        providers.orderBy("npi").toPandas()[list(MODEL_FEATURES)] @ weights + intercept
    )
    scores_pdf = training.logistic_scores(spark, medium_data).orderBy("npi").toPandas()
    assert (scores_pdf.score - 1 / (1 + np.exp(-log_odds))).abs().max() < 1e-4


def test_forest_importance_ranks_each_feature_once(spark, small_data):
    ranking = training.forest_feature_importance(spark, small_data).toPandas()
    assert ranking.columns.tolist() == [
        "feature",
        "importance_percent",
        "importance_rank",
    ]
    assert sorted(ranking.feature) == sorted(MODEL_FEATURES)
    assert ranking.importance_rank.tolist() == list(range(1, 16))
    assert ranking.importance_percent.is_monotonic_decreasing
    assert (
        0 <= ranking.importance_percent.min() < ranking.importance_percent.max() == 100
    )
