"""Jobs that fit, compare and save the four classifiers using base-year data."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from rxscreen.columns import LABEL
from rxscreen.models.feature_state import TrainingSet
from rxscreen.models.logistic import fit_logistic
from rxscreen.models.naive_bayes import PARAMETER_SCHEMA, fit_gaussian_nb
from rxscreen.models.screening_model import (
    BOOSTED_TREES,
    LOGISTIC,
    RANDOM_FOREST,
    ScreeningModel,
    compare_models,
)
from rxscreen.models.trees import IMPORTANCE_SCHEMA, fit_random_forest
from rxscreen.operators.evaluation import METRICS_SCHEMA
from rxscreen.operators.labels import filter_valid_split
from rxscreen.plans.common import empty_on_missing_class, load_training_set
from rxscreen.runtime import run_in_parallel, create_local_df
from rxscreen.sources.store import Store

SCORES_SCHEMA = "npi long, split string, is_fraud int, score double, prediction int"
COEFFICIENTS_SCHEMA = "term string, coefficient double"


@empty_on_missing_class(SCORES_SCHEMA)
def fit_and_score(
    spark: SparkSession,
    data_dir: str,
    family: str,
    output_dir: str | None = None,
    settings: str = "{}",
) -> DataFrame:
    """Fit and save a classifier of the given family, and score every provider.

    ``settings`` is a JSON object of hyperparameter overrides, such as ``{"n_trees": 100}``.
    """
    training = load_training_set(spark, data_dir)
    model = ScreeningModel.fit(training, [family], **{family: json.loads(settings)})
    model.save(Store(spark, output_dir).table(f"{family}_model"))
    scored = model.classifier().score(training.providers)
    return scored.select("npi", "split", LABEL, "score", "prediction")


def logistic_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the class-weighted logistic regression, and score every provider."""
    return fit_and_score(spark, data_dir, LOGISTIC, output_dir)


@empty_on_missing_class(COEFFICIENTS_SCHEMA)
def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression and return its coefficients, in log odds per standard deviation."""
    model = fit_logistic(load_training_set(spark, data_dir).examples)
    terms = {"intercept": model.intercept, **model.coefficients}
    return create_local_df(spark, terms.items(), COEFFICIENTS_SCHEMA)


def random_forest_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the class-weighted random forest, and score every provider."""
    return fit_and_score(spark, data_dir, RANDOM_FOREST, output_dir)


def boosted_trees_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the gradient-boosted trees, and score every provider."""
    return fit_and_score(spark, data_dir, BOOSTED_TREES, output_dir)


@empty_on_missing_class(
    "npi long, split string, is_fraud int, log_odds double, score double, prediction int"
)
def naive_bayes_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Gaussian naive Bayes and score every provider."""
    training = load_training_set(spark, data_dir)
    scored = fit_gaussian_nb(training.examples).score(training.providers)
    return scored.select("npi", "split", LABEL, "log_odds", "score", "prediction")


@empty_on_missing_class(PARAMETER_SCHEMA)
def naive_bayes_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Gaussian naive Bayes and return its prior, mean and variance per class and feature."""
    return fit_gaussian_nb(load_training_set(spark, data_dir).examples).parameters(
        spark
    )


@empty_on_missing_class(IMPORTANCE_SCHEMA)
def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 15 features by their importance in the random forest."""
    return fit_random_forest(
        load_training_set(spark, data_dir).examples
    ).feature_importance(spark)


@empty_on_missing_class(f"model string, {METRICS_SCHEMA}, is_best boolean")
def train_and_compare_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: str = "{}",
) -> DataFrame:
    """Train and save the four classifiers, and compare them on the validation split.

    ``settings`` is a JSON object of per-family overrides, such as ``{"logistic": {"c": 0.01}}``.
    """
    training = load_training_set(spark, data_dir)
    store = Store(spark, output_dir)
    model = ScreeningModel.fit(training, **json.loads(settings))
    comparison, _ = run_in_parallel(
        spark,
        lambda: store_model_comparison(model, training, store),
        lambda: model.save(store.table("all_models")),
    )
    return comparison


def store_model_comparison(
    model: ScreeningModel, training: TrainingSet, store: Store
) -> DataFrame:
    """Store each classifier's validation scores and metrics, and return the metrics."""
    scores = model.score_with_all(filter_valid_split(training.providers))
    stored_scores = store.publish("validation_scores", scores)
    return store.publish("model_comparison", compare_models(stored_scores))
