"""Jobs that build provider-level model features and the train/validation split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxscreen.columns import BASE_FEATURES, LABEL, MODEL_FEATURES
from rxscreen.functions.keys import TRAIN
from rxscreen.models.feature_state import (
    fit_feature_table,
    build_base_features,
    get_labelled_specialties,
)
from rxscreen.operators import correlation, labels
from rxscreen.operators.drug_features import build_drug_cells
from rxscreen.operators.prepare import unpivot_columns
from rxscreen.operators.profiles import distinct_providers
from rxscreen.plans.common import load_training_set
from rxscreen.runtime import run_in_parallel, create_local_df
from rxscreen.sources.layouts import BASE_YEAR_SOURCES, CLAIMS, EXCLUSIONS, PAYMENTS
from rxscreen.sources.store import Store
from rxscreen.sources.tables import read_source, read_sources

CORRELATED_COLUMNS = (*MODEL_FEATURES, "drug_mean", "drug_variance", LABEL)


def base_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 13 label-independent features: log-scaled prescribing and payments, 3 spreads."""
    profiles = labels.build_profiles_with_payments(
        *read_sources(spark, data_dir, CLAIMS, PAYMENTS)
    )
    return build_base_features(profiles).select("npi", *BASE_FEATURES)


def train_valid_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's assignment in the 70/30 train/validation split used by all jobs."""
    claims = read_source(spark, data_dir, CLAIMS)
    return labels.train_valid_split(distinct_providers(claims, attributes=[]))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the providers, claim lines and fraud cases in each split."""
    return labels.class_balance(*read_sources(spark, data_dir, CLAIMS, EXCLUSIONS))


def specialty_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each specialty as its count of excluded providers in the training split."""
    is_train = F.col("split") == TRAIN
    return (
        get_labelled_specialties(*read_sources(spark, data_dir, CLAIMS, EXCLUSIONS))
        .groupBy("specialty")
        .agg(
            F.count("*").alias("n_providers"),
            F.count_if(is_train).alias("n_train"),
            F.count_if(is_train & (F.col(LABEL) == 1)).alias("spec_weight"),
        )
    )


def provider_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each provider's 15 model features, label and split, and save the fitted state."""
    state, features = fit_feature_table(
        *read_sources(spark, data_dir, *BASE_YEAR_SOURCES)
    )
    store = Store(spark, output_dir)
    with store.table("feature_state").new_folder() as state_dir:
        published, _ = run_in_parallel(
            spark,
            lambda: store.publish("provider_features", features),
            lambda: state.save(state_dir),
        )
    return published


def standardized_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize the 15 features using only training statistics, and write those statistics."""
    training_set = load_training_set(spark, data_dir)
    means = training_set.examples.scaler.means
    stddevs = training_set.examples.scaler.deviations
    scaler_params = create_local_df(
        spark,
        [
            (position, name, means[name], stddevs[name])
            for position, name in enumerate(means)
        ],
        "position int, feature string, mean double, deviation double",
    )
    Store(spark, output_dir).publish("feature_scaling", scaler_params)
    return (
        training_set.providers
        if training_set.examples.count()
        else training_set.providers.limit(0)
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of provider features and the label on the training split."""
    _, features = fit_feature_table(*read_sources(spark, data_dir, *BASE_YEAR_SOURCES))
    return correlation.correlation_matrix(
        labels.filter_train_split(features), CORRELATED_COLUMNS
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate provider features, drug features and the label pairwise on the training split."""
    claims, payments, exclusions = read_sources(spark, data_dir, *BASE_YEAR_SOURCES)
    state, features = fit_feature_table(claims, payments, exclusions)
    dense_cells = unpivot_columns(
        labels.filter_train_split(features), ["npi"], CORRELATED_COLUMNS, "feature"
    )
    sparse_cells = build_drug_cells(
        labels.filter_train_split(labels.train_valid_split(claims)), state.selected
    )
    return correlation.cell_correlations(dense_cells.unionByName(sparse_cells))
