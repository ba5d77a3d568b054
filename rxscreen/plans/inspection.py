"""Jobs that expose the screening pipeline's intermediate tables for debugging and tracing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxscreen.columns import (
    ATTRIBUTE_COLUMNS,
    BASE_FEATURES,
    CLUSTER_FEATURES,
    NAME_AND_LOCATION_COLUMNS,
    PAYMENT_TOTAL,
)
from rxscreen.models.feature_state import get_labelled_specialties, get_training_lines
from rxscreen.operators import (
    drug_selection,
    features,
    labels,
    payments,
    profiles,
    segments,
)
from rxscreen.operators.prepare import cast_columns
from rxscreen.runtime import materialize
from rxscreen.sources.layouts import (
    BASE_YEAR_SOURCES,
    CLAIMS,
    EXCLUSIONS,
    PAYMENTS,
    PROVIDER_SUMMARY,
)
from rxscreen.sources.tables import read_source, read_sources


def drug_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prescription columns of each claim line, without provider name and location."""
    return drug_selection.project_drug_claims(read_source(spark, data_dir, CLAIMS))


def distinct_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each provider's distinct name, location and specialty combinations in the claims."""
    return profiles.distinct_providers(read_source(spark, data_dir, CLAIMS))


def provider_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, mean and maximum of each measure per provider."""
    return profiles.provider_stats(read_source(spark, data_dir, CLAIMS))


def payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments by uppercased name and location, the join key used to link them to providers."""
    totals = payments.payment_totals(read_source(spark, data_dir, PAYMENTS))
    return cast_columns(totals, {PAYMENT_TOTAL: "double"})


def best_paid_recipients(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the top ``n`` recipients by payment total, without computing a full ranking."""
    return (
        payment_totals(spark, data_dir)
        .orderBy(F.desc(PAYMENT_TOTAL), *NAME_AND_LOCATION_COLUMNS)
        .limit(n)
    )


def numbered_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the NPI and exclusion type of each exclusion that has a valid NPI."""
    exclusions = read_source(spark, data_dir, EXCLUSIONS)
    return labels.filter_valid_npi(exclusions).select("npi", "excltype")


def fraud_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the exclusion list to one fraud flag per NPI."""
    return labels.flag_excluded(read_source(spark, data_dir, EXCLUSIONS))


def unfilled_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled providers with nulls intact, to distinguish join misses from true zeros."""
    claims, payments_df, exclusions = read_sources(spark, data_dir, *BASE_YEAR_SOURCES)
    return labels.join_fraud_label(
        labels.build_profiles_with_payments(claims, payments_df), exclusions
    )


def excluded_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles of excluded providers, the models' positive class."""
    providers = labels.label_providers(
        *read_sources(spark, data_dir, *BASE_YEAR_SOURCES)
    )
    return labels.filter_positive(providers)


def described_base_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's base features with its name, location, specialty and label."""
    providers = labels.label_providers(
        *read_sources(spark, data_dir, *BASE_YEAR_SOURCES)
    )
    features_df = features.with_base_features(providers)
    return features.select_model_columns(
        features_df, ["npi", *ATTRIBUTE_COLUMNS], BASE_FEATURES
    )


def drug_class_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training claim lines in each (drug, class) group compared by the t-tests."""
    train_lines = get_training_lines(*read_sources(spark, data_dir, CLAIMS, EXCLUSIONS))
    return drug_selection.count_lines_by_drug_class(train_lines)


def drugs_in_both_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the drugs prescribed by both excluded and non-excluded training providers."""
    train_lines = get_training_lines(*read_sources(spark, data_dir, CLAIMS, EXCLUSIONS))
    return drug_selection.drugs_in_both_classes(train_lines)


def specialty_fraud_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the specialty encoding as saved with a model: only specialties with fraud cases."""
    providers = get_labelled_specialties(
        *read_sources(spark, data_dir, CLAIMS, EXCLUSIONS)
    )
    return features.specialty_fraud_counts(labels.filter_train_split(providers))


def provider_specialty_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's specialty weight."""
    claims, exclusions = read_sources(spark, data_dir, CLAIMS, EXCLUSIONS)
    providers = materialize(get_labelled_specialties(claims, exclusions))
    fraud_counts = features.specialty_fraud_counts(labels.filter_train_split(providers))
    return features.join_specialty_weight(
        providers.select("npi", "specialty"), fraud_counts
    )


def reported_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the providers used for clustering, with their measures before null imputation."""
    summaries = segments.filter_has_patient_count(
        read_source(spark, data_dir, PROVIDER_SUMMARY)
    )
    return summaries.select("npi", *CLUSTER_FEATURES)
