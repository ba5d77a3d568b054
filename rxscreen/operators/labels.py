"""Fraud labels derived from the exclusion list, and the train/validation split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxscreen.columns import LABEL, MEASURES, NAME_AND_LOCATION_COLUMNS
from rxscreen.functions.keys import TRAIN, VALID, has_npi, assign_split
from rxscreen.operators.joins import join_lookup
from rxscreen.operators.payments import join_payments, payment_totals
from rxscreen.operators.prepare import fill_nulls_by_type
from rxscreen.operators.profiles import (
    distinct_providers,
    provider_stats,
    build_unique_profiles,
)
from rxscreen.runtime import materialize, create_local_df


def filter_valid_npi(exclusions: DataFrame) -> DataFrame:
    """Return the exclusions that have an NPI."""
    return exclusions.filter(has_npi())


def flag_excluded(exclusions: DataFrame, dedupe: bool = True) -> DataFrame:
    """Return ``npi`` and ``is_fraud = 1`` for exclusions of any type, deduplicated by default."""
    npis = filter_valid_npi(exclusions).select("npi")
    return (npis.distinct() if dedupe else npis).withColumn(LABEL, F.lit(1))


def filter_positive(df: DataFrame) -> DataFrame:
    """Return the rows labelled as fraud."""
    return df.filter(F.col(LABEL) == 1)


def join_fraud_label(
    providers: DataFrame, exclusions: DataFrame, dedupe: bool = True
) -> DataFrame:
    """Add ``is_fraud``: 1 for excluded providers and null otherwise.

    By default, both ``providers`` and the result have one row per npi. With ``dedupe=False``,
    ``providers`` may have several, and each row is repeated once per matching exclusion.
    """
    flags = flag_excluded(exclusions, dedupe)
    if dedupe:
        return join_lookup(providers, flags, ["npi"], unique_facts=True)
    # Use the exclusions as the fact side so that a heavily duplicated npi is spread across tasks.
    providers = materialize(providers)
    excluded = join_lookup(flags, providers, ["npi"], "inner")
    not_excluded = join_lookup(
        providers, flags.select("npi").distinct(), ["npi"], "left_anti"
    )
    return not_excluded.unionByName(excluded, allowMissingColumns=True)


def with_label(providers: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Add ``is_fraud`` (1 or 0) to a DataFrame with one row per provider."""
    return join_fraud_label(providers, exclusions).fillna(0, [LABEL])


def label_claims(claims: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Add the provider's ``is_fraud`` (1 or 0) to each claim line, dropping lines with a null npi."""
    lines = claims.filter("npi IS NOT NULL")
    return join_lookup(lines, flag_excluded(exclusions), ["npi"]).fillna(0, [LABEL])


def build_profiles_with_payments(
    claims: DataFrame, payments: DataFrame, profiles: DataFrame | None = None
) -> DataFrame:
    """Build one row per provider with attributes, statistics and payment total, preserving nulls.

    ``profiles`` is an optional materialized result of ``build_unique_profiles(claims)`` to reuse.
    """
    is_materialized = profiles is not None
    profiles = profiles if is_materialized else build_unique_profiles(claims)
    return join_payments(profiles, payment_totals(payments), stored=is_materialized)


def build_profiles_from_feeds(claims: DataFrame, payments: DataFrame) -> DataFrame:
    """Like :func:`build_profiles_with_payments`, but deduplicate rows redelivered by a feed.

    Duplicates cannot change a provider's earliest line, so only the numeric claim columns are
    shuffled for deduplication.
    """
    unique_lines = claims.select("line_no", "npi", *MEASURES).distinct()
    unique_payments = payments.select(
        "record_id", *NAME_AND_LOCATION_COLUMNS, "total_payment"
    ).distinct()
    profiles = distinct_providers(claims, one_per_npi=True).join(
        provider_stats(unique_lines), "npi"
    )
    return join_payments(profiles, payment_totals(unique_payments))


def label_providers(
    claims: DataFrame, payments: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """Build provider profiles with claim statistics, payment total and label, with nulls filled."""
    return fill_nulls_by_type(
        join_fraud_label(build_profiles_with_payments(claims, payments), exclusions)
    )


def train_valid_split(
    df: DataFrame, key: str = "npi", valid_fraction: float = 0.3, seed: int = 42
) -> DataFrame:
    """Add ``split`` (``'train'`` or ``'valid'``), assigned deterministically from the key."""
    return df.withColumn("split", assign_split(F.col(key), valid_fraction, seed))


def filter_train_split(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(F.col("split") == TRAIN)


def filter_valid_split(df: DataFrame) -> DataFrame:
    """Return the rows in the validation split."""
    return df.filter(F.col("split") == VALID)


def class_balance(claims: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Count providers, lines, positives and distinct drugs per split, including empty splits."""
    lines = claims.filter("npi IS NOT NULL")
    providers = with_label(
        lines.groupBy("npi").agg(F.count("*").alias("n_lines")), exclusions
    )
    counts = (
        train_valid_split(providers)
        .groupBy("split")
        .agg(
            F.count("*").alias("n_providers"),
            F.sum(LABEL).alias("n_positive_providers"),
            F.sum("n_lines").alias("n_lines"),
            F.sum(F.col("n_lines") * F.col(LABEL)).alias("n_positive_lines"),
        )
    )
    drug_counts = train_valid_split(lines).groupBy("split")
    drug_counts = drug_counts.agg(F.count_distinct("drug_name").alias("n_drugs"))
    splits = create_local_df(claims.sparkSession, [(TRAIN,), (VALID,)], "split string")
    return (
        splits.join(counts, "split", "left")
        .join(drug_counts, "split", "left")
        .fillna(0)
    )
