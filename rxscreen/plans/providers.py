"""Jobs that build one labelled profile per provider from claims, payments and exclusions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxscreen.columns import PAYMENT_TOTAL
from rxscreen.operators import profiles
from rxscreen.operators.drug_selection import project_drug_claims
from rxscreen.operators.labels import join_fraud_label, label_providers
from rxscreen.operators.payments import join_payments, payment_totals, rank_payments
from rxscreen.operators.prepare import cast_columns, count_nulls, preview
from rxscreen.plans.inspection import unfilled_providers
from rxscreen.sources.layouts import BASE_YEAR_SOURCES, CLAIMS, PAYMENTS
from rxscreen.sources.store import Store
from rxscreen.sources.tables import read_source, read_sources


def provider_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sum, mean and maximum of each prescribing measure per provider.

    A provider with multiple names, locations or specialties gets one row per combination.
    """
    profiles_df = profiles.build_all_profiles(read_source(spark, data_dir, CLAIMS))
    return Store(spark, output_dir).publish("provider_profiles", profiles_df)


def provider_payment_link(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the provider profiles joined to industry payment totals on name and location."""
    claims, payments = read_sources(spark, data_dir, CLAIMS, PAYMENTS)
    linked_profiles = join_payments(
        profiles.build_all_profiles(claims), payment_totals(payments)
    )
    return Store(spark, output_dir).publish("linked_profiles", linked_profiles)


def labelled_providers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the main provider table: prescribing aggregates, payments and fraud label."""
    labelled_df = label_providers(*read_sources(spark, data_dir, *BASE_YEAR_SOURCES))
    return Store(spark, output_dir).publish("labelled_providers", labelled_df)


def labelled_providers_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled table with plain joins, as a baseline for validating a migration.

    Names match case-sensitively, each attribute variant and duplicate exclusion adds a
    row, and nulls are not filled.
    """
    claims, payments, exclusions = read_sources(spark, data_dir, *BASE_YEAR_SOURCES)
    totals = payment_totals(payments, normalize_keys=False)
    linked_profiles = join_payments(
        profiles.build_all_profiles(claims), totals, normalize_keys=False
    )
    return join_fraud_label(linked_profiles, exclusions, dedupe=False)


def provider_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the labelled table before they are filled."""
    return count_nulls(unfilled_providers(spark, data_dir))


def specialty_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate drug cost, claim count and days of supply over the claim lines per specialty."""
    return profiles.specialty_stats(read_source(spark, data_dir, CLAIMS))


def payment_totals_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments per recipient and rank all recipients by descending total."""
    ranked = rank_payments(payment_totals(read_source(spark, data_dir, PAYMENTS)))
    return cast_columns(ranked, {PAYMENT_TOTAL: "double"})


def claims_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` claim lines in file order."""
    return preview(
        project_drug_claims(read_source(spark, data_dir, CLAIMS)), ["line_no"], n
    )
