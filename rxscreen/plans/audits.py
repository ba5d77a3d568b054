"""Data quality and record linkage audits of the sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxscreen.columns import NAME_AND_LOCATION_COLUMNS
from rxscreen.operators import identity, quality
from rxscreen.operators.payments import payment_totals
from rxscreen.operators.profiles import distinct_providers
from rxscreen.sources.layouts import CLAIMS, EXCLUSIONS, PAYMENTS, PROVIDER_SUMMARY
from rxscreen.sources.tables import read_source, read_sources


def provider_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find providers whose claim lines have inconsistent names, locations or specialties."""
    return quality.find_attribute_conflicts(read_source(spark, data_dir, CLAIMS))


def payment_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every payment as an exact, case-insensitive or ambiguous match, or unmatched."""
    claims, payments = read_sources(spark, data_dir, CLAIMS, PAYMENTS)
    return identity.audit_payment_link(payments, _get_provider_names(claims))


def fuzzy_payment_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest prescribers for recipients unmatched due to whitespace or a misspelled last name."""
    claims, payments = read_sources(spark, data_dir, CLAIMS, PAYMENTS)
    return identity.propose_fuzzy_links(
        payment_totals(payments), _get_provider_names(claims)
    )


def recipient_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group payment profiles by shared name and location to find totals split across profiles."""
    payments = read_source(spark, data_dir, PAYMENTS.requiring("physician_profile_id"))
    return identity.group_recipient_profiles(payments)


def look_alike_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential duplicate payments, which inflate the payment totals."""
    payments = read_source(spark, data_dir, PAYMENTS.requiring("date_of_payment"))
    return quality.find_duplicate_payments(payments)


def exclusion_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the exclusion list can be used to label prescribers, by exclusion type."""
    return quality.exclusion_coverage(
        *read_sources(spark, data_dir, EXCLUSIONS, CLAIMS)
    )


def exclusion_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match prescribers by name and location to exclusions that have no NPI."""
    exclusions_layout = EXCLUSIONS.requiring("excldate", *NAME_AND_LOCATION_COLUMNS)
    claims, exclusions = read_sources(spark, data_dir, CLAIMS, exclusions_layout)
    return identity.match_exclusions_by_name(_get_provider_names(claims), exclusions)


def claims_summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile claim lines (classifier input) with provider summaries (clustering input)."""
    return quality.reconcile_claims(
        *read_sources(spark, data_dir, CLAIMS, PROVIDER_SUMMARY)
    )


def _get_provider_names(claims: DataFrame) -> DataFrame:
    return distinct_providers(
        claims, one_per_npi=True, attributes=NAME_AND_LOCATION_COLUMNS
    )
