"""Per-batch merge jobs. Each initializes its table from the base year if needed, then merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxscreen.incremental.exclusions import ExclusionStatus
from rxscreen.incremental.payments import CorrectedPayments
from rxscreen.incremental.providers import LabelledProviders, ProviderStatistics
from rxscreen.sources import layouts
from rxscreen.sources.store import Store
from rxscreen.sources.tables import read_source, read_sources, read_table


def merge_exclusion_supplement(
    spark: SparkSession, data_dir: str, output_dir: str, batch: str, batch_id: str
) -> DataFrame:
    """Merge one Parquet batch of exclusions and reinstatements into the exclusion status table."""
    status = _load_exclusion_status(Store(spark, output_dir), data_dir)
    status.merge(read_table(spark, batch, layouts.EXCLUSION_UPDATES), batch_id)
    return status.read()


def merge_payment_changes(
    spark: SparkSession, data_dir: str, output_dir: str, batch: str, batch_id: str
) -> DataFrame:
    """Merge one Parquet batch of additions, corrections and deletions into the payments table."""
    payments = _load_corrected_payments(Store(spark, output_dir), data_dir)
    payments.merge(read_table(spark, batch, layouts.PAYMENT_CHANGES), batch_id)
    return payments.read()


def merge_claim_delivery(
    spark: SparkSession, data_dir: str, output_dir: str, batch: str, batch_id: str
) -> DataFrame:
    """Merge one Parquet batch of claim lines into the stored per-provider statistics."""
    statistics = ProviderStatistics(Store(spark, output_dir))
    if not statistics.table.exists():
        statistics.start(read_source(spark, data_dir, layouts.CLAIMS))
    statistics.merge(read_table(spark, batch, layouts.NEW_CLAIMS), batch_id)
    return statistics.read()


def refresh_providers(
    spark: SparkSession, data_dir: str, output_dir: str, batch_id: str
) -> DataFrame:
    """Refresh the labelled providers table with all changes merged so far."""
    store = Store(spark, output_dir)
    providers = LabelledProviders(store)
    if not providers.table.exists():
        providers.start(*read_sources(spark, data_dir, *layouts.BASE_YEAR_SOURCES))
    payments = _load_corrected_payments(store, data_dir)
    status = _load_exclusion_status(store, data_dir)
    providers.refresh(payments, status, batch_id)
    return providers.read()


def _load_exclusion_status(store: Store, data_dir: str) -> ExclusionStatus:
    status = ExclusionStatus(store)
    if not status.table.exists():
        status.start(
            read_source(store.spark, data_dir, layouts.EXCLUSIONS.requiring("excldate"))
        )
    return status


def _load_corrected_payments(store: Store, data_dir: str) -> CorrectedPayments:
    payments = CorrectedPayments(store)
    if not payments.table.exists():
        payments.start(read_source(store.spark, data_dir, layouts.PAYMENTS))
    return payments
