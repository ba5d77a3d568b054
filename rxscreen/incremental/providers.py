"""Provider tables updated from new deliveries and corrections without rescanning old claims."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxscreen.columns import (
    ATTRIBUTE_COLUMNS,
    LABEL,
    MEASURES,
    NAME_AND_LOCATION_COLUMNS,
    PAYMENT_TOTAL,
    AGGREGATE_COLUMNS,
)
from rxscreen.functions.numeric import null_to_zero
from rxscreen.incremental.exclusions import ExclusionStatus
from rxscreen.incremental.merge import (
    find_already_ingested_lines,
    merge_into,
    get_name_index,
    get_provider_join_keys,
)
from rxscreen.incremental.payments import CorrectedPayments
from rxscreen.operators.joins import Lookup, join_lookup
from rxscreen.operators.labels import with_label
from rxscreen.operators.payments import join_payments, payment_totals
from rxscreen.operators.prepare import fill_nulls_by_type
from rxscreen.operators.profiles import (
    line_total_aggs,
    merge_total_aggs,
    build_unique_profiles,
    totals_to_statistics,
)
from rxscreen.runtime import materialize
from rxscreen.sources.store import Store


class ProviderStatistics:
    """Stored per-provider totals, updated incrementally from batches of new claim lines.

    A ledger records the line numbers of every batch so that redelivered lines are counted only
    once. The ledger is written first, but its entries count as committed only once the totals
    table contains the same batch. A failure between the two writes therefore loses no data.
    """

    def __init__(self, store: Store):
        self.table = store.table("provider_totals", key=["npi"])
        self.ledger = store.table("delivered_lines")

    def start(self, claims: DataFrame) -> None:
        """Initialize the table with the base claim totals if it does not exist yet."""
        if not self.table.exists():
            self.table.replace(self._totals(claims))

    def merge(self, lines: DataFrame, batch_id: str) -> None:
        """Merge a batch of claim lines into the totals, skipping lines already ingested."""
        applied_batch_ids = self.table.batch_ids()
        key = ["line_no"]
        if batch_id in applied_batch_ids:
            return
        self.ledger.add(
            lines.select(key).distinct().sortWithinPartitions(key), batch_id
        )
        lines = lines.select("line_no", "npi", *MEASURES).dropDuplicates(key)
        if committed_versions := [
            version
            for version in self.ledger.versions()
            if version.label in applied_batch_ids
        ]:
            duplicates = find_already_ingested_lines(
                self.ledger.batch(batch_id), self.ledger.scan(committed_versions)
            )
            lines = lines.join(duplicates, key, "left_anti")
        merge_into(self.table, self._totals(lines), self._merged, batch_id)

    def read(self) -> DataFrame:
        """Return ``n_lines`` and the nine aggregate statistics for each provider."""
        return totals_to_statistics(self.table.read())

    @staticmethod
    def _totals(lines: DataFrame) -> DataFrame:
        return lines.filter("npi IS NOT NULL").groupBy("npi").agg(*line_total_aggs())

    @staticmethod
    def _merged(totals: DataFrame) -> DataFrame:
        return totals.groupBy("npi").agg(*merge_total_aggs())


class LabelledProviders:
    """Stored table of labelled providers with incrementally refreshed payment totals and labels.

    Null names are filled only on read, so the ``'NA'`` placeholder never matches a payment.
    Each row also stores its initial total and label.
    """

    def __init__(self, store: Store):
        self.table = store.table("current_labelled_providers", key=["npi"])
        self.names = get_name_index(store, "labelled_provider_names")

    def start(
        self, claims: DataFrame, payments: DataFrame, exclusions: DataFrame
    ) -> None:
        """Initialize the table from the originally reported sources if it does not exist yet."""
        if self.table.exists():
            return
        joined_df = join_payments(
            build_unique_profiles(claims), payment_totals(payments), exact=True
        )
        labelled_df = with_label(
            joined_df.withColumn(PAYMENT_TOTAL, null_to_zero(PAYMENT_TOTAL)), exclusions
        )
        baseline_exprs = (
            f"{PAYMENT_TOTAL} AS starting_total",
            f"{LABEL} AS starting_label",
        )
        labelled_df = materialize(labelled_df.selectExpr("*", *baseline_exprs))
        self.names.replace(get_provider_join_keys(labelled_df))
        self.table.replace(labelled_df)

    def refresh(
        self, payments: CorrectedPayments, status: ExclusionStatus, name: str
    ) -> None:
        """Upsert the providers affected by batches merged since the last refresh.

        The refresh's batch id combines ``name`` with the counts of payment and status batches
        processed so far. These offsets ensure that each batch is applied exactly once and that
        repeating a refresh is a no-op.
        """
        offset_history = [
            version.label.split("_")[-2:] for version in self.table.batches()
        ]
        payment_offset, status_offset = (
            map(int, offset_history[-1]) if offset_history else (0, 0)
        )
        payment_batches = payments.table.batches()
        status_batches = status.table.batches()
        if (len(payment_batches), len(status_batches)) == (
            payment_offset,
            status_offset,
        ):
            return
        payment_deltas = Lookup.of(
            payments.total_changes(payment_batches[payment_offset:])
        )
        provider_deltas = join_lookup(
            self.names.read(keys=payment_deltas),
            payment_deltas,
            NAME_AND_LOCATION_COLUMNS,
            "inner",
        )
        statuses = status.table.read(
            keys=Lookup.of(status.table.scan(status_batches[status_offset:]))
        )
        provider_deltas = provider_deltas.selectExpr("npi", f"{PAYMENT_TOTAL} AS gain")
        updates = Lookup.of(
            provider_deltas.join(statuses.select("npi", "is_excluded"), "npi", "full")
        )

        existing_df = self.table.read(keys=updates)
        updated_columns = {
            PAYMENT_TOTAL: (F.col(PAYMENT_TOTAL) + null_to_zero("gain")).cast(
                "decimal(28,2)"
            ),
            LABEL: F.coalesce(F.col("is_excluded").cast("int"), LABEL),
        }
        updated_df = join_lookup(
            existing_df, updates, ["npi"], unique_facts=True
        ).withColumns(updated_columns)
        self.table.add(
            updated_df.select(*existing_df.columns),
            f"{name}_{len(payment_batches)}_{len(status_batches)}",
        )

    def read(self) -> DataFrame:
        """Return the labelled providers, flagging totals and labels that differ from the initial ones."""
        return fill_nulls_by_type(
            self.table.read().selectExpr(
                "npi",
                *ATTRIBUTE_COLUMNS,
                *AGGREGATE_COLUMNS,
                f"DOUBLE({PAYMENT_TOTAL}) AS {PAYMENT_TOTAL}",
                LABEL,
                f"{PAYMENT_TOTAL} != starting_total AS payment_changed",
                f"{LABEL} != starting_label AS label_changed",
            )
        )
