"""Payments table, updated incrementally from late-arriving additions, corrections and deletions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxscreen.columns import NAME_AND_LOCATION_COLUMNS, PAYMENT_TOTAL
from rxscreen.incremental.merge import merge_into
from rxscreen.operators.joins import Lookup, join_lookup
from rxscreen.operators.payments import payment_totals
from rxscreen.operators.prepare import latest_per_key
from rxscreen.runtime import run_in_parallel
from rxscreen.sources.store import Store, Version

CHANGE_TYPES = ("ADD", "CHANGE", "DELETE")

_VALUE_COLUMNS = (*NAME_AND_LOCATION_COLUMNS, "total_payment")
_RECORD_COLUMNS = ("record_id", *_VALUE_COLUMNS)


def _rejection_reason() -> Column:
    """Return the reason a change is rejected, or null if it is valid."""
    is_known_type = F.coalesce(F.col("change_type").isin(*CHANGE_TYPES), F.lit(False))
    return (
        F.when(F.col("record_id").isNull(), "no_record_id")
        .when(F.col("changed_at").isNull(), "no_change_time")
        .when(~is_known_type, "unknown_change_type")
    )


def _get_latest_records(records: DataFrame) -> DataFrame:
    return latest_per_key(records, ["record_id"], ["changed_at", "change_id"])


def _get_latest_valid_changes(changes: DataFrame) -> DataFrame:
    metadata_exprs = "change_id", "changed_at", "change_type = 'DELETE' AS is_deleted"
    return _get_latest_records(
        changes.filter(_rejection_reason().isNull()).selectExpr(
            *_RECORD_COLUMNS, *metadata_exprs
        )
    )


def apply_payment_changes(payments: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all valid changes to ``payments`` without using a stored table."""
    latest_changes = Lookup.of(_get_latest_valid_changes(changes))
    unchanged_df = join_lookup(
        payments, latest_changes, ["record_id"], "left_anti", unique_facts=True
    )
    return unchanged_df.select(*_RECORD_COLUMNS).union(
        latest_changes.rows.filter("NOT is_deleted").select(*_RECORD_COLUMNS)
    )


class CorrectedPayments:
    """Stored payments table in which each record reflects its latest change.

    Deleted records are kept as tombstones with their deletion time, so an older change that
    arrives late cannot restore them. Each row of a batch also stores its previous values in
    ``replaced``, so totals can be updated without re-aggregating all payments.
    """

    def __init__(self, store: Store):
        self.table = store.table("corrected_payments", key=["record_id"])
        self.quarantine = store.table("payment_changes_quarantine", key=["change_id"])

    def start(self, payments: DataFrame) -> None:
        """Initialize the table from the originally reported payments if it does not exist yet."""
        if not self.table.exists():
            metadata_defaults = (
                "BIGINT(NULL) change_id",
                "TIMESTAMP(NULL) changed_at",
                "false is_deleted",
            )
            null_struct = F.when(F.lit(False), F.struct(*_VALUE_COLUMNS))
            initial_df = payments.selectExpr(
                *_RECORD_COLUMNS, *metadata_defaults
            ).withColumn("replaced", null_struct)
            self.table.replace(initial_df)

    def merge(self, changes: DataFrame, batch_id: str) -> None:
        """Upsert a batch's valid changes and quarantine each invalid one once, with a reason."""
        incoming_df = _get_latest_valid_changes(changes).withColumn(
            "arriving", F.lit(True)
        )
        invalid_df = (
            changes.withColumn("reason", _rejection_reason())
            .filter("reason IS NOT NULL")
            .distinct()
        )
        run_in_parallel(
            self.table.spark,
            lambda: merge_into(self.table, incoming_df, self._supersede, batch_id),
            lambda: self.quarantine.add(invalid_df, batch_id),
        )

    def read(self) -> DataFrame:
        """Return the current payments, each with the ``change_id`` of its latest change, if any."""
        return (
            self.table.read()
            .filter("NOT is_deleted")
            .select(*_RECORD_COLUMNS, "change_id")
        )

    def total_changes(self, batches: Sequence[Version]) -> DataFrame:
        """Return the net change in ``total_payment_sum`` per name and location over ``batches``."""
        changes = self.table.scan(batches)
        retractions = changes.select("replaced.*").withColumn(
            "total_payment", -F.col("total_payment")
        )
        deltas = (
            changes.filter("NOT is_deleted").select(*_VALUE_COLUMNS).union(retractions)
        )
        return (
            payment_totals(deltas).filter(F.col(PAYMENT_TOTAL) != 0).drop("n_payments")
        )

    @staticmethod
    def _supersede(records: DataFrame) -> DataFrame:
        stored_values = F.when(
            F.expr("arriving IS NULL AND NOT is_deleted"), F.struct(*_VALUE_COLUMNS)
        )
        previous_values = F.max(stored_values).over(Window.partitionBy("record_id"))
        return _get_latest_records(
            records.withColumn("replaced", previous_values).drop("arriving")
        )
