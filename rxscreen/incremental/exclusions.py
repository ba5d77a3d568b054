"""Provider exclusion status, updated incrementally from the monthly supplements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxscreen.functions.keys import has_npi
from rxscreen.incremental.merge import merge_into
from rxscreen.operators.labels import filter_valid_npi
from rxscreen.operators.prepare import latest_per_key
from rxscreen.runtime import run_in_parallel
from rxscreen.sources.store import Store

EXCLUDE, REINSTATE = "EXCLUDE", "REINSTATE"


def _rejection_reason() -> Column:
    """Return the reason an update is rejected, or null if it is valid."""
    is_known_type = F.coalesce(
        F.col("update_type").isin(EXCLUDE, REINSTATE), F.lit(False)
    )
    return (
        F.when(~has_npi(), "no_npi")
        .when(F.col("effective_date").isNull(), "no_effective_date")
        .when(~is_known_type, "unknown_update_type")
    )


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Keep updates that have an NPI, an effective date and a known update type."""
    return updates.filter(_rejection_reason().isNull())


def _updates_to_statuses(updates: DataFrame) -> DataFrame:
    return filter_valid_updates(updates).select(
        "npi",
        (F.col("update_type") == EXCLUDE).alias("is_excluded"),
        F.col("effective_date").alias("status_date"),
        "update_id",
    )


def _union_statuses(exclusions: DataFrame, updates: DataFrame) -> DataFrame:
    initial_statuses = filter_valid_npi(exclusions).select(
        "npi", F.lit(True).alias("is_excluded")
    )
    return _updates_to_statuses(updates).unionByName(
        initial_statuses, allowMissingColumns=True
    )


def _get_latest_statuses(statuses: DataFrame) -> DataFrame:
    flagged_df = statuses.withColumn("is_update", F.col("update_id").isNotNull())
    order_by = ["is_update", "status_date", "update_id"]
    return latest_per_key(flagged_df, ["npi"], order_by).drop("is_update")


def get_current_exclusions(exclusions: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the ``npi`` of providers excluded after all updates, without using a stored table."""
    return (
        _get_latest_statuses(_union_statuses(exclusions, updates))
        .filter("is_excluded")
        .select("npi")
    )


def build_exclusion_periods(exclusions: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each provider's exclusion periods as half-open ``[first_day, end_day)`` intervals.

    A null bound is open-ended. ``update_id`` identifies the update that started the period, and
    is null for periods from the initial exclusion list. A provider's periods do not overlap.
    """
    statuses = _union_statuses(exclusions, updates)
    # Deduplicate to one row per provider and day, which bounds the window partition size below.
    daily_statuses = latest_per_key(statuses, ["npi", "status_date"], ["update_id"])
    end_day = F.lead("status_date").over(
        Window.partitionBy("npi").orderBy("status_date")
    )
    periods = daily_statuses.withColumn("end_day", end_day).filter("is_excluded")
    return periods.selectExpr("npi", "status_date AS first_day", "end_day", "update_id")


class ExclusionStatus:
    """Stored table of ``npi``, ``is_excluded``, ``status_date`` and the latest ``update_id``.

    The update with the latest effective date determines the status, and any update takes
    precedence over the initial list. The result is therefore independent of how updates are
    batched, ordered or replayed.
    """

    def __init__(self, store: Store):
        self.table = store.table("exclusion_status", key=["npi"])
        self.quarantine = store.table("exclusion_updates_quarantine", key=["update_id"])

    def start(self, exclusions: DataFrame) -> None:
        """Initialize the table from the exclusion list if it does not exist yet."""
        if self.table.exists():
            return
        by_provider = filter_valid_npi(exclusions).groupBy("npi")
        initial_statuses = by_provider.agg(
            F.lit(True).alias("is_excluded"),
            F.max("excldate").alias("status_date"),
            F.lit(None).cast("long").alias("update_id"),
        )
        self.table.replace(initial_statuses)

    def merge(self, updates: DataFrame, batch_id: str) -> None:
        """Upsert a batch's valid updates and quarantine each invalid one once, with a reason."""
        statuses = _get_latest_statuses(_updates_to_statuses(updates))
        invalid_df = (
            updates.withColumn("reason", _rejection_reason())
            .filter("reason IS NOT NULL")
            .distinct()
        )
        run_in_parallel(
            self.table.spark,
            lambda: merge_into(self.table, statuses, _get_latest_statuses, batch_id),
            lambda: self.quarantine.add(invalid_df, batch_id),
        )

    def read(self) -> DataFrame:
        """Return the current status of every provider in the table, including reinstated ones."""
        return self.table.read()
