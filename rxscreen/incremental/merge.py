"""Merge helpers shared by all incremental tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxscreen.columns import NAME_AND_LOCATION_COLUMNS
from rxscreen.operators.joins import Lookup, join_lookup
from rxscreen.operators.payments import prepare_join_keys
from rxscreen.sources.store import Store, Table


def merge_into(
    table: Table,
    df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    batch_id: str,
) -> None:
    """Upsert a batch with one row per key into a keyed table, unless it was already applied.

    ``combine`` receives the union of the batch and the stored rows with matching keys, and
    reduces it to one row per key. Only buckets that contain these keys are read.
    """
    if batch_id in table.batch_ids():
        return
    if table.exists():
        batch = Lookup.of(df)
        df = combine(
            table.read(keys=batch).unionByName(batch.rows, allowMissingColumns=True)
        )
    table.add(df, batch_id)


def find_already_ingested_lines(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Return the ``line_no`` values of the stored ``lines`` that also appear in ``history``.

    Feeds number lines in arrival order, so a batch covers a narrow range and Parquet min/max
    statistics prune the history outside it. The remaining history is scanned but not shuffled.
    """
    min_line_no, max_line_no = lines.agg(F.min("line_no"), F.max("line_no")).first()
    candidates = history.select("line_no").filter(
        F.col("line_no").between(F.lit(min_line_no), F.lit(max_line_no))
    )
    return join_lookup(
        candidates, lines.select("line_no"), ["line_no"], "left_semi", unique_facts=True
    )


def get_name_index(store: Store, name: str) -> Table:
    """Return an index table of :func:`get_provider_join_keys` for matching payments to providers."""
    return store.table(
        name,
        key=[*NAME_AND_LOCATION_COLUMNS, "npi"],
        bucket_by=NAME_AND_LOCATION_COLUMNS,
    )


def get_provider_join_keys(providers: DataFrame) -> DataFrame:
    """Return each provider's ``npi`` and the name and location keys used to join payments."""
    return prepare_join_keys(providers).select(*NAME_AND_LOCATION_COLUMNS, "npi")
