"""Locate raw CSV feeds, load them into typed tables and quarantine invalid records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rxscreen.runtime import materialize
from rxscreen.sources.csv_files import read_raw_records
from rxscreen.sources.csv_records import accepted, parse_records, rejected
from rxscreen.sources.files import glob_paths
from rxscreen.sources.layouts import CSV_RECORDS, Layout
from rxscreen.sources.store import Store
from rxscreen.sources.tables import read_table, get_source_location


def resolve_feed_location(spark: SparkSession, data_dir: str, layout: Layout) -> str:
    """Return ``<data_dir>/csv/<feed>`` if it exists, otherwise the landing table's path."""
    csv_dir = f"{data_dir}/csv/{layout.name}"
    return (
        csv_dir
        if glob_paths(spark, csv_dir)
        else get_source_location(data_dir, CSV_RECORDS)
    )


def parse_feed(spark: SparkSession, location: str, layout: Layout) -> DataFrame:
    """Parse, validate and materialize the records from CSV files or a landing table."""
    if location.rstrip("/").endswith(".parquet"):
        records = read_table(spark, location, CSV_RECORDS)
    else:
        records = read_raw_records(spark, location, layout.name)
    return materialize(parse_records(records, layout))


def store_feed(
    store: Store,
    location: str,
    layout: Layout,
    table_name: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Write transformed valid rows to ``table_name`` and invalid rows to ``<feed>_quarantine``."""
    parsed = parse_feed(store.spark, location, layout)
    outputs = {
        table_name: transform(accepted(parsed)),
        f"{layout.name}_quarantine": rejected(parsed),
    }
    return store.publish_all(**outputs)[table_name]
