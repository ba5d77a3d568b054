"""Jobs that ingest raw CSV feeds into typed tables and quarantine invalid records.

A data directory supplies each feed either as files in ``csv/<feed>/`` or as rows in the landing
table ``csv_records``. Both go through the same validation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxscreen.columns import LABEL
from rxscreen.operators.labels import filter_valid_npi, label_providers
from rxscreen.operators.prepare import union_all
from rxscreen.runtime import map_in_parallel, materialize
from rxscreen.sources.csv_feeds import resolve_feed_location, parse_feed, store_feed
from rxscreen.sources.csv_files import read_raw_records
from rxscreen.sources.csv_records import accepted, validate_all_feeds, rejected
from rxscreen.sources.files import glob_paths
from rxscreen.sources.layouts import (
    CLAIMS_CSV,
    CSV_RECORDS,
    EXCLUSIONS_CSV,
    PAYMENTS_CSV,
    SUMMARY_CSV,
    Layout,
)
from rxscreen.sources.store import Store
from rxscreen.sources.tables import read_source, get_source_location

LABELLING_FEEDS = (CLAIMS_CSV, PAYMENTS_CSV, EXCLUSIONS_CSV)


def ingest_claims_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the claims feed into a typed table with the canonical column names."""
    return _ingest(spark, data_dir, output_dir, CLAIMS_CSV, "claims")


def ingest_payments_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load recipient and amount from the payments feed, which may contain multiline notes."""
    return _ingest(spark, data_dir, output_dir, PAYMENTS_CSV, "payments")


def ingest_summary_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the provider summary feed, casting the measures used for clustering.

    The written table also keeps all remaining columns as strings in the ``other_columns`` map.
    """
    published = _ingest(spark, data_dir, output_dir, SUMMARY_CSV, "provider_summary")
    return published.drop("other_columns")


def ingest_exclusions_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the exclusion list and aggregate it to one fraud flag per NPI."""

    def build_fraud_flags(exclusions: DataFrame) -> DataFrame:
        return (
            filter_valid_npi(exclusions)
            .groupBy("npi")
            .agg(
                F.count("*").alias("n_entries"),
                F.count_distinct("excltype").alias("n_types"),
            )
            .withColumn(LABEL, F.lit(1))
        )

    return _ingest(
        spark, data_dir, output_dir, EXCLUSIONS_CSV, "fraud_flags", build_fraud_flags
    )


def ingest_reject_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the rejected records from all feeds, and write per-file counts."""
    feed_dirs = glob_paths(spark, f"{data_dir}/csv/*")
    raw_dfs = [
        read_raw_records(spark, feed_dir, feed_dir.rsplit("/", 1)[1])
        for feed_dir in feed_dirs
    ]
    if not raw_dfs or glob_paths(spark, get_source_location(data_dir, CSV_RECORDS)):
        raw_dfs.append(read_source(spark, data_dir, CSV_RECORDS))
    validation_results = materialize(validate_all_feeds(union_all(raw_dfs)))
    file_counts = validation_results.groupBy("feed", "file_name").agg(
        F.expr("count_if(reason IS NULL) AS n_accepted"),
        F.expr("count(reason) AS n_rejected"),
    )
    store = Store(spark, output_dir)
    return store.publish_all(
        quarantine=rejected(validation_results), file_counts=file_counts
    )["quarantine"]


def labelled_providers_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the labelled providers table from the three raw feeds in ``data_dir``."""
    locations = (
        resolve_feed_location(spark, data_dir, layout) for layout in LABELLING_FEEDS
    )
    return label_csv_feeds(spark, *locations, output_dir)


def label_csv_feeds(
    spark: SparkSession,
    claims_csv: str,
    payments_csv: str,
    exclusions_csv: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and write the labelled providers table from three CSV locations.

    Each location is a CSV file, directory or glob, or a ``.parquet`` landing table.
    """
    locations = dict(zip(LABELLING_FEEDS, (claims_csv, payments_csv, exclusions_csv)))
    parsed_feeds = map_in_parallel(
        spark, lambda feed: parse_feed(spark, locations[feed], feed), locations
    )
    claims, payments, exclusions = map(accepted, parsed_feeds.values())
    published = Store(spark, output_dir).publish_all(
        labelled_providers=label_providers(
            claims.withColumnRenamed("record_no", "line_no"), payments, exclusions
        ),
        quarantine=union_all(map(rejected, parsed_feeds.values())),
    )
    return published["labelled_providers"]


def _ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    layout: Layout,
    table: str,
    reduce_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    location = resolve_feed_location(spark, data_dir, layout)
    return store_feed(Store(spark, output_dir), location, layout, table, reduce_rows)
