"""Unsupervised segmentation of providers by their yearly totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxscreen.columns import CLUSTER_FEATURES
from rxscreen.models import kmeans
from rxscreen.models.kmeans import Centres, PointSet, assign_clusters
from rxscreen.models.kmeans_sweep import find_elbow, compute_costs_by_k
from rxscreen.operators import segments
from rxscreen.operators.ordering import add_row_numbers
from rxscreen.operators.prepare import rename_columns
from rxscreen.operators.segments import SCALED_FEATURE_COLS, SCALED_COST_COL
from rxscreen.runtime import create_local_df
from rxscreen.sources.csv_files import read_written_csv, write_csv
from rxscreen.sources.layouts import EXCLUSIONS, NEW_SUMMARY, PROVIDER_SUMMARY, Layout
from rxscreen.sources.store import Store
from rxscreen.sources.tables import read_source

ELBOW_RANGE = range(2, 16)
# Provider drug cost quantiles (per mille) used to initialize the centres deterministically.
INIT_QUANTILES_PER_MILLE = (400, 800, 950, 990, 999)


def cluster_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the clustering input: providers with a patient count, suppressed values imputed."""
    return _rename_to_feature_names(
        _load_imputed_summary(spark, data_dir).select(
            "npi", *SCALED_FEATURE_COLS, "n_filled"
        )
    )


def segment_providers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = kmeans.N_CLUSTERS,
) -> DataFrame:
    """Cluster the providers, write their unimputed summary rows as CSV, and store the centres."""
    store = Store(spark, output_dir)
    clustered = fit_segments(_load_imputed_summary(spark, data_dir), store, k)
    write_segments(clustered, store)
    return clustered.select("npi", *CLUSTER_FEATURES, "cluster")


def exported_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = kmeans.N_CLUSTERS,
) -> DataFrame:
    """Write the segments as CSV and return all columns as read back from the exported files."""
    store = Store(spark, output_dir)
    clustered = fit_segments(_load_imputed_summary(spark, data_dir), store, k)
    return read_written_csv(spark, write_segments(clustered, store), clustered.schema)


def cluster_centers(
    spark: SparkSession, data_dir: str, k: int = kmeans.N_CLUSTERS
) -> DataFrame:
    """Return the k-means centres in original units, with each cluster's size and dispersion."""
    points = PointSet.from_rows(
        _load_imputed_summary(spark, data_dir), SCALED_FEATURE_COLS
    )
    clusters = kmeans.summarise_clusters(
        points.assigned_to(kmeans.fit_kmeans(points, k)), SCALED_FEATURE_COLS
    )
    return _rename_to_feature_names(clusters).withColumnRenamed("n", "n_providers")


def elbow_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means for 2 to 15 clusters and mark the elbow of the cost curve."""
    points = PointSet.from_rows(
        _load_imputed_summary(spark, data_dir), SCALED_FEATURE_COLS
    )
    rows = []
    if points.n:
        costs = compute_costs_by_k(points, ELBOW_RANGE, SCALED_COST_COL)
        elbow = find_elbow(costs)
        rows = [
            (k, points.n, points.total_ss, cost, k == elbow)
            for k, cost in costs.items()
        ]
    schema = "k int, n_rows long, total_ss double, cost double, is_elbow boolean"
    return create_local_df(spark, rows, schema)


def repeatable_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Segment providers reproducibly using deterministic initialization, and store the centres."""
    summary = _load_imputed_summary(spark, data_dir)
    centres = _fit_deterministic_centres(summary)
    _store_centres(Store(spark, output_dir), "repeatable_centres", centres)
    return assign_clusters(summary, SCALED_FEATURE_COLS, centres).select(
        "npi", "cluster", "distance"
    )


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each deterministic segment to help characterize the one with a high fraud rate."""
    summary = _load_imputed_summary(
        spark, data_dir, PROVIDER_SUMMARY.requiring("specialty_description")
    )
    exclusions = read_source(spark, data_dir, EXCLUSIONS)
    clustered = assign_clusters(
        summary, SCALED_FEATURE_COLS, _fit_deterministic_centres(summary)
    )
    return segments.profile_clusters(clustered, exclusions)


def assign_new_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign new-year providers to the saved segments and flag those whose segment changed.

    Fits the segments first if the output directory does not already contain their centres.
    """
    store = Store(spark, output_dir)
    if not store.table("repeatable_centres").exists():
        repeatable_segments(spark, data_dir, store.root)
    centres = kmeans.centres_from_table(
        store.read("repeatable_centres"), CLUSTER_FEATURES
    )
    current = assign_clusters(
        _load_imputed_summary(spark, data_dir, NEW_SUMMARY),
        SCALED_FEATURE_COLS,
        centres,
    )
    previous = assign_clusters(
        _load_imputed_summary(spark, data_dir), SCALED_FEATURE_COLS, centres
    )
    return (
        current.select("npi", "cluster", "distance")
        .join(previous.selectExpr("npi", "cluster AS previous_cluster"), "npi", "left")
        .withColumn("moved", F.col("cluster") != F.col("previous_cluster"))
    )


def scaled_segment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster log-standardized features and flag the 1% of providers farthest from their centre."""
    points = PointSet.from_rows(
        segments.log_standardize(_load_imputed_summary(spark, data_dir)),
        SCALED_FEATURE_COLS,
    )
    distances = kmeans.distances_to_cluster_means(points, kmeans.fit_kmeans(points))
    return add_row_numbers(distances, [F.desc("distance"), "npi"]).selectExpr(
        "npi", "cluster", "distance", "position <= (n_rows + 99) DIV 100 AS is_outlier"
    )


def fit_segments(summary: DataFrame, store: Store, k: int) -> DataFrame:
    """Fit and store centres on the imputed summary; return unimputed rows with their cluster."""
    centres = kmeans.fit_kmeans(PointSet.from_rows(summary, SCALED_FEATURE_COLS), k)
    _store_centres(store, "segment_centres", centres)
    return assign_clusters(summary, SCALED_FEATURE_COLS, centres).drop(
        *SCALED_FEATURE_COLS, "n_filled", "distance"
    )


def write_segments(rows: DataFrame, store: Store) -> str:
    """Publish the rows as CSV files and return their directory."""
    with store.table("segments_csv").new_folder() as csv_dir:
        write_csv(rows, csv_dir)
    return csv_dir


def _load_imputed_summary(
    spark: SparkSession, data_dir: str, layout: Layout = PROVIDER_SUMMARY
) -> DataFrame:
    summary = segments.filter_has_patient_count(read_source(spark, data_dir, layout))
    return segments.impute_suppressed(summary)


def _rename_to_feature_names(df: DataFrame) -> DataFrame:
    return rename_columns(df, dict(zip(SCALED_FEATURE_COLS, CLUSTER_FEATURES)))


def _fit_deterministic_centres(summary: DataFrame) -> Centres:
    points = PointSet.from_rows(summary, SCALED_FEATURE_COLS)
    initial_centres = kmeans.init_centres_at_quantiles(
        points, SCALED_COST_COL, INIT_QUANTILES_PER_MILLE
    )
    return kmeans.run_lloyd_iterations(points, initial_centres)


def _store_centres(store: Store, name: str, centres: Centres) -> None:
    store.publish(name, kmeans.centres_to_table(store.spark, centres, CLUSTER_FEATURES))
