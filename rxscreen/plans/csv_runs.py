"""End-to-end pipelines from raw CSV files to saved classifiers or provider segments.

An input location is a CSV file, directory or glob, or a ``.parquet`` landing table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxscreen.columns import CLUSTER_FEATURES, LABEL
from rxscreen.functions.keys import unique_column_name
from rxscreen.models.feature_state import TrainingSet
from rxscreen.models.kmeans import N_CLUSTERS
from rxscreen.models.screening_model import (
    BOOSTED_TREES,
    LOGISTIC,
    NAIVE_BAYES,
    RANDOM_FOREST,
    ScreeningModel,
)
from rxscreen.operators.segments import filter_has_patient_count, impute_suppressed
from rxscreen.plans.common import empty_on_missing_class
from rxscreen.plans.ingest import LABELLING_FEEDS
from rxscreen.plans.segmentation import fit_segments, write_segments
from rxscreen.plans.training import store_model_comparison
from rxscreen.runtime import run_in_parallel, map_in_parallel
from rxscreen.sources.csv_feeds import resolve_feed_location, store_feed
from rxscreen.sources.layouts import SUMMARY_CSV
from rxscreen.sources.store import Store


def train_models_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the four classifiers on the raw feeds in ``data_dir`` and return scores."""
    locations = (
        resolve_feed_location(spark, data_dir, layout) for layout in LABELLING_FEEDS
    )
    return train_on_csv_feeds(spark, *locations, output_dir)


@empty_on_missing_class(
    "npi long, split string, is_fraud int, naive_bayes_log_odds double, naive_bayes_score double, "
    "logistic_score double, random_forest_score double, boosted_trees_score double"
)
def train_on_csv_feeds(
    spark: SparkSession,
    claims_csv: str,
    payments_csv: str,
    exclusions_csv: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest three CSV feeds into typed tables, train all classifiers and score the providers.

    Writes the tables, their rejected records, the models, the model comparison and all scores.
    """
    store = Store(spark, output_dir)
    locations = dict(zip(LABELLING_FEEDS, (claims_csv, payments_csv, exclusions_csv)))
    tables = map_in_parallel(
        spark,
        lambda feed: store_feed(store, locations[feed], feed, feed.name),
        locations,
    )
    claims, *other_tables = tables.values()
    training_set = TrainingSet.from_sources(
        claims.withColumnRenamed("record_no", "line_no"), *other_tables
    )
    model = ScreeningModel.fit(training_set)
    scores, *_ = run_in_parallel(
        spark,
        lambda: store.publish(
            "provider_scores", _score_with_all_models(model, training_set.providers)
        ),
        lambda: store_model_comparison(model, training_set, store),
        lambda: model.save(store.table("all_models")),
    )
    return scores


def segment_providers_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the raw summary feed in ``data_dir`` into five segments and write a labelled CSV."""
    return segment_csv_feed(
        spark, resolve_feed_location(spark, data_dir, SUMMARY_CSV), output_dir
    )


def segment_csv_feed(
    spark: SparkSession,
    summary_csv: str,
    output_dir: str | None = None,
    k: int = N_CLUSTERS,
) -> DataFrame:
    """Cluster the summary CSV records and write all their columns plus the cluster assignment.

    Each record with a patient count is one data point, even if its ``npi`` is null or duplicated.
    """
    store = Store(spark, output_dir)
    summary = store_feed(store, summary_csv, SUMMARY_CSV, "provider_summary")
    clustered = fit_segments(
        impute_suppressed(filter_has_patient_count(summary)), store, k
    )
    write_segments(_expand_other_columns(clustered), store)
    return clustered.select("record_no", "npi", *CLUSTER_FEATURES, "cluster")


def _score_with_all_models(model: ScreeningModel, providers: DataFrame) -> DataFrame:
    output_cols = ["npi", "split", LABEL]
    for family in (NAIVE_BAYES, LOGISTIC, RANDOM_FOREST, BOOSTED_TREES):
        score_cols = ("log_odds", "score") if family == NAIVE_BAYES else ("score",)
        scored = model.classifier(family).score(providers)
        providers = scored.selectExpr(
            *providers.columns, *(f"{c} {family}_{c}" for c in score_cols)
        )
        output_cols += providers.columns[-len(score_cols) :]
    return providers.select(output_cols)


def _expand_other_columns(rows: DataFrame) -> DataFrame:
    """Flatten the ``other_columns`` map into columns, adding underscores on name collisions."""
    headers = rows.select(F.explode(F.map_keys("other_columns"))).distinct().collect()
    for (header,) in sorted(headers):
        rows = rows.withColumn(
            unique_column_name(rows, header or "_"), F.col("other_columns")[header]
        )
    return rows.drop("other_columns")
