"""Evaluation jobs measuring how well features and models identify excluded providers.

Jobs that accept ``model_dir`` evaluate the model saved there, or fit naive Bayes by default.
``family`` selects the classifier when the saved model contains several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxscreen.columns import BASE_FEATURES, COST, LABEL
from rxscreen.functions.numeric import null_to_zero, safe_divide
from rxscreen.incremental.exclusions import EXCLUDE, filter_valid_updates
from rxscreen.models.feature_state import (
    build_labelled_features,
    get_labelled_specialties,
)
from rxscreen.models.screening_model import ScreeningModel, get_prediction_columns
from rxscreen.models.trees import fit_random_forest
from rxscreen.operators import evaluation, roc
from rxscreen.operators.features import with_base_features
from rxscreen.operators.labels import (
    build_profiles_with_payments,
    build_profiles_from_feeds,
    filter_valid_split,
    with_label,
)
from rxscreen.plans.common import empty_on_missing_class, load_training_set
from rxscreen.plans.training import naive_bayes_scores
from rxscreen.runtime import run_in_parallel, materialize, create_local_df
from rxscreen.sources.layouts import (
    BASE_YEAR_SOURCES,
    CLAIMS,
    EXCLUSION_UPDATES,
    EXCLUSIONS,
    NEW_YEAR_SOURCES,
    PAYMENTS,
)
from rxscreen.sources.store import Store, Table
from rxscreen.sources.tables import read_source, read_sources


def validation_metrics(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    family: str | None = None,
) -> DataFrame:
    """Compute confusion matrix counts, rates, Brier score and AUC on the validation set."""
    scored = validation_scores(spark, data_dir, model_dir, family)
    return evaluation.classification_metrics(
        scored, rank_by=get_prediction_columns(scored)[0]
    )


def metrics_by_specialty(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    family: str | None = None,
) -> DataFrame:
    """Compute validation metrics per specialty to show how false positives are distributed.

    Specialty is also a feature, so a high overall AUC may only reflect differences between
    specialties.
    """
    specialties = get_labelled_specialties(
        *read_sources(spark, data_dir, CLAIMS, EXCLUSIONS)
    )
    scored = validation_scores(spark, data_dir, model_dir, family)
    scored = scored.join(specialties.select("npi", "specialty"), "npi")
    return evaluation.classification_metrics(
        scored, ["specialty"], get_prediction_columns(scored)[0]
    )


def validation_scores(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    family: str | None = None,
) -> DataFrame:
    """Score the providers in the validation set."""
    if model_dir is None and family is None:
        return filter_valid_split(naive_bayes_scores(spark, data_dir))
    if model_dir is None:
        raise ValueError("A family can only be picked from the model in a model_dir.")
    model = ScreeningModel.load(Table(spark, model_dir), family)
    scored = model.score_validation_side(
        *read_sources(spark, data_dir, *BASE_YEAR_SOURCES)
    )
    return materialize(
        scored.select("npi", "split", LABEL, *get_prediction_columns(scored))
    )


def confusion_matrix(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    family: str | None = None,
) -> DataFrame:
    """Count validation providers by actual and predicted class."""
    return evaluation.confusion_matrix(
        validation_scores(spark, data_dir, model_dir, family)
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    family: str | None = None,
) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 per threshold to help choose a cutoff."""
    sweep = evaluation.threshold_sweep(
        validation_scores(spark, data_dir, model_dir, family)
    )
    return sweep.select(
        "threshold_percent",
        "tp",
        "fp",
        "fn",
        "tn",
        "precision",
        "recall",
        "f1",
        "is_best",
    )


def score_lift_deciles(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    family: str | None = None,
) -> DataFrame:
    """Compute the fraud lift and mean score for each risk decile."""
    scored = validation_scores(spark, data_dir, model_dir, family)
    return evaluation.lift_deciles(scored, rank_by=get_prediction_columns(scored)[0])


@empty_on_missing_class(
    "model string, top_percent int, n_flagged long, cutoff_score double, tp long, "
    "precision double, recall double, f1 double, lift double, is_best boolean"
)
def compare_model_cutoffs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compare saved classifiers at equal alert rates, from 1% to 100% of providers flagged.

    If ``model_dir`` is not given, all four classifiers are trained and saved first.
    """
    store = Store(spark, output_dir)
    sources = read_sources(spark, data_dir, *BASE_YEAR_SOURCES)
    model_table = Table(spark, model_dir) if model_dir else store.table("all_models")
    if not model_dir:
        ScreeningModel.fit(load_training_set(spark, data_dir)).save(model_table)
    model = ScreeningModel.load(model_table)
    scores = materialize(model.score_with_all(model.validation_features(*sources)))
    return store.publish("model_cutoffs", evaluation.compute_workload_cutoffs(scores))


@empty_on_missing_class(
    "fpr_percent int, tpr double, n_negative long, n_positive long, area double"
)
def forest_roc_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the random forest's validation scores and ROC curve.

    Return the curve interpolated at 1% steps of the false positive rate.
    """
    training = load_training_set(spark, data_dir)
    store = Store(spark, output_dir)
    scored = fit_random_forest(training.examples).score(
        filter_valid_split(training.providers)
    )
    scores = store.publish(
        "forest_validation_scores", scored.select("npi", LABEL, "score")
    )
    points = materialize(roc.roc_points(scores))
    interpolated_curve, _ = run_in_parallel(
        spark,
        lambda: roc.interpolate_roc_curve(points),
        lambda: store.publish("forest_roc_curve", roc.roc_curve(points)),
    )
    return interpolated_curve


def cost_baseline_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve for ranking by drug cost, a baseline models should beat."""
    claims, exclusions = read_sources(spark, data_dir, CLAIMS, EXCLUSIONS)
    costs = (
        claims.filter("npi IS NOT NULL")
        .groupBy("npi")
        .agg(null_to_zero(F.sum(COST)).alias("score"))
    )
    return _roc_curve_with_auc(with_label(costs, exclusions), "score")


def naive_bayes_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact naive Bayes ROC curve on the validation set, ranked by log odds."""
    return _roc_curve_with_auc(validation_scores(spark, data_dir), "log_odds")


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the naive Bayes ROC curve and AUC in one pass, to within 0.001 on each axis."""
    sketches = materialize(
        roc.build_score_sketches(validation_scores(spark, data_dir), "log_odds")
    )
    class_counts = dict(sketches.select(LABEL, "n").collect())
    interpolated_curve = roc.interpolate_roc_curve(roc.approx_roc_points(sketches))
    return interpolated_curve.withColumns(
        {
            "n_negative": F.lit(class_counts.get(0)).cast("long"),
            "n_positive": F.lit(class_counts.get(1)).cast("long"),
        }
    )


def feature_auc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank label-independent features by their univariate ROC AUC for predicting exclusion."""
    providers = build_labelled_features(
        *read_sources(spark, data_dir, *BASE_YEAR_SOURCES)
    )
    stats = _align_to_base_features(
        roc.compare_groups(providers, BASE_FEATURES, F.col(LABEL))
    )
    rank = evaluation.global_row_number(F.desc_nulls_last("roc_auc"), "feature")
    return stats.select("feature", "mean0", "mean1", "roc_auc", rank.alias("auc_rank"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each label-independent feature between the base year and the new year."""
    claims, payments, *feeds = read_sources(
        spark, data_dir, CLAIMS, PAYMENTS, *NEW_YEAR_SOURCES
    )
    base_profiles = build_profiles_with_payments(claims, payments).withColumn(
        "is_new", F.lit(0)
    )
    new_profiles = build_profiles_from_feeds(*feeds).withColumn("is_new", F.lit(1))
    features = with_base_features(base_profiles.unionByName(new_profiles))
    return _align_to_base_features(
        roc.compare_groups(features, BASE_FEATURES, F.col("is_new"))
    ).select(
        "feature",
        null_to_zero("n0").alias("n_base"),
        null_to_zero("n1").alias("n_new"),
        F.col("mean0").alias("mean_base"),
        F.col("mean1").alias("mean_new"),
        "ks_distance",
    )


def backtest_later_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare later exclusion rates between apparent false positives and unflagged providers."""
    updates = filter_valid_updates(read_source(spark, data_dir, EXCLUSION_UPDATES))
    not_yet_excluded = (
        naive_bayes_scores(spark, data_dir).filter(F.col(LABEL) == 0).drop(LABEL)
    )
    group_stats = (
        with_label(not_yet_excluded, updates.filter(F.col("update_type") == EXCLUDE))
        .groupBy("split", "prediction")
        .agg(
            F.count("*").alias("n_providers"),
            F.sum(LABEL).alias("n_later_excluded"),
            F.avg(LABEL).alias("later_rate"),
        )
    )
    window = Window.partitionBy("split")
    split_rate = F.sum("n_later_excluded").over(window) / F.sum("n_providers").over(
        window
    )
    return group_stats.withColumn("lift", safe_divide(F.col("later_rate"), split_rate))


def _roc_curve_with_auc(scored: DataFrame, score: str) -> DataFrame:
    points = materialize(roc.roc_points(scored, score))
    curve, (auc,) = run_in_parallel(
        scored.sparkSession,
        lambda: roc.roc_curve(points),
        points.agg(roc.roc_auc_agg()).first,
    )
    return curve.withColumn("area", F.lit(auc).cast("double"))


def _align_to_base_features(stats: DataFrame) -> DataFrame:
    feature_names = create_local_df(
        stats.sparkSession, zip(BASE_FEATURES), "feature string"
    )
    return feature_names.join(stats, "feature", "left")
