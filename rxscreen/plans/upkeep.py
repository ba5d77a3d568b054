"""Model maintenance jobs: retraining on updated data and score calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxscreen.columns import COST
from rxscreen.functions.numeric import to_dollars
from rxscreen.incremental.exclusions import get_current_exclusions
from rxscreen.incremental.payments import apply_payment_changes
from rxscreen.models.calibration import Calibration
from rxscreen.models.feature_state import TrainingSet, prepare_feeds, prepare_versions
from rxscreen.models.screening_model import NAIVE_BAYES, ScreeningModel
from rxscreen.operators.evaluation import classification_metrics
from rxscreen.operators.labels import filter_valid_split
from rxscreen.plans.common import empty_on_missing_class, load_training_set
from rxscreen.plans.screening import score_with_saved_model
from rxscreen.runtime import (
    run_in_parallel,
    map_in_parallel,
    materialize,
    create_local_df,
)
from rxscreen.sources.layouts import (
    BASE_YEAR_SOURCES,
    EXCLUSION_UPDATES,
    NEW_YEAR_SOURCES,
    PAYMENT_CHANGES,
)
from rxscreen.sources.store import Store
from rxscreen.sources.tables import read_sources

VERSIONS_SCHEMA = (
    "version int, n_train_positive long, n_pairs long, n_valid long, n_positive long, tp long, "
    "fp long, brier double, roc_auc double, n_flagged_new long, in_service boolean"
)


@empty_on_missing_class(VERSIONS_SCHEMA)
def retrain_and_promote_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain naive Bayes on the latest data, and promote it only if validation AUC improves.

    Version 1 is trained on the original sources, version 2 on corrected payments and current
    exclusions. Both are saved and evaluated on the validation split of the updated data.
    The selected version is published as ``model_in_service`` and scores the new-year data.
    """
    store = Store(spark, output_dir)
    feeds = read_sources(spark, data_dir, *NEW_YEAR_SOURCES)
    claims, payments, exclusions = original_sources = read_sources(
        spark, data_dir, *BASE_YEAR_SOURCES
    )
    changes, updates = read_sources(spark, data_dir, PAYMENT_CHANGES, EXCLUSION_UPDATES)
    current_exclusions = materialize(get_current_exclusions(exclusions, updates))
    updated_sources = (
        claims,
        apply_payment_changes(payments, changes),
        current_exclusions,
    )
    sources = {1: original_sources, 2: updated_sources}
    prepared_base = prepare_versions(claims, sources)
    prepared_new = prepare_feeds(
        *feeds, [prepared.state for prepared in prepared_base.values()]
    )

    def fit_and_evaluate(version: int) -> tuple | None:
        training = TrainingSet.from_sources(*sources[version], prepared_base[version])
        model = ScreeningModel.fit(training, [NAIVE_BAYES])
        if sources[version] is updated_sources:
            # This version's TrainingSet already contains the updated validation split.
            valid_scores = model.classifier().score(
                filter_valid_split(training.providers)
            )
        else:
            valid_scores = model.score_validation_side(
                *updated_sources, prepared_base[2]
            )
        metrics = classification_metrics(valid_scores, rank_by="log_odds")
        new_scores = model.score_new_data(*feeds, prepared_new)
        metrics_row, n_pairs, n_flagged, _ = run_in_parallel(
            spark,
            metrics.select(
                "n_valid", "n_positive", "tp", "fp", "brier", "roc_auc"
            ).first,
            model.state.selected.count,
            lambda: new_scores.selectExpr("count_if(prediction = 1)").first()[0],
            lambda: model.save(store.table(f"model_version_{version}")),
        )
        return metrics_row and (
            version,
            training.examples.count(1),
            n_pairs,
            *metrics_row,
            n_flagged,
        )

    rows = map_in_parallel(spark, fit_and_evaluate, sources)
    if None in rows.values():
        return create_local_df(spark, [], VERSIONS_SCHEMA)
    old_auc, new_auc = (auc for *_, auc, _ in rows.values())
    best_version = 2 if None not in (old_auc, new_auc) and new_auc > old_auc else 1
    report = create_local_df(
        spark, [(*rows[v], v == best_version) for v in rows], VERSIONS_SCHEMA
    )
    report = store.publish("model_versions", report)
    serving_table = store.table("model_in_service")
    ScreeningModel.load(store.table(f"model_version_{best_version}")).save(
        serving_table
    )
    score_with_saved_model(
        spark, data_dir, serving_table.path, store.root, prepared=prepared_new
    )
    return report


@empty_on_missing_class(
    "npi long, score double, probability double, drug_cost double, cost_at_risk double"
)
def calibrated_cost_at_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each new prescriber's calibrated fraud probability and drug cost at risk.

    Naive Bayes is overconfident, so its scores are calibrated against the fraud rates observed
    in the validation split. Both the model and the ``calibration`` are saved.
    """
    claims, payments = read_sources(spark, data_dir, *NEW_YEAR_SOURCES)
    training = load_training_set(spark, data_dir)
    store = Store(spark, output_dir)
    model = ScreeningModel.fit(training, [NAIVE_BAYES])
    calibration, scored, _ = run_in_parallel(
        spark,
        lambda: Calibration.fit(
            model.classifier().score(filter_valid_split(training.providers))
        ),
        lambda: model.score_new_data(claims, payments).select(
            "npi", "log_odds", "score"
        ),
        lambda: model.save(store.table("calibrated_model")),
    )
    calibration.save(store.table("calibration"))
    lines = claims.select("line_no", "npi", COST).distinct()
    costs = lines.groupBy("npi").agg(to_dollars(F.sum(COST)).alias("drug_cost"))
    calibrated = calibration.apply(scored).drop("log_odds").join(costs, "npi")
    return calibrated.withColumn(
        "cost_at_risk", F.col("probability") * F.col("drug_cost")
    )
