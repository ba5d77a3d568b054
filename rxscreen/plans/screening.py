"""Screening jobs that score new-year prescribers and claims with models trained on the base year.

Jobs with an optional ``model_dir`` load the model from it if set, or fit one on the base year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxscreen.columns import LABEL
from rxscreen.models.claim_model import (
    LINE_FEATURES,
    ClaimModel,
    get_latest_audit_labels,
    compute_drug_baselines,
    build_line_features,
    compute_line_z_scores,
)
from rxscreen.models.feature_state import PreparedTables, get_training_lines
from rxscreen.models.logistic import fit_balanced_logistic
from rxscreen.models.screening_model import (
    LOGISTIC,
    NAIVE_BAYES,
    ScreeningModel,
    get_prediction_columns,
)
from rxscreen.operators.evaluation import classification_metrics
from rxscreen.operators.joins import join_lookup
from rxscreen.operators.labels import (
    train_valid_split,
    filter_train_split,
    filter_valid_split,
    with_label,
)
from rxscreen.operators.ordering import add_row_numbers
from rxscreen.operators.outliers import find_lines_above_excluded_mean
from rxscreen.plans.common import empty_on_missing_class, load_training_set
from rxscreen.plans.training import store_model_comparison
from rxscreen.runtime import run_in_parallel, materialize
from rxscreen.sources.layouts import CLAIM_AUDITS, CLAIMS, EXCLUSIONS, NEW_YEAR_SOURCES
from rxscreen.sources.store import Store, Table
from rxscreen.sources.tables import read_sources

NEW_SCORES_SCHEMA = "npi long, specialty string, state string, log_odds double, score double, prediction int"
CLAIM_SCORES_SCHEMA = (
    "line_no long, drug_name string, npi long, provider_score double, most_unusual string, "
    "line_log_odds double, score double, prediction int"
)


@empty_on_missing_class(NEW_SCORES_SCHEMA)
def score_new_providers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save naive Bayes on the base year, then reload it to score the new prescribers."""
    store = Store(spark, output_dir)
    model_table = store.table(f"{NAIVE_BAYES}_model")
    ScreeningModel.fit(load_training_set(spark, data_dir), [NAIVE_BAYES]).save(
        model_table
    )
    return score_with_saved_model(spark, data_dir, model_table.path, store.root)


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    family: str | None = None,
    *,
    prepared: PreparedTables | None = None,
) -> DataFrame:
    """Publish new-year prescriber scores from a saved model, without reading base-year data.

    ``family`` selects the classifier when the model contains more than one.
    """
    model = ScreeningModel.load(Table(spark, model_dir), family)
    scores = new_provider_scores(
        model, *read_sources(spark, data_dir, *NEW_YEAR_SOURCES), prepared
    )
    return Store(spark, output_dir).publish("new_provider_scores", scores)


def new_provider_scores(
    model: ScreeningModel,
    claims: DataFrame,
    payments: DataFrame,
    prepared: PreparedTables | None = None,
) -> DataFrame:
    """Score each provider in the feeds and return its NPI, specialty, state and predictions."""
    scored = model.score_new_data(claims, payments, prepared)
    return scored.select("npi", "specialty", "state", *get_prediction_columns(scored))


@empty_on_missing_class(
    "npi long, model string, valid_auc double, score double, prediction int, risk_rank long"
)
def screen_with_best_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the classifier with the best validation AUC and rank the new prescribers with it."""
    feeds = read_sources(spark, data_dir, *NEW_YEAR_SOURCES)
    training = load_training_set(spark, data_dir)
    store = Store(spark, output_dir)
    candidates = ScreeningModel.fit(training)
    best = (
        store_model_comparison(candidates, training, store)
        .filter("is_best")
        .select("model", "roc_auc")
    )
    # The comparison is empty without validation providers; fall back to the first model by name.
    best_family, valid_auc = best.first() or (min(candidates.classifiers), None)
    model_table = store.table("best_model")
    candidates.only(best_family).save(model_table)

    scores = (
        ScreeningModel.load(model_table)
        .score_new_data(*feeds)
        .select("npi", "score", "prediction")
    )
    ranked = add_row_numbers(materialize(scores), [F.desc("score"), "npi"]).select(
        "npi",
        F.lit(best_family).alias("model"),
        F.lit(valid_auc).cast("double").alias("valid_auc"),
        "score",
        "prediction",
        F.col("position").alias("risk_rank"),
    )
    return store.publish("risk_ranking", ranked)


@empty_on_missing_class(
    "state string, queue_rank int, npi long, specialty string, log_odds double, top_feature string"
)
def review_queue_by_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    queue_length: int = 10,
) -> DataFrame:
    """Publish each state's highest-risk non-excluded new prescribers, with their top feature.

    The table is partitioned by ``queue`` (the state code) so each state can be read separately.
    A malformed state may not be a valid directory name, so its SHA-256 hex digest is used instead.
    """
    exclusions, *feeds = read_sources(spark, data_dir, EXCLUSIONS, *NEW_YEAR_SOURCES)
    model = _load_or_fit_naive_bayes(spark, data_dir, model_dir)
    candidates = with_label(model.score_new_data(*feeds), exclusions).filter(
        F.col(LABEL) == 0
    )
    # Spark applies the rank limit per task before the shuffle, so large states do not cause skew.
    state_risk_window = Window.partitionBy("state").orderBy(F.desc("log_odds"), "npi")
    queues = candidates.select(
        "state",
        F.row_number().over(state_risk_window).alias("queue_rank"),
        "npi",
        "specialty",
        "log_odds",
        model.classifier().top_feature().alias("top_feature"),
    ).filter(F.col("queue_rank") <= queue_length)
    is_valid_code = F.col("state").rlike(r"\A[A-Z0-9]{1,32}\z")
    partition_key = F.when(is_valid_code, F.col("state")).otherwise(
        F.sha2("state", 256)
    )
    keyed_queues = queues.withColumn("queue", partition_key)
    return (
        Store(spark, output_dir)
        .publish("review_queues", keyed_queues, ["queue"])
        .drop("queue")
    )


@empty_on_missing_class(
    "npi long, feature string, z_score double, log_odds_part double"
)
def flagged_provider_reasons(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return per-feature score contributions for each flagged new prescriber."""
    feeds = read_sources(spark, data_dir, *NEW_YEAR_SOURCES)
    model = _load_or_fit_naive_bayes(spark, data_dir, model_dir)
    flagged = materialize(model.score_new_data(*feeds)).filter("prediction = 1")
    return model.classifier().explain(flagged)


@empty_on_missing_class(
    "line_no long, npi long, drug_name string, measure string, value double, "
    "other_mean double, excluded_mean double"
)
def flagged_provider_claims(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return flagged prescribers' new claim lines that exceed the mean for excluded prescribers."""
    claims, payments = read_sources(spark, data_dir, *NEW_YEAR_SOURCES)
    model = _load_or_fit_naive_bayes(spark, data_dir, model_dir)
    predictions = materialize(
        model.score_new_data(claims, payments).select("npi", "prediction")
    )
    outlier_lines = find_lines_above_excluded_mean(claims, model.state.selected)
    flagged = predictions.filter("prediction = 1").select("npi")
    return join_lookup(outlier_lines, flagged, ["npi"], "left_semi").distinct()


@empty_on_missing_class(CLAIM_SCORES_SCHEMA)
def claim_fraud_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each new claim line with a model trained on prescriber-level exclusion labels.

    Scores assume balanced classes, so they rank lines for review but are not calibrated
    probabilities. The model is saved along with its metrics on the validation providers' lines.
    """
    return _score_claim_lines(Store(spark, output_dir), data_dir, findings=None)


@empty_on_missing_class(CLAIM_SCORES_SCHEMA)
def audited_claim_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each new claim line with a model trained on line-level audit labels.

    Works like ``claim_fraud_scores``, but discriminates much better among a prescriber's lines.
    """
    [audits] = read_sources(spark, data_dir, CLAIM_AUDITS)
    return _score_claim_lines(
        Store(spark, output_dir), data_dir, get_latest_audit_labels(audits)
    )


def _score_claim_lines(
    store: Store, data_dir: str, findings: DataFrame | None
) -> DataFrame:
    spark = store.spark
    sources = read_sources(spark, data_dir, CLAIMS, EXCLUSIONS, *NEW_YEAR_SOURCES)
    claims, exclusions, new_claims, new_payments = sources
    training, baselines = run_in_parallel(
        spark,
        lambda: load_training_set(spark, data_dir),
        lambda: store.publish("drug_norms", compute_drug_baselines(claims)),
    )
    regression = fit_balanced_logistic(training.examples)
    provider_model = ScreeningModel(
        training.state, training.examples.scaler, {LOGISTIC: regression}
    )
    risk_expr = "log_odds AS provider_risk"
    base_providers = regression.score(training.providers).selectExpr(
        "npi", "split", LABEL, risk_expr
    )
    if findings is None:
        # This fit does not use provider risk, so it is only joined to the validation lines.
        labelled = compute_line_z_scores(
            get_training_lines(claims, exclusions), baselines, ["line_no", LABEL]
        )
        claim_model = ClaimModel.fit_on_inherited_labels(materialize(labelled))
        valid_claims = filter_valid_split(train_valid_split(claims))
        lines = build_line_features(
            valid_claims, baselines, filter_valid_split(base_providers)
        )
    else:
        line_features = build_line_features(claims, baselines, base_providers).drop(
            "drug_name", LABEL
        )
        lines = materialize(
            join_lookup(
                line_features, findings, ["line_no"], "inner", unique_facts=True
            )
        )
        claim_model = ClaimModel.fit(filter_train_split(lines))

    def store_scores() -> DataFrame:
        providers = provider_model.score_new_data(new_claims, new_payments)
        providers = providers.selectExpr("npi", risk_expr, "score AS provider_score")
        new_lines = build_line_features(
            new_claims.dropDuplicates(["line_no"]), baselines, providers
        )
        scores = claim_model.score(new_lines).drop("log_odds", *LINE_FEATURES)
        return store.publish("claim_scores", scores)

    def store_models_and_metrics() -> None:
        provider_model.save(store.table("claim_provider_model"))
        claim_model.save(store.table("claim_model"))
        metrics = classification_metrics(claim_model.score(filter_valid_split(lines)))
        store.publish("claim_model_metrics", metrics)

    return run_in_parallel(spark, store_scores, store_models_and_metrics)[0]


def _load_or_fit_naive_bayes(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> ScreeningModel:
    if model_dir:
        return ScreeningModel.load(Table(spark, model_dir), NAIVE_BAYES)
    return ScreeningModel.fit(load_training_set(spark, data_dir), [NAIVE_BAYES])
