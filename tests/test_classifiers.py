"""Tests for the four classifiers, hyperparameter tuning and the jobs that use them.

The tree ensembles use fewer trees than in production, as these tests do not need full-size models.
"""

import hashlib
from dataclasses import replace
from fractions import Fraction
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import Observation
from pyspark.sql import functions as F

from rxscreen.columns import MODEL_FEATURES
from rxscreen.models.claim_model import ClaimModel
from rxscreen.models.feature_state import TrainingSet
from rxscreen.models.logistic import LogisticParams, fit_logistic_grid
from rxscreen.models.scaling import TrainingExamples, MissingClassError
from rxscreen.models.screening_model import (
    MODEL_FAMILIES,
    ScreeningModel,
    compare_models,
)
from rxscreen.models.trees import fit_gbt, fit_random_forest
from rxscreen.models.tuning import build_inner_training_sets
from rxscreen.operators.labels import train_valid_split, filter_valid_split
from rxscreen.plans import csv_runs, evaluation, screening, tuning
from rxscreen.plans import training as training_jobs
from rxscreen.plans.common import load_training_set
from rxscreen.plans.sql import build_equivalent_sql
from rxscreen.runtime import create_local_df
from rxscreen.sources.layouts import BASE_YEAR_SOURCES, CLAIMS, EXCLUSIONS, PAYMENTS
from rxscreen.sources.store import Store
from rxscreen.sources.tables import read_sources
from tests.awkward_data import write_emptied_copy
from tests.comparison import (
    assert_rows_equal,
    assert_tables_equal,
    pairwise_auc,
    run_sql,
)


@pytest.fixture(scope="module", autouse=True)
def few_trees():
    fit_small_forest = partial(fit_random_forest, n_trees=40)
    fit_small_gbt = partial(fit_gbt, n_trees=4)
    with pytest.MonkeyPatch.context() as patch:
        for name, fit in (
            ("random_forest", fit_small_forest),
            ("boosted_trees", fit_small_gbt),
        ):
            patch.setitem(MODEL_FAMILIES, name, MODEL_FAMILIES[name]._replace(fit=fit))
        patch.setattr(evaluation, "fit_random_forest", fit_small_forest)
        yield


@pytest.fixture(scope="module")
def training(spark, small_data):
    return load_training_set(spark, small_data)


@pytest.fixture(scope="module")
def model(training):
    return ScreeningModel.fit(training)


def _build_design_matrix(df):
    matrix = df.select("is_fraud", *MODEL_FEATURES).toPandas().to_numpy()
    return np.c_[np.ones(len(matrix)), matrix[:, 1:]], matrix[:, 0]


def _weighted_loss(x, y, beta, params):
    return np.where(y == 1, params.positive_weight, 1) @ np.logaddexp(
        0, (1 - 2 * y) * (x @ beta)
    )


def _fit_reference_logistic(x, y, params):
    """Return the coefficients that minimize the regularized log loss, using damped Newton steps."""
    weights = params.c * np.where(y == 1, params.positive_weight, 1)
    penalty, beta = np.diag(np.arange(x.shape[1]) > 0), np.zeros(x.shape[1])
    for _ in range(200):
        p = np.exp(-np.logaddexp(0, -x @ beta))
        hessian = (x.T * weights * p * (1 - p)) @ x + penalty
        step = np.linalg.solve(hessian, x.T @ (weights * (p - y)) + penalty @ beta)
        beta = min(
            (beta - step / 2**halvings for halvings in range(20)),
            key=lambda b: params.c * _weighted_loss(x, y, b, params)
            + b[1:] @ b[1:] / 2,
        )
    return beta


def test_scaling_uses_population_stddev_and_maps_constant_feature_to_zero(spark):
    rows = [(1, 0, 1.0, 0.1), (2, 1, 2.0, 0.1), (3, 0, 3.0, 0.1)]
    train_df = create_local_df(
        spark, rows, "npi long, is_fraud int, x double, c double"
    )
    scaled_df = TrainingExamples.from_rows(train_df, ["x", "c"]).rows
    assert_rows_equal(scaled_df.select("x"), zip([-(1.5**0.5), 0.0, 1.5**0.5]))
    assert {row.c for row in scaled_df.collect()} == {0.0}


@pytest.mark.parametrize("data", ["tiny_data", "small_data"])
def test_logistic_loss_matches_reference_solver(spark, request, data):
    examples = load_training_set(spark, request.getfixturevalue(data)).examples
    x, y = _build_design_matrix(examples.rows)
    param_grid = [LogisticParams(), LogisticParams(0.01, 20), LogisticParams(1e5, 1)]
    for params, fitted_model in fit_logistic_grid(examples, param_grid).items():
        beta = np.array([fitted_model.intercept, *fitted_model.coefficients.values()])
        losses = [
            _weighted_loss(x, y, b, params)
            for b in (beta, _fit_reference_logistic(x, y, params))
        ]
        total_weight = np.where(y == 1, params.positive_weight, 1).sum()
        assert abs(losses[0] - losses[1]) / total_weight < 1e-4


def test_naive_bayes_parameters_match_mllib(training, model):
    mllib_model = NaiveBayes(modelType="gaussian").fit(
        training.examples.vectors(1000, 1000)
    )
    classifier = model.classifier("naive_bayes")
    moments = np.array(
        [list(classifier.negative.values()), list(classifier.positive.values())]
    )
    assert moments[:, :, 1] == pytest.approx(mllib_model.theta.toArray())
    assert moments[:, :, 2] == pytest.approx(mllib_model.sigma.toArray())


def test_all_models_beat_random_baseline_on_validation_split(training, model):
    scores_df = model.score_with_all(filter_valid_split(training.providers))
    scores_pdf = scores_df.toPandas()
    assert scores_pdf.score.between(0, 1).all()
    assert (scores_pdf.prediction == (scores_pdf.score > 0.5)).all()
    for row in compare_models(scores_df).collect():
        model_scores = scores_pdf[scores_pdf.model == row.model]
        assert row.roc_auc == pytest.approx(
            pairwise_auc(model_scores.is_fraud, model_scores.risk)
        )
        assert row.roc_auc > 0.6


def test_save_load_round_trip_preserves_scores(spark, training, model):
    model_table = Store(spark).table("model")
    model.save(model_table)
    reloaded = ScreeningModel.load(model_table)
    assert reloaded.scaler == model.scaler
    assert_tables_equal(reloaded.state.selected, model.state.selected)
    assert_tables_equal(
        *(m.score_with_all(training.providers) for m in (reloaded, model))
    )
    with pytest.raises(ValueError, match="Choose one"):
        reloaded.classifier()


def test_validation_labels_do_not_leak_into_scores(spark, small_data, training, model):
    claims, payments, exclusions = read_sources(spark, small_data, *BASE_YEAR_SOURCES)
    validation_npis = filter_valid_split(train_valid_split(claims)).select("npi")
    extended_exclusions = exclusions.select("npi").union(validation_npis)
    relabelled = TrainingSet.from_sources(claims, payments, extended_exclusions)
    scores_df = ScreeningModel.fit(relabelled).score_with_all(relabelled.providers)
    expected_df = model.score_with_all(training.providers)
    assert_tables_equal(scores_df.drop("is_fraud"), expected_df.drop("is_fraud"))


def test_held_out_labels_do_not_leak_into_fold_features(spark, small_data):
    claims, payments, exclusions = read_sources(spark, small_data, *BASE_YEAR_SOURCES)
    folds = [F.col("npi") % 3 == 0, F.col("npi") % 3 == 1]
    extended_exclusions = exclusions.select("npi").union(
        claims.select("npi").where("npi % 6 = 0")
    )
    [baseline] = build_inner_training_sets(claims, payments, exclusions, folds[:1])
    relabelled, _ = build_inner_training_sets(
        claims, payments, extended_exclusions, folds
    )
    assert_tables_equal(
        relabelled.providers.drop("is_fraud"), baseline.providers.drop("is_fraud")
    )


def test_forest_importance_ranks_predictive_feature_first_and_ignores_constants(spark):
    df = spark.range(400).selectExpr(
        "id AS npi",
        "INT(id < 40) AS is_fraud",
        "id AS telling",
        "hash(id) AS noise",
        "1 b",
        "1 a",
    )
    examples = TrainingExamples.from_rows(df, ["b", "noise", "a", "telling"])
    ranking = (
        fit_random_forest(examples, n_trees=20).feature_importance(spark).collect()
    )
    assert [row.feature for row in ranking] == ["telling", "noise", "a", "b"]
    assert [ranking[i][1:] for i in (0, 2, 3)] == [(100, 1), (0, 3), (0, 4)]


def test_forest_scoring_works_after_session_uses_observation(spark):
    df = spark.range(40).selectExpr("id AS npi", "INT(id < 9) AS is_fraud", "id AS x")
    df.observe(Observation(), F.count("*")).collect()
    examples = TrainingExamples.from_rows(df, ["x"])
    assert (
        len(fit_random_forest(examples, n_trees=2).score(examples.rows).collect()) == 40
    )


@pytest.mark.parametrize("family", MODEL_FAMILIES)
def test_constant_features_produce_identical_scores(spark, family):
    df = spark.range(12).selectExpr(
        "id AS npi", "INT(id < 3) AS is_fraud", "1 AS a", "2 AS b"
    )
    examples = TrainingExamples.from_rows(df, ["a", "b"])
    scores_df = (
        MODEL_FAMILIES[family]
        .fit(examples)
        .score(examples.rows)
        .select("score")
        .distinct()
    )
    [(score,)] = scores_df.collect()
    assert 0 < score < 1


def test_best_model_ranks_all_new_providers(spark, small_data):
    store = Store(spark)
    ranking = screening.screen_with_best_model(spark, small_data, store.root).collect()
    best_row = store.read("model_comparison").where("is_best").first()
    assert {(row.model, row.valid_auc) for row in ranking} == {
        (best_row.model, best_row.roc_auc)
    }
    n_new_providers = len(
        run_sql("SELECT DISTINCT npi FROM new_claims WHERE npi IS NOT NULL", small_data)
    )
    ranks = [
        row.risk_rank for row in sorted(ranking, key=lambda row: (-row.score, row.npi))
    ]
    assert ranks == list(range(1, n_new_providers + 1))


def test_forest_roc_curve_matches_stored_scores(spark, small_data):
    store = Store(spark)
    interpolated_points = sorted(
        evaluation.forest_roc_curve(spark, small_data, store.root).collect()
    )
    scores_pdf = store.read("forest_validation_scores").toPandas()
    curve_pdf = store.read("forest_roc_curve").orderBy("point_no").toPandas()
    auc = pairwise_auc(scores_pdf.is_fraud, scores_pdf.score)
    assert (
        interpolated_points[0].area,
        np.trapezoid(curve_pdf.tpr, curve_pdf.fpr),
    ) == pytest.approx((auc, auc))
    assert np.trapezoid(
        [row.tpr for row in interpolated_points], dx=0.01
    ) == pytest.approx(auc, abs=0.005)


def test_cross_validation_aucs_match_reference_solver(spark, small_data):
    store = Store(spark)
    report = tuning.tune_logistic(spark, small_data, store.root).toPandas()
    folds = [F.col("npi") % 3 == fold for fold in range(3)]
    inner_sets = build_inner_training_sets(
        *read_sources(spark, small_data, *BASE_YEAR_SOURCES), folds
    )
    for fold, inner_set in enumerate(inner_sets):
        train_data, (x, y) = _build_design_matrix(
            inner_set.examples.rows
        ), _build_design_matrix(filter_valid_split(inner_set.providers))
        for row in report[report.fold == fold].itertuples():
            params = LogisticParams(10.0**row.c_exponent, row.positive_weight)
            expected_auc = pairwise_auc(
                y, x @ _fit_reference_logistic(*train_data, params)
            )
            assert (row.n_held_out, row.n_positive) == (len(y), y.sum())
            assert row.roc_auc == pytest.approx(expected_auc, abs=0.005)
    assert list(report[report.is_best].mean_auc) == [report.mean_auc.max()] * 3
    assert (
        "logistic"
        in ScreeningModel.load(store.table("tuned_logistic_model")).classifiers
    )


def test_forest_tuning_stores_params_with_best_auc(spark, small_data, training):
    store = Store(spark)
    report = tuning.tune_random_forest(
        spark, small_data, store.root, n_trees=10
    ).collect()
    assert {row.n_fitted + row.n_held_out for row in report} == {
        training.examples.count()
    }
    assert_rows_equal(
        store.read("forest_setting"), [max(report, key=lambda row: row.roc_auc)[:-1]]
    )


def test_claim_scores_cover_all_lines_and_detect_held_out_fraud(spark, awkward_data):
    store = Store(spark)
    scores_df = screening.claim_fraud_scores(spark, awkward_data, store.root)
    expected_lines = run_sql("SELECT DISTINCT line_no FROM new_claims", awkward_data)
    assert_tables_equal(
        scores_df.where("score BETWEEN 0 AND 1").select("line_no"), expected_lines
    )
    assert (
        scores_df.select("score").distinct().count()
        > 5 * scores_df.select("npi").distinct().count()
    )
    assert store.read("claim_model_metrics").first().roc_auc > 0.7
    assert (
        ClaimModel.load(store.table("claim_model")).regression.coefficients[
            "provider_risk"
        ]
        > 0
    )


@pytest.mark.parametrize(
    "job", [screening.claim_fraud_scores, screening.audited_claim_scores]
)
def test_outlier_claim_line_scores_highest_for_its_provider(
    spark, small_data, tmp_path, job
):
    write_emptied_copy(Path(small_data), tmp_path, ())
    (tmp_path / "claim_audits.parquet").symlink_to(f"{small_data}/claim_audits.parquet")
    # This synthetic claim line is an outlier on two measures, most strongly on cost per claim.
    outlier_sql = """
        SELECT * REPLACE (
            -1 AS line_no, 100000 AS total_claim_count, 3000000 AS total_day_supply,
            9e15::DECIMAL(18, 2) AS total_drug_cost)
        FROM new_claims
        WHERE npi IS NOT NULL AND drug_name = (SELECT mode(drug_name) FROM claims)
        ORDER BY line_no LIMIT 1"""
    claims = run_sql(f"SELECT * FROM new_claims UNION ALL ({outlier_sql})", small_data)
    pq.write_table(claims, tmp_path / "new_claims.parquet")

    store = Store(spark)
    scores_pdf = job(spark, str(tmp_path), store.root).toPandas().set_index("line_no")
    outlier = scores_pdf.loc[-1]
    other_lines = scores_pdf[scores_pdf.npi == scores_pdf.npi[-1]].drop(-1)
    assert outlier.most_unusual == "cost_per_claim"
    assert (
        outlier.score > other_lines.score.max()
        and outlier.line_log_odds > other_lines.line_log_odds.max()
    )
    assert store.read("claim_model_metrics").first().roc_auc > 0.7


def test_forest_scores_are_independent_of_parallelism(training, monkeypatch):
    def score_with_parallelism(n_cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        examples = replace(
            training.examples, rows=training.examples.rows.repartition(n_cores)
        )
        return (
            fit_random_forest(examples, n_trees=10).score(training.providers).toArrow()
        )

    assert_tables_equal(score_with_parallelism(2), score_with_parallelism(16))


def test_each_malformed_state_gets_separate_queue_partition(spark, tiny_data, tmp_path):
    write_emptied_copy(Path(tiny_data), tmp_path, ())
    claims, malformed_states = pq.read_table(tmp_path / "new_claims.parquet"), [
        "",
        "xa",
        "../X",
        "é" * 600,
    ]
    states = pa.array(
        [malformed_states[(npi or 0) % 4] for npi in claims["npi"].to_pylist()]
    )
    claims = claims.drop_columns("nppes_provider_state").append_column(
        "nppes_provider_state", states
    )
    pq.write_table(claims, tmp_path / "new_claims.parquet")
    store = Store(spark)
    screening.review_queue_by_state(spark, str(tmp_path), store.root)
    for state in malformed_states:
        queue_id = hashlib.sha256(state.encode()).hexdigest()
        partition_df = spark.read.parquet(
            f"{store.table('review_queues').latest_folder()}/queue={queue_id}"
        )
        assert_rows_equal(partition_df.select("state").distinct(), [[state]])


def test_reports_evaluate_saved_model_with_custom_params(spark, small_data):
    store, family = Store(spark), "random_forest"
    fit = partial(training_jobs.fit_and_score, spark, small_data, family, store.root)
    scores_pdf = filter_valid_split(
        fit('{"n_trees": 7, "positive_weight": 20}')
    ).toPandas()
    model_table = store.table(f"{family}_model")
    assert ScreeningModel.load(model_table).classifier().model.getNumTrees == 7
    with pytest.raises(ValueError, match="depth is none of the settings"):
        fit('{"depth": 3}')

    def run_report(job):
        return job(spark, small_data, model_table.path, family).toPandas()

    true_positives = scores_pdf[scores_pdf.prediction == 1].is_fraud.sum()
    assert (
        run_report(evaluation.threshold_sweep).set_index("threshold_percent").tp[50]
        == true_positives
    )
    assert run_report(evaluation.metrics_by_specialty).tp.sum() == true_positives
    top_decile = run_report(evaluation.score_lift_deciles).set_index("decile").loc[1]
    assert top_decile.mean_score == pytest.approx(
        scores_pdf.score.nlargest(int(top_decile.n_providers)).mean()
    )


def test_cutoff_metrics_match_per_model_ranking(spark, small_data, training, model):
    store, expected = Store(spark), []
    scores_pdf = model.score_with_all(filter_valid_split(training.providers)).toPandas()
    for name, model_scores in scores_pdf.sort_values(
        ["risk", "npi"], ascending=[False, True]
    ).groupby("model"):
        n, n_positive, rows = len(model_scores), int(model_scores.is_fraud.sum()), []
        for percent in range(1, 101):
            top_scores = model_scores[: -(-n * percent // 100)]
            tp = int(top_scores.is_fraud.sum())
            n_flagged = len(top_scores)
            metrics = tp / n_flagged, tp / n_positive, 2 * tp / (n_flagged + n_positive)
            lift = tp / n_flagged / (n_positive / n)
            rows.append(
                (
                    name,
                    percent,
                    n_flagged,
                    top_scores.score.iloc[-1],
                    tp,
                    *metrics,
                    lift,
                )
            )
        best_row = max(rows, key=lambda row: Fraction(row[4], row[2] + n_positive))
        expected += [(*row, row is best_row) for row in rows]
    assert_rows_equal(
        evaluation.compare_model_cutoffs(spark, small_data, store.root), expected
    )
    assert_rows_equal(store.read("model_cutoffs"), expected)


def test_csv_and_parquet_sources_produce_same_scores(spark, medium_data, tmp_path):
    store = Store(spark)
    scores_df = csv_runs.train_models_from_csv(spark, medium_data, store.root)
    for layout in BASE_YEAR_SOURCES:
        assert not store.read(f"{layout.name}_quarantine").isEmpty()
        store.read(layout.name).write.parquet(f"{tmp_path}/{layout.name}.parquet")
    expected_claims = run_sql(build_equivalent_sql("ingest_claims_csv"), medium_data)
    assert_tables_equal(store.read("claims"), expected_claims)

    parquet_training_set = load_training_set(spark, str(tmp_path))
    saved_model = ScreeningModel.load(store.table("all_models"))
    stack_args = ", ".join(f"'{family}', {family}_score" for family in MODEL_FAMILIES)
    unpivoted_df = scores_df.selectExpr(
        "npi", "is_fraud", f"stack(4, {stack_args}) AS (model, score)"
    )
    assert_tables_equal(
        unpivoted_df,
        saved_model.score_with_all(parquet_training_set.providers)[
            unpivoted_df.columns
        ],
    )
    expected_df = training_jobs.naive_bayes_scores(spark, str(tmp_path))[
        "npi", "split", "log_odds"
    ]
    assert_tables_equal(
        scores_df.selectExpr("npi", "split", "naive_bayes_log_odds log_odds"),
        expected_df,
    )
    assert store.read("model_comparison").count() == 4


def test_no_model_is_fitted_without_positive_labels(spark, tiny_data, tmp_path):
    write_emptied_copy(Path(tiny_data), tmp_path, (EXCLUSIONS,))
    with pytest.raises(MissingClassError, match="0 positive"):
        ScreeningModel.fit(load_training_set(spark, str(tmp_path)))
    for job in (
        training_jobs.train_and_compare_models,
        training_jobs.boosted_trees_scores,
        screening.screen_with_best_model,
        evaluation.compare_model_cutoffs,
        tuning.screen_with_tuned_forest,
    ):
        assert job(spark, str(tmp_path)).isEmpty()
    for job, first_params in (
        (tuning.tune_logistic, (-2, 1)),
        (tuning.tune_random_forest, (5, 20)),
    ):
        report = job(spark, str(tmp_path)).collect()
        assert {row.roc_auc for row in report} == {None}
        assert {row[:2] for row in report if row.is_best} == {first_params}
