"""Tests for classifier metrics and ROC curves against hand-computed and brute-force results."""

import numpy as np
import pytest

from rxscreen.operators import evaluation, roc
from rxscreen.plans.evaluation import approx_roc_curve
from rxscreen.runtime import materialize, create_local_df
from tests.comparison import assert_rows_equal


def _make_scores_df(spark, labels, scores):
    rows = [
        (i, int(y), float(s), int(s > 0.5))
        for i, (y, s) in enumerate(zip(labels, scores))
    ]
    return create_local_df(
        spark, rows, "npi long, is_fraud int, score double, prediction int"
    )


def _collect_tpr_and_auc(points_df):
    rows = sorted(roc.interpolate_roc_curve(materialize(points_df)).collect())
    assert [row.fpr_percent for row in rows] == list(range(101))
    return np.array([row.tpr for row in rows]), rows[0].area


def _interpolate_max_tpr(labels, scores, fpr):
    """Interpolate the exact ROC curve at each FPR, adding an epsilon to get the max TPR at vertical steps."""
    thresholds = np.r_[np.inf, np.unique(scores)[::-1]]
    rates = [
        1 - np.searchsorted(np.sort(class_scores), thresholds) / len(class_scores)
        for class_scores in (scores[labels == 0], scores[labels == 1])
    ]
    return np.interp(fpr + 1e-13, *rates, left=0, right=1)


@pytest.fixture
def four(spark):
    return _make_scores_df(spark, [0, 0, 1, 1], [0.2, 0.4, 0.4, 0.9])


@pytest.fixture
def many():
    """Return labels with about 10% positives and scores with about a third tied."""
    rng = np.random.default_rng(5)
    labels = (rng.random(30_000) < 0.1).astype(int)
    scores = 1 / (1 + np.exp(-rng.normal(labels)))
    return labels, np.where(rng.random(30_000) < 1 / 3, 0.6, scores)


def test_computes_metrics_and_confusion_matrix(four):
    expected = (4, 2, 2, 0, 1, 1, 0.1425, 1.0, 0.5, 2 / 3, 0.75, 0.875)
    assert_rows_equal(evaluation.classification_metrics(four), [expected])
    assert_rows_equal(
        evaluation.confusion_matrix(four), [(0, 0, 2), (0, 1, 0), (1, 0, 1), (1, 1, 1)]
    )


def test_no_positives_returns_zero_rates_and_empty_roc_curve(spark):
    scores_df = _make_scores_df(spark, [0, 0], [0.1, 0.3])
    expected = (2, 0, 2, 0, 0, 0, 0.05, 0.0, 0.0, 0.0, 1.0, None)
    assert_rows_equal(evaluation.classification_metrics(scores_df), [expected])
    points_df = materialize(roc.roc_points(scores_df))
    assert roc.roc_curve(points_df).isEmpty()
    assert roc.interpolate_roc_curve(points_df).isEmpty()


def test_tied_scores_produce_diagonal_roc_segment(four):
    curve_df = roc.roc_curve(roc.roc_points(four)).select(
        "point_no", "threshold", "fpr", "tpr"
    )
    expected = [
        (0, None, 0.0, 0.0),
        (1, 0.9, 0.0, 0.5),
        (2, 0.4, 0.5, 1.0),
        (3, 0.2, 1.0, 1.0),
    ]
    assert_rows_equal(curve_df, expected)


@pytest.mark.parametrize(
    ("drop", "kept"), [(True, [7, 5, 1]), (False, [7, 6, 5, 4, 3, 2, 1])]
)
def test_roc_curve_drops_intermediate_collinear_points_but_keeps_first(
    spark, drop, kept
):
    points_df = roc.roc_points(
        _make_scores_df(spark, [1, 1, 1, 0, 0, 0, 0], range(7, 0, -1))
    )
    curve_df = roc.roc_curve(points_df, drop).select("point_no", "threshold")
    assert_rows_equal(curve_df, enumerate([None, *map(float, kept)]))


def test_exact_tpr_and_auc_match_brute_force(spark, many, as_if_large):
    labels, scores = many
    tpr, auc = _collect_tpr_and_auc(
        roc.roc_points(_make_scores_df(spark, labels, scores))
    )
    net_concordance = [
        np.sign(score - scores[labels == 0]).mean() for score in scores[labels == 1]
    ]
    assert auc == pytest.approx((np.mean(net_concordance) + 1) / 2, abs=1e-12)
    assert tpr == pytest.approx(
        _interpolate_max_tpr(labels, scores, np.arange(101) / 100), abs=1e-9
    )


def test_approx_tpr_and_auc_are_within_tolerance(spark, many):
    labels, scores = many
    scores_df = _make_scores_df(spark, labels, scores)
    fpr = np.arange(101) / 100
    tolerance = 0.001
    tpr, auc = _collect_tpr_and_auc(
        roc.approx_roc_points(roc.build_score_sketches(scores_df))
    )
    assert auc == pytest.approx(roc.roc_auc(scores_df).first().roc_auc, abs=tolerance)
    assert all(tpr >= _interpolate_max_tpr(labels, scores, fpr - tolerance) - tolerance)
    assert all(tpr <= _interpolate_max_tpr(labels, scores, fpr + tolerance) + tolerance)


def test_score_equal_to_threshold_is_predicted_negative(spark):
    thresholds = np.arange(101) / 100
    scores = np.r_[thresholds, np.nextafter(thresholds, 1), np.nextafter(thresholds, 0)]
    sweep_df = evaluation.threshold_sweep(_make_scores_df(spark, np.ones(303), scores))
    expected = [(p, int((scores > p / 100).sum()), p == 1) for p in range(1, 100)]
    assert_rows_equal(sweep_df.select("threshold_percent", "tp", "is_best"), expected)


@pytest.mark.parametrize(
    ("metric", "best"), [("roc_auc", "b"), ("brier", "c"), ("f1", "a")]
)
def test_select_best_model_sorts_nulls_last_and_breaks_ties_by_name(
    spark, metric, best
):
    rows = [("c", 0.8, 0.1, None), ("b", 0.8, 0.2, None), ("a", None, None, None)]
    metrics_df = create_local_df(
        spark, rows, "model string, roc_auc double, brier double, f1 double"
    )
    actual_df = evaluation.select_best_model(metrics_df, metric)
    assert_rows_equal(actual_df.filter("is_best").select("model"), [(best,)])
