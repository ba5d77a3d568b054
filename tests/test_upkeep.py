"""Tests for retraining and calibration, with reference correction SQL and isotonic regression."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rxscreen.models.calibration import Calibration
from rxscreen.models.feature_state import TrainingSet, prepare_feeds, prepare_versions
from rxscreen.models.screening_model import NAIVE_BAYES, ScreeningModel
from rxscreen.plans import upkeep
from rxscreen.runtime import create_local_df
from rxscreen.sources.layouts import (
    BASE_YEAR_SOURCES,
    EXCLUSION_UPDATES,
    EXCLUSIONS,
    NEW_YEAR_SOURCES,
    PAYMENT_CHANGES,
)
from rxscreen.sources.tables import read_sources
from tests.awkward_data import write_emptied_copy
from tests.builders import get_physical_plan
from tests.comparison import assert_rows_equal, assert_tables_equal

METRICS = ["n_valid", "n_positive", "tp", "fp", "brier", "roc_auc"]
CORRECTED_TABLES = {
    "payments": """
        SELECT * FROM (
            SELECT * FROM (
                SELECT * FROM payments
                UNION ALL BY NAME
                SELECT * FROM payment_changes
                WHERE record_id IS NOT NULL AND changed_at IS NOT NULL
                    AND change_type IN ('ADD', 'CHANGE', 'DELETE'))
            QUALIFY row_number() OVER (
                PARTITION BY record_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1)
        WHERE change_type IS DISTINCT FROM 'DELETE'""",
    "exclusions": """
        SELECT * FROM (
            SELECT * FROM (
                SELECT * FROM exclusions
                UNION ALL BY NAME
                SELECT * FROM exclusion_updates
                WHERE effective_date IS NOT NULL AND update_type IN ('EXCLUDE', 'REINSTATE'))
            QUALIFY row_number() OVER (
                PARTITION BY npi ORDER BY effective_date DESC NULLS LAST, update_id DESC) = 1)
        WHERE update_type IS DISTINCT FROM 'REINSTATE'""",
}


def _fit_reference_isotonic(points):
    """Return each step's lower bound and mean label using the pool adjacent violators algorithm."""
    steps = []
    for x, label in sorted(points, key=lambda point: (point[0], -point[1])):
        steps.append([x, label, 1])
        while (
            len(steps) > 1
            and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]
        ):
            _, n_positive, n_points = steps.pop()
            steps[-1][1:] = steps[-1][1] + n_positive, steps[-1][2] + n_points
    return [(x, n_positive / n_points) for x, n_positive, n_points in steps]


def test_prepared_tables_match_source_scores_with_nulls_and_duplicates(
    spark, awkward_data
):
    claims_df, payments_df, exclusions_df = v1_sources = read_sources(
        spark, awkward_data, *BASE_YEAR_SOURCES
    )
    feeds = read_sources(spark, awkward_data, *NEW_YEAR_SOURCES)
    v2_sources = (
        claims_df,
        payments_df.filter("record_id % 3 > 0"),
        exclusions_df.filter("npi % 3 > 0"),
    )
    v1, v2 = prepare_versions(claims_df, {1: v1_sources, 2: v2_sources}).values()
    prepared_feeds = prepare_feeds(
        *(feed.union(feed) for feed in feeds), [v1.state, v2.state]
    )
    assert not v2.state.selected.join(
        v1.state.selected, "feature", "left_anti"
    ).isEmpty()

    model = ScreeningModel.fit(TrainingSet.from_sources(*v1_sources, v1), [NAIVE_BAYES])
    for actual_df, expected_df in (
        (
            model.score_validation_side(*v2_sources, v2),
            model.score_validation_side(*v2_sources),
        ),
        (model.score_new_data(*feeds, prepared_feeds), model.score_new_data(*feeds)),
    ):
        assert ".parquet]" not in get_physical_plan(actual_df)
        assert_tables_equal(actual_df, expected_df)


@pytest.mark.parametrize(
    "emptied, n_flagged", [(NEW_YEAR_SOURCES, [0, 0]), (BASE_YEAR_SOURCES, [])]
)
def test_retraining_with_an_empty_year(spark, tiny_data, tmp_path, emptied, n_flagged):
    write_emptied_copy(Path(tiny_data), tmp_path, emptied)
    report_df = upkeep.retrain_and_promote_model(spark, str(tmp_path))
    assert_rows_equal(report_df.select("n_flagged_new"), zip(n_flagged))


def test_challenger_with_equal_metrics_is_not_promoted(spark, tiny_data, tmp_path):
    write_emptied_copy(Path(tiny_data), tmp_path, (PAYMENT_CHANGES, EXCLUSION_UPDATES))
    champion, challenger = sorted(
        upkeep.retrain_and_promote_model(spark, str(tmp_path)).collect()
    )
    assert champion[1:-1] == pytest.approx(challenger[1:-1])
    assert (champion.in_service, challenger.in_service) == (True, False)


@pytest.mark.parametrize(
    "labels, expected", [([], []), ([1, 0, 0, 0], [0.25]), ([0, 0, 1], [0.5])]
)
def test_calibration_handles_ties_and_few_steps(spark, as_if_large, labels, expected):
    train_df = create_local_df(
        spark, zip([-1, 2, 2.0000001, 3], labels), "log_odds double, is_fraud int"
    )
    high_score_df = create_local_df(spark, [[1e9]], "log_odds double")
    assert_rows_equal(
        Calibration.fit(train_df).apply(high_score_df).select("probability"),
        zip(expected),
    )


def test_jobs_return_empty_results_without_fraud_cases(spark, tiny_data, tmp_path):
    write_emptied_copy(Path(tiny_data), tmp_path, (EXCLUSIONS,))
    for job in (upkeep.retrain_and_promote_model, upkeep.calibrated_cost_at_risk):
        assert job(spark, str(tmp_path)).isEmpty()
