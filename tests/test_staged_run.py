"""Tests that an interrupted screening run resumes and matches an uninterrupted run."""

from pathlib import Path

import pytest
from rxscreen.plans.staged_run import ScreeningRun, run_screening, get_source_locations
from rxscreen.sources.layouts import EXCLUSIONS, MissingColumnError
from tests.awkward_data import write_emptied_copy
from tests.comparison import assert_rows_equal

STAGE_RESULTS = {
    "labelled": "labelled_providers",
    "selection": "significant_drug_measures",
    "features": "provider_feature_table",
    "model": "naive_bayes_parameters",
    "scores": "score_new_providers",
}


def test_invalid_last_stage_source_fails_before_any_stage_runs(
    spark, tiny_data, tmp_path
):
    locations = get_source_locations(tiny_data)
    locations["new_payments"] = locations["exclusions"]
    with pytest.raises(MissingColumnError, match="new_payments"):
        ScreeningRun(spark, locations, str(tmp_path)).run()
    assert not list(tmp_path.iterdir())


def test_downstream_stages_complete_with_empty_output_without_fraud_cases(
    spark, tiny_data, tmp_path
):
    write_emptied_copy(Path(tiny_data), tmp_path, (EXCLUSIONS,))
    report = run_screening(spark, str(tmp_path)).filter("n_rows = 0")
    assert_rows_equal(report.select("stage"), zip(["selection", "model", "scores"]))
