"""Tests that each job with an equivalent SQL query returns the same result as that query."""

from pathlib import Path

import pytest

from rxscreen.cli import discover_jobs
from rxscreen.plans.sql import SQL_DIR
from rxscreen.runtime import session_settings
from tests.awkward_data import ALL_LAYOUTS, write_emptied_copy
from tests.builders import LARGE_DATA_SETTINGS
from tests.comparison import run_jobs_concurrently

JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if (SQL_DIR / f"{name}.sql").exists()
}

# Together, these jobs cover every salted join and every range-partitioned ordering.
SHUFFLING_JOBS = (
    "labelled_providers_literal",
    "payment_totals_ranked",
    "ingest_exclusions_csv",
    "describe_drug_features",
    "drug_feature_correlations",
    "score_lift_deciles",
    "cost_baseline_roc",
    "feature_auc_ranking",
    "flagged_provider_claims",
    "payment_link_audit",
    "fuzzy_payment_link",
    "exclusion_coverage",
    "exclusion_name_matches",
    "peer_cost_outliers",
)

# Expected row counts for reports that still return rows on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "provider_null_counts": 17,
    "class_balance": 2,
    "feature_correlations": 153,
    "confusion_matrix": 4,
    "feature_auc_ranking": 13,
    "feature_drift": 13,
    "payment_link_audit": 5,
}


@pytest.fixture(scope="module")
def results(spark, awkward_data):
    return run_jobs_concurrently(JOBS, spark, awkward_data)


@pytest.fixture(scope="module")
def results_as_if_large(spark, awkward_data):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        return run_jobs_concurrently(
            {name: JOBS[name] for name in SHUFFLING_JOBS}, spark, awkward_data
        )


@pytest.fixture(scope="module")
def results_without_data(spark, tiny_data, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    write_emptied_copy(Path(tiny_data), empty_dir, ALL_LAYOUTS)
    return run_jobs_concurrently(JOBS, spark, str(empty_dir))


@pytest.mark.parametrize("name", JOBS)
def test_job_preserves_schema_on_empty_sources(name, results, results_without_data):
    empty = results_without_data[name].result()
    baseline = results[name].result()
    assert (empty.schema.names, empty.schema.types) == (
        baseline.schema.names,
        baseline.schema.types,
    )
    assert empty.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
