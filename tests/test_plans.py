"""Tests for physical plan properties that determine whether jobs scale to large datasets."""

import re
from collections import Counter

import pytest
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from rxscreen.plans import audits, drugs, evaluation, reports, screening, upkeep
from tests.builders import get_physical_plan

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture
def plans(spark, tiny_data, monkeypatch):
    """Return a job runner that captures the plan of each DataFrame checkpointed, written or returned."""
    captured_plans = []
    checkpoint = ClassicDataFrame.checkpoint
    write = ClassicDataFrame.write.fget

    def capture_plan(df):
        captured_plans.append(get_physical_plan(df))
        return df

    monkeypatch.setattr(
        ClassicDataFrame, "checkpoint", lambda df: checkpoint(capture_plan(df))
    )
    monkeypatch.setattr(
        ClassicDataFrame, "write", property(lambda df: write(capture_plan(df)))
    )

    def run_job(job):
        capture_plan(job(spark, tiny_data))
        return "\n".join(captured_plans)

    return run_job


def _find_claims_scans(plan_text):
    return re.findall(
        r"/claims\.parquet\]\n(?:PushedFilters: (.*)\n)?ReadSchema: (.*)", plan_text
    )


@pytest.mark.parametrize(
    "job",
    [
        evaluation.feature_drift,
        drugs.drug_feature_correlations,
        audits.fuzzy_payment_link,
        audits.recipient_identity_groups,
        reports.peer_cost_outliers,
    ],
)
def test_job_avoids_cross_joins_row_udfs_and_forced_broadcasts(plans, job, as_if_large):
    plan_text = plans(job)
    assert not [
        name for name in (*SLOW_OPERATORS, "BroadcastExchange") if name in plan_text
    ]


def test_global_ordering_broadcasts_only_partition_offsets(plans, as_if_large):
    plan_text = plans(evaluation.cost_baseline_roc)
    broadcast_columns = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: \[(\w+)", plan_text
    )
    assert set(broadcast_columns) == {"_slice"}
    assert not [name for name in SLOW_OPERATORS if name in plan_text]


def test_drug_ttest_pushes_down_filters_and_prunes_columns(plans):
    [(filters, columns)] = _find_claims_scans(plans(drugs.drug_ttest))
    assert "IsNotNull(npi)" in filters and "IsNotNull(drug_name)" in filters
    assert "nppes" not in columns and "generic_name" not in columns


def test_retraining_rescans_sources_only_for_version_specific_data(plans):
    scans = Counter(
        re.findall(r"/(\w+)\.parquet\]", plans(upkeep.retrain_and_promote_model))
    )
    # Both model versions share profiles, drug t-tests and drug cells; payment totals are per version.
    assert (scans["claims"], scans["payments"]) == (3, 2)
    assert (scans["new_claims"], scans["new_payments"]) == (3, 1)


def test_screening_scans_claims_three_times_and_limits_queues_before_shuffle(plans):
    plan_text = plans(screening.review_queue_by_state)
    assert len(_find_claims_scans(plan_text)) == 3
    assert re.search(r"row_number\(\), 10, Partial", plan_text)
