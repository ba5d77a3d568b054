"""Tests for the per-drug t-tests and their two-sided p-values."""

import math

import pytest
from pyspark.sql import functions as F

from rxscreen.functions.distributions import (
    NORMAL_APPROXIMATION_DF,
    student_two_sided_p,
)
from rxscreen.operators.drug_selection import drug_ttest, significant_drug_measures
from rxscreen.runtime import create_local_df
from rxscreen.sources.layouts import CLAIMS
from tests.builders import make_claim_line, make_source_df
from tests.comparison import assert_rows_equal

# Drug name -> (class 0 costs, class 1 costs).
COST_SAMPLES_BY_CASE = {
    "apart": ([1, 2, 3, None], [4, 5, 6]),
    "alike": ([1, 2, 3], [3, 2, 1]),
    "too few": ([1, 2, 3], [4, 5, None]),
    "one class": ([1, 2, 3], []),
    "all equal": ([0.1] * 3, [0.1] * 7),
    "two constants": ([0.1] * 3, [0.07] * 7),
    None: ([1, 2, 3], [4, 5, 6]),
}


@pytest.fixture
def tests(spark):
    rows = [
        make_claim_line(0, label, drug, cost)
        for drug, costs_by_class in COST_SAMPLES_BY_CASE.items()
        for label, costs in enumerate(costs_by_class)
        for cost in costs
    ]
    claims_df = make_source_df(spark, CLAIMS, rows).withColumnRenamed("npi", "is_fraud")
    return drug_ttest(claims_df.repartition(5))


def test_computes_t_statistic_and_p_value(tests):
    assert_rows_equal(
        tests.select("drug_name", "n0", "n1", "df", "t", "p"),
        [
            ("apart", 3, 3, 4, -3 * math.sqrt(1.5), 0.021311641128757),
            ("alike", 3, 3, 4, 0.0, 1.0),
            ("all equal", 3, 7, 8, None, None),
            ("two constants", 3, 7, 8, None, 0.0),
        ],
    )


def test_selects_significant_features_in_either_direction(tests):
    assert_rows_equal(
        significant_drug_measures(tests).select("feature", "higher_in_fraud"),
        [("apart_total_drug_cost", True), ("two constants_total_drug_cost", False)],
    )


def _compute_p_values(spark, cases):
    cases_df = create_local_df(spark, cases, "t double, df long")
    return [
        p
        for (p,) in cases_df.select(
            student_two_sided_p(F.col("t"), F.col("df"))
        ).collect()
    ]


def test_p_value_matches_closed_forms(spark):
    closed_forms = {
        1: lambda t: 1 - 2 * math.atan(abs(t)) / math.pi,
        2: lambda t: 1 - abs(t) / math.sqrt(2 + t * t),
        10**13: lambda t: math.erfc(abs(t) / math.sqrt(2)),
    }
    cases = [
        (t, dof) for t in (0.0, 1e-9, -0.5, 1.0, 1.96, -40.0) for dof in closed_forms
    ]
    expected = [closed_forms[dof](t) for t, dof in cases]
    assert _compute_p_values(spark, cases) == pytest.approx(expected, abs=1e-12)


def test_p_value_is_continuous_at_normal_approximation_threshold(spark):
    cases = [(1.96, NORMAL_APPROXIMATION_DF - 1), (1.96, NORMAL_APPROXIMATION_DF)]
    exact_p, approx_p = _compute_p_values(spark, cases)
    assert exact_p == pytest.approx(approx_p, abs=1e-10)
