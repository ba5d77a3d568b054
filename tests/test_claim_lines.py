"""Test line-level claim features. All rows are synthetic."""

import math
import re

from rxscreen.models.claim_model import compute_drug_baselines, build_line_features
from rxscreen.runtime import create_local_df
from rxscreen.sources.layouts import CLAIMS
from tests.builders import make_claim_line, get_physical_plan, make_source_df
from tests.comparison import assert_rows_equal


def test_provider_join_does_not_shuffle_drug_baselines(spark, as_if_large):
    lines = [
        make_claim_line(1, 7, "A", claims=9),
        make_claim_line(2, 8, "A", claims=99),
        make_claim_line(3, None, "A", claims=999),
    ]
    claims = make_source_df(
        spark, CLAIMS, [*lines, make_claim_line(4, 7, None, claims=5)]
    )
    providers = create_local_df(spark, [(7, 1.5)], "npi long, provider_risk double")
    features = build_line_features(claims, compute_drug_baselines(claims), providers)

    npi_exchange_pattern = (
        r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\(npi"
    )
    shuffled_columns = " ".join(
        re.findall(npi_exchange_pattern, get_physical_plan(features))
    )
    assert "line_no" in shuffled_columns and "_deviation" not in shuffled_columns
    z = math.asinh(1)
    expected = [(1, 1.5, -z), (2, 0.0, 0.0), (3, 0.0, z), (4, 1.5, 0.0)]
    assert_rows_equal(
        features.select("line_no", "provider_risk", "claim_count_z"), expected
    )
