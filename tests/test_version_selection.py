"""Tests for drug feature selection across multiple exclusion list versions, using synthetic claims."""

import pytest

from rxscreen.models.feature_state import select_drug_measures
from rxscreen.runtime import session_settings, create_local_df
from rxscreen.sources.layouts import CLAIMS
from tests.builders import LARGE_DATA_SETTINGS, make_claim_line, make_source_df


def _make_exclusions_by_version(spark):
    npis_by_version = {1: [*range(1, 16), 1, 1, 0, None], 2: range(16, 31), 3: []}
    return {
        version: create_local_df(spark, zip(npis), "npi long")
        for version, npis in npis_by_version.items()
    }


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_batched_selection_matches_per_version_with_nulls_and_duplicates(
    spark, settings
):
    rows = [
        *(
            make_claim_line(npi, npi, "A", npi + 900 * (npi < 16), None, 5)
            for npi in range(60)
        ),
        *(
            make_claim_line(npi, npi, "", None, npi + 900 * (16 <= npi < 31), -5)
            for npi in range(60)
        ),
        *(make_claim_line(npi, npi, None, npi, npi, npi) for npi in range(60)),
        make_claim_line(None, None, "A", 10**9, 1, 1),
    ]
    claims_df = make_source_df(spark, CLAIMS, rows + rows[::7])
    exclusions = _make_exclusions_by_version(spark)
    with session_settings(spark, settings):
        batched_rows = sorted(select_drug_measures(claims_df, exclusions).collect())
    per_version_rows = sorted(
        (version, *row)
        for version, excluded_df in exclusions.items()
        for row in select_drug_measures(claims_df, excluded_df).collect()
    )
    assert {row.version for row in batched_rows} == {1, 2}
    assert list(map(tuple, batched_rows)) == [
        pytest.approx(row) for row in per_version_rows
    ]


def test_selection_is_empty_for_all_versions_without_claims(spark):
    assert select_drug_measures(
        make_source_df(spark, CLAIMS, []), _make_exclusions_by_version(spark)
    ).isEmpty()
