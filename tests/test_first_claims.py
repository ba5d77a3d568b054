"""Tests for selecting the first claim line per provider and drug, and its shuffle cost, on synthetic data."""

from decimal import Decimal

import pytest

from rxscreen.columns import MEASURES
from rxscreen.operators.drug_features import first_claim_per_drug
from rxscreen.runtime import session_settings
from rxscreen.sources.layouts import CLAIMS
from tests.builders import make_claim_line, get_physical_plan, make_source_df
from tests.comparison import assert_rows_equal, assert_tables_equal

MEASURES_WITH_GENERIC_NAME = ["generic_name", *MEASURES]


def _make_claim_lines_df(spark, npi_expr, drug_expr):
    return spark.range(0, 40_000, 1, 2).selectExpr(
        "id AS line_no",
        f"{npi_expr} AS npi",
        f"md5(STRING({drug_expr})) AS drug_name",
        f"sha1(STRING({drug_expr})) AS generic_name",
        *(f"pmod(xxhash64(id, '{name}'), 1000) AS {name}" for name in MEASURES),
    )


def _get_shuffle_metric(claims_df, value_cols, metric):
    """Run first_claim_per_drug and return the given metric from its only shuffle exchange."""
    with session_settings(
        claims_df.sparkSession, {"spark.sql.adaptive.enabled": "false"}
    ):
        node = (
            first_claim_per_drug(claims_df, value_cols)
            ._jdf.queryExecution()
            .executedPlan()
        )
        node.execute().count()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    return node.metrics().apply(metric).value()


def test_generic_name_does_not_increase_shuffle_size(spark):
    claims_df = _make_claim_lines_df(spark, "id DIV 10", "pmod(xxhash64(id), 200)")
    numeric_only_bytes = _get_shuffle_metric(claims_df, MEASURES, "shuffleBytesWritten")
    assert (
        _get_shuffle_metric(
            claims_df, MEASURES_WITH_GENERIC_NAME, "shuffleBytesWritten"
        )
        < numeric_only_bytes
    )


@pytest.mark.parametrize("values", [MEASURES, MEASURES_WITH_GENERIC_NAME])
def test_hot_key_shuffles_one_row_per_task(spark, values):
    assert (
        _get_shuffle_metric(
            _make_claim_lines_df(spark, "id % 2", "id % 2"),
            values,
            "shuffleRecordsWritten",
        )
        == 4
    )


def test_numeric_only_plan_has_no_sort(spark):
    assert "Sort" not in get_physical_plan(
        first_claim_per_drug(_make_claim_lines_df(spark, "id", "id"))
    )


def test_handles_nulls_duplicates_and_drug_name_variants(spark, as_if_large):
    duplicate_row = make_claim_line(4, 1, "a", 4, 4, 4, generic_name="")
    rows = [
        make_claim_line(2, 1, "A", 1, 1, 1, generic_name="EARLY IN THE ALPHABET"),
        make_claim_line(1, 1, "A", None, 9, None, generic_name="LATE IN THE ALPHABET"),
        make_claim_line(None, 1, "A", 0, 0, 0),
        make_claim_line(3, 1, "A ", -3, 3, 3),
        make_claim_line(9, 1, "A ", 9, 9, 9, generic_name="G"),
        duplicate_row,
        duplicate_row,
        make_claim_line(5, None, "A", 5, 5, 5),
        make_claim_line(6, 1, None, 6, 6, 6),
        make_claim_line(None, 2, "", 7, 7, 7, generic_name="G"),
    ]
    claims_df = make_source_df(spark, CLAIMS, rows).repartition(3)
    first_claims_df = first_claim_per_drug(claims_df, MEASURES_WITH_GENERIC_NAME)
    assert_rows_equal(
        first_claims_df,
        [
            (1, "A", 1, "LATE IN THE ALPHABET", None, 9, None, 2),
            (1, "A ", 3, None, Decimal("-3.00"), 3, 3, 1),
            (1, "a", 4, "", Decimal("4.00"), 4, 4, 1),
            (2, "", None, None, None, None, None, 0),
        ],
    )
    assert_tables_equal(
        first_claims_df.drop("generic_name"), first_claim_per_drug(claims_df)
    )
    assert_tables_equal(
        first_claim_per_drug(
            make_source_df(spark, CLAIMS, []), MEASURES_WITH_GENERIC_NAME
        ),
        first_claims_df.limit(0),
    )
