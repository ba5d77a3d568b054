"""Tests for distributed running totals, row numbers and quantiles against plain windows and NumPy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rxscreen.operators.ordering import (
    add_row_numbers,
    rank_descending,
    add_running_totals,
)
from rxscreen.operators.quantiles import (
    MIN_BRACKETED_GROUP,
    describe_features,
    exact_quantiles,
)
from rxscreen.plans.drugs import approx_drug_prescribers, approx_drug_quartiles
from rxscreen.runtime import create_local_df
from rxscreen.sources.layouts import CLAIMS, NEW_CLAIMS
from tests.builders import make_claim_line, write_source
from tests.comparison import assert_rows_equal, assert_tables_equal

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half of the rows share one group and value."""
    return spark.range(3000).selectExpr(
        "id",
        "IF(id % 2 = 0, 0, id % 7) AS g",
        "IF(id % 2 = 0, 5, pmod(hash(id), 500)) AS value",
    )


@pytest.mark.parametrize("by", [[], ["g"]])
def test_running_totals(rows, by):
    window = Window.partitionBy(*by)
    expected = rows.select(
        "*",
        F.sum("value").over(window.orderBy(F.desc("id"))).alias("value_running"),
        F.sum("value").over(window).alias("value_total"),
    )
    assert_tables_equal(
        add_running_totals(rows, [F.desc("id")], ["value"], by), expected
    )


def test_row_numbers(rows):
    order = [F.desc("value"), "id"]
    expected = rows.select(
        "id", F.row_number().over(Window.orderBy(*order)), F.lit(3000)
    )
    assert_rows_equal(
        add_row_numbers(rows, order).select("id", "position", "n_rows"),
        expected.collect(),
    )


def test_equal_values_share_a_rank(rows):
    expected = rows.select("id", F.rank().over(Window.orderBy(F.desc("value"))))
    assert_rows_equal(
        rank_descending(rows, "value", "rank").select("id", "rank"), expected.collect()
    )


def test_exact_quantiles_across_group_sizes_and_distributions(spark):
    rng = np.random.default_rng(1)
    groups = {
        "single": [4.0],
        "pair": [-1.0, 2.0],
        "just ranked": rng.normal(size=MIN_BRACKETED_GROUP - 1),
        "just bracketed": rng.normal(size=MIN_BRACKETED_GROUP),
        "long tail": rng.lognormal(sigma=3, size=60_000),
        "few values": rng.integers(3, size=5000),
        "gap at the median": [0.0] * 2000 + [10.0] * 2000,
    }
    table = pa.table(
        {
            "g": [name for name, values in groups.items() for _ in values],
            "x": np.concatenate(list(groups.values())),
        }
    )
    probabilities = {
        "low": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "beside": 0.503,
        "high": 1.0,
    }
    assert_rows_equal(
        exact_quantiles(
            spark.createDataFrame(table).repartition(6), ["g"], "x", probabilities
        ),
        [
            (g, len(x), *np.quantile(x, list(probabilities.values())).tolist())
            for g, x in groups.items()
        ],
    )


def test_describe_features_interpolates_quartiles(spark):
    cells = create_local_df(
        spark, zip("aaaab", [1.0, 2, 3, 4, 9]), "feature string, value double"
    )
    assert_rows_equal(
        describe_features(cells),
        [
            ("a", 4, 2.5, (5 / 3) ** 0.5, 1.0, 1.75, 2.5, 3.25, 4.0),
            ("b", 1, 9.0, None, *[9.0] * 5),
        ],
    )


def test_approx_quartiles_are_within_rank_error_tolerance(spark, tmp_path):
    sizes = {"rare": 3, "common": 40_000}
    permute = np.random.default_rng(2).permutation
    claims = [
        make_claim_line(0, None, drug, days=1 + int(i))
        for drug in sizes
        for i in permute(sizes[drug])
    ]
    write_source(tmp_path / "claims.parquet", CLAIMS, claims)

    actual = approx_drug_quartiles(spark, str(tmp_path)).collect()
    assert {row.drug_name: row.n for row in actual} == sizes
    for row in actual:
        assert (row.min, row.max) == (1, row.n)
        for percentile in (25, 50, 75, 99):
            assert (
                abs(row[f"q{percentile}"] - row.n * percentile / 100)
                <= 0.002 * row.n + 1
            )


def test_approx_prescriber_counts_are_within_tolerance_and_ignore_order_and_duplicates(
    spark, tmp_path
):
    base_claims = [make_claim_line(0, npi, "common") for npi in range(30_000)] + [
        make_claim_line(0, None, "unnamed")
    ]
    new_claims = [
        make_claim_line(0, npi, "common") for npi in range(20_000, 45_000)
    ] + [make_claim_line(0, 0, "novel")]
    for name, transform in (
        ("once", lambda rows: rows),
        ("twice", lambda rows: rows[::-1] * 2),
    ):
        write_source(tmp_path / name / "claims.parquet", CLAIMS, transform(base_claims))
        write_source(
            tmp_path / name / "new_claims.parquet", NEW_CLAIMS, transform(new_claims)
        )

    common, novel = sorted(
        approx_drug_prescribers(spark, str(tmp_path / "once")).collect()
    )
    assert common[1:] == pytest.approx((30_000, 25_000, 45_000), rel=0.05)
    assert novel == ("novel", 0, 1, 1)
    assert_rows_equal(
        approx_drug_prescribers(spark, str(tmp_path / "twice")), [common, novel]
    )
