"""Tests for pairwise-complete correlations against a reference that computes each pair separately."""

import re
from itertools import combinations
from statistics import correlation as pearson

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from rxscreen.operators import correlation
from rxscreen.runtime import session_settings
from tests.builders import get_physical_plan
from tests.comparison import assert_rows_equal


@pytest.fixture
def table():
    rng = np.random.default_rng(3)
    base, npi = rng.normal(size=400), np.arange(400)
    columns = {
        "dense": base,
        "related": np.where(npi % 3 == 0, np.nan, rng.normal(base)),
        "far from zero": 1e6 + rng.integers(100, size=400) / 4,
        "constant": np.full(400, 0.1),
        "constant.where.rare": np.where(npi < 30, 0.7, base),
        "rare": np.where(npi < 30, rng.normal(size=400), np.nan),
        "last two": np.where(npi >= 398, npi, np.nan),
        "absent": np.full(400, np.nan),
    }
    return pd.DataFrame(columns)


def _compute_pairwise_correlations(pdf):
    for a, b in combinations(sorted(pdf.columns), 2):
        pair_pdf = pdf[[a, b]].dropna()
        yield a, b, len(pair_pdf), (
            pearson(pair_pdf[a], pair_pdf[b]) if pair_pdf.nunique().min() > 1 else None
        )


def test_dense_correlations_match_reference_without_python_udfs(spark, table):
    df = spark.createDataFrame(pa.Table.from_pandas(table)).repartition(5)
    actual_df = correlation.correlation_matrix(df, table.columns)
    assert_rows_equal(actual_df, _compute_pairwise_correlations(table))
    assert not re.search("Python|Arrow|Pandas|Window", get_physical_plan(actual_df))


@pytest.mark.parametrize("held_pairs", [5, 1000])
def test_sparse_correlations_match_reference_across_tasks_and_chunks(
    spark, table, as_if_large, monkeypatch, held_pairs
):
    monkeypatch.setattr(correlation, "MAX_HELD_PAIRS", held_pairs)
    monkeypatch.setattr(correlation, "VALUES_PER_CHUNK", 100)
    unpivoted_pdf = (
        table.reset_index(names="npi").melt("npi", var_name="feature").dropna()
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual_df = correlation.cell_correlations(spark.createDataFrame(unpivoted_pdf))
        assert_rows_equal(
            actual_df,
            (pair for pair in _compute_pairwise_correlations(table) if pair[2] >= 2),
        )
