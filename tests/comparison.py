"""Helpers for comparing result tables, ignoring row order and floating-point error."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

TOLERANCE = 1e-9


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return pa.table(connection.sql(sql))


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same column names, types and rows."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns differ: {schemas}"
    assert_rows_equal(actual, collect_rows(expected))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the table contains exactly the expected rows, in any order."""
    actual_rows = sorted(collect_rows(actual), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:20]}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(*pair) for pair in zip(row, expected_row, strict=True)
        ), f"{row} is not {expected_row}"


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so floating-point error cannot reorder distinct keys."""
    exact_values = [
        "" if isinstance(value, float | None) else repr(value) for value in row
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return actual == expected


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute AUC as the fraction of correctly ranked positive-negative pairs, with ties as 0.5."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def run_jobs_concurrently(
    jobs: Mapping[str, Callable[..., DataFrame]], spark: SparkSession, data_dir: str
) -> dict[str, Future]:
    """Run jobs concurrently for speed. Return a future per job name with its result or exception."""
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
            for name, job in jobs.items()
        }
