"""Pearson correlations between many columns, using pairwise-complete observations."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxscreen.functions.keys import quoted
from rxscreen.operators.evaluation import global_row_number
from rxscreen.operators.joins import Lookup, join_lookup
from rxscreen.operators.prepare import cast_columns
from rxscreen.runtime import materialize, create_local_df

# Per-task memory limits: the number of values aggregated at a time, and the number of column
# pairs whose moments are buffered before a flush.
VALUES_PER_CHUNK = 1_000_000
MAX_HELD_PAIRS = 2_000_000

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``col_a``, ``col_b``, ``n`` and ``r`` for every column pair, even without overlap."""
    names = sorted(columns)
    column_pairs = [
        (a, b, names[a], names[b]) for a, b in combinations(range(len(names)), 2)
    ]
    values_expr = (
        f"array({', '.join(f'DOUBLE({quoted(name)})' for name in names)}) AS values"
    )
    indexes_expr = f"inline(array({', '.join(f'({a}, {b})' for a, b, *_ in column_pairs)})) AS (a, b)"
    paired = df.selectExpr(values_expr).selectExpr("values", indexes_expr)
    paired = paired.selectExpr("a", "b", "values[a] AS x", "values[b] AS y").dropna()
    # Detect constant columns by min/max, since merging partial sums gives them a tiny variance.
    moments = paired.groupBy("a", "b").agg(
        F.expr("count(*) AS n"),
        F.expr("IF(min(x) < max(x), regr_sxx(y, x), 0) AS sxx"),
        F.expr("IF(min(y) < max(y), regr_syy(y, x), 0) AS syy"),
        F.expr("regr_sxy(y, x) AS sxy"),
    )
    pairs_df = create_local_df(
        df.sparkSession, column_pairs, "a int, b int, col_a string, col_b string"
    )
    return _with_pearson_r(pairs_df.join(moments, ["a", "b"], "left").fillna(0, ["n"]))


def cell_correlations(cells: DataFrame) -> DataFrame:
    """Like :func:`correlation_matrix`, for long-format ``npi``, ``feature`` and ``value`` rows.

    Only feature pairs shared by at least two providers are returned. Value pairs are never
    exploded into rows. Each task pre-aggregates its providers to one row per feature, holding
    the centred moments with all co-occurring features, and only those rows are shuffled.
    """
    cells = materialize(cells)
    index = global_row_number("feature").cast("long").alias("index")
    index_lookup = Lookup.of(
        materialize(cells.select("feature").distinct().select("feature", index))
    )
    entries = F.expr("sort_array(collect_list(struct(index, value))) AS entries")
    provider_rows = (
        join_lookup(cells, index_lookup, ["feature"], "inner")
        .groupBy("npi")
        .agg(entries)
    )
    partials = provider_rows.select("entries").mapInArrow(
        _compute_partition_moments, "a long, moments binary"
    )
    schema = ", ".join(["a long", *(f"{name} double" for name in _Moments._fields)])
    merged = (
        partials.groupBy("a")
        .applyInArrow(_merge_partition_moments, schema)
        .filter("n >= 2")
    )
    merged = cast_columns(merged, {"b": "long", "n": "long"})
    for side in "ab":
        name_lookup = index_lookup._replace(
            rows=index_lookup.rows.toDF(f"col_{side}", side)
        )
        merged = join_lookup(merged, name_lookup, [side], unique_facts=True)
    return _with_pearson_r(merged)


def _with_pearson_r(moments: DataFrame) -> DataFrame:
    r = "CASE WHEN sxx > 0 AND syy > 0 THEN greatest(-1D, least(1D, sxy / sqrt(sxx * syy))) END"
    return moments.selectExpr("col_a", "col_b", "n", f"{r} AS r")


class _Moments(NamedTuple):
    """Co-moments of one column with others. Each field has one element per paired column ``b``."""

    b: np.ndarray
    n: np.ndarray
    mean_x: np.ndarray
    mean_y: np.ndarray
    sxx: np.ndarray
    syy: np.ndarray
    sxy: np.ndarray


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer: dict[int, _Moments] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        if buffer:
            serialized = [
                np.column_stack(moments).tobytes() for moments in buffer.values()
            ]
            yield pa.record_batch({"a": list(buffer), "moments": serialized})
            buffer.clear()

    for chunk in _iter_chunks(batches):
        for a, moments in _compute_chunk_moments(chunk):
            if a in buffer:
                moments = _merge_moments(
                    _Moments(*map(np.concatenate, zip(buffer[a], moments)))
                )
            buffer[a] = moments
        if sum(len(moments.b) for moments in buffer.values()) >= MAX_HELD_PAIRS:
            yield from flush()
    yield from flush()


def _merge_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge one feature's partial moments from all partitions, a batch at a time."""
    merged = np.zeros((0, len(_Moments._fields)))
    for batch in batches:
        partials = np.frombuffer(b"".join(batch["moments"].to_pylist()))
        b, *stats = np.vstack([merged, partials.reshape(-1, merged.shape[1])]).T
        merged = np.column_stack(_merge_moments(_Moments(b.astype(np.int64), *stats)))
    columns = dict(zip(_Moments._fields, merged.T))
    yield pa.record_batch({"a": np.full(len(merged), batch["a"][0].as_py()), **columns})


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.ListArray]:
    chunk, n_values = [], 0
    for batch in batches:
        chunk.append(batch.column("entries"))
        n_values += len(chunk[-1].values)
        if n_values >= VALUES_PER_CHUNK:
            yield pa.concat_arrays(chunk)
            chunk, n_values = [], 0
    if n_values:
        yield pa.concat_arrays(chunk)


def _compute_chunk_moments(rows: pa.ListArray) -> Iterator[tuple[int, _Moments]]:
    """Yield each column's moments with every higher-indexed column that co-occurs in a row."""
    entries = rows.flatten()
    columns = entries.field("index").to_numpy()
    values = entries.field("value").to_numpy()
    lengths = rows.value_lengths().to_numpy()
    row_end = np.repeat(np.cumsum(lengths), lengths)
    sort_order = np.argsort(columns, kind="stable")

    for x_idx in np.split(sort_order, np.flatnonzero(np.diff(columns[sort_order])) + 1):
        n_pairs = row_end[x_idx] - x_idx - 1
        if n_pairs.any():
            offsets = np.cumsum(n_pairs) - n_pairs
            y_idx = np.repeat(x_idx + 1 - offsets, n_pairs) + np.arange(n_pairs.sum())
            x = np.repeat(values[x_idx], n_pairs)
            zeros = np.zeros(len(y_idx))
            row_moments = _Moments(
                columns[y_idx], zeros + 1, x, values[y_idx], zeros, zeros, zeros
            )
            yield columns[x_idx[0]], _merge_moments(row_moments)


def _merge_moments(partials: _Moments) -> _Moments:
    """Merge the partial moments that have the same paired column ``b``."""
    is_present = np.bincount(partials.b) > 0
    group_ids = (np.cumsum(is_present) - 1)[partials.b]
    n = np.bincount(group_ids, partials.n)

    def centre(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Shift by one of the group's own values so a constant group has exactly zero deviation.
        reference = np.empty(len(n))
        reference[group_ids] = values
        shifted = values - reference[group_ids]
        offset = np.bincount(group_ids, partials.n * shifted) / n
        return reference + offset, shifted - offset[group_ids]

    (mean_x, dx), (mean_y, dy) = centre(partials.mean_x), centre(partials.mean_y)
    return _Moments(
        np.flatnonzero(is_present),
        n.astype(np.int64),
        mean_x,
        mean_y,
        np.bincount(group_ids, partials.sxx + partials.n * dx * dx),
        np.bincount(group_ids, partials.syy + partials.n * dy * dy),
        np.bincount(group_ids, partials.sxy + partials.n * dx * dy),
    )
