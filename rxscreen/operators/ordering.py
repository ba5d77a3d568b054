"""Distributed running totals and row numbers for data too large to sort in a single task.

Spark processes each window partition in one task, so an unpartitioned window moves the whole
table into one. These operators instead range-partition the data into evenly sized slices, compute
within each slice, and add an offset for the preceding slices. The slices are materialized, so
both passes see the same partition boundaries even if executors are lost in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxscreen.functions.keys import quoted
from rxscreen.operators.joins import Lookup, join_lookup
from rxscreen.runtime import checkpoint, materialize

SLICE_COL = "_slice"


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    count_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<col>_running`` and ``<col>_total`` for each count column, within each ``by`` group.

    The running total includes the current row. ``order_by`` must be unique within a group, which
    callers ensure by aggregating ties first. The ``by`` and count columns must be non-null.
    """
    range_keys = [*by, *order_by]
    sliced = checkpoint(
        df.repartitionByRange(*range_keys).withColumn(SLICE_COL, F.spark_partition_id())
    )
    slice_totals = sliced.groupBy(SLICE_COL, *by).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    offsets = _with_slice_offsets(slice_totals, count_cols, by).drop(*count_cols)
    running_window = Window.partitionBy(SLICE_COL, *by).orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Assign one slice per task; hash partitioning would give some tasks several and others none.
    repartitioned = sliced.repartitionById(
        max(sliced.rdd.getNumPartitions(), 1), SLICE_COL
    )
    with_slice_sums = repartitioned.withColumns(
        {f"{n}_within": F.sum(n).over(running_window) for n in count_cols}
    )
    return _join_offsets(with_slice_sums, offsets, by).selectExpr(
        *map(quoted, df.columns),
        *(f"{name}_before + {name}_within AS {name}_running" for name in count_cols),
        *(f"{name}_total" for name in count_cols),
    )


def add_row_numbers(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add the 1-based row number ``position`` in the given order, and the row count ``n_rows``.

    ``order_by`` must end in a unique column, which also keeps ties from skewing the partitions.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sliced = materialize(
        ordered.withColumns(
            {SLICE_COL: F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    slice_totals = sliced.groupBy(SLICE_COL).agg(
        F.count("*").alias("n"), F.min("_id").alias("first_id")
    )
    offsets = _with_slice_offsets(slice_totals, ["n"], by=()).selectExpr(
        SLICE_COL, "n_before - first_id + 1 AS _shift", "n_total AS n_rows"
    )
    return _join_offsets(sliced, offsets, by=()).select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias("position"), "n_rows"
    )


def rank_descending(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add the descending rank of a non-null ``value_col``: 1 plus the number of larger values.

    ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    value_counts = df.groupBy(value_col).agg(F.count("*").alias("n"))
    ranks = add_running_totals(value_counts, [F.desc(value_col)], ["n"]).select(
        value_col, (F.col("n_running") - F.col("n") + 1).alias(output_col)
    )
    return join_lookup(df, ranks, [value_col], "inner")


def _with_slice_offsets(
    slice_totals: DataFrame, count_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add each count's sum over preceding and over all slices. Expects one row per group and slice."""
    slice_window = Window.partitionBy(*by).orderBy(SLICE_COL)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return slice_totals.select(
        "*",
        *(
            F.coalesce(F.sum(n).over(preceding_window), F.lit(0)).alias(f"{n}_before")
            for n in count_cols
        ),
        *(F.sum(n).over(full_window).alias(f"{n}_total") for n in count_cols),
    )


def _join_offsets(
    sliced: DataFrame, offsets: DataFrame, by: Sequence[str]
) -> DataFrame:
    # Without groups there is only one offset per shuffle partition, so broadcasting is always safe.
    offset_lookup = Lookup.of(offsets) if by else Lookup(offsets, fits=True)
    return join_lookup(sliced, offset_lookup, [SLICE_COL, *by], unique_facts=True)
