"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextvars import copy_context

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxscreen.functions.keys import quoted, unique_column_name
from rxscreen.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    run_lengths,
)
from rxscreen.llm.texts import SLICE_BYTES, iter_text_slices
from rxscreen.runtime import materialize, scratch_scope, session_settings

# Makes Spark delete a step's shuffle files as soon as its result is materialized.
EARLY_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

CELLS_PER_BLOCK = 1024


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD in a text column."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, overwriting any column of the same name."""
    temp_col = unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, which may select rows and modify ``text``, preserving all other columns.

    The other columns are packed into a struct so that output columns cannot overwrite them.
    """
    row_struct = F.struct(*map(quoted, docs.columns))
    transformed_df = transform(
        docs.select("doc_id", "text", row_struct.dropFields("text").alias("_row"))
    )
    return transformed_df.select(
        *(c if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns)
    )


def add_text_columns(
    docs: DataFrame,
    compute: Callable[[pa.Array], pa.StructArray],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``compute`` derives from slices of ``text``, without a shuffle."""

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                compute(texts[row_slice])
                for row_slice in iter_text_slices(texts, max_bytes)
            )
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Catalyst does not inline it into a later filter and run it twice.
    compute_udf = F.arrow_udf(
        compute_batches, StructType.fromDDL(schema)
    ).asNondeterministic()
    return expand_struct(docs, compute_udf(sanitize_text()))


def join_on_doc_id(docs: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` to a table with at most a few rows per ``doc_id``, preserving column order.

    ``other_df`` grows with the corpus, so it is never broadcast. A shuffle hash join avoids
    sorting the texts.
    """
    joined_df = docs.join(other_df.hint("shuffle_hash"), "doc_id", how)
    added_columns = [name for name in joined_df.columns if name not in docs.columns]
    return joined_df.select(*map(quoted, docs.columns + added_columns))


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete its intermediate tables and shuffle files."""
    outer_context = copy_context()
    with scratch_scope(), session_settings(spark, EARLY_SHUFFLE_CLEANUP_CONF):
        return outer_context.run(materialize, build_df())


def estimate_block_count(df: DataFrame, size: Column | str, block_size: int) -> int:
    """Estimate how many blocks of ``block_size`` hold the total ``size`` of all rows, at least one."""
    return (df.agg(F.sum(size)).first()[0] or 0) // block_size + 1


def pack_by_bucket(entries: pa.StructArray, buckets: np.ndarray) -> pa.Table:
    """Pack ``entries`` into one row per ``bucket``, as they are too small to shuffle individually."""
    order = np.argsort(buckets)
    is_run_start = run_start_mask(buckets[order])
    packed = to_list_array(
        entries.take(order), lengths_to_offsets(run_lengths(is_run_start))
    )
    return pa.table(
        {"bucket": buckets[order][is_run_start].astype(np.int64), "entries": packed}
    )


def unpack_entries(table: pa.Table) -> pa.StructArray:
    """Flatten rows produced by :func:`pack_by_bucket` into a single array of entries."""
    return table["entries"].combine_chunks().flatten()


def sum_over_partitions(
    df: DataFrame,
    summarize: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    n_cells: int,
) -> np.ndarray:
    """Return the element-wise sum of the ``n_cells``-element arrays ``summarize`` computes per partition.

    The arrays are shuffled as float32 and summed block by block on the executors, so the driver
    collects only one array regardless of the number of tasks.
    """

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = summarize(batches).astype(np.float32).ravel()
        if cells.any():
            starts = range(0, n_cells, CELLS_PER_BLOCK)
            blocks = [
                cells[start : start + CELLS_PER_BLOCK].tobytes() for start in starts
            ]
            yield pa.record_batch({"start": starts, "cells": blocks})

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for start, block in zip(*batch.to_pydict().values()):
                sums[start] = sums.get(start, 0) + np.frombuffer(
                    block, np.float32
                ).astype(float)
        if sums:
            blocks = [cells.tobytes() for cells in sums.values()]
            yield pa.record_batch({"start": list(sums), "cells": blocks})

    schema = "start long, cells binary"
    summed_df = (
        df.mapInArrow(emit_blocks, schema)
        .repartition("start")
        .mapInArrow(sum_blocks, schema)
    )
    total = np.zeros(n_cells)
    for start, block in summed_df.collect():
        total[start : start + CELLS_PER_BLOCK] = np.frombuffer(block)
    return total
