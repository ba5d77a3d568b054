"""Resample corpus sources to target mixture weights using capped water-filling."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxscreen.functions.keys import unique_column_name
from rxscreen.llm.arrays import to_struct_array
from rxscreen.llm.frames import (
    add_text_columns,
    join_on_doc_id,
    materialize_and_clean_up,
)
from rxscreen.llm.texts import TextBuffer, WordSpans
from rxscreen.operators.joins import Lookup, join_lookup
from rxscreen.operators.ordering import add_row_numbers, add_running_totals
from rxscreen.runtime import materialize

WEIGHT_CYCLE = (3, 1, 2)
TOTAL_EPOCHS = 1.5
MAX_EPOCHS = 2


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    numbered = add_row_numbers(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    cycle_index = ((F.col("position") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", F.get(F.lit(list(map(float, cycle))), cycle_index).alias("weight")
    )


def allocate_capped_budget(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` column with each source's capped share of ``budget``, by ``weight``.

    The cap is ``max_epochs`` times ``source_size``. Any excess is redistributed to uncapped sources
    by weight until none exceeds its cap. If all are capped, the remaining budget is unallocated.
    Each iteration is a single aggregation, so this scales to any number of sources.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    budget_per_weight = 0.0
    while True:
        is_capped = cap <= weight * budget_per_weight
        agg_exprs = F.sum(F.when(is_capped, cap).otherwise(0)), F.sum(
            F.when(~is_capped, weight)
        )
        capped_total, uncapped_weight = sources.agg(*agg_exprs).first()
        if (
            not uncapped_weight
            or (budget - capped_total) / uncapped_weight <= budget_per_weight
        ):
            return sources.withColumn(
                "target", F.least(cap, weight * budget_per_weight)
            )
        budget_per_weight = (budget - capped_total) / uncapped_weight


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_epochs: float = TOTAL_EPOCHS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count in a mix of ``total_epochs`` times the corpus word count.

    ``weights`` has ``source`` and ``weight``. Null is treated as a regular source; sources without
    a positive weight get no copies. Every document gets one copy per full epoch of its source. For
    the fractional epoch, documents are ordered by a seeded hash and get one extra copy until the
    target is reached. Texts are never truncated, so a source misses its target by at most half a
    document.

    Returns one row per ``doc_id``, with ``source``, ``size`` in words, ``source_size``, the
    source's ``target``, ``n_copies`` and ``taken`` (total words across copies). Rows that share an
    id are planned together and their sizes are summed; rows with a null id are excluded. A null or
    empty text has size 0. The plan depends on the seed and the rows, but not on their partitioning.
    See :mod:`rxscreen.llm` for the handling of long texts, empty tables and extra columns.
    """

    def count_words(texts: pa.Array) -> pa.StructArray:
        return to_struct_array(size=np.diff(WordSpans.of(TextBuffer.of(texts)).offsets))

    def build_plan() -> DataFrame:
        docs_with_id = docs.dropna(subset="doc_id").select("doc_id", "source", "text")
        sizes = add_text_columns(docs_with_id, count_words, "size long").groupBy(
            "doc_id", "source"
        )
        # The source can be null, so JSON-encode it to get a null-safe join key.
        join_key = F.to_json(F.array(F.col("source").cast("string"))).alias("key")
        sizes = materialize(
            sizes.agg(F.sum("size").alias("size")).select("*", join_key)
        )

        max_weight = F.max("weight").cast("double").alias("weight")
        positive_weights = (
            weights.filter("weight > 0").groupBy(join_key).agg(max_weight)
        )
        sources = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
        sources = materialize(
            sources.join(positive_weights, "key", "left").fillna(0, "weight")
        )
        budget = total_epochs * (sources.agg(F.sum("source_size")).first()[0] or 0)
        targets = Lookup.of(allocate_capped_budget(sources, budget, max_epochs))

        sort_keys = [F.xxhash64("doc_id", F.lit(seed)), "doc_id"]
        with_targets = join_lookup(
            add_running_totals(sizes, sort_keys, ["size"], by=["key"]),
            targets,
            ["key"],
            costly_facts=True,
        )
        full_epochs = F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
        remaining_words = F.col("target") - full_epochs * F.col("source_size")
        has_extra_copy = F.col("size_running") - F.col("size") / 2 < remaining_words
        n_copies = (
            (full_epochs + has_extra_copy.cast("int")).cast("int").alias("n_copies")
        )
        return with_targets.select(
            "doc_id", "source", "size", "source_size", "target", n_copies
        )

    plan = materialize_and_clean_up(docs.sparkSession, build_plan)
    return plan.withColumn("taken", F.col("size") * F.col("n_copies"))


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row ``n_copies`` times per the plan, adding a zero-based ``epoch`` column."""
    count_col = unique_column_name(docs, "_n_copies")
    copy_counts = plan.filter("n_copies > 0").select(
        "doc_id", F.col("n_copies").alias(count_col)
    )
    joined = join_on_doc_id(docs, copy_counts, "inner")
    return joined.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))
    ).drop(count_col)
