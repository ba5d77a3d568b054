"""Exact substring deduplication across a corpus, using prefix-free parsing.

A *window* is a substring of length ``min_bytes``. Every window is treated as a duplicate until
these steps show that it is unique:

1. Parse the corpus into phrases and count them. A window containing a phrase that occurs once is
   unique, so only the repetitive regions between such phrases need a suffix array.
2. Split those regions into segments wherever the *anchor* (a window's minimum rolling hash)
   changes. Identical windows share an anchor, so segments are partitioned into blocks by anchor.
   Identical segments are deduplicated and counted first.
3. In each block, combine the suffix arrays of the dictionary and the parse to sort the windows so
   that identical ones are adjacent, then compare adjacent windows byte by byte.
4. Salt skewed anchors, such as those at the edge of a passage shared by millions of documents,
   across multiple blocks. Then compare 128-bit digests of their distinct windows across blocks.

Because these steps identify the unique windows, nothing is ever joined back to the occurrences of
a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxscreen.llm.arrays import (
    to_struct_array,
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    run_start_mask,
    run_lengths,
)
from rxscreen.llm.frames import (
    estimate_block_count,
    join_on_doc_id,
    pack_by_bucket,
    materialize_and_clean_up,
    unpack_entries,
)
from rxscreen.llm.prefix_free import (
    TRIGGER_BYTES,
    Phrases,
    rolling_hashes,
    suffix_order,
)
from rxscreen.llm.texts import TextBuffer, split_batches
from rxscreen.operators.joins import join_lookup
from rxscreen.runtime import materialize

MIN_REPEAT_BYTES = 400
BLOCK_BYTES = 1 << 16
# The anchor never changes in periodic text, so segments are also capped at this many windows.
SEGMENT_WINDOWS = 4096

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Matches may overlap or be in the same document, but never cross document boundaries. All
    occurrences are removed, including the first. Adds these columns:

    - ``removed``: the maximal removed spans, as ``start`` and ``end`` UTF-8 byte offsets
    - ``kept_bytes``: the remaining bytes
    - ``kept_text``: the remaining text, without partial characters left at span boundaries

    Null, empty and short texts are unchanged; a null text has empty ``kept_bytes`` and a null
    ``kept_text``. Duplicate rows count as separate occurrences. Rows with a null ``doc_id`` are
    excluded from matching and left unchanged. ``block_bytes`` sets the target block size and does
    not affect the result.
    See :mod:`rxscreen.llm` for the handling of long texts, empty tables and other columns.
    """
    if min_bytes < TRIGGER_BYTES:
        raise ValueError(f"min_bytes must be at least {TRIGGER_BYTES}")
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select(F.col("doc_id").cast("long"), content.alias("text"))
    texts = texts.filter(F.col("doc_id").isNotNull() & (F.length("text") >= min_bytes))
    spans = materialize_and_clean_up(
        docs.sparkSession, lambda: _find_repeated_spans(texts, min_bytes, block_bytes)
    )
    docs_with_spans = join_on_doc_id(docs.drop("removed"), spans, "left")
    removed = F.col("removed")
    is_unchanged = F.col("removed").isNull()
    # Only send texts with spans to remove to the Python worker.
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "bytes binary, text string"
    ).asNondeterministic()
    return docs_with_spans.withColumn(
        "kept_bytes", remove_spans_udf(F.when(~is_unchanged, content), removed)
    ).withColumns(
        {
            "removed": F.coalesce(removed, F.array().cast(SPANS_SCHEMA)),
            "kept_bytes": F.when(is_unchanged, content).otherwise(
                F.col("kept_bytes.bytes")
            ),
            "kept_text": F.when(is_unchanged, F.col("text")).otherwise(
                F.col("kept_bytes.text")
            ),
        }
    )


def _find_repeated_spans(texts: DataFrame, width: int, block_bytes: int) -> DataFrame:
    """Return ``doc_id`` and ``removed`` for the documents that contain repeated substrings."""
    candidates = materialize(_find_candidate_windows(texts, width))
    segments = materialize(_deduplicate_segments(texts, candidates, width))
    block_results = materialize(_search_blocks(segments, width, block_bytes))
    cross_block_duplicates = block_results.filter("bucket IS NOT NULL").select(
        "bucket", "entries"
    )
    cross_block_duplicates = cross_block_duplicates.groupBy("bucket").applyInArrow(
        _find_cross_block_duplicates, "doc_id long, start int, end int"
    )
    unique_in_block = block_results.filter("bucket IS NULL").selectExpr(
        "doc_id", "start", "end", "-1 AS vote"
    )
    votes = (
        candidates.union(cross_block_duplicates)
        .withColumn("vote", F.lit(1))
        .union(unique_in_block)
    )
    return _merge_windows_to_spans(votes, width)


def _find_candidate_windows(texts: DataFrame, width: int) -> DataFrame:
    """Return the ``start`` to ``end`` position ranges of windows that contain no unique phrase."""
    phrases = texts.mapInArrow(
        _hash_phrases, "phrase long, n int, doc_id long, start int, end int"
    )
    unique_phrases = _count_by_key(
        phrases, ["phrase"], "doc_id", "start", "end"
    ).filter("n = 1")
    end_sentinels = texts.selectExpr(
        "doc_id", "length(text) AS start", "length(text) + 1 AS end"
    )
    boundaries = unique_phrases.select("doc_id", "start", "end").union(end_sentinels)
    prev_start = F.lag("start", default=-1).over(
        Window.partitionBy("doc_id").orderBy("start")
    )
    # A candidate window starts after the previous unique phrase starts and no later than the
    # current one starts, and it ends before the current one ends.
    end = F.least(F.col("start") + 1, F.col("end") - width)
    candidates = boundaries.withColumns({"start": prev_start + 1, "end": end})
    return candidates.filter(F.col("start") < F.col("end"))


def _hash_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the phrases bounded by two triggers. Hash collisions only add candidate windows."""
    for batch in split_batches(batches):
        texts = TextBuffer.of(batch["text"])
        phrases = Phrases.of(texts)
        complete_indices = np.flatnonzero(phrases.opened & phrases.closed)
        hashes = texts.hash_spans(
            phrases.starts[complete_indices], phrases.ends[complete_indices]
        ).view(np.int64)
        hashes, first_indices, counts = np.unique(
            hashes, return_index=True, return_counts=True
        )
        first_indices = complete_indices[first_indices]
        row_ids = offsets_to_row_ids(phrases.offsets)[first_indices]
        yield pa.record_batch(
            {
                "phrase": hashes,
                "n": counts.astype(np.int32),
                "doc_id": batch["doc_id"].take(row_ids),
                "start": (
                    phrases.starts[first_indices] - texts.offsets[row_ids]
                ).astype(np.int32),
                "end": (phrases.ends[first_indices] - texts.offsets[row_ids]).astype(
                    np.int32
                ),
            }
        )


def _count_by_key(
    occurrences: DataFrame, keys: list[str], *location_cols: str
) -> DataFrame:
    """Sum ``n`` per key. The ``location_cols`` only locate the occurrence when the sum is 1."""
    location_aggs = (F.min(name).alias(name) for name in location_cols)
    return occurrences.groupBy(keys).agg(F.sum("n").alias("n"), *location_aggs)


def _deduplicate_segments(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Group consecutive candidate windows by ``anchor`` and count each distinct segment ``text``."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            documents = TextBuffer.of(batch["text"])
            doc_indices = batch["spans"].value_parent_indices()
            span_starts, span_ends = (
                field.to_numpy() for field in batch["spans"].flatten().flatten()
            )
            doc_offsets = documents.offsets[doc_indices]
            regions = documents.cut(
                doc_offsets + span_starts, doc_offsets + span_ends + width - 1
            )
            row_ids, positions = _enumerate_windows(regions, width)
            anchors = _sliding_min(rolling_hashes(regions), width - TRIGGER_BYTES + 1)[
                positions
            ]
            is_segment_start = (
                concat_ranges(0, run_lengths(run_start_mask(row_ids, anchors)))
                % SEGMENT_WINDOWS
                == 0
            )
            row_ids = row_ids[is_segment_start]
            starts = positions[is_segment_start]
            starts_in_doc = span_starts[row_ids] + starts - regions.offsets[row_ids]
            ends = starts + run_lengths(is_segment_start) + width - 1
            yield pa.record_batch(
                {
                    "anchor": anchors[is_segment_start].view(np.int64),
                    "text": regions.cut(starts, ends).to_arrow(),
                    "doc_id": batch["doc_id"].take(doc_indices.take(row_ids)),
                    "start": starts_in_doc.astype(np.int32),
                }
            )

    spans = F.collect_list(F.struct("start", "end")).alias("spans")
    spans_by_doc = candidates.groupBy("doc_id").agg(spans)
    candidate_docs = join_on_doc_id(texts, spans_by_doc, "inner")
    segments = candidate_docs.mapInArrow(
        extract_segments, "anchor long, text binary, doc_id long, start int"
    )
    return _count_by_key(
        segments.withColumn("n", F.lit(1)), ["anchor", "text"], "doc_id", "start"
    )


def _enumerate_windows(texts: TextBuffer, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and buffer position of every window."""
    counts = np.diff(texts.offsets) - width + 1
    return offsets_to_row_ids(lengths_to_offsets(counts)), concat_ranges(
        texts.offsets[:-1], counts
    )


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _search_blocks(segments: DataFrame, width: int, block_bytes: int) -> DataFrame:
    """Return ranges of windows unique within their block, plus bucketed digests for skewed anchors."""
    anchor_sizes = segments.groupBy("anchor").agg(F.sum(F.length("text")).alias("size"))
    shard_counts = anchor_sizes.select(
        "anchor", F.ceil(F.col("size") / block_bytes).alias("n_shards")
    )
    skewed_anchors = materialize(shard_counts.filter("n_shards > 1"))
    n_blocks = estimate_block_count(segments, F.length("text"), block_bytes)
    n_buckets = estimate_block_count(skewed_anchors, "n_shards", 8)

    def search_block(block: pa.Table) -> pa.Table:
        texts = TextBuffer.of(block["text"])
        row_ids, positions = _enumerate_windows(texts, width)
        is_first, is_unique = _compare_adjacent_suffixes(texts, positions, width)
        is_unique &= (block["n"].to_numpy() == 1)[row_ids]
        doc_ids = block["doc_id"].to_numpy()[row_ids]
        starts = (
            positions + (block["start"].to_numpy() - texts.offsets[:-1])[row_ids]
        ).astype(np.int32)

        is_run_start = run_start_mask(row_ids, is_unique)
        ends = starts[is_run_start] + run_lengths(is_run_start).astype(np.int32)
        runs = pa.table(
            {
                "doc_id": doc_ids[is_run_start],
                "start": starts[is_run_start],
                "end": ends,
            }
        )

        needs_digest = is_first & block["n_shards"].is_valid().to_numpy()[row_ids]
        data = texts.data.tobytes()
        digests = [
            xxhash.xxh3_128_digest(data[p : p + width])
            for p in positions[needs_digest].tolist()
        ]
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        entries = to_struct_array(
            high=high,
            low=low,
            single=is_unique[needs_digest],
            doc_id=doc_ids[needs_digest],
            start=starts[needs_digest],
        )
        results = [
            runs.filter(is_unique[is_run_start]),
            pack_by_bucket(entries, low % n_buckets),
        ]
        return pa.concat_tables(results, promote_options="default")

    salt = F.pmod(F.xxhash64("text"), F.col("n_shards"))
    partitioned = join_lookup(segments, skewed_anchors, ["anchor"])
    partitioned = partitioned.withColumn(
        "block", F.pmod(F.xxhash64("anchor", salt), F.lit(n_blocks))
    )
    return partitioned.groupBy("block").applyInArrow(
        search_block,
        "doc_id long, start int, end int, bucket long, "
        "entries array<struct<high: long, low: long, single: boolean, doc_id: long, start: int>>",
    )


def _compare_adjacent_suffixes(
    texts: TextBuffer, positions: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the windows that are first occurrences in suffix order and that are unique."""
    order = suffix_order(texts, positions)
    sorted_positions = positions[order]
    is_run_start = run_start_mask(texts.octets()[sorted_positions + width - 8])
    possible_matches = np.flatnonzero(~is_run_start)
    windows = np.ndarray(
        len(texts.data) - width + 1, f"S{width}", texts.data, strides=(1,)
    )
    for indices in np.array_split(
        possible_matches, len(possible_matches) * width // (1 << 20) + 1
    ):
        is_run_start[indices] = (
            windows[sorted_positions[indices]] != windows[sorted_positions[indices - 1]]
        )
    is_first = np.empty_like(is_run_start)
    is_unique = np.empty_like(is_run_start)
    is_first[order], is_unique[order] = is_run_start, is_run_start & np.roll(
        is_run_start, -1
    )
    return is_first, is_unique


def _find_cross_block_duplicates(bucket: pa.Table) -> pa.Table:
    """Return the windows that are unique within their block but duplicated in another block."""
    high, low, is_unique, doc_ids, starts = (
        field.to_numpy(zero_copy_only=False)
        for field in unpack_entries(bucket).flatten()
    )
    order = np.lexsort((low, high))
    is_run_start = run_start_mask(high[order], low[order])
    duplicates = order[~(is_run_start & np.roll(is_run_start, -1)) & is_unique[order]]
    return pa.table(
        {
            "doc_id": doc_ids[duplicates],
            "start": starts[duplicates],
            "end": starts[duplicates] + 1,
        }
    )


def _merge_windows_to_spans(votes: DataFrame, width: int) -> DataFrame:
    """Merge the windows with a positive vote total into maximal byte spans, using a sweep line."""
    events = votes.selectExpr(
        "doc_id", "stack(2, start, vote, end, -vote) AS (start, change)"
    )
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    running_totals = events.withColumns(
        {
            "level": F.sum("change").over(window_spec),
            "next": F.lead("start").over(window_spec),
        }
    )
    intervals = running_totals.filter("level > 0 AND next > start")
    intervals = intervals.withColumn("end", F.col("next") + (width - 1))
    is_run_start = F.col("start") > F.lag("end", default=-1).over(window_spec)
    runs = intervals.withColumn("opens", is_run_start).withColumn(
        "run", F.count_if("opens").over(window_spec)
    )
    runs = runs.groupBy("doc_id", "run").agg(
        F.expr("min(start) start"), F.expr("max(end) AS end")
    )
    sorted_spans = F.array_sort(F.collect_list(F.struct("start", "end")))
    return runs.groupBy("doc_id").agg(sorted_spans.alias("removed"))


def _remove_spans(contents: pa.Array, removed: pa.Array) -> pa.Array:
    results = []
    for content, spans in zip(contents.fill_null(b"").to_pylist(), removed.to_pylist()):
        bounds = [
            0,
            *(offset for span in spans or () for offset in span.values()),
            len(content),
        ]
        parts = [content[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        results.append(
            (b"".join(parts), "".join(part.decode(errors="ignore") for part in parts))
        )
    return pa.array(results, pa.struct({"bytes": pa.binary(), "text": pa.string()}))
