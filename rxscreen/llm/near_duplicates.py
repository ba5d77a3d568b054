"""Near-duplicate detection using HyperMinHash LSH banding and exact Jaccard verification.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that match on a band of registers share a bucket. Each bucket is assigned to its
   most central member, the *hub*. A hub and the members of its buckets form a *star*, so every
   candidate pair lies within one star.
3. Each hub is compared with its star, which resolves large near-duplicate clusters in linear time.
4. Members still outside their star's largest component are compared with the whole star, in tiles
   of bounded size. Those with too many unique shingles to reach the threshold are pruned first.

Each comparison first estimates the similarity from the sketches and then verifies it on the full
sets. A tile returns only edges that merge two components, so the full pair list is never built.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxscreen.llm.arrays import (
    to_struct_array,
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    row_sums,
)
from rxscreen.llm.frames import (
    estimate_block_count,
    join_on_doc_id,
    pack_by_bucket,
    materialize_and_clean_up,
    unpack_entries,
)
from rxscreen.llm.hyperminhash import (
    N_REGISTERS,
    densify,
    build_densification_order,
    estimate_jaccard,
    registers_per_band,
    hash_shingles,
    compute_sketches,
)
from rxscreen.llm.texts import TextBuffer, split_batches, iter_text_slices
from rxscreen.operators.components import EDGES_PER_CHUNK, connected_components
from rxscreen.operators.joins import Lookup, join_lookup
from rxscreen.runtime import materialize

JACCARD_THRESHOLD = 0.8
SHINGLE_WORDS = 5
# Probability that a pair exactly at the threshold shares no band. It drops quickly above that.
MAX_FALSE_NEGATIVE_RATE = 1e-5
# A pair is pruned if its estimate is more than this many standard errors below the threshold.
MARGIN_STANDARD_ERRORS = 6
TILE_SHINGLES = 200_000


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    the connected component) and ``kept`` (whether ``doc_id`` equals ``component_id``). Shingles are
    defined by :func:`~rxscreen.llm.hyperminhash.hash_shingles`.

    Null, empty and blank texts never match. Duplicate rows get the same result. A row with a null
    ``doc_id`` never matches, has no component and is kept. ``tile_shingles`` controls the size of
    each unit of work and does not affect the result.
    See :mod:`rxscreen.llm` for the handling of long texts, empty tables and extra columns.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)

    def build_groups() -> DataFrame:
        sketches = materialize(_build_sketch_table(texts, shingle_words))
        representatives = sketches.where(is_eligible).groupBy(
            "digest", "n_shingles", "registers"
        )
        representatives = materialize(
            representatives.agg(F.expr("min(doc_id) doc_id"), F.expr("count(*) n"))
        )
        candidates = materialize(
            _find_lsh_candidates(
                representatives, registers_per_band(threshold, MAX_FALSE_NEGATIVE_RATE)
            )
        )
        shingle_sets = materialize(
            _build_shingle_sets(texts, candidates, shingle_words), compressed=False
        )
        components = _cluster_candidates(
            candidates, shingle_sets, min_jaccard, tile_shingles
        )
        digest_components = _with_component(
            representatives.select("digest", "doc_id", "n"), components
        )
        digest_components = digest_components.where(
            "n > 1 OR component != doc_id"
        ).select("digest", "component")
        members = join_lookup(
            sketches.drop("registers"),
            Lookup(digest_components, fits=False),
            ["digest"],
        )
        component = F.coalesce(F.when(is_eligible, F.col("component")), "doc_id")
        return members.select("doc_id", "n_shingles", component.alias("component_id"))

    groups = materialize_and_clean_up(docs.sparkSession, build_groups)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Return the documents kept by :func:`find_near_duplicate_groups`, one row per non-null id."""
    groups = find_near_duplicate_groups(docs, threshold).dropna(subset="doc_id")
    duplicate_ids = groups.where("NOT kept").select("doc_id").distinct()
    retained_docs = join_on_doc_id(docs, duplicate_ids, "left_anti")
    if groups.where("kept").groupBy("doc_id").count().where("count > 1").isEmpty():
        return retained_docs
    deduplicated = retained_docs.dropna(subset="doc_id").dropDuplicates(["doc_id"])
    return deduplicated.union(retained_docs.where("doc_id IS NULL"))


def _build_sketch_table(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        densification_order = build_densification_order()
        for batch in split_batches(batches):
            hashes, offsets = hash_shingles(batch["text"], shingle_words)
            registers = densify(compute_sketches(hashes, offsets), densification_order)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": list(
                        map(xxhash.xxh3_128_digest, np.split(hashes, offsets[1:-1]))
                    ),
                    "registers": [row.tobytes() for row in registers],
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, registers binary"
    return texts.mapInArrow(sketch_batches, schema)


def _find_lsh_candidates(sketches: DataFrame, band_width: int) -> DataFrame:
    """Return ``hub``, ``doc_id`` and ``n_shingles`` for every non-hub member of each star."""
    band_exprs = [
        f"xxhash64({band}, substring(registers, {2 * band * band_width + 1}, {2 * band_width}))"
        for band in range(N_REGISTERS // band_width)
    ]
    bucket_expr = f"explode(array({', '.join(band_exprs)})) AS bucket"
    banded = sketches.selectExpr("doc_id", "n_shingles", bucket_expr)
    shared_buckets = Lookup(
        banded.groupBy("bucket").count().where("count > 1"), fits=False
    )
    # An original shares more buckets with its near-duplicates than any of them does, so it makes
    # the best hub.
    centrality = F.sum("count").over(Window.partitionBy("doc_id"))
    collisions = materialize(
        join_lookup(banded, shared_buckets, ["bucket"], "inner").withColumn(
            "reach", centrality
        )
    )
    hubs = collisions.groupBy("bucket").agg(
        F.max_by("doc_id", F.struct("reach", "doc_id")).alias("hub")
    )
    candidates = join_lookup(
        collisions, Lookup(hubs, fits=False), ["bucket"], "inner"
    ).where("doc_id != hub")
    return candidates.select("hub", "doc_id", "n_shingles").distinct()


def _build_shingle_sets(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Return ``doc_id`` and packed ``shingles`` for every hub and candidate document."""

    def pack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes, offsets = hash_shingles(batch["text"], shingle_words)
            packed = TextBuffer(hashes.view(np.uint8), offsets * 8).to_arrow()
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": packed})

    candidate_ids = candidates.selectExpr(
        "explode(array(hub, doc_id)) AS doc_id"
    ).distinct()
    candidate_texts = join_on_doc_id(texts, candidate_ids, "left_semi").dropDuplicates(
        ["doc_id"]
    )
    return candidate_texts.mapInArrow(pack_shingles, "doc_id long, shingles binary")


def _unpack_shingle_sets(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = TextBuffer.of(column)
    return data.view(np.uint64), offsets // 8


def _cluster_candidates(
    candidates: DataFrame,
    shingle_sets: DataFrame,
    min_jaccard: Fraction,
    tile_size: int,
) -> Lookup:
    """Return the ``component`` of each ``doc_id`` that is connected to a smaller id."""
    hubs = candidates.selectExpr("hub", "hub AS doc_id", "0L AS n_shingles").distinct()
    hubs, leaves = (
        df.withColumn("component", F.col("doc_id")) for df in (hubs, candidates)
    )
    components = _find_connected_components(
        _find_component_links(hubs, leaves, shingle_sets, min_jaccard, tile_size)
    )

    members = materialize(_with_component(candidates, components))
    split_flags = members.groupBy("hub").agg(
        F.expr("min(component) < max(component) AS torn")
    )
    members = materialize(
        join_lookup(members, split_flags.where("torn"), ["hub"], "left_semi")
    )
    if members.isEmpty():
        return components
    low_overlap_ids = _find_low_overlap_members(
        members, shingle_sets, min_jaccard, tile_size
    )
    members = materialize(
        join_lookup(
            members, low_overlap_ids, ["doc_id"], "left_anti", unique_facts=True
        )
    )
    component_sizes = members.groupBy("hub", "component").count().groupBy("hub")
    largest_components = component_sizes.agg(
        F.expr("max_by(component, struct(count, component)) AS component")
    )
    unresolved = join_lookup(
        members, largest_components, ["hub", "component"], "left_anti"
    )
    return _find_connected_components(
        _find_component_links(
            unresolved, members, shingle_sets, min_jaccard, tile_size
        ).union(components.rows)
    )


def _find_connected_components(edges: DataFrame) -> Lookup:
    edges = materialize(edges)
    # Larger partitions contract more of the graph locally, which reduces the number of iterations.
    roots = connected_components(edges.coalesce(edges.count() // EDGES_PER_CHUNK + 1))
    return Lookup.of(roots.toDF("doc_id", "component"))


def _with_component(members: DataFrame, components: Lookup) -> DataFrame:
    joined = join_lookup(members, components, ["doc_id"], unique_facts=True)
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _find_low_overlap_members(
    members: DataFrame, shingle_sets: DataFrame, min_jaccard: Fraction, bucket_size: int
) -> DataFrame:
    """Return members whose fraction of shingles found in other members is below ``min_jaccard``.

    This identifies the many documents that are candidates only because of shared boilerplate.
    """
    n_buckets = estimate_block_count(members, "n_shingles", bucket_size)

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            b[rows]
            for b in batches
            for rows in iter_text_slices(b["shingles"], 1 << 23)
        ):
            hashes, offsets = _unpack_shingle_sets(batch["shingles"])
            hashes, first_indices, counts = np.unique(
                hashes, return_index=True, return_counts=True
            )
            row_ids = offsets_to_row_ids(offsets)[first_indices]
            entries = to_struct_array(
                shingle=hashes.view(np.int64),
                doc_id=batch["doc_id"].take(row_ids),
                part=(counts == 1) / np.diff(offsets)[row_ids],
            )
            yield from pack_by_bucket(entries, hashes % n_buckets).to_batches()

    def sum_unique_fractions(bucket: pa.Table) -> pa.Table:
        shingles, doc_ids, fractions = (
            field.to_numpy() for field in unpack_entries(bucket).flatten()
        )
        is_unique = ~pd.Index(shingles).duplicated(keep=False) & (fractions > 0)
        doc_ids, row_ids = np.unique(doc_ids[is_unique], return_inverse=True)
        return pa.table(
            {
                "doc_id": doc_ids,
                "part": np.bincount(row_ids, fractions[is_unique]).astype(float),
            }
        )

    member_shingles = join_on_doc_id(
        shingle_sets, members.select("doc_id"), "left_semi"
    )
    bucketed = member_shingles.mapInArrow(
        partition_shingles,
        "bucket long, entries array<struct<shingle: long, doc_id: long, part: double>>",
    )
    partial_sums = bucketed.groupBy("bucket").applyInArrow(
        sum_unique_fractions, "doc_id long, part double"
    )
    cutoff_with_tolerance = float(1 - min_jaccard) + 1e-6
    totals = partial_sums.groupBy("doc_id").agg(F.sum("part").alias("part"))
    return totals.where(F.col("part") > cutoff_with_tolerance).select("doc_id")


def _find_component_links(
    probes: DataFrame,
    targets: DataFrame,
    shingle_sets: DataFrame,
    min_jaccard: Fraction,
    tile_size: int,
) -> DataFrame:
    """Return edges between probe components and target components within the same star."""
    combined = probes.withColumn("probe", F.lit(True))
    combined = combined.unionByName(targets.withColumn("probe", F.lit(False)))
    load_expr = f"(n_shingles + {N_REGISTERS}) / {tile_size}"
    grid_sizes = combined.groupBy("hub").agg(
        F.expr(f"ceil(sum(least({load_expr}, 1)) FILTER (WHERE probe)) AS n_rows"),
        F.expr(
            f"ceil(sum(least({load_expr}, 1)) FILTER (WHERE NOT probe)) AS n_columns"
        ),
    )
    tiles_expr = """IF(probe,
        transform(sequence(0, n_columns - 1), c -> c * n_rows + pmod(xxhash64(doc_id), n_rows)),
        transform(sequence(0, n_rows - 1), r -> pmod(xxhash64(doc_id), n_columns) * n_rows + r))"""
    tiled = join_lookup(combined, grid_sizes.dropna(), ["hub"], "inner")
    # A document is in at most one star per band, so this join has no hot key.
    tiled = join_on_doc_id(shingle_sets, tiled, "inner").selectExpr(
        "hub", f"explode({tiles_expr}) AS tile", "probe", "component", "shingles"
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_links(tile, min_jaccard)

    return tiled.groupBy("hub", "tile").applyInArrow(find_tile_edges, "a long, b long")


def _find_spanning_links(tile: pa.Table, min_jaccard: Fraction) -> pa.Table:
    hashes, offsets = _unpack_shingle_sets(tile["shingles"])
    sizes = np.diff(offsets)
    registers = compute_sketches(hashes, offsets)
    shingle_ids, unique_hashes = pd.factorize(hashes)
    components = tile["component"].to_numpy().copy()
    in_probe = np.zeros(len(unique_hashes), bool)
    threshold, edges = float(min_jaccard), []
    for probe in np.flatnonzero(tile["probe"].to_numpy()):
        targets = np.flatnonzero(
            ~tile["probe"].to_numpy() & (components != components[probe])
        )
        estimate, n_used = estimate_jaccard(
            registers[probe], sizes[probe], registers[targets], sizes[targets]
        )
        std_error = np.sqrt(threshold * (1 - threshold) / n_used) + 1 / N_REGISTERS
        targets = targets[estimate >= threshold - MARGIN_STANDARD_ERRORS * std_error]

        probe_shingles = shingle_ids[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_shingles] = True
        is_shared = in_probe[
            shingle_ids[concat_ranges(offsets[targets], sizes[targets])]
        ]
        in_probe[probe_shingles] = False
        intersection = row_sums(is_shared, lengths_to_offsets(sizes[targets]))
        union = sizes[probe] + sizes[targets] - intersection
        matched = np.unique(
            components[
                targets[
                    intersection * min_jaccard.denominator
                    >= union * min_jaccard.numerator
                ]
            ]
        )
        edges += [(components[probe], other) for other in matched]
        components[np.isin(components, matched)] = components[probe]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])
