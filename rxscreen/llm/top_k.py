"""Exact top-k inner-product search by no-random-access aggregation (Fagin, Lotem and Naor, 2001).

Queries and candidates are hash-partitioned into blocks, and each pair of blocks forms a tile that
one task processes. Each tile builds one sorted candidate list per dimension. Query weights can be
positive or negative, so the lists are scanned from both ends inwards, in a single scan that is
shared by the tile's queries.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxscreen.llm.arrays import from_list_array, offsets_to_row_ids, concat_ranges
from rxscreen.llm.frames import estimate_block_count

# Candidates per block for vectors of up to BLOCK_WIDTH dimensions; wider vectors get fewer rows.
BLOCK_ROWS, BLOCK_WIDTH = 8192, 64
# Every candidate is replicated once per query block, so query blocks are larger.
QUERY_BLOCK_FACTOR = 8
QUERIES_PER_SCAN = 128
# Fractions of each list scanned at the points where the stopping condition is checked.
SCAN_DEPTH_FRACTIONS = (0, 0.5, 0.8, 0.95, 1)


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Map each component x to ``floor(scale * x)``; return null if any is null, infinite or NaN."""
    doubles = F.transform(vector, lambda x: x.cast("double"))
    all_finite = F.forall(doubles, lambda x: F.abs(x) < float("inf"))
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_k_search(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product for each query.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``. The result has
    ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, which must fit in 64 bits. Ties are
    broken by the smaller id, and self-matches are excluded. Rows with a null id, vector or
    component are dropped, and duplicate rows count once. Shorter or empty vectors are zero-padded.
    Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    width = F.greatest(F.size("vector"), F.lit(BLOCK_WIDTH))
    block_cells = block_rows * BLOCK_WIDTH
    n_query_blocks = estimate_block_count(
        queries, width, block_cells * QUERY_BLOCK_FACTOR
    )
    n_candidate_blocks = estimate_block_count(candidates, width, block_cells)

    def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return _search_tile(tile_queries, tile_candidates, k)

    tiled_queries = _replicate_to_tiles(
        queries, "across", n_query_blocks, "down", n_candidate_blocks
    )
    tiled_candidates = _replicate_to_tiles(
        candidates, "down", n_candidate_blocks, "across", n_query_blocks
    )
    tiles = tiled_queries.groupBy("across", "down").cogroup(
        tiled_candidates.groupBy("across", "down")
    )
    matches = tiles.applyInArrow(search_tile, "query_id long, vec_id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def no_random_access_top_k(
    weights: np.ndarray, ids: np.ndarray, values: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top ``k`` candidates, their scores and its early-stopping depth.

    Column ``j`` of ``ids`` and ``values`` is the list for dimension ``j``, in ascending order of
    value. Ties are broken by the smaller id. An unread value lies between the next unread entries
    at the two ends of its list, which bounds every score. A query stops once no candidate outside
    its top ``k`` has an upper bound that reaches the k-th lower bound. The rest of the scan is then
    only needed to compute the exact scores of its top ``k``.
    """
    n, dimensions = len(ids), np.arange(ids.shape[1])
    known_values = np.zeros_like(values)
    unread_mask = np.ones_like(values)
    top_ids = np.zeros((len(weights), k), np.int64)
    stop_depths = np.zeros(len(weights))
    active_queries = np.arange(len(weights))
    active_ids = np.arange(n)
    for prev_depth, depth in pairwise(SCAN_DEPTH_FRACTIONS):
        start, end = (
            int(np.ceil(fraction * n / 2)) for fraction in (prev_depth, depth)
        )
        for entries in (slice(start, end), slice(n - end, n - start)):
            known_values[ids[entries], dimensions] = values[entries]
            unread_mask[ids[entries], dimensions] = 0
        if len(active_queries) == 0:
            continue
        scaled_weights = weights[active_queries] * n
        frontier_scores = (
            scaled_weights * values[min(end, n - 1)],
            scaled_weights * values[max(n - 1 - end, 0)],
        )
        # Scaling by n lets the id be subtracted as a tie-breaker, so that all scores are distinct.
        partial_scores = scaled_weights @ known_values[active_ids].T - active_ids
        lower = (
            partial_scores + np.minimum(*frontier_scores) @ unread_mask[active_ids].T
        )
        upper = (
            partial_scores + np.maximum(*frontier_scores) @ unread_mask[active_ids].T
        )
        may_qualify = upper >= np.partition(lower, -k, axis=1)[:, -k, None]
        is_done = may_qualify.sum(axis=1) == k
        top_ids[active_queries[is_done]] = active_ids[
            np.nonzero(may_qualify[is_done])[1]
        ].reshape(-1, k)
        stop_depths[active_queries[is_done]] = depth
        active_queries = active_queries[~is_done]
        active_ids = active_ids[may_qualify[~is_done].any(axis=0)]
    return top_ids, (known_values[top_ids] * weights[:, None]).sum(axis=2), stop_depths


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _replicate_to_tiles(
    vectors: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
) -> DataFrame:
    """Hash each vector to a block and replicate it once per block of the other input."""
    partitioned = vectors.withColumn(
        block_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
    )
    return partitioned.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    matches = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(candidates):
        width = max(
            np.diff(from_list_array(t["vector"])[1]).max()
            for t in (queries, candidates)
        )
        query_ids, weights = _to_padded_matrix(queries, width)
        vec_ids, vectors = _to_padded_matrix(candidates, width)
        # Doubles represent integers exactly below 2 ** 53; fall back to Python ints above that.
        max_abs = [
            max(int(m.max(initial=0)), -int(m.min(initial=0)))
            for m in (weights, vectors)
        ]
        score_bound = (max_abs[0] * max_abs[1] * int(width) + 1) * len(vectors)
        dtype = float if score_bound < 2**53 else object
        ids = np.argsort(vectors, axis=0)
        values = np.take_along_axis(vectors, ids, axis=0).astype(dtype)
        # Fetch k + 1 results, since one of them may be a self-match.
        n_best = min(k + 1, len(vec_ids))
        for start in range(0, len(weights), QUERIES_PER_SCAN):
            batch = slice(start, start + QUERIES_PER_SCAN)
            top_ids, scores, _ = no_random_access_top_k(
                weights[batch].astype(dtype), ids, values, n_best
            )
            columns = (
                query_ids[batch].repeat(n_best),
                vec_ids[top_ids],
                scores.astype(np.int64),
            )
            matches.append(np.stack([column.ravel() for column in columns]))
    matches = np.hstack(matches)
    return pa.table(
        list(matches[:, matches[0] != matches[1]]),
        names=["query_id", "vec_id", "score"],
    )


def _to_padded_matrix(vectors: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and a matrix with their zero-padded vectors as rows."""
    components, offsets = from_list_array(vectors["vector"])
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[offsets_to_row_ids(offsets), concat_ranges(0, np.diff(offsets))] = components
    ids, first_indices = np.unique(vectors["vec_id"].to_numpy(), return_index=True)
    return ids, matrix[first_indices]
