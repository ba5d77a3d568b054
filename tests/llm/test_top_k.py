"""Test no-random-access (NRA) top-k search against brute-force pairwise scoring."""

import numpy as np
import pytest

from rxscreen.llm import jobs
from rxscreen.llm.top_k import no_random_access_top_k, quantize, top_k_search
from rxscreen.runtime import create_local_df
from tests.comparison import assert_rows_equal, assert_tables_equal, run_sql
from tests.llm.corpus import add_conflicting_columns


def make_vectors_df(spark, rows):
    return create_local_df(spark, rows, "vec_id long, vector array<long>")


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        others = [(i, vector) for i, vector in candidates if i != query_id]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i) for i, vector in others
        )
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize("largest", [1, 100, 2**29])
def test_matches_brute_force_with_many_tiles_ties_and_skew(spark, as_if_large, largest):
    matrix = np.random.default_rng(0).integers(-largest, largest + 1, (301, 6))
    matrix[::3] = matrix[0]
    rows = list(zip(range(-50, 251), matrix.tolist()))
    actual = top_k_search(
        make_vectors_df(spark, rows[::2]), make_vectors_df(spark, rows), 5, block_rows=8
    )
    assert_rows_equal(actual, brute_force_top_k(rows[::2], rows, 5))


def test_scan_stops_early_when_remaining_candidates_cannot_reach_top_k():
    vectors = np.random.default_rng(1).integers(-10, 11, (1000, 8)).astype(float)
    vectors[[7, 500]], vectors[[8, 900]] = 90, -90
    sorted_lists = np.argsort(vectors, axis=0), np.sort(vectors, axis=0)
    top_indices, scores, depths = no_random_access_top_k(
        np.array([[1.0] * 8, [-2.0] * 8]), *sorted_lists, 2
    )
    assert top_indices.tolist() == [[7, 500], [8, 900]]
    assert (scores.tolist(), depths.tolist()) == (
        [[720, 720], [1440, 1440]],
        [0.5, 0.5],
    )


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [4]), (3, []), (4, [-1] * 5000)]
    rows = [*valid_rows, valid_rows[0], (5, None), (6, [1, None]), (None, [9, 9])]
    vectors = add_conflicting_columns(
        make_vectors_df(spark, rows), "rank", "score", "across"
    )
    assert_rows_equal(
        top_k_search(vectors, vectors, 5), brute_force_top_k(valid_rows, valid_rows, 5)
    )
    for df in (make_vectors_df(spark, []), make_vectors_df(spark, [(1, [])])):
        assert top_k_search(df, df, 5).isEmpty()
    assert top_k_search(vectors, make_vectors_df(spark, []), 5).isEmpty()


def test_quantize_rounds_down_and_rejects_non_finite_values(spark):
    rows = [[0.5, -0.001], [], [1, None], [float("nan")], [-float("inf")], None]
    float_vectors = create_local_df(spark, [[row] for row in rows], "v array<float>")
    quantized = [row[0] for row in float_vectors.select(quantize("v")).collect()]
    assert quantized == [[128, -1], []] + [None] * 4


def test_job_matches_sql(spark, small_data):
    expected = run_sql(jobs.NEAREST_EMBEDDINGS_SQL, small_data)
    assert_tables_equal(jobs.nearest_embeddings(spark, small_data), expected)
