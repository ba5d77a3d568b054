"""Batched k-means over multiple values of k, and elbow detection on the resulting cost curve.

Separate fits would each scan the points once per iteration. Here a single pass updates every fit
that has not converged, so the whole sweep needs only as many passes as its slowest fit.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F

from rxscreen.models.kmeans import (
    MAX_ITERATIONS,
    SEED,
    Centres,
    PointSet,
    summarise_clusters,
)
from rxscreen.operators.ordering import add_row_numbers
from rxscreen.runtime import run_in_parallel

# Target size of the coreset used for initialization. The actual size is always below twice this.
N_GROUPS = 2000
N_STARTS = 3
# Multiplier on each centre's step towards its cluster mean. Below 2, the cost never increases.
OVER_RELAXATION_FACTOR = 1.7
DISTANCES_PER_STEP = 1 << 20

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class KMeansFit(NamedTuple):
    """Cluster centres and their cost (within-cluster sum of squared distances)."""

    centres: Centres
    cost: float


def compute_costs_by_k(
    points: PointSet, k_values: Sequence[int], axis: str, seed: int = SEED
) -> dict[int, float]:
    """Return the k-means cost for each k. Requires at least one point.

    A poor local optimum would create a false elbow, so each fit is compared with a baseline of k
    quantile buckets along ``axis``. Fits that do worse are restarted from the baseline's centres.
    """
    fits, baselines = run_in_parallel(
        points.rows.sparkSession,
        lambda: run_batched_lloyd_iterations(
            points, _init_centres_from_coreset(points, k_values, seed)
        ),
        lambda: _fit_quantile_baselines(points, k_values, axis),
    )
    restart_centres = {
        k: baselines[k].centres for k in k_values if fits[k].cost > baselines[k].cost
    }
    return {
        k: fit.cost
        for k, fit in (
            fits | run_batched_lloyd_iterations(points, restart_centres)
        ).items()
    }


def run_batched_lloyd_iterations(
    points: PointSet, initial_centres: Mapping[int, Centres]
) -> dict[int, KMeansFit]:
    """Run Lloyd's algorithm for several initializations at once. Empty clusters keep their centre."""
    active_centres, fits = {
        k: np.array(centres, float) for k, centres in initial_centres.items()
    }, {}
    for _ in range(MAX_ITERATIONS):
        if not active_centres:
            break
        sums = _aggregate_cluster_sums(points, active_centres)
        fits |= {
            k: KMeansFit(active_centres[k].tolist(), float(sums[k][:, 1].sum()))
            for k in active_centres
        }
        shifts = {
            k: _centres_from_sums(sums[k], active_centres[k]) - active_centres[k]
            for k in active_centres
        }
        unconverged = (
            k for k in active_centres if (shifts[k] ** 2).sum() > points.tolerance
        )
        active_centres = {
            k: active_centres[k] + OVER_RELAXATION_FACTOR * shifts[k]
            for k in unconverged
        }
    return fits


def find_elbow(costs: Mapping[int, float]) -> int:
    """Return the k furthest below the chord joining the curve's endpoints (smallest k on ties)."""
    min_k, max_k = min(costs), max(costs)

    def distance_below_chord(k: int) -> float:
        return (costs[min_k] - costs[k]) * (max_k - k) + (costs[max_k] - costs[k]) * (
            k - min_k
        )

    return max(sorted(costs), key=distance_below_chord)


def _compute_cluster_sums(
    rows: np.ndarray, weights: np.ndarray | float, centres: np.ndarray
) -> np.ndarray:
    """Return the total weight, weighted cost and weighted coordinate sums of each cluster."""
    assignments = ((centres**2).sum(axis=1) / 2 - rows @ centres.T).argmin(axis=1)
    row_stats = (
        np.ones(len(rows)),
        ((rows - centres[assignments]) ** 2).sum(axis=1),
        *rows.T,
    )
    return np.column_stack(
        [np.bincount(assignments, weights * x, len(centres)) for x in row_stats]
    )


def _centres_from_sums(sums: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.divide(
        sums[:, 2:], sums[:, :1], out=centres.copy(), where=sums[:, :1] > 0
    )


def _aggregate_cluster_sums(
    points: PointSet, centres_by_k: Mapping[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Aggregate the cluster sums of all fits in one pass. Each task emits one row per centre."""
    column_names = ["_centre", "_n", "_cost", *points.axes]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((sum(map(len, centres_by_k.values())), len(column_names) - 1))
        for batch in batches:
            rows = np.column_stack([column.to_numpy() for column in batch.columns])
            for chunk in np.array_split(
                rows, len(rows) * len(totals) // DISTANCES_PER_STEP + 1
            ):
                totals += np.vstack(
                    [
                        _compute_cluster_sums(chunk, 1.0, centres)
                        for centres in centres_by_k.values()
                    ]
                )
        yield pa.record_batch([np.arange(len(totals)), *totals.T], column_names)

    schema = ", ".join(
        ["_centre long", *(f"{name} double" for name in column_names[1:])]
    )
    by_centre = (
        points.rows.select(*points.axes)
        .mapInArrow(aggregate_partition, schema)
        .groupBy("_centre")
    )
    sums = np.array(sorted(by_centre.sum(*column_names[1:]).collect()))[:, 1:]
    return dict(
        zip(
            centres_by_k,
            np.split(sums, np.cumsum(list(map(len, centres_by_k.values())))),
        )
    )


def _init_centres_from_coreset(
    points: PointSet, k_values: Sequence[int], seed: int
) -> dict[int, Centres]:
    """Find initial centres for each k by clustering a weighted coreset.

    Points are grouped by their nearest sampled point, and the group means form the coreset. Half
    of the sampling probability is proportional to squared distance from the mean (Bachem, Lucic
    and Krause, 2018), so the few outlier providers that need their own centre get their own group.
    """
    cost_share = F.col("distance") ** 2 / (points.total_ss or 1.0)
    sample_prob = N_GROUPS * (1 / points.n + cost_share) / 2
    uniform_hash = (
        F.pmod(F.xxhash64("npi", *points.axes, F.lit(seed)), F.lit(2**53)) / 2**53
    )
    sampled_df = (
        points.assigned_to([points.mean])
        .filter(uniform_hash < sample_prob)
        .select(*points.axes)
        .distinct()
    )
    group_centres = np.array(
        [points.mean, *sampled_df.orderBy(*points.axes).take(2 * N_GROUPS - 2)]
    )
    group_sums = _aggregate_cluster_sums(points, {0: group_centres})[0]
    weights = group_sums[:, 0]
    coreset = _centres_from_sums(group_sums, group_centres)
    rng = np.random.default_rng(seed)
    trials = {
        k: [_fit_weighted_kmeans(coreset, weights, k, rng) for _ in range(N_STARTS)]
        for k in k_values
    }
    return {
        k: min(fits, key=lambda fit: fit.cost).centres for k, fits in trials.items()
    }


def _fit_weighted_kmeans(
    rows: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> KMeansFit:
    """Run weighted k-means++ and Lloyd's algorithm. Fewer than k distinct rows yield fewer centres."""
    centre_indices = []
    sampling_weights = weights
    min_sq_distances = np.inf
    while len(centre_indices) < k and sampling_weights.any():
        centre_indices.append(
            rng.choice(len(rows), p=sampling_weights / sampling_weights.sum())
        )
        min_sq_distances = np.minimum(
            min_sq_distances, ((rows - rows[centre_indices[-1]]) ** 2).sum(axis=1)
        )
        sampling_weights = weights * min_sq_distances
    centres = rows[centre_indices]
    for _ in range(MAX_ITERATIONS):
        sums = _compute_cluster_sums(rows, weights, centres)
        previous_centres = centres
        centres = _centres_from_sums(sums, centres)
        if np.array_equal(previous_centres, centres):
            break
    return KMeansFit(centres.tolist(), sums[:, 1].sum())


def _fit_quantile_baselines(
    points: PointSet, k_values: Sequence[int], axis: str
) -> dict[int, KMeansFit]:
    bucketed_df = add_row_numbers(points.rows, [axis, "npi"]).withColumn(
        "k", F.explode(F.lit(list(k_values)))
    )
    bucketed_df = bucketed_df.withColumn(
        "cluster", F.expr("(position - 1) * k DIV n_rows")
    )
    fits = {k: KMeansFit([], 0.0) for k in k_values}
    for k, _, _, *centre, cost in sorted(
        summarise_clusters(bucketed_df, points.axes, ["k"]).collect()
    ):
        fits[k] = KMeansFit([*fits[k].centres, centre], fits[k].cost + cost)
    return fits
