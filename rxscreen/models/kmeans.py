"""Euclidean k-means over providers. ``axes`` names the non-null double feature columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxscreen.functions.numeric import double_sql
from rxscreen.operators.ordering import add_row_numbers
from rxscreen.runtime import materialize, create_local_df

N_CLUSTERS = 5
MAX_ITERATIONS = 300
SEED = 42
# Stop iterating once the total squared centre shift is at most this fraction of the mean variance.
TOLERANCE = 1e-4
# A clustering has converged when at most this fraction of the points would be reassigned.
MAX_REASSIGNED_SHARE = 0.005

Centres = list[Sequence[float]]


@dataclass(frozen=True)
class PointSet:
    """Materialized ``rows`` of ``npi`` and ``axes``, with their count, total variance and mean."""

    rows: DataFrame
    axes: Sequence[str]
    n: int
    variance: float
    mean: Sequence[float]

    @classmethod
    def from_rows(cls, df: DataFrame, axes: Sequence[str]) -> PointSet:
        """Materialize the points of ``df`` for repeated scans and compute summary statistics."""
        # fillna changes no values but marks the columns as non-nullable. Without it, the generated
        # code for the distances is too large for the JVM to compile.
        rows = materialize(df.select("npi", *axes)).fillna(0.0, list(axes))
        mean_exprs = (f"avg({axis})" for axis in axes)
        n, variance, *mean = rows.selectExpr(
            "count(*)", _total_variance_sql(axes), *mean_exprs
        ).first()
        return cls(rows, axes, n, variance or 0.0, mean)

    @property
    def total_ss(self) -> float:
        """The total sum of squared distances to the overall mean."""
        return self.n * self.variance

    @property
    def tolerance(self) -> float:
        """The convergence threshold for the total squared centre shift."""
        return TOLERANCE * self.variance / len(self.axes)

    def assigned_to(self, centres: Centres) -> DataFrame:
        """Assign each row to its nearest centre; see :func:`assign_clusters`."""
        return assign_clusters(self.rows, self.axes, centres)


def assign_clusters(df: DataFrame, axes: Sequence[str], centres: Centres) -> DataFrame:
    """Add the index of the nearest centre as ``cluster``, and the ``distance`` to it.

    Ties are broken by the lowest index. Returns an empty DataFrame if there are no centres.
    """
    if not centres:
        return df.selectExpr(
            "*", "INT(NULL) AS cluster", "DOUBLE(NULL) AS distance"
        ).limit(0)
    return (
        df.selectExpr("*", f"{_squared_distances_sql(axes, centres)} AS _squares")
        .selectExpr(
            "*",
            "INT(array_position(_squares, array_min(_squares)) - 1) AS cluster",
            "sqrt(array_min(_squares)) AS distance",
        )
        .drop("_squares")
    )


def distances_to_cluster_means(points: PointSet, centres: Centres) -> DataFrame:
    """Return ``npi``, ``cluster`` and ``distance`` to the cluster mean. No cluster may be empty."""
    assigned = points.assigned_to(centres)
    if centres:
        squared_distances = _squared_distances_sql(
            points.axes, list(_compute_cluster_means(points, centres).values())
        )
        assigned = assigned.withColumn(
            "distance", F.expr(f"sqrt({squared_distances}[cluster])")
        )
    return assigned.select("npi", "cluster", "distance")


def summarise_clusters(
    assigned: DataFrame, axes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each cluster's size ``n``, per-axis mean and sum of squares ``within_ss``."""
    return assigned.groupBy(*by, "cluster").agg(
        F.expr("count(*) AS n"),
        *(F.expr(f"avg({axis}) AS {axis}") for axis in axes),
        F.expr(f"count(*) * ({_total_variance_sql(axes)}) AS within_ss"),
    )


def run_lloyd_iterations(points: PointSet, centres: Centres) -> Centres:
    """Run Lloyd's algorithm from the given centres, which MLlib's DataFrame API does not support.

    Each iteration is one aggregation. The centre of an empty cluster is left unchanged.
    """
    for _ in range(MAX_ITERATIONS if centres else 0):
        means = _compute_cluster_means(points, centres)
        previous, centres = centres, [
            means.get(i, centre) for i, centre in enumerate(centres)
        ]
        if (
            sum(math.dist(*pair) ** 2 for pair in zip(previous, centres))
            <= points.tolerance
        ):
            break
    return centres


def init_centres_at_quantiles(
    points: PointSet, axis: str, per_mille: Sequence[int]
) -> Centres:
    """Return the points at the given per-mille quantiles, ordering by ``axis`` and then ``npi``."""
    if not points.n:
        return []
    positions = [-(-points.n * quantile // 1000) for quantile in per_mille]
    selected = add_row_numbers(points.rows, [axis, "npi"]).filter(
        F.col("position").isin(positions)
    )
    points_by_position = {
        row[0]: row[1:] for row in selected.select("position", *points.axes).collect()
    }
    return [points_by_position[position] for position in positions]


def fit_kmeans(points: PointSet, k: int = N_CLUSTERS, seed: int = SEED) -> Centres:
    """Return the centres of ``k`` non-empty clusters, or one per distinct point if there are fewer.

    MLlib may leave a cluster empty, and a single outlier can inflate the variance enough to stop
    it early. Its result is therefore checked and refined until it converges.
    """
    if not points.n:
        return []
    centres = _fit_with_random_init(points, k, seed)
    for _ in range(MAX_ITERATIONS):
        means = list(_compute_cluster_means(points, centres).values())
        if len(means) < k:
            k = points.rows.select(*points.axes).distinct().limit(k).count()
        if len(means) < k:
            farthest = points.assigned_to(means).orderBy(F.desc("distance"), "npi")
            means.append(tuple(farthest.select(*points.axes).first()))
        elif len(centres) == k and _has_converged(points, centres, means):
            break
        centres = means
    return centres


def centres_to_table(
    spark: SparkSession, centres: Centres, features: Sequence[str]
) -> DataFrame:
    """Build a DataFrame with one row per centre: ``cluster`` and one column per feature."""
    schema = ", ".join(["cluster int", *(f"{name} double" for name in features)])
    return create_local_df(
        spark, [(i, *centre) for i, centre in enumerate(centres)], schema
    )


def centres_from_table(table: DataFrame, features: Sequence[str]) -> Centres:
    """Collect the centres from a DataFrame built by :func:`centres_to_table`."""
    return [row[1:] for row in sorted(table.select("cluster", *features).collect())]


def _total_variance_sql(axes: Sequence[str]) -> str:
    return " + ".join(f"var_pop({axis})" for axis in axes)


def _squared_distances_sql(axes: Sequence[str], centres: Centres) -> str:
    squared_distances = (
        " + ".join(
            f"pow({axis} - {double_sql(x)}, 2D)" for axis, x in zip(axes, centre)
        )
        for centre in centres
    )
    return f"array({', '.join(squared_distances)})"


def _compute_cluster_means(
    points: PointSet, centres: Centres
) -> dict[int, Sequence[float]]:
    means = points.assigned_to(centres).groupBy("cluster").avg(*points.axes)
    return {row[0]: row[1:] for row in sorted(means.collect())}


def _has_converged(points: PointSet, centres: Centres, means: Centres) -> bool:
    before = points.assigned_to(centres).selectExpr(*points.axes, "cluster AS before")
    after = assign_clusters(before, points.axes, means)
    [n_reassigned] = after.selectExpr("count_if(cluster != before)").first()
    return n_reassigned <= MAX_REASSIGNED_SHARE * points.n


def _fit_with_random_init(points: PointSet, k: int, seed: int) -> Centres:
    max_centre_shift = math.sqrt(points.tolerance / k)
    # Use the row solver because the block solver fails on fewer than k distinct points.
    estimator = KMeans(
        k=k, maxIter=MAX_ITERATIONS, tol=max_centre_shift, seed=seed, solver="row"
    )
    vectors = points.rows.select(
        array_to_vector(F.array(*points.axes)).alias("features")
    )
    return [centre.tolist() for centre in estimator.fit(vectors).clusterCenters()]
