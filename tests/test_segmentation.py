"""Tests for the k-means jobs against NumPy reference implementations."""

import csv
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from rxscreen.columns import CLUSTER_FEATURES
from rxscreen.models import kmeans, kmeans_sweep
from rxscreen.plans import csv_runs, segmentation
from rxscreen.plans.sql import build_equivalent_sql
from rxscreen.sources.layouts import PROVIDER_SUMMARY, SUMMARY_CSV
from rxscreen.sources.store import Store
from rxscreen.sources.tables import read_source
from tests.awkward_data import write_emptied_copy
from tests.comparison import assert_rows_equal, assert_tables_equal, run_sql


def _load_cluster_features(data_dir, table="provider_summary"):
    sql = build_equivalent_sql("cluster_inputs").replace("provider_summary", table)
    return (
        run_sql(sql, data_dir)
        .to_pandas()
        .set_index("npi")[list(CLUSTER_FEATURES)]
        .sort_index()
    )


def _distances(points, centres):
    return np.linalg.norm(np.asarray(points)[:, None] - np.asarray(centres), axis=2)


def _assert_converged(points, clusters, k=5):
    means = points.groupby(clusters).mean()
    assert list(means.index) == list(range(k))
    assert (
        _distances(points, means).argmin(axis=1) == clusters[points.index]
    ).mean() >= 0.99
    return means


@pytest.fixture(scope="module")
def points(awkward_data):
    return _load_cluster_features(awkward_data)


@pytest.fixture(scope="module")
def centres(points):
    """Compute reference centres with Lloyd's algorithm, initialized at fixed drug cost quantiles."""
    x = points.sort_values("total_drug_cost", kind="stable").to_numpy()
    centres = x[
        [-(-len(x) * per_mille // 1000) - 1 for per_mille in (400, 800, 950, 990, 999)]
    ]
    for _ in range(300):
        nearest = _distances(x, centres).argmin(axis=1)
        previous = centres.copy()
        for cluster in np.unique(nearest):
            centres[cluster] = x[nearest == cluster].mean(axis=0)
        if ((centres - previous) ** 2).sum() <= 1e-4 * x.var(axis=0).mean():
            break
    return centres


def test_repeatable_segments_match_reference_and_new_summaries_reuse_centres(
    spark, awkward_data, points, centres
):
    store = Store(spark)
    distances = _distances(points, centres)
    base_clusters = dict(zip(points.index, distances.argmin(axis=1).tolist()))
    segments = segmentation.repeatable_segments(spark, awkward_data, store.root)
    assert_rows_equal(
        segments,
        zip(base_clusters, base_clusters.values(), distances.min(axis=1).tolist()),
    )

    new_points = _load_cluster_features(awkward_data, "new_summary")
    expected = []
    for npi, centre_distances in zip(new_points.index, _distances(new_points, centres)):
        new_cluster = int(centre_distances.argmin())
        base_cluster = base_clusters.get(npi)
        expected.append(
            (
                npi,
                new_cluster,
                float(centre_distances.min()),
                base_cluster,
                None if base_cluster is None else new_cluster != base_cluster,
            )
        )
    assert_rows_equal(
        segmentation.assign_new_summaries(spark, awkward_data, store.root), expected
    )
    assert len(store.table("repeatable_centres").versions()) == 1


def test_cluster_profile(spark, awkward_data, points, centres):
    members = zip(points.index, _distances(points, centres).argmin(axis=1).tolist())
    sql = f"""
        SELECT *, row_number() OVER (ORDER BY fraud_rate DESC, cluster) = 1 AS is_riskiest
        FROM (
            SELECT
                cluster,
                count(*) AS n_providers,
                count(*) FILTER (npi <> 0 AND npi IN (SELECT npi FROM exclusions)) AS n_excluded,
                n_excluded / n_providers AS fraud_rate,
                avg(total_drug_cost) AS mean_cost,
                sum(total_drug_cost + 0 * total_claim_count)
                    / sum(total_claim_count + 0 * total_drug_cost) AS cost_per_claim,
                sum(opioid_claim_count + 0 * total_claim_count)
                    / sum(total_claim_count + 0 * opioid_claim_count) AS opioid_share,
                mode(specialty_description ORDER BY specialty_description) AS top_specialty
            FROM provider_summary
            JOIN (VALUES {", ".join(map(str, members))}) AS members (npi, cluster) USING (npi)
            GROUP BY cluster
        )
    """
    assert_tables_equal(
        segmentation.cluster_profile(spark, awkward_data), run_sql(sql, awkward_data)
    )


def test_segmentation_converges_and_preserves_nulls(spark, awkward_data, points):
    store = Store(spark)
    segments = segmentation.segment_providers(spark, awkward_data, store.root)
    unimputed = run_sql(build_equivalent_sql("reported_summaries"), awkward_data)
    assert_tables_equal(segments.drop("cluster"), unimputed)
    _assert_converged(points, segments.toPandas().set_index("npi").cluster)
    assert store.read("segment_centres").count() == 5


def test_exported_segments_include_all_summary_columns(spark, awkward_data):
    summary = read_source(spark, awkward_data, PROVIDER_SUMMARY).where(
        "bene_count IS NOT NULL"
    )
    assert_tables_equal(
        segmentation.exported_segments(spark, awkward_data).drop("cluster"), summary
    )


def test_centres_account_for_all_points_and_total_sum_of_squares(
    spark, awkward_data, points
):
    actual = (
        segmentation.cluster_centers(spark, awkward_data).orderBy("cluster").toPandas()
    )
    means = actual[list(CLUSTER_FEATURES)].to_numpy()
    sizes = actual.n_providers.to_numpy()
    assert sizes @ means == pytest.approx(points.sum().to_numpy())
    between_ss = sizes @ ((means - points.mean().to_numpy()) ** 2).sum(axis=1)
    assert actual.within_ss.sum() + between_ss == pytest.approx(
        len(points) * points.var(ddof=0).sum()
    )
    reassigned_sizes = np.bincount(_distances(points, means).argmin(axis=1))
    assert abs(reassigned_sizes - sizes).max() <= 0.01 * len(points)


def test_elbow_sweep(spark, awkward_data, points):
    sweep = segmentation.elbow_sweep(spark, awkward_data).orderBy("k").toPandas()
    assert list(sweep.k) == list(range(2, 16))
    assert list(sweep.total_ss) == pytest.approx(
        [len(points) * points.var(ddof=0).sum()] * 14
    )
    by_cost = points.sort_values("total_drug_cost").to_numpy()
    for k, cost in zip(sweep.k, sweep.cost):
        assert (
            0
            < cost
            < sum(len(x) * x.var(axis=0).sum() for x in np.array_split(by_cost, k))
        )
    gap_below_chord = (
        np.linspace(sweep.cost.iloc[0], sweep.cost.iloc[-1], 14) - sweep.cost
    )
    assert list(sweep.index[sweep.is_elbow]) == [gap_below_chord.argmax()]


def _make_1d_points(spark, values):
    pdf = pd.DataFrame({"npi": range(len(values)), "x": values})
    return kmeans.PointSet.from_rows(spark.createDataFrame(pdf), ["x"])


def test_batched_fits_match_individual_fits(spark):
    values = np.random.default_rng(3).normal(np.repeat([0.0, 10.0, 30.0], 200))
    points = _make_1d_points(spark, values)
    initial_centres = {2: [[0.0], [1.0]], 4: [[0.0], [4.0], [19.0], [1e6]]}
    for k, fit in kmeans_sweep.run_batched_lloyd_iterations(
        points, initial_centres
    ).items():
        expected_centres = kmeans.run_lloyd_iterations(points, initial_centres[k])
        assert np.ravel(fit.centres) == pytest.approx(
            np.ravel(expected_centres), abs=points.tolerance**0.5
        )
        min_distances = _distances(values[:, None], fit.centres).min(axis=1)
        assert fit.cost == pytest.approx((min_distances**2).sum())


@pytest.mark.parametrize("values", [[4.0], [0.5] * 5000, [0.0, 1.0, 1e6] * 2000])
def test_cost_is_zero_when_k_is_at_least_distinct_point_count(spark, values):
    assert kmeans_sweep.compute_costs_by_k(
        _make_1d_points(spark, values), [3, 9], "x"
    ) == {3: 0, 9: 0}


def test_elbow_of_linear_cost_curve_is_smallest_k():
    assert kmeans_sweep.find_elbow({2: 9.0, 3: 6.0, 4: 3.0, 5: 0.0}) == 2


def test_scaled_outliers(spark, awkward_data, points):
    log_points = np.log10(points.clip(lower=0) + 1)
    scaled = (log_points - log_points.mean()) / log_points.std(ddof=0)
    actual = segmentation.scaled_segment_outliers(spark, awkward_data).toPandas()
    actual = actual.set_index("npi").sort_index()
    means = _assert_converged(scaled, actual.cluster).to_numpy()
    distances = np.linalg.norm(scaled - means[actual.cluster], axis=1)
    assert actual.distance.to_numpy() == pytest.approx(distances)
    farthest = actual.distance.nlargest(-(-len(actual) // 100))
    assert set(actual.index[actual.is_outlier]) == set(farthest.index)


@pytest.mark.parametrize(
    ("values", "k"),
    [
        ([0.1] * 50, 1),
        ([0.1, 0.2, 0.7] * 50, 3),
        ([0.0] * 3000 + [1e-3, 2e-3, 1e9, 1e12], 5),
        ([*np.random.default_rng(7).exponential(size=3000), 1e9], 5),
    ],
)
def test_all_possible_clusters_are_used_despite_duplicates_and_outliers(
    spark, values, k
):
    points = _make_1d_points(spark, values)
    assigned = points.assigned_to(kmeans.fit_kmeans(points)).toPandas()
    _assert_converged(assigned[["x"]], assigned.cluster, k)


def test_jobs_return_no_rows_for_empty_provider_summary(spark, tiny_data, tmp_path):
    write_emptied_copy(Path(tiny_data), tmp_path, (PROVIDER_SUMMARY,))
    for job in (
        segmentation.segment_providers,
        segmentation.cluster_centers,
        segmentation.elbow_sweep,
        segmentation.cluster_profile,
        segmentation.assign_new_summaries,
        segmentation.scaled_segment_outliers,
    ):
        assert job(spark, str(tmp_path)).isEmpty()


def test_csv_input_is_segmented_like_table_input(spark, awkward_data):
    store = Store(spark)
    segments = csv_runs.segment_providers_from_csv(spark, awkward_data, store.root)
    expected_sql = f"FROM ({build_equivalent_sql('ingest_summary_csv')}) WHERE bene_count IS NOT NULL"
    assert_tables_equal(segments.drop("cluster"), run_sql(expected_sql, awkward_data))
    pdf = segments.toPandas()
    _assert_converged(pdf[list(CLUSTER_FEATURES)].astype(float).fillna(7), pdf.cluster)
    assert store.read("segment_centres").count() == 5
    assert not store.read("summary_quarantine").isEmpty()


def test_segmented_csv_files_preserve_all_input_columns(spark, tmp_path):
    header = ",".join(SUMMARY_CSV.required_headers)
    values = ",".join("1" * 12)
    (tmp_path / "a.csv").write_text(
        f'note,{header},cluster\n"a, ""b""\nc",{values},mine\n'
    )
    (tmp_path / "b.csv").write_text(f"{header},Note,a.b\n{values},other,x\n")
    csv_runs.segment_csv_feed(spark, f"{tmp_path}/*.csv", str(tmp_path / "out"))
    output_rows = []
    for path in tmp_path.glob("out/segments_csv/*/*.csv"):
        with path.open(newline="") as csv_file:
            output_rows += csv.DictReader(csv_file)
    columns = ("Note", "note_", "a.b", "cluster_", "cluster")
    actual = sorted([row[column] for column in columns] for row in output_rows)
    assert actual == [["", 'a, "b"\nc', "", "mine", "0"], ["other", "", "x", "", "0"]]
