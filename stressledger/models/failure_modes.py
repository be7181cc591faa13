"""Failure mode clustering: k-means on each failed device's drift ratios at the time of failure.

Lloyd iterations run in Spark over all failed devices. Centroids are initialized from the best of
many cheap restarts on a coarse grid of the points. This avoids poor local optima and, unlike
random sampling, does not depend on how the data is partitioned.
"""

import numpy as np
from pyspark.sql import DataFrame

from stressledger.conventions import STANDARD_METRICS
from stressledger.functions.sql import sql_literal, sql_literal_list, aliased_exprs
from stressledger.operators.joins import lookup
from stressledger.sources.scratch import materialize

Centroids = list[list[float]]

_SIGNATURE_METRICS = {
    "log_idss": STANDARD_METRICS["idss_600v"],
    "log_igss": STANDARD_METRICS["igss_pos"],
    "log_ron": STANDARD_METRICS["ron_pos"],
}
_POINT_SQL = f"array({', '.join(_SIGNATURE_METRICS)})"
_MEAN_POINT_SQL = f"array({', '.join(f'avg({axis})' for axis in _SIGNATURE_METRICS)})"

_GRID_STEPS = 32
_N_RESTARTS = 24
_MAX_RESTART_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-9


def build_failure_signatures(lifetimes: DataFrame, drift: DataFrame) -> DataFrame:
    """Return the log10 of each failed device's three drift ratios at the run where it failed."""
    failures = lifetimes.where("failed").selectExpr("device_id", "end_run_no AS run_no")
    ratios = drift.where(f"metric IN ({sql_literal_list(_SIGNATURE_METRICS.values())})")
    log_ratio_exprs = {
        axis: f"log10(max(ratio) FILTER (WHERE metric = {sql_literal(metric)}))"
        for axis, metric in _SIGNATURE_METRICS.items()
    }
    failure_ratios = lookup(ratios, failures, ["device_id", "run_no"], "left_semi")
    return (
        failure_ratios.groupBy("device_id")
        .agg(*aliased_exprs(**log_ratio_exprs))
        .dropna()
    )


def _aggregate_to_grid(
    points: DataFrame, extent: float
) -> tuple[np.ndarray, np.ndarray]:
    """Bin points into a fixed-size grid and return the mean and count of each non-empty cell."""
    cell_width = extent / _GRID_STEPS or 1.0
    cell_keys = aliased_exprs(
        **{
            f"{axis}_cell": f"rint({axis} / {cell_width}D)"
            for axis in _SIGNATURE_METRICS
        }
    )
    cells = sorted(
        points.groupBy(*cell_keys)
        .agg(*aliased_exprs(mean=_MEAN_POINT_SQL, n="count(*)"))
        .collect()
    )
    return np.array([cell.mean for cell in cells]).round(9), np.array(
        [cell.n for cell in cells]
    )


def _run_weighted_kmeans(
    means: np.ndarray, counts: np.ndarray, k: int, seed: int
) -> tuple[float, Centroids]:
    """Run weighted k-means++ on grid cells and return the inertia and the sorted centroids."""

    def squared_distances(centroids: Centroids) -> np.ndarray:
        return ((means[:, None, :] - np.array(centroids)) ** 2).sum(axis=2)

    rng = np.random.default_rng(seed)
    centroids, sampling_weights = [], counts
    while len(centroids) < k and sampling_weights.any():
        centroids.append(
            means[
                rng.choice(len(means), p=sampling_weights / sampling_weights.sum())
            ].tolist()
        )
        sampling_weights = counts * squared_distances(centroids).min(axis=1)
    for _ in range(_MAX_RESTART_ITERATIONS):
        labels = squared_distances(centroids).argmin(axis=1)
        masks = [labels == label for label in np.unique(labels)]
        new_centroids = [
            np.average(means[mask], axis=0, weights=counts[mask]).tolist()
            for mask in masks
        ]
        if new_centroids == centroids:
            break
        centroids = new_centroids
    return float(counts @ squared_distances(centroids).min(axis=1)), sorted(centroids)


def _assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add `mode_no`, the index of the nearest centroid, and the squared `distance` to it."""
    distances_sql = ", ".join(
        " + ".join(
            f"pow({axis} - {coordinate}D, 2)"
            for axis, coordinate in zip(_SIGNATURE_METRICS, centroid)
        )
        for centroid in centroids
    )
    return points.selectExpr("*", f"array({distances_sql}) AS distances").selectExpr(
        *points.columns,
        "int(array_position(distances, array_min(distances)) - 1) AS mode_no",
        "array_min(distances) AS distance",
    )


def _update_centroids(points: DataFrame, centroids: Centroids, k: int) -> Centroids:
    """Recompute centroids as cluster means. If fewer than `k`, add one at the farthest point."""
    agg_exprs = aliased_exprs(
        mean=_MEAN_POINT_SQL,
        divisible=f"min({_POINT_SQL}) <> max({_POINT_SQL})",
        farthest=f"max(struct(distance, {_POINT_SQL} AS point))",
    )
    clusters = sorted(
        _assign_clusters(points, centroids).groupBy("mode_no").agg(*agg_exprs).collect()
    )
    new_centroids = [cluster.mean for cluster in clusters]
    farthest_points = [cluster.farthest for cluster in clusters if cluster.divisible]
    return (
        [*new_centroids, max(farthest_points).point]
        if len(new_centroids) < k and farthest_points
        else new_centroids
    )


def failure_mode_clusters(signatures: DataFrame, k: int = 3) -> DataFrame:
    """Run k-means to convergence and add each failure's cluster ID as `mode_no`."""
    points = materialize(signatures)
    extents_sql = ", ".join(f"max({axis}) - min({axis})" for axis in _SIGNATURE_METRICS)
    extent = points.selectExpr(f"greatest({extents_sql})").first()[0]
    if extent is None:
        return points.selectExpr("*", "0 AS mode_no")
    means, counts = _aggregate_to_grid(points, extent)
    _, centroids = min(
        _run_weighted_kmeans(means, counts, k, seed) for seed in range(_N_RESTARTS)
    )
    while True:
        new_centroids = _update_centroids(points, centroids, k)
        if len(new_centroids) == len(centroids) and np.allclose(
            new_centroids, centroids, 0, _CONVERGENCE_TOLERANCE * extent
        ):
            break
        centroids = new_centroids
    return _assign_clusters(points, centroids).drop("distance")


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and centroid."""
    centroid_exprs = {axis: f"avg({axis})" for axis in _SIGNATURE_METRICS}
    return clustered.groupBy("mode_no").agg(
        *aliased_exprs(n_devices="count(*)", **centroid_exprs)
    )
