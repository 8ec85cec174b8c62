"""Deterministic k-means. Unlike in Spark MLlib, the result does not depend on row order or partitioning."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    count_if,
    expr,
    lit,
    ln,
    struct,
    try_divide,
)

from specloom.functions.numbers import hash_fraction

N_STARTS = 6
MAX_PASSES = 100

# Centroids keyed by the index of their start (an independent initialization).
CentroidsByStart = Mapping[int, np.ndarray]


def kmeans(
    points: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    tolerance: float = 0.02,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Add each point's ``cluster`` and its ``sq_distance`` to that cluster's mean.

    Several k-means++ starts are initialized and refined together on the full dataset, sharing one pass per
    iteration. A start converges once the fraction of points that would change cluster is at most ``tolerance``.
    The start with the lowest cost is used. Raises ``RuntimeError`` if any has not converged after ``max_passes``.
    """
    centroids = _init_centroids(points, key, features, k)
    means, _, _ = _lloyd_pass(points, features, centroids, centroids)
    solutions = []
    for _ in range(max_passes):
        next_means, reassigned_fraction, costs = _lloyd_pass(
            points, features, means, centroids
        )
        converged = [
            start for start in means if reassigned_fraction[start] <= tolerance
        ]
        # Round the cost so that floating-point summation order cannot break ties between equally good starts.
        solutions += [
            (float(f"{costs[start]:.9g}"), start, centroids[start], means[start])
            for start in converged
        ]
        centroids, means = means, {
            start: next_means[start] for start in means if start not in converged
        }
        if not means:
            _, start, best_centroids, best_means = min(solutions)
            assigned = _explode_starts(
                points, centres={start: best_centroids}, means={start: best_means}
            )
            assigned = assigned.withColumn(
                "cluster", _nearest_centroid(features, "centres", k)
            )
            sq_distance = _sq_distance(features, "means", "cluster").alias(
                "sq_distance"
            )
            return assigned.select(*points.columns, "cluster", sq_distance)
    raise RuntimeError(f"K-means did not converge in {max_passes} passes")


def _init_centroids(
    points: DataFrame, key: str, features: Sequence[str], k: int
) -> CentroidsByStart:
    """Sample centroids with k-means++, weighting points by squared distance to the nearest centroid chosen so far."""
    centroids = dict(enumerate(np.zeros((N_STARTS, k, len(features)))))
    for n_chosen in range(k):
        weight = (
            array_min(_sq_distances(features, "centres", n_chosen))
            if n_chosen
            else lit(1.0)
        )
        # Weighted sampling by exponential race: the chance of the highest priority is proportional to the weight.
        priority = try_divide(weight, -ln(hash_fraction(key, "start", "chosen")))
        candidates = _explode_starts(points, centres=centroids).withColumn(
            "chosen", lit(n_chosen)
        )
        candidates = candidates.select(
            "start", struct(priority.alias("promptness"), *features).alias("entry")
        )
        # Grouping by start would force a sort-based aggregation, since the aggregate is a struct.
        samples = candidates.selectExpr(
            *[f"max(entry) FILTER (WHERE start = {start})" for start in centroids]
        ).first()
        for start, sample in enumerate(filter(None, samples)):
            centroids[start][n_chosen] = sample[1:]
    return centroids


def _lloyd_pass(
    points: DataFrame,
    features: Sequence[str],
    centroids: CentroidsByStart,
    prev_centroids: CentroidsByStart,
) -> tuple[CentroidsByStart, np.ndarray, np.ndarray]:
    """Run one Lloyd iteration and return the cluster means, reassigned fraction and cost for each start.

    The last two describe the clusters assigned by ``prev_centroids``: the fraction of points that change cluster,
    and the sum of squared distances from those clusters' points to the corresponding ``centroids``.
    """
    k = len(next(iter(centroids.values())))
    assigned = _explode_starts(points, centres=centroids, earlier=prev_centroids)
    assigned = assigned.withColumns(
        {
            "now": _nearest_centroid(features, "centres", k),
            "before": _nearest_centroid(features, "earlier", k),
        }
    )
    stat_aggs = [
        count("*"),
        count_if(expr("now != before")),
        F.sum(_sq_distance(features, "centres", "before")),
    ]
    clusters = (
        assigned.groupBy("start", "now")
        .agg(array(*map(avg, features)), *stat_aggs)
        .collect()
    )

    means = {start: matrix.copy() for start, matrix in centroids.items()}
    totals = np.zeros((N_STARTS, len(stat_aggs)))
    for start, cluster, mean, *stats in clusters:
        means[start][cluster] = mean
        totals[start] += stats
    n_points, n_reassigned, costs = totals.T
    return means, n_reassigned / np.maximum(n_points, 1), costs


def _explode_starts(points: DataFrame, **columns: CentroidsByStart) -> DataFrame:
    """Replicate each point for every ``start`` in the first mapping, adding that start's centroids as flat arrays."""

    def to_array_sql(centroids: np.ndarray) -> str:
        return (
            f"array({', '.join(f'{value!r}D' for value in centroids.ravel().tolist())})"
        )

    def to_struct_sql(start: int) -> str:
        return f"struct({start} AS start, {', '.join(f'{to_array_sql(by_start[start])} AS {name}' for name, by_start in columns.items())})"

    return points.selectExpr(
        "*",
        f"inline(array({', '.join(map(to_struct_sql, next(iter(columns.values()))))}))",
    )


def _sq_distance(
    features: Sequence[str], centroids_col: str, cluster: int | str
) -> Column:
    diffs = [
        f"({feature} - {centroids_col}[{len(features)} * {cluster} + {index}])"
        for index, feature in enumerate(features)
    ]
    return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))


def _sq_distances(features: Sequence[str], centroids_col: str, k: int) -> Column:
    return array(
        *[_sq_distance(features, centroids_col, cluster) for cluster in range(k)]
    )


def _nearest_centroid(features: Sequence[str], centroids_col: str, k: int) -> Column:
    distances = _sq_distances(features, centroids_col, k)
    return (array_position(distances, array_min(distances)) - 1).cast("int")
