"""K-means clustering that guarantees convergence and no empty clusters."""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, element_at, expr, lit, max_by, rint

from starmart.functions.measures import sum_columns
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize

Centroid = Sequence[float]


def cluster(
    points: DataFrame,
    axes: Sequence[str],
    k: int,
    weight_col: str | None = None,
    cell_size: float = 0.05,
    n_init: int = 3,
    tolerance: float = 0.002,
) -> DataFrame:
    """Add each point's 1-based `cluster` id and `centre`, the weighted mean of its cluster.

    Produces `k` clusters, or one per distinct point if there are fewer. Initial centroids come
    from the best of `n_init` MLlib runs. These make many passes, so they run on grid cells of
    `cell_size`, whose count plateaus as the data grows. Iterations on the full data follow until
    no cluster is empty and the relative cost improvement is below `tolerance`. `points` is scanned
    several times, so pass a materialized DataFrame.
    """
    weighted = points.withColumn("_weight", col(weight_col) if weight_col else lit(1))
    centroids = [[0.0] * len(axes)]
    means = centroids
    if not points.isEmpty():
        initial = _search_centroids(
            _aggregate_to_grid(weighted, axes, cell_size), axes, k, n_init
        )
        centroids, means = _iterate_to_convergence(
            weighted, axes, k, initial, tolerance
        )
    cluster_index = _nearest(axes, centroids)["position"]
    return points.withColumn("cluster", cluster_index + 1).withColumn(
        "centre", element_at(lit(means), col("cluster"))
    )


def _aggregate_to_grid(
    points: DataFrame, axes: Sequence[str], size: float
) -> DataFrame:
    """Aggregate the points in each grid cell to their weighted mean and total weight."""
    cells = points.groupBy(
        array(*(rint(col(axis) / size) for axis in axes)).alias("_cell")
    )
    merged = cells.agg(
        *(_weighted_mean(axis).alias(axis) for axis in axes), *sum_columns("_weight")
    )
    return materialize(merged.drop("_cell"), "cells")


def _weighted_mean(axis: str) -> Column:
    return F.sum(col("_weight") * col(axis)) / F.sum("_weight")


def _search_centroids(
    points: DataFrame, axes: Sequence[str], k: int, n_init: int
) -> list[Centroid]:
    vectors = VectorAssembler(inputCols=list(axes), outputCol="features").transform(
        points
    )

    def fit_kmeans(seed: int) -> tuple[float, list[Centroid]]:
        model = KMeans(k=k, seed=seed, weightCol="_weight", maxIter=15, tol=0.01).fit(
            vectors
        )
        return model.summary.trainingCost, sorted(
            c.tolist() for c in model.clusterCenters()
        )

    _, centroids = min(
        run_concurrently(points.sparkSession, range(n_init), fit_kmeans).values()
    )
    return centroids


def _iterate_to_convergence(
    points: DataFrame,
    axes: Sequence[str],
    k: int,
    centroids: list[Centroid],
    tolerance: float,
) -> tuple[list[Centroid], list[Centroid]]:
    """Return the converged centroids for assigning points, and the resulting cluster means."""
    prev_result, prev_cost = None, 0.0
    while True:
        means, cost, farthest_point = _run_kmeans_step(points, axes, centroids)
        if len(means) < k and farthest_point:
            centroids = [*means, farthest_point]
            prev_result = None
        elif prev_result and cost >= (1 - tolerance) * prev_cost:
            return prev_result
        else:
            prev_result = (centroids, means)
            prev_cost = cost
            centroids = means


def _run_kmeans_step(
    points: DataFrame, axes: Sequence[str], centroids: list[Centroid]
) -> tuple[list[Centroid], float, Centroid | None]:
    """Assign each point to its nearest centroid and recompute the cluster means.

    Returns the means of the non-empty clusters, the cost relative to those means, and the point
    farthest from its centroid among clusters with multiple distinct points, if any.
    """
    weight = col("_weight")
    point = array(*axes)
    nearest = col("_nearest")
    clusters = (
        points.withColumn("_nearest", _nearest(axes, centroids))
        .groupBy(nearest["position"].alias("position"))
        .agg(
            F.sum(weight).alias("weight"),
            array(*map(_weighted_mean, axes)).alias("mean"),
            F.sum(weight * nearest["square"]).alias("cost"),
            reduce(operator.or_, (F.min(axis) < F.max(axis) for axis in axes)).alias(
                "varies"
            ),
            F.max(nearest["square"]).alias("reach"),
            max_by(point, nearest["square"]).alias("outermost"),
        )
        .collect()
    )
    clusters.sort(key=lambda row: row.position)
    # Moving a centroid to its cluster mean reduces the cost by weight * squared distance moved.
    gain = sum(
        row.weight * math.dist(row.mean, centroids[row.position]) ** 2
        for row in clusters
    )
    cost = max(sum(row.cost for row in clusters) - gain, 0.0)
    reseed_candidates = [(row.reach, row.outermost) for row in clusters if row.varies]
    _, farthest_point = max(reseed_candidates, default=(0, None))
    return [row.mean for row in clusters], cost, farthest_point


def _nearest(axes: Sequence[str], centroids: list[Centroid]) -> Column:
    """Return the nearest centroid's squared distance (`square`) and `position` as a struct."""

    def sq_dist(centroid: Centroid) -> str:
        return " + ".join(
            f"pow(`{axis}` - ({value!r}D), 2)" for axis, value in zip(axes, centroid)
        )

    structs = (
        f"struct({sq_dist(c)} AS square, {n} AS position)"
        for n, c in enumerate(centroids)
    )
    return expr(f"array_min(array({', '.join(structs)}))")
