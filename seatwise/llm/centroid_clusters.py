"""Cluster vectors around centroids with whole-number arithmetic, so that every run gives the same result.

Components become whole numbers (``floor(scale * x)``). Every round measures each vector against the
centroids, which stand in the expression as literal arrays, and sums the vectors of each cluster column by
column. All of it is built-in expressions. Only one row of sums for each cluster reaches the driver.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.session import materialize

#: Whole-number components must be smaller than this, so that squared distances fit 64 bits.
COMPONENT_LIMIT = 1 << 27


def whole_vectors(vectors: DataFrame, dimensions: int = 64, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``point`` (whole-number components) of all vectors that can be clustered.

    Vectors that are null, have another length, or hold null, non-finite or huge components (see
    ``COMPONENT_LIMIT``) take no part.
    """
    def usable(x: Column) -> Column:
        return F.abs(x.cast("double") * scale) < COMPONENT_LIMIT - 1

    return (vectors.where((F.size("embedding") == dimensions) & F.forall("embedding", usable))
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("point")))


def first_centroids(points: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The points whose hashed ids come first: a choice that ignores the order of rows."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    rows = points.orderBy(key.asc_nulls_last(), "point").limit(clusters).select("point").collect()
    return [list(row.point) for row in rows]


def nearest_centroid(point: str, centroids: list[list[int]]) -> Column:
    """The struct (``distance``, ``cluster``) of the nearest centroid; ties go to the smaller number."""
    def distance(centroid: list[int]) -> Column:
        literal = F.expr(f"array({','.join(f'{x}L' for x in centroid)})")
        squares = F.zip_with(F.col(point), literal, lambda x, y: (x - y) * (x - y))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square)

    return F.array_min(F.array(*(F.struct(distance(centroid).alias("distance"), F.lit(i).alias("cluster"))
                                 for i, centroid in enumerate(centroids))))


def _moved(points: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid after one round: the floored mean of its points, or itself without any."""
    sums = (points.select("point", nearest_centroid("point", centroids)["cluster"].alias("cluster"))
            .groupBy("cluster")
            .agg(F.count("*"), *(F.sum(F.get("point", F.lit(i))) for i in range(len(centroids[0])))))
    moved = list(centroids)
    for cluster, count, *totals in sums.collect():
        moved[cluster] = [total // count for total in totals]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64,
                    scale: int = 64, seed: int = 1) -> DataFrame:
    """Assign every usable vector (``vec_id``, ``embedding``) to one of ``clusters`` centroids.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, in whole numbers), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all; null beyond 64 bits) and
    ``centroid_sha256`` (of the centroid's comma-joined components). With fewer vectors than clusters
    there are as many clusters as vectors; no vectors give no rows. Repeated rows count each time;
    other columns are ignored. ``clusters`` times ``dimensions`` numbers are the most that the driver holds.
    """
    spark = vectors.sparkSession
    points = materialize(whole_vectors(vectors, dimensions, scale))
    centroids = first_centroids(points, clusters, seed)
    if not centroids:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    for _ in range(rounds):
        centroids = _moved(points, centroids)
    assigned = materialize(points.select("vec_id", nearest_centroid("point", centroids).alias("nearest"))
                           .select("vec_id", "nearest.cluster", "nearest.distance"))
    sums = dict(assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())

    def fitting(total) -> int | None:
        return int(total) if total < 1 << 63 else None

    facts = [(cluster, fitting(total), fitting(sum(sums.values())),
              hashlib.sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest())
             for cluster, total in sums.items()]
    by_cluster = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (assigned.join(F.broadcast(by_cluster), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
