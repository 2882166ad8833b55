"""Nearest neighbours by Euclidean distance, with most distances abandoned after a few dimensions.

Vectors are dealt into lists around centroids, and a query probes the lists whose centroids are
nearest. Within a list, vectors are rotated at random and kept in blocks of columns. A query reads
block after block; after each one a hypothesis test compares the distance so far, scaled up, with the
best distances known, and gives up candidates that are very unlikely to come near. What is left is
measured exactly on the original vectors, in double precision.

Centroids, rotation and the number of probed lists are fitted on a bounded sample. Every vector is
indexed, and identical vectors are searched once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.session import materialize, ship_package

#: Vectors in the fitting sample at most, and queries of it on which probing is measured.
SAMPLE, TRIAL_QUERIES = 16384, 400
#: Lists at most; there are fewer for fewer vectors. Recall that probing has to reach on the sample.
MOST_LISTS, SAMPLE_RECALL = 512, 0.98
#: Columns per block, and how many standard deviations a candidate must look too far.
BLOCK_COLUMNS, CAUTION = 16, 2.1
#: Vectors and queries of a list that one task compares at a time.
LIST_PART, QUERY_PART = 20000, 5000


@dataclass
class ListIndex:
    """Centroids, a random rotation and the number of lists to probe."""

    centroids: np.ndarray
    rotation: np.ndarray
    probes: int

    def nearest_lists(self, vectors: np.ndarray, count: int) -> np.ndarray:
        far = (self.centroids ** 2).sum(axis=1) - 2 * vectors @ self.centroids.T
        return np.argsort(far, axis=1, kind="stable")[:, :count]


def _k_means(points: np.ndarray, count: int) -> np.ndarray:
    random = np.random.default_rng(0)
    centroids = points[random.choice(len(points), count, replace=False)].copy()
    for _ in range(12):
        near = ((centroids ** 2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)
        sizes = np.bincount(near, minlength=count)
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, points)
        filled = sizes > 0
        centroids[filled] = sums[filled] / sizes[filled, None]
    return centroids


def fit_index(sample: np.ndarray, total: int, k: int) -> ListIndex:
    """Fit on sample vectors for ``total`` vectors; probe until the sample's recall is high enough."""
    sample = sample.astype(np.float32)
    rotation, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(sample.shape[1],) * 2))
    lists = int(np.clip(np.sqrt(total) / 2, 1, min(MOST_LISTS, max(1, len(sample) // 16))))
    index = ListIndex(_k_means(sample, lists), rotation.astype(np.float32), lists)
    home = index.nearest_lists(sample, 1)[:, 0]
    queries = sample[:TRIAL_QUERIES]
    far = (sample ** 2).sum(axis=1) - 2 * queries @ sample.T
    nearest = np.argsort(far, axis=1)[:, :k + 1]
    order = index.nearest_lists(queries, lists)
    needed = (order[:, None, :] == home[nearest][:, :, None]).argmax(axis=2)
    index.probes = int(np.quantile(needed, SAMPLE_RECALL, method="higher")) + 1
    return index


def scan_list(columns: np.ndarray, vectors: np.ndarray, query: np.ndarray, turned: np.ndarray,
              k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and distances of the ``k`` nearest in one list, rotated ``columns`` first."""
    size = len(columns)
    first = np.arange(min(4 * k, len(vectors)))
    known = ((vectors[first] - query) ** 2).sum(axis=1)
    limit = np.partition(known, k - 1)[k - 1] if len(first) > k else np.inf
    alive, sums = np.arange(len(vectors)), np.zeros(len(vectors), np.float32)
    for start in range(0, size, BLOCK_COLUMNS):
        stop = min(size, start + BLOCK_COLUMNS)
        block = columns[start:stop, alive] if len(alive) < len(vectors) else columns[start:stop]
        sums = sums + ((block - turned[start:stop, None]) ** 2).sum(axis=0)
        likely = 1.0001 * limit * (1 + (CAUTION / np.sqrt(stop) if stop < size else 0)) ** 2
        keep = sums * (size / stop) <= likely + 1e-9
        alive, sums = alive[keep], sums[keep]
    exact = np.sqrt(((vectors[alive] - query) ** 2).sum(axis=1))
    return alive, exact


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors of each query, of ``vectors`` (``vec_id``, ``embedding``).

    ``queries`` holds the ``vec_id`` of the vectors to search for. Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score`` (the distance), nearest first, ties to the smaller ``vec_id``; all
    others if there are fewer. Vectors that are null, empty, zero, hold a null or non-finite component
    or differ in length from most of the sample take no part. Repeated rows count once, extra columns
    are ignored, and an empty table has an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    valid = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        "vec_id is not null and forall(embedding, x -> x is not null and abs(x) < double('inf')) "
        "and exists(embedding, x -> x <> 0)")
    same = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = materialize(valid.dropDuplicates(["vec_id"]).withColumn("copy", F.row_number().over(same))
                           .where(F.col("copy") <= k + 1))
    heads = distinct.where("copy = 1").drop("copy")
    sample = heads.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toPandas()["embedding"]
    schema = "query_id long, rank int, vec_id long, score double"
    if not len(sample):
        return spark.createDataFrame([], schema)
    length = int(sample.map(len).mode()[0])
    fitted = fit_index(np.stack(sample[sample.map(len) == length]), heads.count(), k)
    index = spark.sparkContext.broadcast(fitted)
    heads = heads.where(F.size("embedding") == length)

    @F.pandas_udf("array<int>")
    def home(embedding: pd.Series) -> pd.Series:
        return pd.Series(list(index.value.nearest_lists(np.stack(embedding).astype(np.float32), 1)))

    @F.pandas_udf("array<int>")
    def probed(embedding: pd.Series) -> pd.Series:
        return pd.Series(list(index.value.nearest_lists(np.stack(embedding).astype(np.float32),
                                                        index.value.probes)))

    asked = valid.join(queries.select(F.col("vec_id").cast("long")).distinct(), "vec_id", "left_semi")
    asked = materialize(asked.where(F.size("embedding") == length).dropDuplicates(["vec_id"]))
    each = asked.groupBy("embedding").agg(F.min("vec_id").alias("asked_id"))
    listed = materialize(heads.withColumn("list", home("embedding")[0]))
    probes = materialize(each.withColumn("list", F.explode(probed("embedding"))))
    sizes = materialize(
        listed.groupBy("list").agg(F.ceil(F.count("*") / LIST_PART).alias("parts"))
        .join(probes.groupBy("list").agg(F.ceil(F.count("*") / QUERY_PART).alias("query_parts")), "list"))

    def dealt(table: DataFrame, key: str, own: str, other: str) -> DataFrame:
        """Put a row into one part of its own side and into all parts of the other."""
        return (table.join(F.broadcast(sizes), "list")
                .withColumn(own[:-1], F.pmod(F.xxhash64(key), F.col(own)))
                .withColumn(other[:-1], F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
                .select("list", "part", "query_part", key, "embedding"))

    def search(candidates: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(candidates) and len(wanted):
            rotation = index.value.rotation
            rows = np.stack(candidates["embedding"])
            columns = np.ascontiguousarray((rows.astype(np.float32) @ rotation).T)
            points = np.stack(wanted["embedding"])
            ids = candidates["vec_id"].to_numpy()
            for asked_id, point, turned in zip(wanted["asked_id"], points, points.astype(np.float32) @ rotation,
                                               strict=True):
                found, far = scan_list(columns, rows, point, turned, k + 1)
                best = np.lexsort((ids[found], far))[:k + 1]
                out.append(pd.DataFrame({"asked_id": asked_id, "head": ids[found[best]], "score": far[best]}))
        return pd.concat(out) if out else pd.DataFrame({"asked_id": [], "head": [], "score": []})

    key = ["list", "part", "query_part"]
    found = (dealt(listed, "vec_id", "parts", "query_parts").groupBy(*key)
             .cogroup(dealt(probes, "asked_id", "query_parts", "parts").groupBy(*key))
             .applyInPandas(search, "asked_id long, head long, score double"))
    nearest = Window.partitionBy("asked_id").orderBy("score", "head")
    best = found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)
    copies = (distinct.withColumn("head", F.first("vec_id").over(same)).select("head", "vec_id"))
    answers = (best.join(copies, "head")
               .withColumn("place", F.row_number().over(Window.partitionBy("asked_id").orderBy("score", "vec_id")))
               .where(F.col("place") <= k + 1).select("asked_id", "vec_id", "score"))
    own = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (asked.withColumnRenamed("vec_id", "query_id").join(each, "embedding").select("query_id", "asked_id")
            .join(answers, "asked_id").where("query_id <> vec_id")
            .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
