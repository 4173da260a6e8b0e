"""Centroid clustering of integer vectors, with exact distances and a table of pivot distances.

The distances of every vector to a few fixed pivots are measured once and stored beside it.  In
each round, the distances of a centroid to the same pivots bound its distance to a vector from
below: by the triangle inequality, it is at least the difference of the two.  Only centroids
that this bound leaves in question are compared, by exact integer distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemask.llm.text import staged, table
from lakemask.llm.vectors import matrix, summed, usable

PIVOTS = 12
_SLACK = 1e-9  # relative; far above the rounding of square roots, so no centroid is left out by it


def _pivots(points: np.ndarray, count: int) -> np.ndarray:
    """Points that lie far from each other: each next one is the farthest from those before."""
    chosen = [0]
    nearest = ((points - points[0]) ** 2).sum(axis=1)
    while len(chosen) < min(count, len(points)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
    return points[chosen]


def _to_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((points - p) ** 2).sum(axis=1)) for p in pivots], axis=1)


def nearest(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point and its squared distance; ties go to the smaller number."""
    of_centroids = _to_pivots(centroids, pivots)
    bound = np.zeros((len(points), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, p, None] - of_centroids[None, :, p]), out=bound)
    bound = (bound * (1 - _SLACK) - _SLACK * to_pivots.max(axis=1, initial=0)[:, None]).clip(0) ** 2
    # The centroid with the least bound is likely close, so its distance rules out many others.
    cluster = bound.argmin(axis=1)
    distance = ((points - centroids[cluster]) ** 2).sum(axis=1)
    for c in range(len(centroids)):
        asked = np.flatnonzero((bound[:, c] <= distance) & (cluster != c))
        found = ((points[asked] - centroids[c]) ** 2).sum(axis=1)
        better = (found < distance[asked]) | ((found == distance[asked]) & (c < cluster[asked]))
        cluster[asked[better]], distance[asked[better]] = c, found[better]
    return cluster, distance


def clusters(vectors: DataFrame, first: Column, k: int, rounds: int, vector: str = "v",
             pivots: int = PIVOTS) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``cluster`` and ``distance`` (squared), and the final centroids.

    ``vector`` holds integers (bigint), all arrays of one length, whose squared distances fit into
    a long.  The ``k`` rows that come first by ``first`` are the first centroids (ties: by their
    vectors); fewer rows make fewer centroids.  In each of ``rounds`` rounds, every centroid moves
    to the mean of its vectors, each component rounded down; one without vectors stays.
    Repeated rows are vectors of their own.
    """
    starts = vectors.select(F.col(vector).alias("v"), first.alias("first")).orderBy(
        F.col("first").asc_nulls_last(), "v").limit(k).collect()
    centroids = np.array([r.v for r in starts], np.int64)
    if not starts:
        return vectors.withColumn("cluster", F.lit(0)).withColumn("distance", F.lit(0).cast("bigint")), centroids
    fixed = _pivots(centroids, pivots)
    measure = F.arrow_udf(lambda v: pa.FixedSizeListArray.from_arrays(
        pa.array(_to_pivots(matrix(v), fixed).ravel()), len(fixed)).cast(pa.list_(pa.float64())), "array<double>")
    rows = staged(vectors.withColumn("_pivots", measure(F.col(vector))), "pivot-table")
    used = rows.select(vector, "_pivots")
    dim = centroids.shape[1]

    for _ in range(rounds):
        now = centroids

        def add(batch: pa.RecordBatch) -> np.ndarray:
            points = matrix(batch.column(0))
            cluster, _ = nearest(points, matrix(batch.column(1)), now, fixed)
            sums = np.zeros((len(now), dim + 1), np.int64)
            np.add.at(sums[:, :dim], cluster, points)
            sums[:, dim] = np.bincount(cluster, minlength=len(now))
            return sums

        sums = summed(used, add, (len(centroids), dim + 1), "bigint")
        size = sums[:, dim:]
        centroids = np.where(size > 0, sums[:, :dim] // np.maximum(size, 1), centroids)

    last = centroids

    def assign(v: pa.Array, to_pivots: pa.Array) -> pa.Array:
        cluster, distance = nearest(matrix(v), matrix(to_pivots), last, fixed)
        return pa.StructArray.from_arrays([pa.array(cluster.astype(np.int32)), pa.array(distance)], ["cluster", "distance"])

    found = rows.withColumn("_found", F.arrow_udf(assign, "cluster int, distance bigint")(F.col(vector), F.col("_pivots")))
    return (found.withColumn("cluster", F.col("_found.cluster")).withColumn("distance", F.col("_found.distance"))
            .drop("_found", "_pivots")), last


def embedding_clusters(spark: SparkSession, tables_dir: str, k: int = 40, rounds: int = 5, dim: int = 64,
                       seed: int = 2) -> DataFrame:
    """The cluster of every embedding of ``dim`` components, in 1/256 steps, with the spread of the clusters.

    Embeddings of other lengths, or with null or non-finite components, are left out.  The first
    centroids are those whose hash of ``seed`` and id comes first.
    """
    x = table(spark, tables_dir, "embeddings").where((F.size("embedding") == dim) & usable(F.col("embedding")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256))
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    assigned, centroids = clusters(x.select("vec_id", steps.alias("v")), place, k, rounds)
    assigned = staged(assigned.select("vec_id", "cluster", "distance"), "clusters")
    names = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    spread = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    named = spark.createDataFrame(names, "cluster int, centroid_sha256 string")
    total = assigned.agg(F.sum("distance")).first()[0]
    # One row per centroid, so both are small whatever the number of vectors.
    return assigned.join(F.broadcast(spread.join(F.broadcast(named), "cluster")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("bigint").alias("inertia"), "centroid_sha256")
