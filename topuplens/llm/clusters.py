"""K-means clustering of vectors in exact integer arithmetic, each vector's centroid found by Orchard's search.

Every centroid has a list of the others, nearest first. A vector starts at some centroid and walks down its list. When
it meets a closer centroid, it goes on with that one's list, and it never measures a centroid twice. By the triangle
inequality no centroid can win that lies more than twice the vector's distance from the current one, so there the walk
ends.

Tasks get the centroids and return sums for each cluster, so what is shuffled or gathered depends on the number of
clusters and components, not on the number of vectors or on how unevenly they fall into clusters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topuplens.session import run_folder

ROWS_AT_ONCE = 2048
#: Scaled components stay within this, so squared distances of up to 64 components fit a 64-bit integer.
LARGEST = 2**27
LARGEST_LONG = 2**63 - 1
RESULT = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


class Centroids:
    """Centroids with their neighbour lists."""

    def __init__(self, places: np.ndarray):
        self.places = places
        number = len(places)
        between = np.array([((places - one) ** 2).sum(axis=1) for one in places]).reshape(number, number)
        np.fill_diagonal(between, -1)
        self.order = between.argsort(axis=1, kind="stable")[:, 1:]
        # The walk ends where the squared distance between centroids is over four times the vector's own.
        self.ends = (np.take_along_axis(between, self.order, axis=1) - 1) // 4

    def nearest(self, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of every row of ``v``, the smaller number on ties, and the squared distance to it."""
        near, at = np.zeros(len(v), np.int64), np.zeros(len(v), np.int64)
        best = ((v - self.places[0]) ** 2).sum(axis=1)
        visited = np.zeros((len(v), len(self.places)), bool)
        visited[:, 0] = True
        walking = np.arange(len(v))
        while True:
            walking = walking[at[walking] < len(self.places) - 1]
            walking = walking[best[walking] > self.ends[near[walking], at[walking]]]
            if not len(walking):
                return near, best
            met = self.order[near[walking], at[walking]]
            at[walking] += 1
            fresh = ~visited[walking, met]
            rows, met = walking[fresh], met[fresh]
            visited[rows, met] = True
            far = ((v[rows] - self.places[met]) ** 2).sum(axis=1)
            closer = (far < best[rows]) | ((far == best[rows]) & (met < near[rows]))
            rows = rows[closer]
            near[rows], best[rows], at[rows] = met[closer], far[closer], 0


def scaled_vectors(vectors: DataFrame, key: str, vector: str, width: int, scale: int) -> DataFrame:
    """``id`` and ``v`` (components times ``scale``, floored) of vectors with ``width`` finite components.

    Scaled components beyond ``LARGEST`` count as that.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            starts, sizes = np.asarray(lists.offsets)[:-1], np.asarray(lists.value_lengths().fill_null(0))
            fit = np.flatnonzero(sizes == width)
            x = lists.values.to_numpy(zero_copy_only=False)[starts[fit][:, None] + np.arange(width)]  # null becomes NaN
            fine = np.isfinite(x).all(axis=1)
            v = np.clip(np.floor(x[fine] * scale), -LARGEST, LARGEST).astype(np.int32)
            bounds = pa.array(np.arange(len(v) + 1) * width, pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(fit[fine])), pa.ListArray.from_arrays(bounds, v.ravel())], ["id", "v"])

    rows = vectors.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("x"))
    return rows.mapInArrow(run, "id long, v array<int>")


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            yield part.column(0), part.column(1).flatten().to_numpy().astype(np.int64).reshape(-1, width)


def _cluster_sums(rows: DataFrame, centroids: Centroids) -> DataFrame:
    """For each cluster and component: the vectors' sum, and their number."""
    number, width = centroids.places.shape
    shared = rows.sparkSession.sparkContext.broadcast(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((number, width), np.int64), np.zeros(number, np.int64)
        for _, v in _blocks(batches, width):
            near = shared.value.nearest(v)[0]
            order = near.argsort(kind="stable")
            found, first = np.unique(near[order], return_index=True)
            sums[found] += np.add.reduceat(v[order], first, axis=0)
            counts += np.bincount(near, minlength=number)
        met = np.flatnonzero(counts)
        columns = [np.repeat(met, width), np.tile(np.arange(width), len(met)), sums[met].ravel(), np.repeat(counts[met], width)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["cluster", "place", "total", "n"])

    return rows.mapInArrow(run, "cluster long, place long, total long, n long").groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def _assign(rows: DataFrame, centroids: Centroids) -> DataFrame:
    width = centroids.places.shape[1]
    shared = rows.sparkSession.sparkContext.broadcast(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, v in _blocks(batches, width):
            near, far = shared.value.nearest(v)
            yield pa.RecordBatch.from_arrays([ids, pa.array(near, pa.int32()), pa.array(far)], ["id", "cluster", "distance"])

    return rows.mapInArrow(run, "id long, cluster int, distance long")


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, width: int = 64, scale: int = 64, seed: int = 1, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """For every usable vector: key, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    Components are multiplied by ``scale`` and floored. The first centroids are the vectors with the smallest sha256
    of ``seed:key``; each round assigns all vectors to their nearest centroid and moves every centroid to the floored
    mean of its vectors. A centroid without vectors stays. The result belongs to the centroids after the last round.
    Inertia is the sum of the distances, of the cluster and of all; sums too large for a 64-bit integer show the
    largest one. The digest is of the centroid's components, joined by commas.

    Vectors that are null, of another width, or hold null or non-finite components take no part. Rows without a key
    are clustered but never chosen as first centroids; rows that repeat a key each count. With fewer vectors than
    ``clusters`` there are fewer centroids, and without any the result is empty. The neighbour lists take 16 bytes
    for each pair of centroids, which suits up to a few thousand of them.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "clusters")
    scaled_vectors(vectors, key, vector, width, scale).write.parquet(f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chosen = rows.where("id is not null").orderBy(digest, "v").limit(clusters).select("v").collect()
    if not chosen:
        return spark.createDataFrame([], f"`{key}` long, {RESULT}")
    centroids = Centroids(np.array([r["v"] for r in chosen], np.int64))
    for _ in range(rounds):
        places = centroids.places.copy()
        for r in _cluster_sums(rows, centroids).collect():
            places[r["cluster"], r["place"]] = r["total"] // r["n"]
        centroids = Centroids(places)
    _assign(rows, centroids).write.parquet(f"{folder}/assigned")
    assigned = spark.read.parquet(f"{folder}/assigned")

    totals = {r["cluster"]: int(r["total"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("total")).collect()}
    inertia = min(sum(totals.values()), LARGEST_LONG)
    digests = [hashlib.sha256(",".join(map(str, place)).encode()).hexdigest() for place in centroids.places.tolist()]
    about = spark.createDataFrame([(c, min(t, LARGEST_LONG), inertia, digests[c]) for c, t in totals.items()], RESULT.replace("distance long, ", ""))
    return assigned.join(F.broadcast(about), "cluster").select(F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
