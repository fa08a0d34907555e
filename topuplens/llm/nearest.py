"""Exact top-k search by inner product, with the cut-off found from score histograms.

Every query is scored against every vector. A first pass counts the scores in
coarse bins, and each further pass refines only the bin that holds the k-th
best score, until that score is known exactly. The last pass keeps the
vectors above it and settles ties by id. No task or group ever holds more
than k rows for a query, however many vectors are equal.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from topuplens.session import run_folder

BINS = 1024
ROWS_AT_ONCE = 2048
EXACT = 2**53
HIT_SCHEMA = "query_id long, vec_id long, score long"


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``v`` (components scaled by 256 and floored) of vectors without null or non-finite components."""
    x = F.col(f"`{vector}`").cast("array<double>")
    bad = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    rows = vectors.where(F.col(f"`{key}`").isNotNull() & x.isNotNull() & (F.size(x) > 0) & ~bad)
    return rows.select(F.col(f"`{key}`").cast("long").alias("id"), F.transform(x, lambda c: F.floor(c * 256)).alias("v"))


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and components of the vectors that have ``width`` components, a few thousand at a time."""
    for batch in batches:
        lists = batch.column(1)
        starts, sizes = np.asarray(lists.offsets), np.asarray(lists.value_lengths())
        flat, ids = np.asarray(lists.values), np.asarray(batch.column(0))
        rows = np.flatnonzero(sizes == width)
        for at in range(0, len(rows), ROWS_AT_ONCE):
            part = rows[at : at + ROWS_AT_ONCE]
            yield ids[part], flat[starts[part][:, None] + np.arange(width)]


class _Queries:
    """One block of queries with equally many components, and the range of scores still open for each."""

    def __init__(self, ids: np.ndarray, v: np.ndarray, longest: float):
        self.ids = ids
        reach = np.sqrt((v.astype(float) ** 2).sum(axis=1)) * longest
        self.kind = np.float64 if reach.max() * 2 < EXACT else np.int64
        self.v = v.astype(self.kind)
        self.low = -np.ceil(reach).astype(np.int64) - 1
        self.width = 2 * math.ceil(reach.max()) + 3
        self.step = -(-self.width // BINS)
        self.above = np.zeros(len(ids), np.int64)
        self.cut = np.full(len(ids), np.iinfo(np.int64).min)

    def scores(self, ids: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores (query by vector) and which of them count; a query's own row does not."""
        return (self.v @ v.astype(self.kind).T).astype(np.int64), self.ids[:, None] != ids[None, :]


def _count_scores(rows: DataFrame, q: _Queries, k: int) -> DataFrame:
    """Counts of scores in the open range's bins, down to the k-th best score that a task has seen."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(q.ids), BINS), np.int64)
        for ids, v in _blocks(batches, q.v.shape[1]):
            s, counted = q.scores(ids, v)
            s -= q.low[:, None]
            query, at = np.nonzero(counted & (s >= 0) & (s < q.width))
            counts += np.bincount(query * BINS + s[query, at] // q.step, minlength=counts.size).reshape(counts.shape)
        better = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        query, place = np.nonzero((counts > 0) & (better < k))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(place), pa.array(counts[query, place])], ["query", "bin", "n"])

    return rows.mapInArrow(run, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))


def _find_cuts(rows: DataFrame, q: _Queries, k: int) -> None:
    """Narrow every query's range to its k-th best score; queries with fewer than k vectors keep no cut."""
    while True:
        table = _count_scores(rows, q, k).toArrow()
        counts = np.zeros((len(q.ids), BINS), np.int64)
        counts[table["query"].to_numpy(), table["bin"].to_numpy()] = table["n"].to_numpy()
        better = q.above[:, None] + np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        holds = (better < k) & (better + counts >= k)
        found, place = holds.any(axis=1), holds.argmax(axis=1)
        q.above = np.where(found, better[np.arange(len(place)), place], q.above)
        q.low = np.where(found, q.low + place * q.step, q.low)
        if q.step == 1 or not found.any():
            q.cut = np.where(found, q.low, q.cut)
            return
        q.width, q.step = q.step, -(-q.step // BINS)


def _take_best(rows: DataFrame, q: _Queries, k: int) -> DataFrame:
    """Vectors above the cut, and each task's k smallest ids of those at the cut."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ties: dict[int, np.ndarray] = {}
        schema = ["query_id", "vec_id", "score"]
        for ids, v in _blocks(batches, q.v.shape[1]):
            s, counted = q.scores(ids, v)
            query, at = np.nonzero(counted & (s > q.cut[:, None]))
            yield pa.RecordBatch.from_arrays([pa.array(q.ids[query]), pa.array(ids[at]), pa.array(s[query, at])], schema)
            query, at = np.nonzero(counted & (s == q.cut[:, None]))
            for one in np.unique(query):
                ties[one] = np.sort(np.append(ties.get(one, ids[:0]), ids[at[query == one]]))[:k]
        for one, tied in ties.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(tied), q.ids[one])), pa.array(tied), pa.array(np.full(len(tied), q.cut[one]))], schema)

    found = rows.mapInArrow(run, HIT_SCHEMA)
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_matches(
    queries: DataFrame, vectors: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding", block: int = 1024
) -> DataFrame:
    """The ``k`` best vectors for every query: query_id, rank (from 1), vec_id and score.

    Components are scaled by 256 and floored; the score is their inner product as an integer, ties going to the
    smaller id. Vectors that are null, empty or hold null or non-finite components take no part, nor do rows without
    an id. A query meets vectors of its own width only, and never rows of its own id. Query rows that repeat an id
    count once, with the largest vector. Queries are worked through in blocks of about ``block``, so what is sent to
    the tasks is bounded.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors, key, vector)
    norm = F.aggregate("v", F.lit(0.0), lambda a, c: a + c.cast("double") * c.cast("double"))
    asked = usable_vectors(queries, key, vector).groupBy("id").agg(F.max("v").alias("v"))
    longest = math.sqrt(rows.agg(F.max(norm)).first()[0] or 0.0)
    blocks = max(1, math.ceil(asked.count() / block))
    folder = run_folder(spark, "nearest")
    parts = 0
    for n in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == n).toArrow()
        vectors_of: dict[int, list[tuple[int, list[int]]]] = {}
        for i, v in zip(own["id"].to_pylist(), own["v"].to_pylist(), strict=True):
            vectors_of.setdefault(len(v), []).append((i, v))
        for same in vectors_of.values():
            q = _Queries(np.array([i for i, _ in same]), np.array([v for _, v in same], np.int64), longest)
            _find_cuts(rows, q, k)
            _take_best(rows, q, k).write.parquet(f"{folder}/part={parts}")
            parts += 1
    if not parts:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return spark.read.parquet(*[f"{folder}/part={p}" for p in range(parts)]).select("query_id", "rank", "vec_id", "score")
