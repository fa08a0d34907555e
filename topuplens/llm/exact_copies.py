"""Exact duplicate texts of a new batch against an immutable snapshot, and within both.

The snapshot's digests lie in static binary-fuse filters of about one byte
per digest, stored once and used for every later batch. A batch's digests are screened there first: most are new and need
no further look. The positives are joined with the snapshot's exact buckets,
and wherever a digest occurs more than once, the texts themselves are compared
before their rows count as copies.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topuplens.llm.common import join_uneven, may_be_among
from topuplens.session import run_folder

DIGESTS_PER_FILTER = 100_000
FILTER_SCHEMA = "part long, seed long, segment long, segments long, prints binary"


def _places(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots and the fingerprint of each key; the slots lie in neighbouring segments."""
    h = keys.astype(np.uint64) + np.uint64(seed)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53), (33, 1)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    first = ((h >> np.uint64(32)) * np.uint64(segment * segments)) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * segment)) ^ (h & mask)
    return np.stack([first, second, third]).astype(np.int64), ((h >> np.uint64(56)) ^ (h & np.uint64(255))).astype(np.uint8)


def build_filter(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """A binary-fuse filter of distinct 64-bit keys: seed, segment length, segments, and a byte for each slot."""
    n = max(len(keys), 2)
    segment = 1 << min(18, max(2, int(math.log(n) / math.log(3.33) + 2.25)))
    capacity = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    segments = max(1, math.ceil(capacity / segment) - 2)
    seed = 0
    while True:
        seed += 1
        slots, prints = _places(keys, seed, segment, segments)
        size = (segments + 2) * segment
        load = np.bincount(slots.ravel(), minlength=size)
        mixed = np.zeros(size, np.int64)
        for row in slots:
            np.bitwise_xor.at(mixed, row, np.arange(len(keys)))
        order, left = [], len(keys)
        alone = np.flatnonzero(load == 1)
        while len(alone):  # take the keys that have a slot of their own, again and again
            taken, at = np.unique(mixed[alone], return_index=True)
            order.append((taken, alone[at]))
            left -= len(taken)
            touched = slots[:, taken].ravel()
            np.subtract.at(load, touched, 1)
            np.bitwise_xor.at(mixed, touched, np.tile(taken, 3))
            touched = np.unique(touched)
            alone = touched[load[touched] == 1]
        if left == 0:
            break
        segments += 1 if seed % 8 == 0 else 0
    held = np.zeros(size, np.uint8)
    for taken, own in reversed(order):
        a, b, c = held[slots[:, taken]]
        held[own] = prints[taken] ^ a ^ b ^ c
    return seed, segment, segments, held.tobytes()


def may_hold(found: tuple[int, int, int, bytes], keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter: always true for its own keys, for others once in 256."""
    seed, segment, segments, held = found
    slots, prints = _places(keys, seed, segment, segments)
    a, b, c = np.frombuffer(held, np.uint8)[slots]
    return prints == a ^ b ^ c


def snapshot_filters(digests: DataFrame, parts: int) -> DataFrame:
    """One filter for each of ``parts`` shares of a snapshot's distinct digests (column ``hash``)."""

    def build(rows: pa.Table) -> pa.Table:
        made = build_filter(np.unique(rows["hash"].to_numpy()))
        return pa.Table.from_pylist([dict(zip(("part", "seed", "segment", "segments", "prints"), (rows["part"][0].as_py(), *made), strict=True))])

    return digests.select(F.pmod("hash", F.lit(parts)).cast("long").alias("part"), "hash").groupBy("part").applyInArrow(build, FILTER_SCHEMA)


def screen(digests: DataFrame, filters: DataFrame, parts: int) -> DataFrame:
    """The distinct digests (``digest``, ``hash``) that the snapshot may hold."""

    def check(rows: pa.Table, found: pa.Table) -> pa.Table:
        if not rows.num_rows or not found.num_rows:
            return rows.slice(0, 0).select(["digest", "hash"])
        one = found.to_pylist()[0]
        known = may_hold((one["seed"], one["segment"], one["segments"], one["prints"]), rows["hash"].to_numpy())
        return rows.filter(pa.array(known)).select(["digest", "hash"])

    own = digests.select(F.pmod("hash", F.lit(parts)).cast("long").alias("part"), "digest", "hash")
    return own.groupBy("part").cogroup(filters.groupBy("part")).applyInArrow(check, "digest string, hash long")


def _digested(texts: DataFrame, key: str, text: str) -> DataFrame:
    """id, body (null texts are empty) and digest."""
    return texts.select(F.col(f"`{key}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("body")).withColumn("digest", F.sha2("body", 256))


def _stored(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _compare_texts(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """``keep_id`` and ``group_size`` for the digests in ``repeated``, and a few others, after a look at the texts.

    Equal texts are merged where they lie, so one with many copies is sent a few times only.
    """
    same = may_be_among(texts, "digest", repeated)[0].groupBy("digest", "body").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = same.groupBy("digest").agg(F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"), F.count("*").alias("texts"))
    groups = groups.withColumn("texts", F.when(F.col("texts") > 1, F.raise_error(F.lit("different texts share a SHA-256 digest"))).otherwise(1))
    return groups.where("texts = 1").drop("texts")


def index_snapshot(snapshot: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> None:
    """Store in a new ``folder`` what later batches need of an immutable snapshot.

    These are the digest of every row, the size and kept key of each group of equal texts, and the filters.
    """
    texts = _digested(snapshot, key, text)
    rows = _stored(texts.select("id", "digest"), f"{folder}/rows")
    counted = _stored(rows.groupBy("digest").agg(F.count("*").alias("n")).withColumn("hash", F.xxhash64("digest")), f"{folder}/digests")
    repeated = counted.where("n > 1").select("digest")
    _compare_texts(texts, repeated).join(repeated, "digest", "left_semi").write.parquet(f"{folder}/copies")
    snapshot_filters(counted, _parts(counted)).write.parquet(f"{folder}/filters")


def _parts(digests: DataFrame) -> int:
    return math.ceil(digests.count() / DIGESTS_PER_FILTER) or 1


def find_copies_in_batch(snapshot: DataFrame, index: str, batch: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``find_copies`` for a batch and a snapshot that ``index_snapshot`` has stored in ``index``.

    The snapshot's texts are read only if one of its digests occurs in the batch.
    """
    spark = batch.sparkSession
    old, digests, copies, filters = (spark.read.parquet(f"{index}/{name}") for name in ("rows", "digests", "copies", "filters"))
    folder = run_folder(spark, "exact-copies")
    texts = _digested(batch, key, text)
    rows = _stored(texts.select("id", "digest"), f"{folder}/rows")
    fresh = _stored(rows.groupBy("digest").agg(F.count("*").alias("n")).withColumn("hash", F.xxhash64("digest")), f"{folder}/digests")
    suspects = screen(fresh, filters, _parts(digests))
    known = _stored(suspects.join(digests, "digest", "left_semi").select("digest"), f"{folder}/known")

    repeated = _stored(fresh.where("n > 1").select("digest").unionByName(known).distinct(), f"{folder}/repeated")
    found = _compare_texts(texts if known.isEmpty() else texts.unionByName(_digested(snapshot, key, text)), repeated)
    groups = _stored(found.join(repeated, "digest", "left_semi").unionByName(copies.join(known, "digest", "left_anti")), f"{folder}/groups")
    named = join_uneven(rows.unionByName(old), groups, ["digest"], "group_size")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return named.select(
        F.col("id").alias(key), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), F.col("digest").alias("text_sha256"),
    )


def find_copies(snapshot: DataFrame, batch: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row of both tables: key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical; null counts as empty. Of equal texts the row with the largest key stays. Rows
    that repeat both key and text stay or go together. A null key stays only if no equal text has a key.
    """
    index = run_folder(snapshot.sparkSession, "snapshot")
    index_snapshot(snapshot, index, key, text)
    return find_copies_in_batch(snapshot, index, batch, key, text)


def split_at_median(docs: DataFrame, key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """An older and a newer half of a table whose keys grow with time; rows without a key count as new."""
    middle = docs.agg(F.percentile_approx(F.col(f"`{key}`"), 0.5)).first()[0]
    old = F.coalesce(F.col(f"`{key}`") < F.lit(middle), F.lit(False))
    return docs.where(old), docs.where(~old)
