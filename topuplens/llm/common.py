"""Shared helpers: bounded samples, text bytes of Arrow columns, new columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from topuplens.session import run_folder

SHARES = 1_000_000_000
SAMPLE_BYTES = 1 << 27
MOST_FREQUENT = 1000


def crc_bucket(key: str, buckets: int) -> Column:
    """crc32 of the key written as text, modulo ``buckets``; null keys count as empty text."""
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")), F.lit(buckets))


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows spread evenly over ``rows``, chosen by a hash of ``key``; all rows if there are fewer.

    The same input gives the same sample. Only the key column is read to count the rows.
    """
    total = rows.count()
    if total <= size:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(SHARES)) < int(SHARES * size / total))


def even_sample(rows: DataFrame, key: str, group: str, size: int) -> DataFrame:
    """About ``size`` rows shared out evenly among the values of ``group``, chosen by a hash of ``key``; all rows if there are fewer.

    Groups smaller than their part are taken whole, and the larger ones share what is left over.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(F.col(group)).count().collect()}
    if sum(counts.values()) <= size:
        return rows
    left, quota = size, 0.0
    for i, n in enumerate(sorted(counts.values())):
        quota = left / (len(counts) - i)
        if n > quota:
            break
        left -= n
    parts = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, int(SHARES * min(1.0, quota / n)))])
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(SHARES)) < parts[F.col(group)])


def within_bytes(sample: DataFrame, text: str, most_bytes: int = SAMPLE_BYTES) -> DataFrame:
    """The shortest texts of a sample that together have at most ``most_bytes``, so that they fit into one process.

    The sample is stored first, so its source is read once. Null texts go.
    """
    folder = run_folder(sample.sparkSession, "sample")
    sample.where(F.col(text).isNotNull()).write.parquet(folder)
    rows = sample.sparkSession.read.schema(sample.schema).parquet(folder)
    size = F.octet_length(text)
    sums = rows.groupBy(size.alias("size")).agg(F.sum(size.cast("long")).alias("bytes"))
    up_to = F.sum("bytes").over(W.orderBy("size").rowsBetween(W.unboundedPreceding, 0))
    longest = sums.select("size", up_to.alias("bytes")).where(F.col("bytes") <= most_bytes).agg(F.max("size")).first()[0]
    return rows.where(size <= F.lit(longest))


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, size: int) -> DataFrame:
    """Text and label of about ``size`` labelled documents; rows with a null text or label are left out.

    The sample is drawn from the labels, so only the chosen keys, a bounded number, are sent to the documents. A
    document with several label rows counts once for each. Of very long texts, only the shortest are taken (see
    ``within_bytes``).
    """
    chosen = bounded_sample(labels.where(F.col(label).isNotNull()).select(key, label), key, size)
    return within_bytes(docs.select(key, text).join(F.broadcast(chosen), key).select(text, label), text)


def with_fields(docs: DataFrame, value: Column, names: list[str]) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same names (in any case)."""
    taken = {name.lower() for name in names}
    kept = [c for c in docs.columns if c.lower() not in taken]
    holder = "added_fields"
    while holder in kept:
        holder += "_"
    made = docs.select(*[F.col(f"`{c}`") for c in kept], value.alias(holder))
    return made.select(*[F.col(f"`{c}`") for c in kept], *[F.col(holder)[n].alias(n) for n in names])


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the bounds of its rows; null rows are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and len(texts) else np.zeros(0, np.uint8)
    if not len(texts):
        return data, np.zeros(1, np.int64)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def row_groups(bounds: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Runs of whole rows (first, end) of at most ``most`` bytes each; a longer row stands alone."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        end = int(np.searchsorted(bounds, bounds[first] + most, side="right")) - 1
        end = min(max(end, first + 1), rows)
        yield first, end
        first = end


def span_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of ``values[start:end]``; empty spans give 0."""
    total = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return total[np.maximum(ends, starts)] - total[starts]


def logistic(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -60.0, 60.0)))


BITMAP_BITS = 32_768  # of one row of Spark's bitmap aggregate
MOST_BITMAPS = 8_192  # 4 KB each, so what is sent to the tasks stays under 32 MB


def may_be_among(rows: DataFrame, key: str, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` by a small bitmap of hashed keys: those that may be among ``members``, and those that surely aren't.

    ``members`` has the column ``key`` too. The first part holds all that are, and a few others, so a join after it
    moves few rows. The bitmap has at least 16 bits for each member, up to a fixed size; beyond that the first part
    grows, and the results stay right.
    """
    wanted = 16 * members.count() / BITMAP_BITS
    maps = next(n for n in (1 << i for i in range(14)) if n >= wanted or n == MOST_BITMAPS)

    def place(column: Column) -> tuple[Column, Column]:
        h = F.pmod(F.xxhash64(column.cast("string")), F.lit(maps * BITMAP_BITS))
        return F.floor(h / BITMAP_BITS).alias("map_no"), (h % BITMAP_BITS).alias("bit_no")

    marks = members.select(*place(F.col(key))).groupBy("map_no").agg(F.bitmap_construct_agg("bit_no").alias("marks"))
    own_map, own_bit = place(F.col(f"`{key}`"))
    placed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), own_map, own_bit)
    met = placed.join(F.broadcast(marks), "map_no", "left")
    byte = F.conv(F.hex(F.substring("marks", F.floor(F.col("bit_no") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (F.col("bit_no") % 8).cast("int")) == 1, F.lit(False))
    return met.where(found).select("row.*"), met.where(~found).select("row.*")


def without(rows: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """``rows`` whose key is not in ``dropped``; only rows that may be in it are moved for the comparison."""
    maybe, others = may_be_among(rows, key, dropped)
    return maybe.join(dropped.select(key), key, "left_anti").select(rows.columns).union(others)


def join_uneven(rows: DataFrame, facts: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Left join of ``rows`` with ``facts``, which has one row for each key and the number of its rows in ``count``.

    Keys with over a thousandth of all rows are fewer than a thousand: their facts are sent to the tasks, and only
    the rows of other keys are moved. Both tables are read twice, so they should be stored.
    """
    least = rows.count() // MOST_FREQUENT
    often = F.broadcast(facts.where(F.col(count) > least))
    seldom = rows.join(often.select(keys), keys, "left_anti").join(facts.where(F.col(count) <= least), keys, "left")
    return rows.join(often, keys).unionByName(seldom)
