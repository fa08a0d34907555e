"""Near-duplicate documents: MinHash bands propose, a Bayesian test prunes, full shingle sets decide.

1. Every text becomes its set of five-word shingles and a MinHash signature.
   Equal sets are merged at once; one document stands for all of them.
2. Documents that agree on a band of the signature are compared hash by hash,
   in batches. A pair is given up as soon as the posterior probability that it
   is similar enough falls below the chosen miss probability.
3. Documents that are still connected are compared by their full sets.

Groups are compared in blocks of bounded size, first around one common
document, so a group with many similar members costs in proportion to their
number. Only members that this leaves apart meet the other blocks, or, where they
are many, the members that share a band with them. Tasks return links that span
what they found, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topuplens.llm import shingles as sh
from topuplens.llm.common import byte_view, join_uneven, may_be_among
from topuplens.llm.components import connected_components
from topuplens.session import run_folder

BAND = 4
BATCH = 32
MISS = 1e-5
BLOCK_ROWS = 600
BLOCK_SHINGLES = 400_000
MOST_SIDES = 4
PERCENT = 75


def least_agreement(percent: int, miss: float = MISS) -> list[int]:
    """For each batch end: the fewest equal hashes with which a pair stays likely enough to be similar.

    The prior of the similarity is uniform; its posterior after ``m`` of ``n`` equal hashes is integrated on a grid.
    """
    x = (np.arange(20_000) + 0.5) / 20_000
    least = []
    for n in range(BATCH, sh.HASHES + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(x) + (n - m) * np.log1p(-x)
            weight = np.exp(log - log.max())
            if weight[x >= percent / 100].sum() / weight.sum() >= miss:
                break
        least.append(m)
    return least


def likely_similar(one: np.ndarray, others: np.ndarray, least: list[int]) -> np.ndarray:
    """Rows of ``others`` that the sequential test does not prune."""
    left, agree = np.arange(len(others)), np.zeros(len(others), int)
    for batch, needed in enumerate(least):
        part = slice(batch * BATCH, (batch + 1) * BATCH)
        agree = agree + (others[left, part] == one[part]).sum(axis=1)
        kept = agree >= needed
        left, agree = left[kept], agree[kept]
    return left


class _Forest:
    """Groups of a block's rows, each known by its smallest row."""

    def __init__(self, size: int):
        self.up = list(range(size))

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = self.up[self.up[i]]
            i = self.up[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.up[max(i, j)] = min(i, j)


def _signatures_of(payload: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(payload.to_pylist()), np.uint32).reshape(-1, sh.HASHES)


def _join_likely(payload: pa.Array, asks: np.ndarray, forest: _Forest, percent: int) -> None:
    """Join rows whose signatures may belong to similar texts."""
    signs, least = _signatures_of(payload), least_agreement_cached(percent)
    for i in np.flatnonzero(asks):
        start = 0 if not asks.all() else i + 1
        for j in likely_similar(signs[i], signs[start:], least):
            forest.join(i, start + int(j))


def _join_similar(payload: pa.Array, asks: np.ndarray, forest: _Forest, percent: int) -> None:
    """Join rows whose full shingle sets are similar; the signatures only save comparisons."""
    data, bounds = byte_view(payload)
    sets = [sh.shingle_set(data[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    signs, least = np.array([sh.signature(s) for s in sets]), least_agreement_cached(percent)
    for i in np.flatnonzero(asks):
        start = 0 if not asks.all() else i + 1
        for j in likely_similar(signs[i], signs[start:], least):
            j = start + int(j)
            if forest.root(i) != forest.root(j) and sh.similar(sets[i], sets[j], percent):
                forest.join(i, j)


_least: dict[int, list[int]] = {}


def least_agreement_cached(percent: int) -> list[int]:
    if percent not in _least:
        _least[percent] = least_agreement(percent)
    return _least[percent]


CELL = "group long, block long, id long, leader long, blocks long, asks boolean"
Joiner = Callable[[pa.Array, np.ndarray, _Forest, int], None]


def _join_cells(cells: DataFrame, joiner: Joiner, percent: int) -> DataFrame:
    """Compare the rows of each cell (group and block); every row returns with the smallest id it is joined to."""

    def cell(rows: pa.Table) -> pa.RecordBatch:
        forest = _Forest(rows.num_rows)
        joiner(rows["payload"].combine_chunks(), np.asarray(rows["asks"]), forest, percent)
        ids = rows["id"].to_numpy()
        to = ids[[forest.root(i) for i in range(rows.num_rows)]]
        return pa.RecordBatch.from_arrays([*(rows[c].combine_chunks() for c in ("group", "id", "leader", "blocks")), pa.array(to)], ["group", "id", "leader", "blocks", "to"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            table = pa.Table.from_batches([batch])
            group, block = table["group"].to_numpy(), table["block"].to_numpy()
            cuts = np.flatnonzero((group[1:] != group[:-1]) | (block[1:] != block[:-1])) + 1
            if held and table.num_rows and (held[-1]["group"][-1].as_py(), held[-1]["block"][-1].as_py()) != (group[0], block[0]):
                yield cell(pa.concat_tables(held))
                held = []
            at = 0
            for cut in cuts.tolist():
                yield cell(pa.concat_tables([*held, table.slice(at, cut - at)]))
                held, at = [], cut
            if table.num_rows:
                held.append(table.slice(at))
        if held:
            yield cell(pa.concat_tables(held))

    sorted_cells = cells.repartition("group", "block").sortWithinPartitions("group", "block", "id")
    return sorted_cells.mapInArrow(run, "group long, id long, leader long, blocks long, to long")


def _links(joined: DataFrame) -> DataFrame:
    return joined.select(F.col("id").alias("a"), F.col("to").alias("b")).where("a != b")


def _everywhere() -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)


def _own_block() -> Column:
    return F.pmod(F.xxhash64("id"), F.col("blocks"))


def compare_blocks(rows: DataFrame, payloads: DataFrame, joiner: Joiner, percent: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """Compare each block of every group within itself and with the group's leader.

    ``rows`` has group, id, leader (the group's smallest id) and blocks; ``payloads`` has id and payload. Returns every
    row with the smallest id it is joined to, and the rows of larger groups that are not joined to their leader.
    """
    places = F.when(F.col("id") == F.col("leader"), _everywhere()).otherwise(F.array(_own_block()))
    first = rows.select("group", "id", "leader", "blocks", F.explode(places).alias("block"), F.lit(True).alias("asks"))
    _join_cells(first.join(payloads, "id"), joiner, percent).write.parquet(folder)
    within = rows.sparkSession.read.parquet(folder)
    return within, within.where("blocks > 1 and to != leader").select("group", "id").distinct()


def compare_apart(rows: DataFrame, apart: DataFrame, payloads: DataFrame, joiner: Joiner, percent: int, folder: str) -> DataFrame:
    """Let the rows in ``apart`` meet all blocks of their groups; returns links."""
    sides = apart.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("sides"))
    large = rows.select("group", "id", "leader", "blocks").where("blocks > 1").join(sides, "group")
    side = F.pmod(F.xxhash64("id", F.lit("side")), F.col("sides"))
    asking = large.join(apart, ["group", "id"], "left_semi").select("*", side.alias("side"), F.explode(_everywhere()).alias("block"), F.lit(True).alias("asks"))
    asked = large.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("sides") - 1)).alias("side"), _own_block().alias("block"), F.lit(False).alias("asks"))
    cells = asking.unionByName(asked).withColumn("block", F.col("side") * F.col("blocks") + F.col("block")).drop("side", "sides")
    _join_cells(cells.join(payloads, "id"), joiner, percent).write.parquet(folder)
    return _links(rows.sparkSession.read.parquet(folder))


def link_groups(rows: DataFrame, payloads: DataFrame, joiner: Joiner, percent: int, folder: str) -> DataFrame:
    """Links (``a``, ``b``) that connect what is similar within each group; see ``compare_blocks`` for the columns."""
    within, apart = compare_blocks(rows, payloads, joiner, percent, f"{folder}/within")
    if apart.isEmpty():
        return _links(within)
    return _links(within).unionByName(compare_apart(rows, apart, payloads, joiner, percent, f"{folder}/across"))


def link_similar(members: DataFrame, bands: DataFrame, texts: DataFrame, percent: int, folder: str) -> DataFrame:
    """Links that connect the similar texts of each group of likely ones.

    Where the comparison with the group's leader leaves few texts apart, they meet the whole group. A long chain of
    texts leaves most of them apart; there, texts meet those with which they share a band of the signature. So each
    text is sent a bounded number of times, unless a single band is a large group of unlike texts. ``members`` has
    size besides the columns of ``compare_blocks``; ``bands`` has group and id.
    """
    within, apart = compare_blocks(members, texts, _join_similar, percent, f"{folder}/within")
    links = _links(within)
    if apart.isEmpty():
        return links
    chains = apart.groupBy("group").count().where(F.col("count") > MOST_SIDES * BLOCK_ROWS).select("group")
    few = apart.join(chains, "group", "left_anti")
    if not few.isEmpty():
        links = links.unionByName(compare_apart(members, few, texts, _join_similar, percent, f"{folder}/across"))
    if chains.isEmpty():
        return links
    joined = within.join(chains, "group", "left_semi").select("group", "id", "to").distinct().join(members.select("id", "size"), "id")
    shared = joined.join(bands.select("id", F.col("group").alias("band")), "id").withColumn("group", F.xxhash64("group", "band"))
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("size") / BLOCK_SHINGLES))
    groups = shared.groupBy("group").agg(
        F.min("id").alias("leader"), blocks.alias("blocks"), F.bit_xor(F.xxhash64("id")).alias("ids"), F.count("*").alias("n"), F.min("to").alias("low"), F.max("to").alias("high")
    )
    # Bands whose texts are joined already add nothing, nor do several bands with the same texts.
    groups = groups.where("low < high").groupBy("leader", "blocks", "ids", "n").agg(F.min("group").alias("group"))
    shared.select("group", "id").join(groups.select("group", "leader", "blocks"), "group").write.parquet(f"{folder}/shared")
    return links.unionByName(link_groups(members.sparkSession.read.parquet(f"{folder}/shared"), texts, _join_similar, percent, f"{folder}/chains"))


def sign_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """id, size of the shingle set, two sums that identify the set, and its signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = byte_view(batch.column(1))
            sizes, sums, signs = [], [], []
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                s = sh.shingle_set(data[a:b])
                sizes.append(len(s))
                sums.append((s.sum(dtype=np.uint64), sh.mix(s + np.uint64(1)).sum(dtype=np.uint64)))
                signs.append(sh.signature(s).tobytes() if len(s) else None)
            both = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(both[:, 0]), pa.array(both[:, 1]), pa.array(signs, pa.binary())], ["id", "size", "sum", "mixed", "payload"])

    rows = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(run, "id long, size long, sum long, mixed long, payload binary")


def _bands(signs: DataFrame) -> DataFrame:
    """Each signature's bands as (group, id); equal groups mean equal bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = sh.PLACE[:BAND]
        for batch in batches:
            if batch.num_rows:
                parts = _signatures_of(batch.column(1)).astype(np.uint64).reshape(batch.num_rows, -1, BAND)
                keys = sh.mix((parts * weights).sum(axis=2, dtype=np.uint64) + np.arange(parts.shape[1], dtype=np.uint64))
                ids = np.repeat(batch.column(0).to_numpy(), parts.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(ids)], ["group", "id"])

    return signs.select("id", "payload").mapInArrow(run, "group long, id long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """For every row: key, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their shingle sets share at least ``percent`` of their union; linked documents and
    those they lead to form a component, named after its smallest key, which is the one kept. Null and empty texts
    are linked with nothing. Keys are integers; rows without one are linked with nothing, have no component and are
    kept. Rows that repeat a key count as one document.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    sign_texts(docs, key, text).write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    usable = signed.where("size > 0 and id is not null")

    same = ["sum", "mixed", "size"]
    signed.groupBy(same).agg(F.min(F.when(F.col("size") > 0, F.col("id"))).alias("first"), F.count("*").alias("n")).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    firsts = sets.where("first is not null").select(F.col("first").alias("id"))
    usable.join(firsts, "id", "left_semi").select("id", "size", "payload").write.parquet(f"{folder}/firsts")
    signs = spark.read.parquet(f"{folder}/firsts")

    _bands(signs).write.parquet(f"{folder}/bands")
    bands = spark.read.parquet(f"{folder}/bands")
    buckets = bands.groupBy("group").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    crowded = bands.join(buckets, "group").select("group", "id", "leader", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks"))
    likely = connected_components(link_groups(crowded, signs.select("id", "payload"), _join_likely, percent, f"{folder}/likely"))

    sized = likely.join(signs.select("id", "size"), "id")
    groups = sized.groupBy(F.col("component").alias("group")).agg(F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).alias("blocks"))
    members = sized.select("id", "size", F.col("component").alias("group"), F.col("component").alias("leader")).join(groups, "group")
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    texts = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("payload"))
    may_be_among(texts, "id", members)[0].join(members.select("id"), "id", "left_semi").write.parquet(f"{folder}/texts")
    similar = connected_components(link_similar(members, bands, spark.read.parquet(f"{folder}/texts"), percent, f"{folder}/similar"))

    sets.join(similar.withColumnRenamed("id", "first"), "first", "left").select(*same, "n", F.coalesce("component", "first").alias("component")).write.parquet(f"{folder}/named")
    named = join_uneven(signed.select("id", *same), spark.read.parquet(f"{folder}/named"), same, "n")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return named.select(F.col("id").alias(key), F.col("size").alias("n_shingles"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
