"""Pack documents into token sequences of equal capacity, planned on the histogram of their lengths.

Best fit, longest first, gives the same sequences however pieces of equal length are swapped. So it runs over the
counts of each length, a table as small as the capacity, whatever the number of documents. It yields runs of slots:
"pieces 400 to 799 of length 300 go two each into sequences 7,000 to 7,199, after the first 424 tokens". Every piece
then finds its slot by its rank among the pieces of its length.

Token ids are kept as binary columns of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from topuplens.llm.bpe import byte_letters
from topuplens.llm.common import byte_view, row_groups
from topuplens.session import run_folder

CAPACITY = 1024
ID_BYTES = 4
GROUP_BYTES = 1 << 21
STRETCH = 1 << 20  # characters encoded at once
#: How byte-level vocabularies of this family split a text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "id long, piece int, start long, tokens binary"
SLOTS = "length long, first_rank long, end_rank long, each long, first_sequence long, filled long"


class ByteTokenizer:
    """A byte-level vocabulary read from a tokenizer's JSON text. Special tokens in a text are recognised."""

    def __init__(self, source: str):
        held = json.loads(source)
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        special = {t["content"]: t["id"] for t in held["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in name): i for name, i in held["model"]["vocab"].items() if name not in special}
        made = [ranks[bytes(byte_of[c] for c in "".join(m.split(" ") if isinstance(m, str) else m))] for m in held["model"]["merges"]]
        if any(a >= b for a, b in zip(made, made[1:])):
            raise ValueError("the ids of the vocabulary must follow the order of its merges")
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.source = source
        # Before a blank that a word follows, a text can be cut without changing its ids.
        self.cut = regex.compile(r" (?=\S)" + "".join(f"(?!{regex.escape(s)})" for s in special))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; long texts are encoded in stretches."""
        parts, at = [], 0
        while len(text) - at > STRETCH and (found := self.cut.search(text, at + STRETCH)):
            parts.append(self._encode_stretch(text[at : found.start()]))
            at = found.start()
        parts.append(self._encode_stretch(text[at:]))
        return np.concatenate(parts) if len(parts) > 1 else parts[0]

    def _encode_stretch(self, text: str) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # Its pattern gives up on runs of about a million blanks; the slower library does not.
            return np.array(Tokenizer.from_str(self.source).encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=1)
def load(source: str) -> ByteTokenizer:
    """The tokenizer of a JSON text; a process keeps the last one. It does not grow with what it encodes."""
    return ByteTokenizer(source)


def cut_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every whole document, followed by ``end_id``, in pieces of at most ``capacity``.

    Returns the key, ``piece`` (from 0), ``start`` (the document's tokens before it) and ``tokens``. Only documents
    longer than the capacity are cut; their first piece takes what is left over, and all others are full. A null or
    empty text gives one piece that holds ``end_id`` alone. Rows that repeat a key or lack one give their own pieces.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = load(shared.value), np.array([end_id], np.uint32)
        for batch in batches:
            for first, stop in row_groups(byte_view(batch.column(1))[1], GROUP_BYTES):
                part = batch.slice(first, stop - first)
                ids = [np.concatenate((tokenizer.encode(t.as_py() or ""), end)) for t in part.column(1)]
                sizes = np.array([len(i) for i in ids])
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(ids)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                # The last piece ends with the document, so the others start whole capacities before its end.
                start = np.maximum(sizes[row] - (pieces[row] - piece) * capacity, 0)
                begins = (np.cumsum(sizes) - sizes)[row] + start
                bounds = np.append(begins, sizes.sum()).astype(np.int32) * ID_BYTES
                tokens = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(bounds), pa.py_buffer(np.concatenate(ids))])
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), tokens], ["id", "piece", "start", "tokens"])

    rows = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(run, PIECES).withColumnRenamed("id", key)


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest first, over the number of pieces of each length.

    Each run of slots is (length, first rank, end rank, pieces for each sequence, first sequence, tokens before them).
    Sequences with equal room are handled together. A length splits at most two of these groups, and taking pieces
    at least halves a group's room, so there are at most about 3 * capacity * log2(capacity) runs.
    """
    slots, used = [], 0
    rooms: list[int] = []  # sorted, each once
    groups: dict[int, list[tuple[int, int]]] = {}  # room -> (first sequence, number of sequences)

    def put(room: int, first: int, number: int) -> None:
        if room and number:
            if room not in groups:
                insort(rooms, room)
                groups[room] = []
            groups[room].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                new = -(-left // (capacity // length))
                put(capacity, used, new)
                used += new
                continue
            room = rooms[at]
            first, number = groups[room].pop()
            if not groups[room]:
                del groups[room], rooms[at]
            each = min(room // length, left)
            taken = min(number, left // each)
            slots.append((length, rank, rank + taken * each, each, first, capacity - room))
            put(room - each * length, first, taken)
            put(room, first + taken, number - taken)
            rank, left = rank + taken * each, left - taken * each
    return slots


def place_pieces(pieces: DataFrame, length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """Give every row a place in a sequence: adds ``sequence_id`` and ``offset``, replacing columns of those names.

    ``length`` is the column with each row's number of tokens, from 1 to ``capacity``; other lengths are an error.
    Sequences are filled without gaps, and their numbers run from 0. Equal rows take any of their places. Columns
    must be of types that can be sorted.

    The rank within a length is counted in chunks, about as many as there are rows in one, so a length that most
    pieces share is spread over many tasks.
    """
    spark = pieces.sparkSession
    folder = run_folder(spark, "packing")
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    rows = pieces.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(f"`{length}`").cast("long").alias("length"))
    rows.write.parquet(folder)
    rows = spark.read.schema(rows.schema).parquet(folder)
    counts = {r["length"]: r["n"] for r in rows.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")).alias("length")).agg(F.count("*").alias("n")).collect()}
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length between 1 and {capacity}")

    slots = spark.createDataFrame(plan_slots(counts, capacity), SLOTS)
    chunks = spark.createDataFrame([(n, math.isqrt(c - 1) + 1) for n, c in counts.items()], "length long, chunks long")
    dealt = rows.join(F.broadcast(chunks), "length").select("length", "row", F.pmod(F.xxhash64("row"), "chunks").alias("chunk"))
    sizes = dealt.groupBy("length", "chunk").agg(F.count("*").alias("n"))
    earlier = W.partitionBy("length").orderBy("chunk").rowsBetween(W.unboundedPreceding, -1)
    before = sizes.select("length", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(W.partitionBy("length", "chunk").orderBy("row")) - 1
    ranked = dealt.join(before, ["length", "chunk"]).select("length", "row", (F.col("before") + place).alias("rank"))

    own = (ranked["length"] == slots["length"]) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    nth = F.col("rank") - F.col("first_rank")
    return ranked.join(F.broadcast(slots), own).select(
        "row.*",
        (F.col("first_sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("filled") + nth % F.col("each") * slots["length"]).alias("offset"),
    )


def sequence_tokens(placed: DataFrame, tokens: str = "tokens") -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and ``tokens``, at most a capacity of them in each row."""
    parts = F.array_sort(F.collect_list(F.struct("offset", F.col(f"`{tokens}`").alias("tokens"))))
    joined = F.aggregate(parts, F.lit(b""), lambda held, part: F.concat(held, part["tokens"]))
    return placed.groupBy("sequence_id").agg(joined.alias("tokens"))
