"""Packing, clustering and fill-in-middle on small made-up rows, against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from topuplens.llm import clusters, fill_middle, jobs, packing

DOCS = "doc_id long, text string"


# Packing ---------------------------------------------------------------------------------------


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.tokenizer_path(jobs.BYTE_TOKENIZER)


def test_ids_equal_the_tokenizer_library(vocabulary, monkeypatch):
    rng = random.Random(3)
    parts = ["a", "b", " ", "  ", "\n", " \n", "\t", "é", "中文", "'s", "'", "1", "23", "!", "<|endoftext|>", "\x1c", "\xa0", "Σ", "🎉", "\r\n", "the", "ing"]
    own, library = packing.ByteTokenizer(open(vocabulary, encoding="utf-8").read()), Tokenizer.from_file(vocabulary)
    for stretch in (packing.STRETCH, 5):
        monkeypatch.setattr(packing, "STRETCH", stretch)
        for _ in range(1500):
            text = "".join(rng.choices(parts, k=rng.randrange(25)))
            assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_blanks_beyond_the_pattern_are_encoded(vocabulary):
    text = "a" + " " * 1_200_000 + "b"
    ids = packing.ByteTokenizer(open(vocabulary, encoding="utf-8").read()).encode(text)
    assert len(ids) > 2 and ids[0] == 64


def test_slots_are_best_fit_longest_first():
    rng = random.Random(4)
    for _ in range(30):
        capacity = rng.choice([7, 16, 64])
        counts = {n: rng.randrange(1, 40) for n in rng.sample(range(1, capacity + 1), rng.randrange(1, 7))}
        rooms: list[int] = []  # one for each sequence
        for length in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
            fits = [(room, i) for i, room in enumerate(rooms) if room >= length]
            if fits:
                rooms[min(fits)[1]] -= length
            else:
                rooms.append(capacity - length)
        slots = packing.plan_slots(counts, capacity)
        used = {first + i for _, a, b, each, first, _ in slots for i in range((b - a) // each)}
        assert used == set(range(len(rooms)))
        assert len(slots) <= 3 * capacity * math.log2(capacity)


def check_packed(rows, capacity):
    """Sequences are filled from 0 without gaps or overlaps and within their capacity."""
    held = defaultdict(list)
    for r in rows:
        held[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in held.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(held)


def test_documents_are_cut_packed_and_joined_again(spark, vocabulary):
    texts = [None, "", "one", "one", "two words " * 30, "x y " * 500, " \n ", "<|endoftext|> a", "long " * 5000] + [f"copy {i % 3}" for i in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (None, "no key"), (3, "key again")], DOCS).withColumn("piece", F.lit("clash"))
    pieces = packing.cut_documents(docs, vocabulary, 2, capacity=64)
    placed = packing.place_pieces(pieces.withColumn("length", (F.octet_length("tokens") / 4).cast("int")).withColumn("offset", F.lit("old")), capacity=64)
    rows = placed.collect()
    assert placed.columns == ["doc_id", "piece", "start", "tokens", "length", "sequence_id", "offset"]
    sequences = check_packed(rows, 64)
    assert sequences == -(-sum(r["length"] for r in rows) // 64)  # short pieces fill every gap here

    library = Tokenizer.from_file(vocabulary)
    by_doc = defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append((r["piece"], r["start"], np.frombuffer(r["tokens"], "<u4").tolist()))
    for i, text in enumerate(texts):
        if i == 3:
            continue
        ids, own = [*library.encode(text or "", add_special_tokens=False).ids, 2], sorted(by_doc[i])
        assert [p for p, _, _ in own] == list(range(len(own)))
        assert [s for _, s, _ in own] == [sum(len(t) for _, _, t in own[:p]) for p in range(len(own))]
        assert sum((t for _, _, t in own), []) == ids
        assert all(len(t) == 64 for _, _, t in own[1:])
    assert len(by_doc[3]) == 2 and len(by_doc[None]) == 1

    joined = {r["sequence_id"]: np.frombuffer(r["tokens"], "<u4") for r in packing.sequence_tokens(placed).collect()}
    for r in rows:
        assert joined[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]].tobytes() == r["tokens"]


def test_one_common_length_is_spread_over_chunks(spark):
    pieces = spark.range(20_000).select("id", F.when(F.col("id") % 10 == 0, 5).otherwise(3).alias("length"))
    rows = packing.place_pieces(pieces, capacity=8).collect()
    assert len({r["id"] for r in rows}) == 20_000
    assert check_packed(rows, 8) == 2_000 + 8_000


def test_packing_nothing_and_wrong_lengths(spark, vocabulary):
    none = packing.cut_documents(spark.createDataFrame([], DOCS), vocabulary, 2).withColumn("length", F.lit(1))
    assert packing.place_pieces(none).collect() == []
    for wrong in (0, 9, None):
        with pytest.raises(ValueError):
            packing.place_pieces(spark.createDataFrame([(wrong,)], "length int"), capacity=8)


# Clusters ---------------------------------------------------------------------------------------


def plain_clusters(vectors, clusters_, rounds, scale, seed):
    v = {i: [math.floor(scale * c) for c in x] for i, x in vectors}
    first = sorted(v, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:clusters_]
    centroids = [v[i] for i in first]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(x, c)), n) for n, c in enumerate(centroids)) for i, x in v.items()}

    for _ in range(rounds):
        near = assign()
        for n in range(len(centroids)):
            own = [v[i] for i in v if near[i][1] == n]
            if own:
                centroids[n] = [sum(c) // len(own) for c in zip(*own)]
    near = assign()
    total = defaultdict(int)
    for d, n in near.values():
        total[n] += d
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {(i, n, d, total[n], sum(total.values()), digest[n]) for i, (d, n) in near.items()}


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_clusters_equal_plain_k_means(spark, spread):
    """A small spread gives many equal vectors, centroids and distances."""
    rng = random.Random(7)
    vectors = [(i, [rng.gauss(0, spread) for _ in range(3)]) for i in range(400)]
    odd = [(900, None), (901, []), (902, [1.0, 2.0]), (903, [1.0, None, 2.0]), (904, [1.0, float("nan"), 2.0]), (905, [float("inf"), 0.0, 0.0])]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("clash")).repartition(5)
    made = clusters.cluster_vectors(frame, clusters=9, rounds=3, width=3, scale=16)
    assert {tuple(r) for r in made.collect()} == plain_clusters(vectors, 9, 3, 16, 1)


def test_search_equals_measuring_every_centroid():
    rng = np.random.default_rng(8)
    for number in (1, 2, 40):
        places = rng.integers(-3, 4, (number, 4))
        v = rng.integers(-4, 5, (3000, 4))
        near, far = clusters.Centroids(places).nearest(v)
        every = ((v[:, None] - places) ** 2).sum(axis=2)
        assert (near == every.argmin(axis=1)).all() and (far == every.min(axis=1)).all()


def test_few_huge_and_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert clusters.cluster_vectors(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, [1e300] * 64), (2, [-1e300] * 64), (2, [0.0] * 64), (None, [0.5] * 64)]
    made = clusters.cluster_vectors(spark.createDataFrame(rows, schema), rounds=0).collect()
    assert Counter(r["vec_id"] for r in made) == {1: 1, 2: 2, None: 1}
    assert {r["cluster"] for r in made} <= {0, 1, 2}


# Fill-in-middle ---------------------------------------------------------------------------------


def plain_middle(i, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    n = len(text)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return i, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return i, n, "spm", a, b - a, f"<S>{s}<P>{p}<M>{m}"
    return i, n, "psm", a, b - a, f"<P>{p}<S>{s}<M>{m}"


def test_middles_equal_plain_slices_and_restore(spark):
    rng = random.Random(9)
    letters = ["a", "é", "中", "🎉", " ", "\n", "<", "P", ">", "<P", "\x00"]
    texts = [None, "", "x", "<M>", "a<S>b", "長" * 70_000, *["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(400)]]
    docs = spark.createDataFrame([*enumerate(texts), (None, "no key"), (7, "again")], DOCS).withColumn("form", F.lit("clash"))
    made = fill_middle.fill_in_middle(docs)
    assert made.columns == ["doc_id", "text", "form", "n_units", "prefix_chars", "middle_chars", "output"]
    rows = made.withColumn("restored", fill_middle.restored_text()).collect()
    assert all(r["restored"] == (r["text"] or "") for r in rows)
    found = Counter((r["doc_id"], r["n_units"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) for r in rows)
    assert found == Counter([*[plain_middle(i, t) for i, t in enumerate(texts)], plain_middle(None, "no key"), plain_middle(7, "again")])


@pytest.mark.parametrize(("unit", "starts"), [("word", r"\S+"), ("line", r"[^\n]*\n|[^\n]+$")])
def test_cuts_lie_between_words_and_lines(spark, unit, starts):
    rng = random.Random(10)
    texts = ["".join(rng.choices(["ab", "é", " ", "\n", "  "], k=rng.randrange(1, 40))) for _ in range(200)]
    made = fill_middle.fill_in_middle(spark.createDataFrame(list(enumerate(texts)), DOCS), unit=unit, changed_percent=100)
    for r in made.withColumn("restored", fill_middle.restored_text()).collect():
        begins = [m.start() for m in re.finditer(starts, r["text"])]
        assert r["restored"] == r["text"] and r["n_units"] == len(begins)
        for cut in (r["prefix_chars"], r["prefix_chars"] + r["middle_chars"]):
            assert cut in (*begins, len(r["text"]))


def test_middles_of_an_empty_table(spark):
    assert fill_middle.fill_in_middle(spark.createDataFrame([], DOCS)).collect() == []


def test_jobs_on_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = {r["doc_id"]: r["text"] or "" for r in jobs.read(spark, folder, "documents").collect()}
    middles = jobs.document_fill_in_middle(spark, folder).collect()
    assert {r["doc_id"]: r["restored_sha256"] for r in middles} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in docs.items()}
    packed = jobs.packed_documents(spark, folder).collect()
    assert {r["doc_id"] for r in packed} == set(docs)
    assert check_packed(packed, packing.CAPACITY) <= 1.02 * sum(r["length"] for r in packed) / packing.CAPACITY + 1
    assert len(jobs.embedding_clusters(spark, folder).collect()) == jobs.read(spark, folder, "embeddings").count()
