"""Text corpus operators on small made-up rows, against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from topuplens.llm import bpe, exact_copies, html_text, jobs, language, mixing, near_duplicates, nearest, personal_data, quality, toxicity
from topuplens.llm.common import even_sample, join_uneven, may_be_among, within_bytes

DOCS = "doc_id long, text string"


def rows(frame):
    return [tuple(r) for r in frame.collect()]


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "  \t ", "one two", "ONE  two", "one two three"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(5, 120))]
        for changes in range(rng.randint(1, 7)):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        found = (text or "").lower().split()
        sets.append({tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), DOCS))
    assert sorted(rows(got)) == [(i, len(s), c, i == c) for i, (s, c) in enumerate(zip(sets, component, strict=True))]
    none = near_duplicates.near_duplicates(spark.createDataFrame([], DOCS))
    assert rows(none) == []


def test_groups_larger_than_a_block_are_joined(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 7)
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join([*base[:i], "new", *base[i + 1 :]]) for i in range(0, 60)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), DOCS))
    assert {r["component_id"] for r in got.collect()} == {0}


def test_a_chain_of_texts_sends_each_a_bounded_number_of_times(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 5)
    sent, join_cells = [], near_duplicates._join_cells

    def counting(cells, joiner, percent):
        if joiner is near_duplicates._join_similar:
            sent.append(cells.count())
        return join_cells(cells, joiner, percent)

    monkeypatch.setattr(near_duplicates, "_join_cells", counting)
    # Every text shares most words with its neighbours and none with those further on; one link is missing.
    texts = [" ".join(f"w{n}" for n in range(8 * i, 8 * i + 100)) for i in range(300) if not 150 <= i < 155]
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), DOCS))
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == {i: 0 if i < 150 else 150 for i in range(295)}
    assert len(sent) > 1 and sum(sent) < 40 * len(texts)


def test_rows_without_a_key_have_no_component(spark):
    docs = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (None, None), (4, None), (5, "")], DOCS)
    got = near_duplicates.near_duplicates(docs)
    assert sorted(rows(got), key=str) == sorted([(None, 1, None, True), (3, 1, 3, True), (None, 0, None, True), (4, 0, 4, True), (5, 0, 5, True)], key=str)


def test_uneven_joins_equal_plain_ones(spark):
    made = spark.createDataFrame([(i, "often" if i % 3 else f"k{i % 1500}") for i in range(6000)] + [(-1, None)], "id long, name string")
    facts = made.where("name != 'k3'").groupBy("name").agg(F.count("*").alias("n"), F.max("id").alias("last"))
    columns = ["name", "id", "n", "last"]
    got = join_uneven(made, facts, ["name"], "n").select(columns)
    assert sorted(rows(got), key=str) == sorted(rows(made.join(facts, "name", "left").select(columns)), key=str)


def test_a_batch_reads_the_snapshots_texts_only_for_its_copies(spark, tmp_path):
    old = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], DOCS)
    exact_copies.index_snapshot(old, str(tmp_path / "index"))
    unreadable = old.withColumn("text", F.raise_error(F.lit("read")).cast("string"))
    new = spark.createDataFrame([(4, "c"), (5, "c"), (6, "d")], DOCS)
    got = exact_copies.find_copies_in_batch(unreadable, str(tmp_path / "index"), new).drop("text_sha256")
    assert sorted(rows(got)) == [(1, 1, 1, True), (2, 3, 2, False), (3, 3, 2, True), (4, 5, 2, False), (5, 5, 2, True), (6, 6, 1, True)]
    again = spark.createDataFrame([(7, "b"), (8, "e")], DOCS)
    got = exact_copies.find_copies_in_batch(old, str(tmp_path / "index"), again).drop("text_sha256")
    assert sorted(rows(got)) == [(1, 1, 1, True), (2, 7, 3, False), (3, 7, 3, False), (7, 7, 3, True), (8, 8, 1, True)]


def test_samples_are_bounded_in_bytes(spark):
    texts = [(i, "é" * i) for i in range(1, 11)] + [(11, None)]
    held = within_bytes(spark.createDataFrame(texts, DOCS), "text", 31)
    assert sorted(r["doc_id"] for r in held.collect()) == [1, 2, 3, 4, 5]
    assert within_bytes(spark.createDataFrame([], DOCS), "text").collect() == []


def test_exact_copies(spark):
    texts = [(1, "a"), (2, None), (3, "b"), (4, "a"), (5, ""), (6, "c"), (7, "a"), (None, "c"), (8, "A")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], DOCS + ", digest string")
    got = exact_copies.find_copies(*exact_copies.split_at_median(docs))
    groups = defaultdict(list)
    for i, t in texts:
        groups[t or ""].append(i)
    expected = []
    for i, t in texts:
        group = groups[t or ""]
        keep = max(x for x in group if x is not None)
        expected.append((i, keep, len(group), i == keep, hashlib.sha256((t or "").encode()).hexdigest()))
    assert sorted(rows(got), key=str) == sorted(expected, key=str)
    assert rows(exact_copies.find_copies(docs.limit(0), docs.limit(0))) == []


@pytest.mark.parametrize("size", [1, 2, 3, 50, 5000])
def test_filter_holds_all_its_keys(size):
    rng = np.random.default_rng(size)
    keys, others = np.unique(rng.integers(-(2**63), 2**63 - 1, size)), rng.integers(-(2**63), 2**63 - 1, 20_000)
    made = exact_copies.build_filter(keys)
    assert exact_copies.may_hold(made, keys).all()
    assert exact_copies.may_hold(made, others).mean() < 0.02


def test_bitmap_split_loses_nothing(spark):
    ids = spark.range(5000)
    maybe, others = may_be_among(ids, "id", spark.range(0, 5000, 50))
    found = {r["id"] for r in maybe.collect()}
    assert set(range(0, 5000, 50)) <= found and len(found) < 1500
    assert found.isdisjoint({r["id"] for r in others.collect()}) and others.count() == 5000 - len(found)


def test_personal_data_positions(spark):
    # All personal data here is made up for the test; the card and account numbers only pass their checksums.
    text = "é a@b.c_x@d.ef 1.2.3.4.5 300.1.1.1 and 4111 1111 1111 1111 or 4111111111111112 or +1 (555) 123-4567 IBAN GB82 WEST 1234 5698 7654 32"
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "9" * 5000 + "x" * 5000)], DOCS)
    got = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs).collect()}
    assert [(s["kind"], s["text"]) for s in got[1]] == [
        ("email", "a@b.c"), ("email", "_x@d.ef"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 123-4567"), ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert all(text[s["start"] : s["end"]] == s["text"] for s in got[1])
    assert got[2] == got[3] == got[4] == []


def test_account_numbers_end_where_their_country_says(spark):
    # The account numbers are made up for the test; they only pass their checksums.
    german, british, norwegian = "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"
    texts = [
        (f"é {german} BIC COBADEFFXXX", [german]), (f"{british} USD 500", [british]), (f"{norwegian} {norwegian} {german}", [norwegian, norwegian, german]),
        (f"NO12 INVOICE {german} A", [german]), (f"{german}X and {german[:-1]} 1 X", []),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], DOCS)
    for i, spans in rows(personal_data.find_personal_data(docs)):
        spans = [s for s in spans if s["kind"] == "iban"]
        assert [s["text"] for s in spans] == texts[i][1]
        assert all(texts[i][0][s["start"] : s["end"]] == s["text"] for s in spans)


def test_tokens_equal_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = jobs.tokenizer_path()
    known, own = tokenizers.Tokenizer.from_file(path), bpe.load(open(path, encoding="utf-8").read())
    known.no_padding()
    known.no_truncation()
    rng = random.Random(2)
    pool = "aabcdeeist  '<|>!.\n\t\x1f\x85éèñüß́ΣσςİI1२½한글字😀"
    texts = ["".join(rng.choice(pool) for _ in range(rng.randint(0, 80))) for _ in range(3000)]
    texts += ["<|endoftext|>a <|startoftext|>", "a" * 5000]
    for text in texts:
        assert np.frombuffer(own.encode(text), np.int32).tolist() == known.encode(text, add_special_tokens=False).ids
    docs = spark.createDataFrame([(0, None), *enumerate(texts[-20:], 1)], DOCS)
    for i, text, ids, decoded in rows(bpe.tokenize(docs, path)):
        assert decoded == known.decode(ids, skip_special_tokens=False)
        assert ids == known.encode(text or "", add_special_tokens=False).ids


def test_top_matches_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in rng.normal(0, 0.2, 8)]) for i in range(300)]
    vectors += [(i, [0.5] * 8) for i in range(300, 400)] + [(400, None), (401, [None] * 8), (402, [float("nan")] * 8)]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").repartition(5)
    usable = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors[:400]}
    expected = []
    for q in range(0, 400, 50):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    got = nearest.top_matches(frame.where("vec_id % 50 = 0"), frame, k=5, block=3)
    assert sorted(rows(got)) == expected
    few = frame.where("vec_id < 3")
    assert nearest.top_matches(few, few).count() == 6
    assert rows(nearest.top_matches(few.limit(0), few)) == []


def test_languages_within_and_between_families(spark):
    samples = {"en": "the cat and the dog went with them", "de": "der hund und die katze gingen mit ihnen", "fr": "le chat et le chien sont avec eux", "es": "el gato y el perro fueron con ellos"}
    made = [(i, f"{text} {i}", code, "x") for i, (code, text) in enumerate(list(samples.items()) * 20)]
    docs = spark.createDataFrame(made, DOCS + ", lang string, score string")
    model = language.fit_language_model(docs)
    got = language.identify_language(docs, model)
    assert got.where("lang != lang_pred").count() == 0 and got.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !?"), (4, "é")], DOCS)
    assert [r["lang_pred"] == "und" for r in language.identify_language(odd, model).orderBy("doc_id").collect()] == [True, True, True, False]
    assert {r["lang_pred"] for r in language.identify_language(odd, language.fit_language_model(docs.limit(0))).collect()} == {"und"}


def test_rare_languages_are_learned_from_large_tables(spark):
    common = {"en": "the cat and the dog went with them", "de": "der hund und die katze gingen mit ihnen"}
    made = [(i, f"{common[code]} {i}", code) for i, code in enumerate(["en", "de"] * 2000)]
    made += [(i, f"le chat et le chien sont avec eux {i}", "fr") for i in range(4000, 4003)]
    docs = spark.createDataFrame(made, DOCS + ", lang string")
    model = language.fit_language_model(docs, sample_size=100)
    assert model.languages == ["de", "en", "fr"]
    assert language.identify_language(docs, model).where("lang != lang_pred").count() == 0
    assert 50 < even_sample(docs, "doc_id", "lang", 100).count() < 150


def test_quality_and_toxicity_learn_from_labels(spark):
    # The insults are there to be recognised.
    rng = random.Random(3)
    words = ["tree", "house", "river", "cloud", "stone", "bread", "music", "paper", "green", "light"]
    made = []
    for i in range(400):
        text = " ".join(rng.choice(words) for _ in range(40))
        toxic, bad = i % 4 == 0, i % 3 == 0
        made.append((i, (text.upper().replace(" ", "!! ") if bad else text) + (" you idiot" if toxic else ""), int(not bad), int(toxic)))
    made.append((400, None, 1, 1))
    docs = spark.createDataFrame(made, DOCS + ", quality int, toxic int")
    labels = docs.select("doc_id", "quality", "toxic")
    scored = docs.withColumn("q", quality.quality_score(quality.fit_quality_model(docs, labels)))
    model = toxicity.fit_toxicity_model(docs, labels)
    scored = scored.withColumn("t", toxicity.toxicity_score(model)).where("text is not null")
    assert scored.where("(q >= 0.5) != (quality = 1)").count() == 0
    assert scored.where("(t >= 0.5) != (toxic = 1)").count() == 0
    matcher = toxicity.Matcher(model)
    assert all(matcher.score(f"what an {w} you are") >= 0.5 for w in ("IDIOT", "1d10t", "іdіоt", "ïdiot"))
    assert matcher.score(None) < 0.5 and matcher.score("a river") < 0.5


def test_rates_reach_the_targets(spark):
    members = spark.createDataFrame([(i, 100, [100, 0] if i < 80 else [10, 90]) for i in range(100)], "doc_id long, tokens long, posteriors array<int>")
    rate, have = mixing.fit_rates(members, [0.5, 0.5])
    assert have == pytest.approx([5000, 5000], rel=0.01)
    assert members.select(F.min(rate)).first()[0] >= 0
    model = mixing.fit_domains(spark.createDataFrame([(1, "aa bb", "x"), (2, "cc dd", "y"), (3, None, "x")], DOCS + ", domain string"))
    got = {r["doc_id"]: r["posteriors"] for r in mixing.domain_posteriors(spark.createDataFrame([(1, "aa aa"), (2, None), (3, "dd")], DOCS), model).collect()}
    assert got[1][0] > 60 and got[3][1] > 60 and got[2] == [50, 50]


def test_a_rare_domain_reaches_its_target(spark, caplog):
    made = [(i, "aa bb cc dd " * 500, "x") for i in range(40)] + [(40, "ee ff gg hh " * 5, "y")]
    docs = spark.createDataFrame(made, DOCS + ", domain string")
    model = mixing.fit_domains(docs)
    with caplog.at_level("INFO", jobs.__name__):
        rates = {r["doc_id"]: r["rate"] for r in jobs.mixing_rates(docs, model).collect()}
    assert rates[0] == pytest.approx(1, rel=0.02) and rates[40] == pytest.approx(4000**0.3, rel=0.02)
    assert [(r.levelname, r.args[0]) for r in caplog.records] == [("INFO", "x"), ("INFO", "y")]
    caplog.clear()
    jobs.mixing_rates(docs, model, highest=8.0)
    assert [(r.levelname, r.args[0]) for r in caplog.records if r.levelname == "WARNING"] == [("WARNING", "y")]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""), ("", ""), ("plain", "plain"),
        ("<p>one<p>two<br>three<div hidden>no</div><script>no</script>", "one\n\ntwo\nthree"),
        ("<ul><li>a<li>b<ol><li>c</ol></ul>", "- a\n- b\n  1. c"),
        ("<table><tr><th>Name<th>Qty<tr><td>Pear tree<td>3</table>", "Name       Qty\nPear tree  3"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
)
def test_visible_text(page, text):
    assert html_text.visible_text(page) == text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<head><title>x</title><p>text", "text"),
        ("<html><head><meta charset=utf-8><style>p {}</style>\n text <b>bold</b>", "text bold"),
        ("<head><noscript><img src=a></noscript><bgsound src=b><link href=c><title>x</title></head>text", "text"),
    ],
)
def test_an_open_head_ends_where_content_starts(page, text):
    assert html_text.visible_text(page) == text


def test_jobs_run_on_the_smallest_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).count()
    for job in (jobs.document_rates, jobs.document_personal_data, jobs.document_quality, jobs.document_languages):
        assert job(spark, folder).count() == docs
