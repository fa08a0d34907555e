"""Every stage of the corpus pipeline on small made-up documents: nulls, repeated rows and empty tables included."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline as cp
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EN = "the quick brown fox jumps over the lazy dog and runs through the green forest with all of its friends"
DE = "der schnelle braune fuchs springt über den faulen hund und läuft durch den grünen wald mit allen seinen freunden"


def table(spark, rows):
    return spark.createDataFrame([(i, text, lang, "web", len(text or "")) for i, text, lang in rows], SCHEMA)


def left(frame):
    return Counter((r["doc_id"], r["text"]) for r in frame.collect())


@pytest.mark.parametrize("stage", [stage for _, stage in cp.STAGES])
def test_an_empty_table_stays_empty(spark, stage):
    assert stage(spark, table(spark, []), "").collect() == []


def test_documents_without_letters_go(spark):
    words = {"en": EN.split(), "de": DE.split()}
    good = [(i, " ".join(words[lang][i % 7 :] + words[lang][: i % 7]), lang) for i in range(40) for lang in [("en", "de")[i % 2]]]
    odd = [(100, None, "en"), (101, "", None), (102, "123 ... 45", "de"), (None, EN, None), (3, good[3][1], "de")]
    docs = table(spark, good + odd)
    found = cp.keep_known_languages(spark, docs, "")
    assert found.columns == docs.columns
    assert left(found) == Counter([(i, t) for i, t, _ in good] + [(None, EN), (3, good[3][1])])


def test_of_equal_texts_the_newest_stays(spark):
    docs = table(spark, [(1, "x", "en"), (2, "x", "en"), (5, "a", "en"), (5, "b", "en"), (9, "a", None), (None, "n", None), (20, None, "en"), (21, "", "en"), (30, "y", "en"), (30, "y", "en")])
    found = cp.drop_copies(spark, docs, "")
    assert found.columns == docs.columns
    # 5 stays with both its texts, since one of them is found nowhere else.
    assert left(found) == Counter([(2, "x"), (5, "a"), (5, "b"), (9, "a"), (None, "n"), (21, ""), (30, "y"), (30, "y")])


def test_one_of_each_group_of_near_duplicates_stays(spark):
    near = " ".join([*EN.split() * 3, "end"])
    docs = table(spark, [(4, EN + " " + DE, "en"), (2, EN + " " + DE + " more", "en"), (7, DE, "de"), (8, near, "en"), (9, near + " now", None), (10, None, "en"), (None, EN, None)])
    found = cp.drop_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(i for i, _ in left(found) if i) == [2, 7, 8, 10] and (None, EN) in left(found)


def test_mixing_loses_nothing_and_repeats_the_rare_language(spark):
    docs = table(spark, [(i, EN, "en") for i in range(60)] + [(i, DE, "de") for i in range(100, 104)] + [(200, None, None)])
    found = cp.mix_languages(spark, docs, "")
    counts = Counter(i for i, _ in left(found).elements())
    assert found.columns == docs.columns and set(counts) == {*range(60), *range(100, 104), 200}
    assert sum(counts[i] for i in range(100, 104)) > 4 and sum(counts[i] for i in range(60)) <= 66


def test_every_row_is_encoded(spark):
    docs = table(spark, [(1, "Hello world", "en"), (1, "Hello world", "en"), (2, None, None), (None, "", "en")])
    rows = [(r["doc_id"], r["n_tokens"], len(r["ids"])) for r in cp.encode_documents(spark, docs, "").collect()]
    assert Counter(rows) == Counter([(1, 2, 2), (1, 2, 2), (2, 0, 0), (None, 0, 0)])
