"""Text operators against plain Python versions of their rules, and against labels held out from training."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from topuplens.llm import jobs, mixing, personal_data

DOCS = "doc_id long, text string"

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind: str, hit: str) -> bool:
    digits = re.sub("[^0-9]", "", hit)
    if kind == "ip":
        return all(int(part) <= 255 for part in hit.split("."))
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0
    return True


def test_personal_data_equals_plain_patterns(spark):
    # All numbers and addresses are made up for the test.
    rng = random.Random(4)
    parts = ["4111 1111 1111 1111", "4111111111111111", "10.0.0.1", "256.1.1.1", "a.b@c.de", "@", "+", "+49 (30) 1234-567", " ", "-", ".", "7", "x", "é", "😀", "\n", "0"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(2500)]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(8))
    for i, spans in found.collect():
        got = [(s["kind"], s["start"], s["end"]) for s in spans if s["kind"] in PLAIN]
        assert got == [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, texts[i]) if passes(k, m[0])], texts[i]


def test_domain_posteriors_equal_a_plain_classifier(spark):
    rng = random.Random(6)
    own = {"x": ["aa", "bb", "cc", "dd"], "y": ["cc", "dd", "ee", "ff"], "z": ["gg", "aa"]}
    labelled = [(i, " ".join(rng.choice(own[d]) for _ in range(rng.randint(1, 30))), d) for i, d in enumerate("xyz" * 30)]
    counts = {d: Counter(w for _, text, e in labelled if e == d for w in text.split()) for d in own}
    totals = {d: sum(c.values()) for d, c in counts.items()}
    vocabulary = set().union(*counts.values())

    def posteriors(text: str) -> list[float]:
        known = [w for w in text.split() if w in vocabulary]
        weight = min(1.0, mixing.EVIDENCE_WORDS / max(len(known), 1))
        likely = lambda d: sum(math.log((counts[d][w] + 0.5) / (totals[d] + 0.5 * 2000)) for w in known)
        powers = [math.exp(weight * likely(d)) * totals[d] / sum(totals.values()) for d in own]
        return [100 * p / sum(powers) for p in powers]

    model = mixing.fit_domains(spark.createDataFrame(labelled, DOCS + ", domain string"))
    texts = ["", "unknown", *(" ".join(rng.choice(["aa", "bb", "cc", "ee", "gg", "new"]) for _ in range(rng.randint(1, 40))) for _ in range(200))]
    for i, tokens, got in mixing.domain_posteriors(spark.createDataFrame(list(enumerate(texts)), DOCS), model).collect():
        assert tokens == max(1, len(texts[i].split()))
        assert all(abs(a - b) <= 0.5 + 1e-6 for a, b in zip(got, posteriors(texts[i]), strict=True))


def test_held_out_labels_are_predicted(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")  # the smaller tables hold under ten toxic documents that are held out
    labels = jobs.read(spark, folder, "labels")
    for job, label, share in ((jobs.document_quality, "quality", 0.97), (jobs.document_toxicity, "toxic", 0.95)):
        held_out = job(spark, folder).where("held_out").join(labels.where(F.col(label).isNotNull()), "doc_id")
        right, caught = held_out.agg(F.avg((F.col("predicted") == F.col(label)).cast("int")), F.avg(F.when(F.col(label) == 1, F.col("predicted")))).first()
        assert right >= share and caught >= 0.85, (label, right, caught)
    known = jobs.read(spark, folder, "documents").where("lang is not null").select("doc_id", "lang")
    held_out = jobs.document_languages(spark, folder).where("held_out and lang_pred != 'und'").join(known, "doc_id")
    assert held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.97
