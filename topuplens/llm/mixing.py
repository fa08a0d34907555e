"""Mixing documents so that each domain gets its target share of the tokens.

A document belongs to several domains in part. A naive Bayes classifier,
learned from a labelled table, gives its posteriors; then a rate for each
document is fitted by projected gradient steps so that the expected tokens of
every domain meet the targets as closely as rates within their bounds allow.
Everything is built from column expressions and aggregates. Only sums for each
domain return from the cluster between steps.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topuplens.llm.common import bounded_sample
from topuplens.session import run_folder

#: A document's evidence counts as that of this many independent words at most, which keeps memberships soft.
EVIDENCE_WORDS = 12
GRID = 100


@dataclass
class DomainClassifier:
    """Log likelihoods (one for each domain) of the most frequent words, and the domains' log priors."""

    domains: list[str]
    words: DataFrame
    priors: list[float]


def _words(text: str) -> Column:
    return F.explode(F.split(F.lower(F.coalesce(F.col(f"`{text}`"), F.lit(""))), r"[\s\p{Punct}]+"))


def fit_domains(
    labelled: DataFrame, text: str = "text", domain: str = "domain", key: str = "doc_id", sample_size: int = 5000, most_words: int = 2000
) -> DomainClassifier:
    """Learn from about ``sample_size`` rows of a labelled table; rows with a null text or domain are left out.

    The model keeps the ``most_words`` most frequent words, so it is small enough to send to every task.
    """
    spark = labelled.sparkSession
    known = labelled.where(F.col(f"`{domain}`").isNotNull() & F.col(f"`{text}`").isNotNull())
    folder = run_folder(spark, "domain-words")
    rows = bounded_sample(known, key, sample_size).select(F.col(f"`{domain}`").cast("string").alias("domain"), _words(text).alias("word"))
    rows.where("word != ''").groupBy("word", "domain").agg(F.count("*").alias("n")).write.parquet(folder)
    counts = spark.read.parquet(folder)
    totals = {r["domain"]: r["n"] for r in counts.groupBy("domain").agg(F.sum("n").alias("n")).collect()}
    domains = sorted(totals)
    size = sum(totals.values()) or 1
    shares = [F.ln((F.coalesce(F.sum(F.when(F.col("domain") == d, F.col("n"))), F.lit(0)) + 0.5) / (totals[d] + 0.5 * most_words)).alias(f"d{i}") for i, d in enumerate(domains)]
    top = counts.groupBy("word").agg(F.sum("n").alias("n"), *shares).orderBy(F.desc("n"), "word").limit(most_words).drop("n")
    return DomainClassifier(domains, top, [math.log(totals[d] / size) for d in domains])


def domain_posteriors(docs: DataFrame, model: DomainClassifier, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document: key, ``tokens`` (words, at least 1) and ``posteriors``, whole hundredths that add up to about 100.

    Rows that repeat a key are one document. Texts without a known word get the priors.
    """
    words = docs.select(F.col(f"`{key}`").alias("id"), _words(text).alias("word"))
    scored = words.join(F.broadcast(model.words), "word", "left")
    sums = [F.sum(f"d{i}").alias(f"d{i}") for i in range(len(model.domains))]
    known = F.count("d0") if model.domains else F.lit(0)
    by_doc = scored.groupBy("id").agg(F.greatest(F.lit(1), F.count(F.when(F.col("word") != "", 1))).alias("tokens"), known.alias("known"), *sums)
    weight = F.least(F.lit(1.0), F.lit(float(EVIDENCE_WORDS)) / F.greatest(F.col("known"), F.lit(1)))
    logs = [F.coalesce(F.col(f"d{i}"), F.lit(0.0)) * weight + p for i, p in enumerate(model.priors)]
    best = F.greatest(*logs) if len(logs) > 1 else F.lit(0.0) if not logs else logs[0]
    powers = by_doc.select("id", "tokens", *[F.exp(x - best).alias(f"e{i}") for i, x in enumerate(logs)])
    total = sum((F.col(f"e{i}") for i in range(len(logs))), F.lit(0.0))
    hundredths = [F.round(F.col(f"e{i}") / total * GRID).cast("int") for i in range(len(logs))]
    return powers.select(F.col("id").alias(key), "tokens", F.array(*hundredths).cast("array<int>").alias("posteriors"))


def fit_rates(
    members: DataFrame, targets: list[float], budget: float | None = None, lowest: float = 0.0, highest: float = 8.0, steps: int = 40
) -> tuple[Column, list[float]]:
    """A column that gives each row of ``members`` its rate, and the tokens that the rates give each domain.

    Minimises the squared distances, each relative to its domain's size, between the domains' expected tokens and
    ``targets`` (shares, scaled to 1) of ``budget`` tokens, by default all there are. Rates start at 1 and stay between ``lowest`` and ``highest``. Rows
    with equal posteriors have equal rates, so the steps run on the distinct posteriors, of which the grid bounds the
    number. A rate depends on the posteriors and the domains' gaps in each step only; the column replays those steps.
    """
    spark, width = members.sparkSession, len(targets)
    folder = run_folder(spark, "posterior-cells")
    members.groupBy("posteriors").agg(F.sum("tokens").alias("tokens")).write.parquet(folder)
    cells = spark.read.parquet(folder)
    share = [F.col("posteriors")[k] / float(GRID) for k in range(width)]
    mass = [F.coalesce(F.sum(F.col("tokens") * s), F.lit(0.0)) for s in share]
    start = cells.agg(*[m.alias(f"m{k}") for k, m in enumerate(mass)]).first()
    total = sum(start) or 1.0
    wanted = [t / sum(targets) * (budget or total) / total for t in targets]
    gaps: list[list[float]] = []

    def rate() -> Column:
        # Each gap is the domain's missing share of tokens; a row moves along its own memberships.
        if not gaps:
            return F.lit(1.0)
        past = F.array(*[F.array(*map(F.lit, g)) for g in gaps])
        move = lambda r, g: F.greatest(F.lit(lowest), F.least(F.lit(highest), r + sum((g[k] * share[k] for k in range(width)), F.lit(0.0))))
        return F.aggregate(past, F.lit(1.0), move)

    have = list(start)
    for _ in range(steps):
        gap = [w - h / total for w, h in zip(wanted, have, strict=True)]
        if all(abs(g) < (min(1e-4, 0.01 * w) or 1e-4) for g, w in zip(gap, wanted, strict=True)):
            break
        gaps.append([g / max(m / total, 1e-9) for g, m in zip(gap, start, strict=True)])
        own = cells.withColumn("rate", rate())
        have = list(own.agg(*[F.coalesce(F.sum(F.col("tokens") * F.col("rate") * s), F.lit(0.0)) for s in share]).first())
    return rate(), have


def tempered_shares(amounts: list[float], power: float = 0.7) -> list[float]:
    """Target shares that lift small domains: natural shares raised to ``power``, scaled to 1."""
    raised = [max(a, 0.0) ** power for a in amounts]
    return [r / (sum(raised) or 1.0) for r in raised]
