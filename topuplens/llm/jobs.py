"""The text operators applied to a folder of tables (``documents``, ``labels``, ``embeddings``, ``pages``).

Every function takes the session and the folder and works on all rows and whole texts.
"""

from __future__ import annotations

import logging
import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.llm.bpe import tokenize
from topuplens.llm.clusters import cluster_vectors
from topuplens.llm.common import crc_bucket
from topuplens.llm.exact_copies import find_copies, split_at_median
from topuplens.llm.fill_middle import fill_in_middle, restored_text
from topuplens.llm.html_text import page_text
from topuplens.llm.language import fit_language_model, identify_language
from topuplens.llm.mixing import DomainClassifier, domain_posteriors, fit_domains, fit_rates, tempered_shares
from topuplens.llm.near_duplicates import near_duplicates
from topuplens.llm.nearest import top_matches
from topuplens.llm.packing import ID_BYTES, cut_documents, place_pieces
from topuplens.llm.personal_data import find_personal_data
from topuplens.llm.quality import fit_quality_model, quality_score
from topuplens.llm.toxicity import fit_toxicity_model, toxicity_score
from topuplens.session import run_folder, table_path

log = logging.getLogger(__name__)

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# The token written after every packed document.
END_OF_DOCUMENT = 2


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A vocabulary, by default the one with word ends, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read(spark, tables_dir, "documents"))


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document so that languages get tempered shares of the tokens."""
    docs = read(spark, tables_dir, "documents")
    model = fit_domains(docs, domain="lang")
    return mixing_rates(docs, model)


def mixing_rates(docs: DataFrame, model: DomainClassifier, lowest: float = 1.0, highest: float | None = None) -> DataFrame:
    """doc_id, tokens, posteriors (hundredths for each domain, in name order) and rate.

    Targets are the natural shares raised to 0.7. With rates of at least 1 nothing is lost: the token budget is the
    smallest that gives every domain its target without taking tokens from any. Rates go as high as the targets ask,
    unless ``highest`` bounds them. The tokens wanted and reached are logged for each domain, as a warning where they
    differ by more than a hundredth.
    """
    folder = run_folder(docs.sparkSession, "memberships")
    domain_posteriors(docs, model).write.parquet(folder)
    members = docs.sparkSession.read.parquet(folder)
    width = len(model.domains)
    shares = [F.coalesce(F.sum(F.col("tokens") * F.col("posteriors")[k] / 100.0), F.lit(0.0)) for k in range(width)]
    natural = list(members.agg(*[s.alias(f"d{k}") for k, s in enumerate(shares)]).first()) if width else []
    targets = tempered_shares(natural)
    budget = max((n / t for n, t in zip(natural, targets, strict=True) if t), default=0.0) * lowest
    rate, reached = fit_rates(members, targets, budget, lowest, math.inf if highest is None else highest) if sum(targets) else (F.lit(1.0), natural)
    for domain, target, got in zip(model.domains, targets, reached, strict=True):
        missed = abs(got - target * budget) > 0.01 * target * budget
        log.log(logging.WARNING if missed else logging.INFO, "%s: %.0f tokens wanted, %.0f reached", domain, target * budget, got)
    return members.select("doc_id", "tokens", "posteriors", rate.alias("rate"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of all documents: counts for the base kinds, a digest of their places, and all places."""
    base = ["email", "ip", "card", "phone"]
    found = find_personal_data(read(spark, tables_dir, "documents"))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    own = F.filter("spans", lambda s: s["kind"].isin(base))
    counts = [F.size(F.array_remove(F.transform("spans", lambda s: s["kind"] != kind), True)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select(
        "doc_id", *counts, F.sha2(F.array_join(F.transform(own, place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", place), ",").alias("spans"),
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents, the newer half screened against the older one."""
    return find_copies(*split_at_median(read(spark, tables_dir, "documents")))


def _training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels without the fifth of the documents that is held out."""
    return read(spark, tables_dir, "labels").where(crc_bucket("doc_id", 5) != 0)


def _scored(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    rows = docs.select("doc_id", (crc_bucket("doc_id", 5) == 0).alias("held_out"), score.alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = read(spark, tables_dir, "documents")
    model = fit_quality_model(docs, _training_labels(spark, tables_dir))
    return _scored(docs, quality_score(model), 0.3)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read(spark, tables_dir, "documents")
    model = fit_toxicity_model(docs, _training_labels(spark, tables_dir))
    return _scored(docs, toxicity_score(model), 0.5)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of the ids and of the decoded text."""
    coded = tokenize(read(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_path())
    return token_digests(coded)


def token_digests(coded: DataFrame) -> DataFrame:
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every vector whose id is divisible by 50, among all vectors."""
    vectors = read(spark, tables_dir, "embeddings")
    return top_matches(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every web page."""
    return read(spark, tables_dir, "pages").select("page_id", "url", page_text().alias("text"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the two thirds that are not held out."""
    docs = read(spark, tables_dir, "documents")
    held_out = crc_bucket("doc_id", 3) == 1
    model = fit_language_model(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), model).select("doc_id", "held_out", "lang_pred", "score")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings in 16 clusters."""
    return cluster_vectors(read(spark, tables_dir, "embeddings"), clusters=16, rounds=3)


def document_fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged to fill in its middle, with digests of the output and of the text restored from it."""
    made = fill_in_middle(read(spark, tables_dir, "documents").select("doc_id", "text"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(), 256).alias("restored_sha256")
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", *digests)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 1,024, with a checksum of the ids."""
    pieces = cut_documents(read(spark, tables_dir, "documents"), tokenizer_path(BYTE_TOKENIZER), END_OF_DOCUMENT)
    length = (F.octet_length("tokens") / ID_BYTES).cast("long")
    return place_pieces(pieces.select("doc_id", "piece", "start", length.alias("length"), F.crc32("tokens").alias("ids_crc32")))
