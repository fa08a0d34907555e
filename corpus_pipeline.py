"""Prepare a training corpus: identify languages, remove copies and near copies, mix, tokenize.

Each stage takes the session, the documents its predecessor kept and the
folder of tables. All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.llm import jobs
from topuplens.llm.bpe import tokenize
from topuplens.llm.common import without
from topuplens.llm.exact_copies import find_copies, split_at_median
from topuplens.llm.language import UNKNOWN, fit_language_model, identify_language
from topuplens.llm.mixing import fit_domains
from topuplens.llm.near_duplicates import near_duplicates
from topuplens.session import run_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any text in a language: null, empty, or without a letter."""
    found = identify_language(docs, fit_language_model(docs))
    return found.where(F.col("lang_pred") != UNKNOWN).select(docs.columns)


def _without_marked(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """The documents that ``marked`` keeps; its verdicts are stored first, since they are read twice.

    Rows that share a doc_id stay or go together: they stay if any of them is kept. Rows without one stay.
    """
    folder = run_folder(docs.sparkSession, "dropped")
    marked.groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept").select("doc_id").write.parquet(folder)
    return without(docs, "doc_id", docs.sparkSession.read.parquet(folder))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the largest doc_id. Null texts count as empty."""
    return _without_marked(docs, find_copies(*split_at_median(docs)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest doc_id, of each group of near duplicates."""
    return _without_marked(docs, near_duplicates(docs))


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that languages get tempered shares of the tokens.

    Every document stays at least once. The fraction of a rate is settled by a hash of doc_id, so reruns agree.
    """
    rates = jobs.mixing_rates(docs, fit_domains(docs, domain="lang")).select("doc_id", "rate").where("rate > 1")
    chance = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1_000_000)) / 1_000_000
    times = F.floor(F.coalesce("rate", F.lit(1.0)) + chance).cast("int")
    rated = docs.join(rates, "doc_id", "left")
    return rated.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.greatest(times, F.lit(1)))).alias("copy")).drop("copy")


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every row, with the digest of the text that they decode to. Null texts give no ids."""
    coded = tokenize(docs.select("doc_id", "lang", "source", "text"), jobs.tokenizer_path())
    return coded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_copies),
    ("near-duplicate removal", drop_near_duplicates),
    ("mixing to target weights", mix_languages),
    ("byte-pair encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    folder = run_folder(spark, "corpus")
    docs = jobs.read(spark, tables_dir, "documents")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
