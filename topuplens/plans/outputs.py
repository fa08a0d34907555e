"""Batch jobs that store reports, over a folder of tables.

Each function takes ``(spark, tables_dir)``, writes to a new folder under the
session's shared checkpoint folder, and returns what it stored, read back.
Relational tables are written as Parquet tables with the same columns when
no database URL is given; the JDBC writers in ``topuplens.sinks.tables``
take their place against a real database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.operators import counters as cnt
from topuplens.operators import reports as rep
from topuplens.plans import fact_tables as ft
from topuplens.plans import tables as tb
from topuplens.session import join_path, run_folder
from topuplens.sinks import kv
from topuplens.sinks import tables as tbl
from topuplens.sinks import text as txt
from topuplens.sources.logs import read_table

# Text and topic ---------------------------------------------------------------


def log_publish_and_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the landed log lines as JSON-lines files, then scan the folder back."""
    folder = join_path(run_folder(spark, "log-files"), "lines")
    txt.write_lines(tb.landed_log(spark, tables_dir), folder)
    return txt.scan_lines(spark, folder)


def log_feeder_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every landed log line, unchanged and keyless, to the log topic."""
    folder = run_folder(spark, "topics")
    txt.publish_lines(tb.landed_log(spark, tables_dir), tb.LOG_TOPIC, folder=folder)
    return txt.read_published(spark, folder, tb.LOG_TOPIC)


# Facts store ----------------------------------------------------------------------


def notification_facts_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notification facts with province names, stored partitioned by request day."""
    path = join_path(run_folder(spark, "facts-store"), "notification_facts")
    ft.store_notification_facts(tb.named_topic_facts(spark, tables_dir), path)
    return ft.read_notification_facts(spark, path)


# Key-value counters -------------------------------------------------------------------


def _store_and_read(spark: SparkSession, rows: DataFrame, store: kv.ReadableHashStore | None) -> DataFrame:
    store = store or kv.FolderHashStore(join_path(run_folder(spark, "hashes"), "store"))
    kv.write_hashes(rows, store)
    return store.current(spark)


def daily_counters_kv(spark: SparkSession, tables_dir: str, store: kv.ReadableHashStore | None = None) -> DataFrame:
    """The daily overview stored as day hashes: total, money, success, time.

    Without a ``store``, this and the next two jobs keep the hashes in a new folder.
    """
    return _store_and_read(spark, cnt.daily_counter_rows(tb.daily_overview(spark, tables_dir)), store)


def hourly_failures_kv(spark: SparkSession, tables_dir: str, store: kv.ReadableHashStore | None = None) -> DataFrame:
    """Hourly failures stored as hour hashes with one field per province."""
    return _store_and_read(spark, cnt.hourly_failure_rows(tb.hourly_province_failures(spark, tables_dir)), store)


def kv_counter_upsert(spark: SparkSession, tables_dir: str, store: kv.ReadableHashStore | None = None) -> DataFrame:
    """Add this feed's counters to the counters already stored (``counter_snapshot``)."""
    existing = read_table(spark, tables_dir, "counter_snapshot").select("hash_key", "field", "value")
    merged = cnt.merge_counters(existing, cnt.counter_rows(tb.named_topic_facts(spark, tables_dir)))
    return _store_and_read(spark, merged, store)


# Relational tables ----------------------------------------------------------------------


def city_top_rows(ranking: DataFrame) -> DataFrame:
    """``CityTopN(city, cuccess)`` rows of a success ranking (order count and rank not stored)."""
    return ranking.select(F.col("province").alias("city"), F.col("success_rate").alias("cuccess"))


def real_time_rows(revenue: DataFrame) -> DataFrame:
    """``RealTime(hour, count, money)`` rows of hourly revenue."""
    return revenue.select("hour", F.col("paid_count").alias("count"), "money")


def fail_top_rows(ranking: DataFrame) -> DataFrame:
    """``FailTopN(time, city, failnumber, failrate)`` rows of a failure ranking."""
    return ranking.select(
        F.col("day").alias("time"),
        F.col("province").alias("city"),
        F.col("failures").alias("failnumber"),
        F.col("failure_rate").alias("failrate"),
    )


def append_rows(spark: SparkSession, rows: DataFrame, table: str, jdbc_url: str | None = None,
                properties: dict[str, str] | None = None) -> None:
    """Append to a relational table: JDBC when a URL is given, else a Parquet table folder."""
    if jdbc_url:
        tbl.append_jdbc(rows, jdbc_url, table, properties)
    else:
        rows.write.mode("append").parquet(table)


def success_ranking_jdbc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The success ranking appended to an empty ``CityTopN`` table, read back."""
    table = join_path(run_folder(spark, "city-top"), "CityTopN")
    append_rows(spark, city_top_rows(tb.province_success_ranking(spark, tables_dir)), table)
    return spark.read.parquet(table)


def hourly_revenue_jdbc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly revenue appended to an empty ``RealTime`` table, read back."""
    table = join_path(run_folder(spark, "real-time"), "RealTime")
    append_rows(spark, real_time_rows(rep.hourly_revenue(tb.topic_facts(spark, tables_dir))), table)
    return spark.read.parquet(table)
