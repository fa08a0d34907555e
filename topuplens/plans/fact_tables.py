"""Decode once, report many times: typed fact tables partitioned by request day.

Decoding JSON is the expensive step of every report. A daily job can decode
the landed log and the topic once into two compact tables, partitioned by
request day, and every report then reads only the columns and days it needs:

    paths = store_fact_tables(spark, tables_dir, out_dir)
    facts = read_notification_facts(spark, paths.notifications)
    rep.daily_overview(facts.where(F.col("day") == "20260415"))   # reads one folder

Both tables are partitioned by request day and load. A load is one feed, named
by the caller (its arrival day, say): repeating it replaces its own rows, and a
later load with late records of an earlier day adds them to that day. Both
tables carry the province name, looked up once at write time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.plans import tables as tb
from topuplens.session import join_path
from topuplens.sinks import tables as tbl

NOTIFICATION_COLUMNS = [
    "partition_no",
    "msg_offset",
    "request_id",
    "day",
    "hour",
    "minute",
    "province",
    "is_success",
    "fee",
    "is_paid",
    "latency_ms",
]
# The partition column is read back as text, not inferred as a number.
NOTIFICATION_SCHEMA = (
    "partition_no int, msg_offset bigint, request_id string, hour string, minute string, "
    "province string, is_success boolean, fee decimal(18,2), is_paid boolean, latency_ms bigint, "
    "day string, load string"
)

REQUEST_COLUMNS = ["file_name", "line_no", "request_id", "day", "province", "is_success"]
REQUEST_SCHEMA = (
    "file_name string, line_no bigint, request_id string, province string, is_success boolean, "
    "day string, load string"
)


@dataclass(frozen=True)
class FactTables:
    notifications: str
    requests: str


# The load of callers that store everything at once.
WHOLE_FEED = "whole"


def _store(rows: DataFrame, path: str, load: str) -> None:
    # Gathering each day's rows first keeps its files few; a day too large for one task is split.
    loaded = rows.withColumn("load", F.lit(load)).hint("rebalance", "day")
    tbl.replace_partition(loaded, path, ["day", "load"])


def store_notification_facts(named_facts: DataFrame, path: str, load: str = WHOLE_FEED) -> None:
    """Store one load's notification facts; a rerun replaces them."""
    _store(named_facts.select(*NOTIFICATION_COLUMNS), path, load)


def store_request_facts(named_requests: DataFrame, path: str, load: str = WHOLE_FEED) -> None:
    """Store one load's request facts; a rerun replaces them."""
    _store(named_requests.select(*REQUEST_COLUMNS), path, load)


def read_notification_facts(spark: SparkSession, path: str) -> DataFrame:
    """Stored notification facts; a filter on ``day`` reads only that day's folder."""
    return spark.read.schema(NOTIFICATION_SCHEMA).parquet(path).select(*NOTIFICATION_COLUMNS)


def read_request_facts(spark: SparkSession, path: str) -> DataFrame:
    """Stored request facts; a filter on ``day`` reads only that day's folder."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(path).select(*REQUEST_COLUMNS)


def store_fact_tables(spark: SparkSession, tables_dir: str, out_dir: str, load: str = WHOLE_FEED) -> FactTables:
    """Decode the topic and the landed log once into the two fact tables under ``out_dir``."""
    paths = FactTables(join_path(out_dir, "notification_facts"), join_path(out_dir, "request_facts"))
    store_notification_facts(tb.named_topic_facts(spark, tables_dir), paths.notifications, load)
    store_request_facts(tb.named_requests(spark, tables_dir), paths.requests, load)
    return paths
