"""The daily batch job: rank provinces by failed top-up requests on one day.

Usage: ``run_city_day_job(spark, [log_location, "yyyyMMdd"], ...)``. The job

1. refuses to start unless given exactly a log location and a valid day,
2. decodes the landed log (JSON-lines files, or a Parquet table of lines),
3. quarantines every rejected line with its reason, replacing that day's
   earlier quarantine,
4. ranks the day's provinces by failed requests (``daily_failure_ranking``),
5. stores the ranking in the failure table ``FailTopN(time, city,
   failnumber, failrate)``, replacing that day's earlier rows, so a rerun
   leaves the table unchanged.

The failure table is a Parquet table partitioned by ``time``; only the day's
partition is rewritten. ``topuplens.sinks.tables.replace_jdbc_rows`` does the
same against a relational database.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.operators import decode as dec
from topuplens.operators import facts as fx
from topuplens.operators import provinces as prov
from topuplens.operators import reports as rep
from topuplens.plans.outputs import fail_top_rows
from topuplens.session import join_path, run_folder
from topuplens.sinks import tables as tbl
from topuplens.sources.logs import read_log_files

FAIL_TABLE_COLUMNS = ["time", "city", "failnumber", "failrate"]
# Partition columns are read back as text, not inferred as numbers.
FAIL_TABLE_SCHEMA = "city string, failnumber bigint, failrate double, time string"
QUARANTINE_SCHEMA = "file_name string, line_no bigint, line string, reason string, run_day string"
USAGE = "usage: city_day <log location> <day yyyyMMdd>"


def parse_args(args: list[str]) -> tuple[str, str]:
    """``(log_location, day)``; raises ``ValueError`` unless exactly those two are given."""
    if len(args) != 2:
        raise ValueError(USAGE)
    location, day = args
    if not location or not re.fullmatch(r"[0-9]{8}", day or ""):
        raise ValueError(USAGE)
    try:
        dt.datetime.strptime(day, "%Y%m%d")
    except ValueError as exc:
        raise ValueError(f"{USAGE}: {day} is not a calendar day") from exc
    return location, day


def read_landed_log(spark: SparkSession, location: str) -> DataFrame:
    """``(file_name, line_no, line)`` from a Parquet table of lines or from text files.

    Text files carry no line numbers through Spark's line reader, so
    ``line_no`` is null for them.
    """
    if location.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(location).select("file_name", "line_no", "line")
    return read_log_files(spark, location).select("file_name", F.lit(None).cast("bigint").alias("line_no"), "line")


def store_failure_ranking(ranking: DataFrame, table: str, day: str) -> None:
    """Replace the day's rows of the partitioned failure table, also when the ranking is empty."""
    tbl.replace_day(fail_top_rows(ranking), table, "time", day)


def read_failure_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(FAIL_TABLE_SCHEMA).parquet(table).select(*FAIL_TABLE_COLUMNS)


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(table)


def run_city_day_job(
    spark: SparkSession,
    args: list[str],
    province_lines: DataFrame,
    failure_table: str,
    quarantine_table: str,
    work_folder: str | None = None,
) -> DataFrame:
    """Run the daily failure ranking job; returns the stored ranking."""
    location, day = parse_args(args)
    work = work_folder or run_folder(spark, "city-day")
    decoded = dec.decode(read_landed_log(spark, location), "line").select(
        "file_name", "line_no", F.when(dec.is_rejected(), F.col("line")).alias("line"), "kind", "reason", "request_id", "province_code", "is_success"
    )
    decoded = decoded.persist()
    try:
        quarantine = dec.rejected(decoded).select(
            "file_name", "line_no", "line", "reason", F.lit(day).alias("run_day")
        )
        tbl.replace_day(quarantine, quarantine_table, "run_day", day)
        requests = prov.attach_province(
            fx.request_facts(decoded, keys=["file_name", "line_no"]),
            prov.province_dimension(province_lines),
        )
        ranking_path = join_path(work, f"ranking_{day}")
        rep.daily_failure_ranking(requests, day).write.mode("overwrite").parquet(ranking_path)
    finally:
        decoded.unpersist()
    ranking = spark.read.parquet(ranking_path)
    store_failure_ranking(ranking, failure_table, day)
    return ranking.select("rank", "day", "province", "failures", "failure_rate")


def main(argv: list[str] | None = None) -> int:
    """``spark-submit topuplens/plans/city_day.py <log location> <yyyyMMdd>``.

    The other locations come from the Spark configuration:
    ``spark.topuplens.provinceFile`` (the province text file),
    ``spark.topuplens.failureTable`` and ``spark.topuplens.quarantineTable``.
    Bad arguments stop the job before Spark starts.
    """
    import sys

    from topuplens.session import build_session
    from topuplens.sources.logs import read_province_file

    args = sys.argv[1:] if argv is None else argv
    try:
        parse_args(args)
    except ValueError as exc:
        print(exc, file=sys.stderr)
        return 2
    spark = build_session(app_name="topup-city-day")
    conf = spark.conf
    run_city_day_job(
        spark,
        args,
        read_province_file(spark, conf.get("spark.topuplens.provinceFile")),
        conf.get("spark.topuplens.failureTable"),
        conf.get("spark.topuplens.quarantineTable"),
    )
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
