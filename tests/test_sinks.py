"""Sinks and the jobs that store reports: repeat-safe writes and exact round trips."""

from __future__ import annotations

import os
from collections import Counter

import fixture_log as fx_log
import pytest
from pyspark.sql import functions as F

from topuplens.operators import counters as cnt
from topuplens.operators import decode as dec
from topuplens.operators import facts as fx
from topuplens.operators import reports as rep
from topuplens.plans import city_day as cd
from topuplens.plans.fact_tables import read_notification_facts, store_notification_facts
from topuplens.sinks import kv
from topuplens.sinks import text as txt


def test_hash_store_writes_are_absolute(spark, scratch):
    store = kv.FolderHashStore(os.path.join(scratch, "store"))
    # Made-up counters.
    rows = spark.createDataFrame(
        [("20170412", "total", "7"), ("2017041209", "北京", "2")], "hash_key string, field string, value string"
    )
    kv.write_hashes(rows, store)
    kv.write_hashes(rows, store)
    assert {tuple(r) for r in store.current(spark).collect()} == {tuple(r) for r in rows.collect()}
    newer = spark.createDataFrame([("20170412", "total", "9")], "hash_key string, field string, value string")
    kv.write_hashes(newer, store)
    assert {tuple(r) for r in store.current(spark).collect()} == {
        ("20170412", "total", "9"),
        ("2017041209", "北京", "2"),
    }


def test_daily_counter_rows_format(spark):
    facts = fx.notification_facts(dec.decode(fx_log.log_frame(spark), "line"), keys=["line_no"])
    got = {tuple(r) for r in cnt.daily_counter_rows(rep.daily_overview(facts)).collect()}
    assert ("20170413", "time", "-100") in got and ("20170412", "money", "3049.99") in got
    assert ("20170413", "money", "500.00") in got and len(got) == 8


def test_merge_counters(spark):
    schema = "hash_key string, field string, value string"
    # Made-up counters already in the store.
    existing = spark.createDataFrame(
        [
            ("20170412", "total", "10"),
            ("20170412", "money", "100.005"),
            ("20170411", "money", "7.1"),
            ("2017041209", "北京", "3"),
        ],
        schema,
    )
    new = spark.createDataFrame(
        [
            ("20170412", "total", "7"),
            ("20170412", "money", "3049.99"),
            ("2017041209", "北京", "2"),
            ("2017041209", "广东", "0"),
        ],
        schema,
    )
    got = {tuple(r) for r in cnt.merge_counters(existing, new).collect()}
    assert got == {
        ("20170412", "total", "17"),
        ("20170412", "money", "3150.00"),
        ("20170411", "money", "7.10"),
        ("2017041209", "北京", "5"),
        ("2017041209", "广东", "0"),
    }


def test_text_round_trip_keeps_lines_exactly(spark, scratch):
    # Made-up lines: blank, spaces, decomposed accent, a carriage return, repeats.
    lines = ["", "  ", '{"a":1}', "Valdé", "tab\there", "cr\rinside", '{"a":1}', "末尾 "]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    folder = os.path.join(scratch, "lines")
    txt.write_lines(df, folder)
    assert Counter(r.line for r in txt.scan_lines(spark, folder).collect()) == Counter(lines)


def test_publish_to_topic_folder(spark, scratch):
    lines = fx_log.log_frame(spark)
    txt.publish_lines(lines, "topup-log", folder=scratch)
    got = txt.read_published(spark, scratch, "topup-log").collect()
    assert all(r.key is None for r in got)
    assert Counter(r.value for r in got) == Counter(fx_log.LOG_LINES)


def test_facts_store_rerun_replaces(spark, scratch):
    facts = fx.notification_facts(dec.decode(fx_log.topic_frame(spark), "payload"))
    named = facts.withColumn("province", F.lit("x"))
    path = os.path.join(scratch, "facts")
    store_notification_facts(named, path)
    store_notification_facts(named, path)
    stored = read_notification_facts(spark, path)
    assert stored.count() == 8
    assert sorted(r.day for r in stored.select("day").distinct().collect()) == ["20170412", "20170413"]


def test_a_later_load_adds_to_stored_days(spark, scratch):
    facts = fx.notification_facts(dec.decode(fx_log.topic_frame(spark), "payload"))
    named = facts.withColumn("province", F.lit("x"))
    path = os.path.join(scratch, "facts")
    store_notification_facts(named.where("msg_offset < 6"), path, load="monday")
    for _ in range(2):  # the repeated load replaces only itself
        store_notification_facts(named.where("msg_offset >= 6"), path, load="tuesday")
    stored = read_notification_facts(spark, path)
    assert sorted(r.msg_offset for r in stored.collect()) == sorted(r.msg_offset for r in named.collect())


def test_a_stream_restarted_with_a_slow_clock_still_sets_its_values(spark, scratch):
    store = kv.FolderHashStore(scratch)
    columns = "hash_key string, field string, value string, version bigint, written_us bigint"
    rows = [("20170412", "total", "7", 3, 100), ("20170412", "total", "5", 2, 900)]
    spark.createDataFrame(rows, columns).write.mode("append").json(store.path)
    assert [r.value for r in store.current(spark).collect()] == ["7"]


@pytest.mark.parametrize(
    "args",
    [[], ["only-a-path"], ["path", "2017041"], ["path", "20170230"], ["path", "20170412", "extra"], ["", "20170412"]],
)
def test_city_day_refuses_bad_arguments(args):
    with pytest.raises(ValueError):
        cd.parse_args(args)


def test_city_day_job_replaces_its_day(spark, scratch):
    log_path = os.path.join(scratch, "log.parquet")
    fx_log.log_frame(spark).write.parquet(log_path)
    table = os.path.join(scratch, "FailTopN")
    # Made-up earlier rows: another day, and the report day written twice.
    earlier = spark.createDataFrame(
        [
            ("20170411", "北京", 3, 30.0),
            ("20170411", "北京", 3, 30.0),
            ("20170412", "北京", 9, 90.0),
            ("20170412", "北京", 8, 80.0),
        ],
        "time string, city string, failnumber bigint, failrate double",
    )
    earlier.write.partitionBy("time").parquet(table)
    args = [log_path, "20170412"]
    quarantine = os.path.join(scratch, "quarantine")
    ranking = cd.run_city_day_job(spark, args, fx_log.province_frame(spark), table, quarantine)
    assert [tuple(r) for r in ranking.orderBy("rank").collect()] == fx_log.FAILURE_RANKING_20170412
    first = Counter(tuple(r) for r in cd.read_failure_table(spark, table).collect())
    cd.run_city_day_job(spark, args, fx_log.province_frame(spark), table, quarantine)
    second = Counter(tuple(r) for r in cd.read_failure_table(spark, table).collect())
    assert first == second
    assert first[("20170411", "北京", 3, 30.0)] == 2
    assert sum(v for k, v in first.items() if k[0] == "20170412") == 4
    reasons = {(r.line_no, r.reason) for r in cd.read_quarantine(spark, quarantine).collect()}
    assert reasons == fx_log.REJECTED


def test_city_day_command_refuses_before_starting(capsys):
    assert cd.main(["only-a-path"]) == 2
    assert "usage" in capsys.readouterr().err


class _FileClient:
    """A made-up hash client that appends each HSET to a local file."""

    def __init__(self, folder):
        import uuid

        self._out = open(os.path.join(folder, f"{uuid.uuid4().hex}.jsonl"), "w", encoding="utf-8")

    def hset(self, key, mapping):
        import json

        for field, value in mapping.items():
            self._out.write(json.dumps([key, field, value], ensure_ascii=False) + "\n")

    def close(self):
        self._out.close()


def test_client_store_sends_every_field_once_per_write(spark, scratch):
    import functools
    import json
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    # Made-up counters, spread over three partitions.
    rows = spark.createDataFrame(
        [(f"2017041{d}", f, str(d * 10)) for d in range(3) for f in ("total", "money")],
        "hash_key string, field string, value string",
    ).repartition(3)
    store = kv.ClientHashStore(functools.partial(_FileClient, scratch), batch_fields=2)
    kv.write_hashes(rows, store)
    sent = []
    for name in os.listdir(scratch):
        with open(os.path.join(scratch, name), encoding="utf-8") as handle:
            sent.extend(tuple(json.loads(line)) for line in handle)
    assert sorted(sent) == sorted(tuple(r) for r in rows.collect())


def test_city_day_job_reads_landed_text_files(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    with open(os.path.join(landing, "node00.jsonl"), "w", encoding="utf-8") as out:
        out.write("\n".join(fx_log.LOG_LINES) + "\n")
    table = os.path.join(scratch, "FailTopN")
    quarantine = os.path.join(scratch, "quarantine")
    ranking = cd.run_city_day_job(spark, [landing, "20170412"], fx_log.province_frame(spark), table, quarantine)
    assert [tuple(r) for r in ranking.orderBy("rank").collect()] == fx_log.FAILURE_RANKING_20170412
    stored = {tuple(r) for r in cd.read_failure_table(spark, table).collect()}
    assert stored == {("20170412", p, f, rate) for _, _, p, f, rate in fx_log.FAILURE_RANKING_20170412}
    reasons = sorted(r.reason for r in cd.read_quarantine(spark, quarantine).collect())
    assert reasons == sorted(reason for _, reason in fx_log.REJECTED)


def test_hash_store_compacts_to_a_new_folder(spark, scratch):
    store = kv.FolderHashStore(os.path.join(scratch, "store"))
    schema = "hash_key string, field string, value string"
    # Made-up counters, written three times with changing values.
    for value in ("1", "2", "3"):
        kv.write_hashes(spark.createDataFrame([("20170412", "total", value)], schema), store)
    compacted = store.compact_to(spark, os.path.join(scratch, "compacted"))
    assert [tuple(r) for r in compacted.current(spark).collect()] == [("20170412", "total", "3")]
    raw = spark.read.json(os.path.join(scratch, "compacted"))
    assert raw.count() == 1
    assert store.current(spark).count() == 1
