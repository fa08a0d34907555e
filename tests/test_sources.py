"""Readers: province text file, JSON-lines log files, Kafka columns, saved positions."""

from __future__ import annotations

import datetime as dt
import json
import os

import fixture_log as fx_log

from topuplens.operators import decode as dec
from topuplens.operators import provinces as prov
from topuplens.sources.logs import read_log_files, read_province_file, topic_from_kafka
from topuplens.streaming.topic import starting_offsets_json


def test_province_file_keeps_line_order(spark, scratch):
    path = os.path.join(scratch, "province.txt")
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join(fx_log.PROVINCE_LINES + ["", "330 岭东 ", "340\t海川"]) + "\n")
    lines = read_province_file(spark, path)
    assert [r.line_no for r in lines.orderBy("line_no").collect()] == list(range(1, 10))
    dim = {tuple(r) for r in prov.province_dimension(lines).collect()}
    assert dim == {("100", "北京"), ("200", "广东"), ("210", "上海"), ("220", "天津"), ("330", "岭东")}


def test_log_files_decode_like_the_table(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    half = len(fx_log.LOG_LINES) // 2
    for i, chunk in enumerate([fx_log.LOG_LINES[:half], fx_log.LOG_LINES[half:]]):
        with open(os.path.join(folder, f"part-{i}.jsonl"), "w", encoding="utf-8") as out:
            out.write("\n".join(chunk) + "\n")
    from_files = dec.rejected(dec.decode(read_log_files(spark, folder), "line"))
    from_table = dec.rejected(dec.decode(fx_log.log_frame(spark), "line"))
    assert sorted(r.reason for r in from_files.collect()) == sorted(r.reason for r in from_table.collect())
    assert {r.file_name.rsplit("/", 1)[-1] for r in read_log_files(spark, folder).collect()} == {
        "part-0.jsonl",
        "part-1.jsonl",
    }


def test_kafka_columns_map_to_topic_columns(spark):
    ts = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    # A made-up message as Spark's Kafka source would deliver it.
    kafka = spark.createDataFrame(
        [(None, bytearray(b'{"serviceName":"x"}'), "topup-log", 3, 42, ts)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    row = topic_from_kafka(kafka).first()
    assert (row.partition_no, row.msg_offset, row.topic, row.msg_key, row.payload) == (
        3,
        42,
        "topup-log",
        None,
        '{"serviceName":"x"}',
    )


def test_starting_offsets_from_positions(spark):
    # Made-up saved positions.
    positions = spark.createDataFrame([(0, 788), (5, 12)], "partition_no int, next_offset bigint")
    assert json.loads(starting_offsets_json(positions, "topup-log", 7)) == {
        "topup-log": {"0": 788, "1": -2, "2": -2, "3": -2, "4": -2, "5": 12, "6": -2}
    }
