"""Daily books against a plain loop; all messages are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from decimal import Decimal

import pytest

from topuplens.sinks import kv
from topuplens.streaming import daily_books as books
from topuplens.streaming import reports as srep
from topuplens.streaming.topic import read_topic_files

SCHEMA = "partition_no int, msg_offset bigint, broker_ts timestamp, payload string"
START = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def made_up_messages(rng, number):
    """Few ids, so that orders repeat with other fees, and whole hours, so that some arrive as their books close."""
    hour, rows = 0, []
    for offset in range(number):
        hour += rng.choice([0, 0, 0, 1, 2])
        day = max(0, min(9, hour // 24) - rng.choice([0, 0, 0, 1, 2]))
        record = {"serviceName": "reChargeNotifyReq", "bussinessRst": rng.choice(["0000", "0000", "9999"]), "chargefee": rng.choice(["1.25", "7", "0", "-2"]),
                  "requestId": f"2026040{day + 1}000000000{rng.randrange(12)}", "receiveNotifyTime": "20260401000000000"}
        rows.append((rng.randrange(3), offset, START + dt.timedelta(hours=hour), json.dumps(record)))
    return sorted(rows, key=lambda r: (r[2], r[0], r[1]))


def plain_books(rows, hours_open):
    seen, days = set(), {}
    for _, _, at, text in rows:
        r = json.loads(text)
        if r["bussinessRst"] != "0000" or r["requestId"] in seen:
            continue
        seen.add(r["requestId"])
        day = r["requestId"][:8]
        closes = dt.datetime.strptime(day + "+0000", "%Y%m%d%z") + dt.timedelta(hours=24 + hours_open)
        total = days.setdefault(day, [0, Decimal(0), 0, Decimal(0)])
        late = 2 if at >= closes else 0
        total[late] += 1
        total[late + 1] += Decimal(r["chargefee"])
    return {(day, *total) for day, total in days.items()}


@pytest.mark.parametrize(("batches", "hours_open"), [(1, 24), (5, 24), (6, 0)])
def test_books_equal_a_plain_loop_for_any_batches(spark, scratch, batches, hours_open):
    rows = made_up_messages(random.Random(hours_open), 300)
    cuts = [0, *sorted(random.Random(batches).sample(range(1, len(rows)), batches - 1)), len(rows)]
    source = os.path.join(scratch, "topic")
    store = kv.FolderHashStore(os.path.join(scratch, "store"))
    job = books.DailyBooks(os.path.join(scratch, "books"), store)
    closed = {}

    def fail_once(batch_id):
        if batch_id == 2 and not closed.get("failed"):
            closed["failed"] = True
            raise RuntimeError("stopped after its rows were written")

    for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
        # The rows are shuffled within a batch: only the order of the batches counts.
        spark.createDataFrame(rows[a:b], SCHEMA).repartition(3).write.parquet(os.path.join(source, f"part={n}"))
        stream = read_topic_files(spark, source, schema=SCHEMA)
        for _ in range(2):
            try:
                srep.run_to_end(books.start_daily_books(stream, job, hours_open, available_now=True, partitions=3, on_written=fail_once))
                break
            except Exception as error:
                assert "stopped after its rows were written" in str(error)
        assert {tuple(r) for r in job.read(spark, store).collect()} == plain_books(rows[:b], hours_open)
        written = {r["day"]: (r["orders"], r["money"], r["epoch_id"]) for r in job.closed(spark).collect()}
        assert written.items() >= closed.get("books", {}).items()  # closed books stay as they are
        closed["books"] = written
    assert len(closed["books"]) > 3
    assert closed.get("failed", False) == (batches > 2)


def test_books_of_an_empty_topic(spark, scratch):
    source = os.path.join(scratch, "topic")
    spark.createDataFrame([], SCHEMA).write.parquet(source)
    store = kv.FolderHashStore(os.path.join(scratch, "store"))
    job = books.DailyBooks(scratch, store)
    srep.run_to_end(books.start_daily_books(read_topic_files(spark, source, schema=SCHEMA), job, available_now=True))
    assert job.read(spark, store).collect() == []
