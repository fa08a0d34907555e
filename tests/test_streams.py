"""Stream reports on the hand-made log, fed in two batches with a restart."""

from __future__ import annotations

import os

import fixture_log as fx_log
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from topuplens.operators import counters as cnt
from topuplens.operators import decode as dec
from topuplens.operators import positions as pos
from topuplens.operators import provinces as prov
from topuplens.sinks import kv
from topuplens.streaming import reports as srep
from topuplens.streaming.report_job import ReportTables, start_report_stream
from topuplens.streaming.topic import read_topic_files

ORIGIN = "2026-04-01T00:00:00Z"


@pytest.fixture()
def topic(spark):
    return fx_log.topic_frame(spark)


@pytest.fixture()
def dim(spark):
    return srep.cached_dimension(prov.province_dimension(fx_log.province_frame(spark)))


def _land(topic_df, folder, first: bool):
    part = topic_df.where(F.col("msg_offset") < 4) if first else topic_df.where(F.col("msg_offset") >= 4)
    part.coalesce(1).write.mode("append").parquet(folder)


def test_running_daily_overview_across_restart(spark, topic, scratch):
    source, out, ckpt = (os.path.join(scratch, n) for n in ("topic", "out", "ckpt"))

    def run():
        facts = srep.stream_facts(read_topic_files(spark, source))
        srep.run_to_end(srep.start_changelog_query(srep.running_daily_overview(facts), out, ckpt))
        return {tuple(r) for r in srep.current_totals(spark, out, srep.DAILY_KEYS, srep.DAILY_VALUES).collect()}

    _land(topic, source, first=True)
    assert run() == fx_log.DAILY_OVERVIEW_BATCH0
    _land(topic, source, first=False)
    # Line 8 is a late record of an old hour; it still reaches its day.
    assert run() == fx_log.DAILY_OVERVIEW


def test_running_hourly_failures_across_restart(spark, topic, dim, scratch):
    source, out, ckpt = (os.path.join(scratch, n) for n in ("topic", "out", "ckpt"))

    def run():
        named = srep.enrich(srep.stream_facts(read_topic_files(spark, source)), dim)
        srep.run_to_end(srep.start_changelog_query(srep.running_hourly_failures(named), out, ckpt))

    _land(topic, source, first=True)
    run()
    _land(topic, source, first=False)
    run()
    got = {tuple(r) for r in srep.current_totals(spark, out, srep.HOURLY_KEYS, srep.HOURLY_VALUES).collect()}
    assert got == fx_log.HOURLY_PROVINCE_FAILURES


def test_per_batch_success_ranking_by_arrival_hour(spark, topic, dim, scratch):
    source = os.path.join(scratch, "topic")
    topic.coalesce(1).write.parquet(source)
    outputs = srep.PerBatchOutputs(os.path.join(scratch, "out"))
    handler = srep.per_batch_handler(dim, outputs, ORIGIN)
    srep.run_to_end(
        srep.start_per_batch_query(read_topic_files(spark, source), handler, os.path.join(scratch, "ckpt"))
    )
    got = {tuple(r) for r in outputs.success_ranking(spark).collect()}
    assert got == fx_log.SUCCESS_PER_BATCH
    one_slot = outputs.success_ranking(spark, batch_ids=[1])
    assert {tuple(r) for r in one_slot.collect()} == {r for r in fx_log.SUCCESS_PER_BATCH if r[0] == 1}
    plan = one_slot._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(slot_block" in plan
    rejected = {(r.msg_offset + 1, r.reason) for r in outputs.rejected(spark).collect()}
    assert rejected == fx_log.REJECTED


def test_per_batch_revenue_replayed_batch_is_not_duplicated(spark, topic, dim, scratch):
    source, ckpt = os.path.join(scratch, "topic"), os.path.join(scratch, "ckpt")
    _land(topic, source, first=True)
    _land(topic, source, first=False)
    outputs = srep.PerBatchOutputs(os.path.join(scratch, "out"))
    calls = []

    def fail_first_batch_once(epoch_id):
        calls.append(epoch_id)
        if epoch_id == 0 and calls.count(0) == 1:
            raise RuntimeError("made-up failure after the write")

    def run(hook):
        handler = srep.per_batch_handler(dim, outputs, ORIGIN, reports=("revenue",), on_written=hook)
        messages = read_topic_files(spark, source, max_files_per_trigger=1)
        srep.run_to_end(srep.start_per_batch_query(messages, handler, ckpt))

    with pytest.raises(Exception, match="made-up failure"):
        run(fail_first_batch_once)
    run(fail_first_batch_once)
    assert calls.count(0) == 2
    per_batch = outputs.hourly_revenue(spark)
    summed = per_batch.groupBy("hour").agg(
        F.sum("paid_count").cast("bigint").alias("paid_count"), F.sum("money").cast("decimal(18,2)").alias("money")
    )
    assert {tuple(r) for r in summed.collect()} == fx_log.HOURLY_REVENUE
    keys = [(r.batch_id, r.hour) for r in per_batch.collect()]
    assert len(keys) == len(set(keys))


def test_stream_counters_in_hash_store(spark, topic, dim, scratch):
    source = os.path.join(scratch, "topic")
    _land(topic, source, first=True)
    store = kv.FolderHashStore(os.path.join(scratch, "store"))
    ckpt = os.path.join(scratch, "ckpt")

    def run():
        facts = srep.stream_facts(read_topic_files(spark, source))
        srep.run_to_end(
            srep.start_counter_query(srep.running_daily_overview(facts), cnt.daily_counter_rows, store, ckpt)
        )

    run()
    _land(topic, source, first=False)
    run()
    got = {tuple(r) for r in store.current(spark).collect()}
    assert got == {
        ("20170412", "total", "7"),
        ("20170412", "money", "3049.99"),
        ("20170412", "success", "4"),
        ("20170412", "time", "2100"),
        ("20170413", "total", "1"),
        ("20170413", "money", "500.00"),
        ("20170413", "success", "1"),
        ("20170413", "time", "-100"),
    }


def test_landing_and_quarantine_file_sinks(spark, topic, scratch):
    source = os.path.join(scratch, "topic")
    _land(topic, source, first=True)
    _land(topic, source, first=False)
    landed_path, quarantine_path = os.path.join(scratch, "landed"), os.path.join(scratch, "quarantine")
    messages = read_topic_files(spark, source, max_files_per_trigger=1)
    srep.run_to_end(srep.start_file_sink(srep.landed_records(messages), landed_path, os.path.join(scratch, "c1")))
    srep.run_to_end(srep.start_file_sink(srep.quarantined(messages), quarantine_path, os.path.join(scratch, "c2")))
    landed = sorted(r.msg_offset + 1 for r in spark.read.parquet(landed_path).collect())
    assert landed == list(range(1, 16))
    quarantined = {(r.msg_offset + 1, r.reason) for r in spark.read.parquet(quarantine_path).collect()}
    assert quarantined == fx_log.REJECTED
    batch = dec.rejected_records(fx_log.log_frame(spark))
    assert batch.count() == len(quarantined)


def test_enrichment_keeps_every_notification(spark, topic, dim, scratch):
    source = os.path.join(scratch, "topic")
    topic.coalesce(1).write.parquet(source)
    out = os.path.join(scratch, "enriched")
    rows = srep.enriched_notifications(read_topic_files(spark, source), dim)
    srep.run_to_end(srep.start_file_sink(rows, out, os.path.join(scratch, "ckpt")))
    enriched = spark.read.parquet(out).collect()
    assert len(enriched) == 8
    assert {r.msg_offset + 1: r.province for r in enriched}[7] == "未知"


def _stored_in_hashes():
    hours = {(h, p, str(n)) for h, p, n in fx_log.HOURLY_PROVINCE_FAILURES}
    fields = zip(("total", "money", "success", "time"), range(1, 5))
    return hours | {(row[0], field, str(row[n])) for field, n in fields for row in fx_log.DAILY_OVERVIEW}


def test_report_stream_job_end_to_end(spark, topic, dim, scratch):
    source = os.path.join(scratch, "topic")
    store = kv.FolderHashStore(os.path.join(scratch, "store"))
    base = os.path.join(scratch, "job")
    failed = []

    def fail_second_batch_once(query, batch_id):
        if batch_id == 1 and query not in failed:
            failed.append(query)
            raise RuntimeError("made-up failure after the write")

    def run():
        srep.run_to_end(*start_report_stream(
            read_topic_files(spark, source), dim, store, base, available_now=True, on_written=fail_second_batch_once
        ))

    _land(topic, source, first=True)
    run()
    _land(topic, source, first=False)
    with pytest.raises(Exception, match="made-up failure"):
        run()
    run()
    assert sorted(failed) == ["counters", "tables"]
    assert {tuple(r) for r in store.current(spark).collect()} == _stored_in_hashes()
    out = ReportTables(base)
    rejects = spark.read.parquet(out.rejects).collect()
    assert {(r.msg_offset + 1, r.reason) for r in rejects} == fx_log.REJECTED and len(rejects) == len(fx_log.REJECTED)
    assert spark.read.parquet(out.revenue).agg(F.sum("money")).first()[0] == sum(r[2] for r in fx_log.HOURLY_REVENUE)
    # Each batch's ranking is stored as the report of that batch alone.
    ranking = spark.read.parquet(out.ranking)
    for batch_id in (0, 1):
        mine = ranking.where(F.col("batch_id") == batch_id).drop("batch_id")
        assert [r["rank"] for r in mine.orderBy("rank").collect()] == list(range(1, mine.count() + 1))
    assert ranking.agg(F.sum("total")).first()[0] == sum(r[1] for r in fx_log.DAILY_OVERVIEW)
    assert {tuple(r) for r in out.positions(spark).collect()} == {
        tuple(r) for r in topic.groupBy("partition_no").agg(F.max("msg_offset") + 1).collect()
    }


def test_restart_adds_to_what_was_counted_before(spark, topic, dim, scratch):
    cut = 4
    facts = prov.attach_province(srep.stream_facts(topic.where(F.col("msg_offset") < cut)), dim)
    counted = os.path.join(scratch, "counted")
    cnt.counter_rows(facts).write.parquet(counted)
    positions = spark.createDataFrame([(0, cut)], "partition_no int, next_offset bigint")
    source, base = os.path.join(scratch, "topic"), os.path.join(scratch, "job")
    store = kv.FolderHashStore(os.path.join(scratch, "store"))
    bounds = [0, 6, 10, len(fx_log.LOG_LINES)]
    for start, end in zip(bounds, bounds[1:]):
        part = topic.where((F.col("msg_offset") >= start) & (F.col("msg_offset") < end))
        part.coalesce(1).write.mode("append").parquet(source)
        if start == 6:  # this batch arrives while the job is stopped
            continue
        messages = pos.messages_from(read_topic_files(spark, source, max_files_per_trigger=1), positions)
        srep.run_to_end(*start_report_stream(messages, dim, store, base, spark.read.parquet(counted), positions, available_now=True))
    assert {tuple(r) for r in store.current(spark).collect()} == _stored_in_hashes()


def test_empty_topic_gives_empty_results(spark, topic, dim, scratch):
    source = os.path.join(scratch, "topic")
    topic.limit(0).write.parquet(source)
    facts = srep.stream_facts(read_topic_files(spark, source))
    running = srep.running_daily_overview(facts)
    out = os.path.join(scratch, "out")
    srep.run_to_end(srep.start_changelog_query(running, out, os.path.join(scratch, "c1")))
    assert srep.current_totals(spark, out, srep.DAILY_KEYS, srep.DAILY_VALUES, running.schema).count() == 0
    outputs = srep.PerBatchOutputs(os.path.join(scratch, "per_batch"))
    handler = srep.per_batch_handler(dim, outputs, ORIGIN)
    srep.run_to_end(srep.start_per_batch_query(read_topic_files(spark, source), handler, os.path.join(scratch, "c2")))
    assert outputs.success_ranking(spark).count() == 0 and outputs.hourly_revenue(spark).count() == 0
    assert kv.FolderHashStore(os.path.join(scratch, "store")).current(spark).count() == 0


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.sets(st.integers(1, len(fx_log.LOG_LINES) - 1), max_size=5))
def test_any_batch_split_gives_the_batch_result(spark, dim, cuts):
    import tempfile

    scratch = tempfile.mkdtemp(prefix="topuplens-split-")
    topic = fx_log.topic_frame(spark)
    source = os.path.join(scratch, "topic")
    bounds = [0, *sorted(cuts), len(fx_log.LOG_LINES)]
    for start, end in zip(bounds, bounds[1:]):
        part = topic.where((F.col("msg_offset") >= start) & (F.col("msg_offset") < end))
        part.coalesce(1).write.mode("append").parquet(source)
    messages = read_topic_files(spark, source, max_files_per_trigger=1)
    out = os.path.join(scratch, "out")
    running = srep.running_hourly_failures(srep.enrich(srep.stream_facts(messages), dim))
    srep.run_to_end(srep.start_changelog_query(running, out, os.path.join(scratch, "c1")))
    got = {tuple(r) for r in srep.current_totals(spark, out, srep.HOURLY_KEYS, srep.HOURLY_VALUES).collect()}
    assert got == fx_log.HOURLY_PROVINCE_FAILURES
    outputs = srep.PerBatchOutputs(os.path.join(scratch, "per_batch"))
    handler = srep.per_batch_handler(dim, outputs, ORIGIN)
    srep.run_to_end(
        srep.start_per_batch_query(read_topic_files(spark, source, max_files_per_trigger=1), handler,
                                   os.path.join(scratch, "c2"))
    )
    assert {tuple(r) for r in outputs.success_ranking(spark).collect()} == fx_log.SUCCESS_PER_BATCH


def test_snapshot_keeps_current_totals_and_prunes_old_batches(spark, topic, scratch):
    from topuplens.sinks import tables as tbl

    source, out, ckpt = (os.path.join(scratch, n) for n in ("topic", "out", "ckpt"))

    def run():
        facts = srep.stream_facts(read_topic_files(spark, source))
        srep.run_to_end(srep.start_changelog_query(srep.running_daily_overview(facts), out, ckpt))

    _land(topic, source, first=True)
    run()
    assert tbl.snapshot_changelog(spark, out, srep.DAILY_KEYS, srep.DAILY_VALUES) == 0
    _land(topic, source, first=False)
    run()
    current = srep.current_totals(spark, out, srep.DAILY_KEYS, srep.DAILY_VALUES)
    assert {tuple(r) for r in current.collect()} == fx_log.DAILY_OVERVIEW
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(epoch_id" in plan


def test_changelog_query_snapshots_on_schedule(spark, topic, scratch):
    source, out, ckpt = (os.path.join(scratch, n) for n in ("topic", "out", "ckpt"))
    for start in range(0, len(fx_log.LOG_LINES), 5):
        part = topic.where((F.col("msg_offset") >= start) & (F.col("msg_offset") < start + 5))
        part.coalesce(1).write.mode("append").parquet(source)
    facts = srep.stream_facts(read_topic_files(spark, source, max_files_per_trigger=1))
    query = srep.start_changelog_query(
        srep.running_daily_overview(facts), out, ckpt, keys=srep.DAILY_KEYS, snapshot_every=2
    )
    srep.run_to_end(query)
    assert os.path.isdir(os.path.join(out, "_snapshot", "epoch_id=2"))
    current = srep.current_totals(spark, out, srep.DAILY_KEYS, srep.DAILY_VALUES)
    assert {tuple(r) for r in current.collect()} == fx_log.DAILY_OVERVIEW


def test_stream_state_width_is_set_at_start(spark, topic, scratch):
    from topuplens.streaming.topic import stream_partitions

    source, out, ckpt = (os.path.join(scratch, n) for n in ("topic", "out", "ckpt"))
    topic.coalesce(1).write.parquet(source)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        facts = srep.stream_facts(read_topic_files(spark, source))
        query = srep.start_changelog_query(srep.running_daily_overview(facts), out, ckpt)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
        srep.run_to_end(query)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    progress = [p for p in query.recentProgress if p.get("stateOperators")]
    operator = progress[-1]["stateOperators"][0]
    width = operator.get("numShufflePartitions", operator.get("numStateStoreInstances"))
    assert width == stream_partitions(spark)
