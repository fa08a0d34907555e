"""Physical plan shape: one JSON parse, broadcast lookup, pruned scans, no Python UDFs."""

from __future__ import annotations

import os

import fixture_log as fx_log
from pyspark.sql import functions as F

from topuplens.operators import decode as dec
from topuplens.operators import facts as fx
from topuplens.operators import provinces as prov
from topuplens.operators import reports as rep
from topuplens.plans import tables as tb


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_json_is_parsed_once(spark, data_dir):
    df = tb.hourly_province_failures(spark, os.path.join(data_dir, "sf0.001"))
    assert _optimized(df).count("from_json(") == 1


def test_reject_rules_are_not_pushed_into_filters(spark):
    decoded = dec.decode(fx_log.log_frame(spark), "line")
    plan = _optimized(dec.valid_records(decoded))
    filters = [line for line in plan.splitlines() if line.lstrip("+- :").startswith("Filter")]
    assert filters
    assert all("try_to_timestamp" not in f and "from_json" not in f and "RLIKE" not in f for f in filters)


def test_province_lookup_is_a_broadcast_join(spark, data_dir):
    df = tb.province_success_ranking(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan


def test_reports_stay_in_the_jvm(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    for query in (tb.daily_overview, tb.hourly_province_failures, tb.daily_failure_ranking, tb.consumer_lag):
        plan = _plan(query(spark, sf))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = tb.daily_overview(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("broker_ts" not in line and "msg_key" not in line for line in scans)


def test_day_filter_prunes_stored_partitions(spark, scratch):
    decoded = dec.decode(fx_log.log_frame(spark), "line")
    requests = fx.request_facts(decoded, keys=["line_no"])
    path = os.path.join(scratch, "requests")
    requests.write.partitionBy("day").parquet(path)
    dim = prov.province_dimension(fx_log.province_frame(spark))
    ranking = rep.daily_failure_ranking(prov.attach_province(spark.read.parquet(path), dim), "20170412")
    plan = _plan(ranking)
    assert "PartitionFilters: [isnotnull(day" in plan and "(day#" in plan
    assert ranking.count() == 4


def test_partial_aggregation_before_shuffle(spark, data_dir):
    plan = _plan(tb.daily_overview(spark, os.path.join(data_dir, "sf0.001")).where(F.lit(True)))
    assert plan.count("HashAggregate") >= 2 or "partial_" in plan


def test_reports_from_stored_facts_match_and_prune(spark, data_dir, scratch):
    from topuplens.plans import fact_tables as ft

    sf = os.path.join(data_dir, "sf0.01")
    paths = ft.store_fact_tables(spark, sf, scratch)
    requests = ft.read_request_facts(spark, paths.requests)
    stored = rep.daily_failure_ranking(requests, "20260415")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, tb.daily_failure_ranking(spark, sf).collect()))
    assert "PartitionFilters: [isnotnull(day" in _plan(stored)
    facts = ft.read_notification_facts(spark, paths.notifications)
    overview = rep.daily_overview(facts)
    assert sorted(map(tuple, overview.collect())) == sorted(map(tuple, tb.daily_overview(spark, sf).collect()))
    # A rerun replaces the days it writes instead of adding rows.
    before = facts.count()
    ft.store_fact_tables(spark, sf, scratch)
    assert ft.read_notification_facts(spark, paths.notifications).count() == before


def test_lookup_falls_back_to_a_shuffle_join_above_the_bound(spark):
    decoded = dec.decode(fx_log.log_frame(spark), "line")
    facts = fx.notification_facts(decoded, keys=["line_no"])
    dim = prov.province_dimension(fx_log.province_frame(spark))
    small = prov.attach_province(facts, dim)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = prov.attach_province(facts, dim, max_broadcast_codes=1)
        plan = _plan(large)
        got = sorted(map(tuple, large.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan
    assert got == sorted(map(tuple, small.collect()))


def test_first_messages_are_found_without_sorting(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for report in (tb.daily_settlement, tb.redelivered_messages):
        assert "SortAggregate" not in report(spark, folder)._jdf.queryExecution().executedPlan().toString()
