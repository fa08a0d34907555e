"""The five reports, the decoder and the dimension on the hand-made log."""

from __future__ import annotations

import fixture_log as fx_log
from pyspark.sql import functions as F

from topuplens.operators import decode as dec
from topuplens.operators import facts as fx
from topuplens.operators import provinces as prov
from topuplens.operators import reports as rep


def _named_facts(spark):
    decoded = dec.decode(fx_log.log_frame(spark), "line")
    facts = fx.notification_facts(decoded, keys=["line_no"])
    dim = prov.province_dimension(fx_log.province_frame(spark))
    return prov.attach_province(facts, dim)


def _named_requests(spark):
    decoded = dec.decode(fx_log.log_frame(spark), "line")
    dim = prov.province_dimension(fx_log.province_frame(spark))
    return prov.attach_province(fx.request_facts(decoded, keys=["line_no"]), dim)


def test_province_dimension(spark):
    dim = prov.province_dimension(fx_log.province_frame(spark))
    got = {tuple(r) for r in dim.collect()}
    assert got == {("100", "北京"), ("200", "广东"), ("210", "上海"), ("220", "天津")}


def test_province_code_conflicts(spark):
    got = [tuple(r) for r in prov.province_code_conflicts(fx_log.province_frame(spark)).collect()]
    assert got == [("220", 2, "天津")]


def test_province_dimension_dirty_lines(spark):
    lines = ["", "330 岭东 ", "340\t海川", "045 Valdé", "046 Valdé", "12  双空格", "777"]
    dim = prov.province_dimension(fx_log.province_frame(spark, lines))
    got = {tuple(r) for r in dim.collect()}
    # Names are kept as written: the decomposed accent stays decomposed.
    assert got == {("330", "岭东"), ("045", "Valdé"), ("046", "Valdé")}


def test_daily_overview(spark):
    facts = fx.notification_facts(dec.decode(fx_log.log_frame(spark), "line"), keys=["line_no"])
    got = {tuple(r) for r in rep.daily_overview(facts).collect()}
    assert got == fx_log.DAILY_OVERVIEW


def test_hourly_province_failures(spark):
    got = {tuple(r) for r in rep.hourly_province_failures(_named_facts(spark)).collect()}
    assert got == fx_log.HOURLY_PROVINCE_FAILURES


def test_province_success_ranking(spark):
    got = [tuple(r) for r in rep.province_success_ranking(_named_facts(spark)).orderBy("rank").collect()]
    assert got == fx_log.PROVINCE_SUCCESS_RANKING


def test_province_success_top_n(spark):
    got = [tuple(r) for r in rep.province_success_ranking(_named_facts(spark), top_n=2).orderBy("rank").collect()]
    assert got == fx_log.PROVINCE_SUCCESS_RANKING[:2]


def test_hourly_revenue_and_rollup(spark):
    facts = _named_facts(spark)
    got = {tuple(r) for r in rep.hourly_revenue(facts).collect()}
    assert got == fx_log.HOURLY_REVENUE
    rolled = {tuple(r) for r in rep.minute_to_hour_rollup(rep.minute_totals(facts)).collect()}
    assert rolled == fx_log.HOURLY_REVENUE


def test_daily_failure_ranking(spark):
    ranked = rep.daily_failure_ranking(_named_requests(spark), "20170412")
    got = [tuple(r) for r in ranked.orderBy("rank").collect()]
    assert got == fx_log.FAILURE_RANKING_20170412
    top = rep.daily_failure_ranking(_named_requests(spark), "20170412", top_n=2)
    assert [tuple(r) for r in top.orderBy("rank").collect()] == fx_log.FAILURE_RANKING_20170412[:2]


def test_failure_ranking_all_days_matches_single_day(spark):
    everything = rep.daily_failure_ranking_all_days(_named_requests(spark))
    one = everything.where(F.col("day") == "20170412")
    assert [tuple(r) for r in one.orderBy("rank").collect()] == fx_log.FAILURE_RANKING_20170412
    other = [tuple(r) for r in everything.where(F.col("day") == "20170413").collect()]
    assert other == [(1, "20170413", "北京", 1, 100.0)]


def test_rejected_records(spark):
    got = {(r.line_no, r.reason) for r in dec.rejected_records(fx_log.log_frame(spark)).collect()}
    assert got == fx_log.REJECTED


def test_decode_log_keeps_known_services(spark):
    rows = dec.decode_log(fx_log.log_frame(spark)).collect()
    assert sorted(r.line_no for r in rows) == list(range(1, 16))
    by_line = {r.line_no: r for r in rows}
    # A bare number keeps its literal text.
    assert by_line[2].charge_fee == "2000" and by_line[2].province_code == "100"
    assert by_line[2].service == "RECHARGENOTIFYREQ"
    assert by_line[12].service == "sendRechargeReq"
    assert by_line[14].province_code is None


def test_notification_facts_columns(spark):
    facts = fx.notification_facts(dec.decode(fx_log.log_frame(spark), "line"), keys=["line_no"])
    by_line = {r.line_no: r for r in facts.collect()}
    assert set(by_line) == {1, 2, 3, 4, 5, 6, 7, 8}
    assert by_line[3].fee == 0 and not by_line[3].is_paid and by_line[3].latency_ms == 0
    assert by_line[4].is_success and not by_line[4].is_paid
    assert by_line[5].minute == "201704121000" and not by_line[5].is_success
    assert by_line[6].latency_ms == 250
    assert by_line[7].latency_ms == -100


def test_lookup_keeps_every_fact(spark):
    named = _named_facts(spark)
    assert named.count() == 8
    assert {r.province for r in named.collect()} == {"北京", "广东", "天津", "未知"}
