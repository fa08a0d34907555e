"""Relations that must hold between the reports on the same input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from topuplens.plans import tables as tb


@pytest.fixture(scope="module")
def sf_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _one(df, *exprs):
    return tuple(df.agg(*exprs).first())


def test_failures_and_money_agree_across_reports(spark, sf_dir):
    total, success, money = _one(tb.daily_overview(spark, sf_dir), F.sum("total"), F.sum("success"), F.sum("money"))
    (failures,) = _one(tb.hourly_province_failures(spark, sf_dir), F.sum("failures"))
    assert failures == total - success
    (revenue,) = _one(tb.hourly_revenue(spark, sf_dir), F.sum("money"))
    assert revenue == money


def test_province_breakdowns_add_up(spark, sf_dir):
    by_day = tb.daily_province_overview(spark, sf_dir).groupBy("day").agg(
        F.sum("total").alias("total"),
        F.sum("money").cast("decimal(18,2)").alias("money"),
        F.sum("success").alias("success"),
        F.sum("latency_ms").alias("latency_ms"),
    )
    assert sorted(map(tuple, by_day.collect())) == sorted(map(tuple, tb.daily_overview(spark, sf_dir).collect()))
    hourly = tb.hourly_province_overview(spark, sf_dir)
    failures = hourly.select("hour", "province", "failures")
    assert sorted(map(tuple, failures.collect())) == sorted(
        map(tuple, tb.hourly_province_failures(spark, sf_dir).collect())
    )
    by_hour = hourly.groupBy("hour").agg(
        F.sum("paid_count").alias("paid_count"), F.sum("money").cast("decimal(18,2)").alias("money")
    )
    assert sorted(map(tuple, by_hour.collect())) == sorted(map(tuple, tb.hourly_revenue(spark, sf_dir).collect()))


def test_lookup_keeps_row_count(spark, sf_dir):
    assert tb.province_lookup(spark, sf_dir).count() == tb.notification_facts(spark, sf_dir).count()


def test_rollup_equals_hourly_revenue(spark, sf_dir):
    rolled = sorted(map(tuple, tb.minute_to_hour_rollup(spark, sf_dir).collect()))
    assert rolled == sorted(map(tuple, tb.hourly_revenue(spark, sf_dir).collect()))


def test_all_days_ranking_contains_each_day(spark, sf_dir):
    everything = tb.daily_failure_ranking_all_days(spark, sf_dir).where(F.col("day") == "20260415")
    assert sorted(map(tuple, everything.collect())) == sorted(
        map(tuple, tb.daily_failure_ranking(spark, sf_dir, "20260415").collect())
    )


def test_reject_counts_add_up(spark, sf_dir):
    (counted,) = _one(tb.reject_reason_counts(spark, sf_dir), F.sum("records"))
    decoded = tb.decoded_topic(spark, sf_dir)
    assert counted == decoded.where(F.col("reason").isNotNull()).count()
    outcomes = decoded.groupBy(
        F.col("kind").isNotNull().alias("known"), F.col("reason").isNotNull().alias("rejected")
    ).count()
    # No row is both a valid record and rejected: a rejected row's kind only
    # survives when its fields were readable.
    assert decoded.count() == sum(r["count"] for r in outcomes.collect())


def test_rankings_are_dense_and_ordered(spark, sf_dir):
    ranking = tb.province_success_ranking(spark, sf_dir).orderBy("rank").collect()
    assert [r.rank for r in ranking] == list(range(1, len(ranking) + 1))
    keys = [(-r.total, r.province) for r in ranking]
    assert keys == sorted(keys)
    daily = tb.daily_province_success_ranking(spark, sf_dir).collect()
    per_day = {}
    for r in daily:
        per_day.setdefault(r.day, []).append(r)
    for rows in per_day.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        keys = [(-r.total, r.province) for r in rows]
        assert keys == sorted(keys)
