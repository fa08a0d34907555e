"""Column functions: exact half-up rates, strict instants, money text."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from topuplens.functions.numbers import charge_amount, percent, round_half_up
from topuplens.functions.timekeys import instant_from_digits, instant_from_prefix, latency_ms


def _exact(part: int, whole: int, digits: int) -> float:
    value = part / whole * 100
    return float(Decimal(value).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP))


def test_round_half_up_matches_exact_decimal_for_all_small_pairs(spark):
    # Every (part, whole) with whole up to 2600 at one decimal; includes all
    # pairs where the shortest decimal form and the exact value disagree.
    pairs = (
        spark.range(1, 2601)
        .withColumnRenamed("id", "whole")
        .select("whole", F.explode(F.sequence(F.lit(0), F.col("whole").cast("int"))).alias("part"))
    )
    got = pairs.select(
        "part",
        "whole",
        round_half_up(percent("part", "whole"), 1).alias("r1"),
        round_half_up(percent("part", "whole"), 2).alias("r2"),
    )
    rows = got.collect()
    assert len(rows) == sum(w + 1 for w in range(1, 2601))
    bad = [
        (r.part, r.whole)
        for r in rows
        if r.r1 != _exact(r.part, r.whole, 1) or r.r2 != _exact(r.part, r.whole, 2)
    ]
    assert bad == []


def test_round_half_up_known_cases(spark):
    df = spark.createDataFrame([(23, 80), (3, 2000), (1, 3), (2, 3), (0, 5), (5, 5)], "s int, t int")
    got = [r.r for r in df.select(round_half_up(percent("s", "t"), 1).alias("r")).collect()]
    # 23/80 is stored just below 28.75, and 3/2000 just below 0.15.
    assert got == [28.7, 0.1, 33.3, 66.7, 0.0, 100.0]


def test_instants_are_strict_and_utc(spark):
    rows = [
        ("20260401011726720",),
        ("20260230011726720",),  # Feb 30
        ("20261301000000000",),  # month 13
        ("20260401245900000",),  # hour 24
        ("20260401235960000",),  # second 60
        ("2026O401011726720",),  # letter O
        ("2026040101172672",),  # 16 digits
        ("202604010117267201",),  # 18 digits
        (None,),
    ]
    df = spark.createDataFrame(rows, "s string")
    got = [r.t for r in df.select(instant_from_digits("s").alias("t")).collect()]
    assert got[1:] == [None] * 8
    expected = dt.datetime(2026, 4, 1, 1, 17, 26, 720000, tzinfo=dt.timezone.utc)
    assert got[0].astimezone(dt.timezone.utc) == expected.astimezone(dt.timezone.utc)


def test_prefix_instants_by_record_kind(spark):
    df = spark.createDataFrame(
        [("20260401",), ("202604011259",), ("20260431",), ("201704121000",), ("2017",), ("202604010117267200001",)],
        "s string",
    )
    got = df.select(
        instant_from_prefix("s", 8).isNotNull().alias("d8"),
        instant_from_prefix("s", 12).isNotNull().alias("d12"),
        instant_from_prefix("s", 17).isNotNull().alias("d17"),
    ).collect()
    assert [tuple(r) for r in got] == [
        (True, False, False),
        (True, True, False),
        (False, False, False),
        (True, True, False),
        (False, False, False),
        (True, True, True),
    ]


def test_latency_does_not_depend_on_session_time_zone(spark):
    df = spark.createDataFrame([("20170412235959900", "20170413000000150")], "a string, b string")
    expr = latency_ms(instant_from_digits("a"), instant_from_digits("b")).alias("ms")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        values = []
        for zone in ["UTC", "America/Los_Angeles", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            values.append(df.select(expr).first().ms)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert values == [250, 250, 250]


def test_charge_amount(spark):
    df = spark.createDataFrame(
        [("100",), ("49.99",), ("19.995",), ("-50",), ("0",), ("abc",), ("",), ("1,000",), (None,), (" 5",), ("1e2",)],
        "s string",
    )
    got = [r.a for r in df.select(charge_amount("s").alias("a")).collect()]
    assert got == [
        Decimal("100.00"),
        Decimal("49.99"),
        Decimal("20.00"),
        Decimal("-50.00"),
        Decimal("0.00"),
        None,
        None,
        None,
        None,
        None,
        None,
    ]
