"""Lines that a lenient JSON reader gets wrong; all of them are made up for the test."""

from __future__ import annotations

import json
import os

import pytest

from topuplens.functions.numbers import charge_amount
from topuplens.functions.timekeys import instant_from_digits
from topuplens.operators import decode as dec
from topuplens.plans import city_day as cd

VALID = (
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":%s,'
    '"requestId":"20260401011723501","receiveNotifyTime":"20260401011726720"}'
)


@pytest.mark.parametrize("fee", ["12345678.90", "0.0005", "49.90", "100", "-50"])
def test_bare_numbers_keep_their_digits(spark, fee):
    row = dec.decode(spark.createDataFrame([(VALID % fee,)], "line string"), "line").first()
    assert (row.reason, row.charge_fee) == (None, fee)


@pytest.mark.parametrize(
    "line",
    [
        VALID % 1 + VALID % 1, VALID % 1 + "," + VALID % 1, VALID % 1 + " junk}", VALID.replace('"', "'") % 1, "[{}]", "null", None, "",
        VALID % "01", (VALID % 1)[:-1],
    ],
)
def test_anything_but_one_object_is_malformed(spark, line):
    rows = dec.decode(spark.createDataFrame([(line,)], "line string"), "line").collect()
    assert [r.reason for r in rows] == ["malformed_json"]


def test_keys_inside_texts_stay_text(spark):
    line = json.dumps({"serviceName": "other", "retMsg": '{"chargefee":5}', "provinceCode": 'a"chargefee":5,'})
    row = dec.decode(spark.createDataFrame([(line,)], "line string"), "line").first()
    assert (row.reason, row.charge_fee, row.province_code) == (None, None, 'a"chargefee":5,')


def test_a_line_end_is_not_part_of_a_number_or_time(spark):
    df = spark.createDataFrame([("100\n", "20260401011726720\n")], "fee string, at string")
    assert tuple(df.select(charge_amount("fee"), instant_from_digits("at")).first()) == (None, None)


def test_an_empty_ranking_replaces_the_day(spark, scratch):
    table = os.path.join(scratch, "failures")
    ranking = spark.createDataFrame(
        [(1, "20260415", "North", 3, 1.5)], "rank int, day string, province string, failures long, failure_rate double"
    )
    cd.store_failure_ranking(ranking, table, "20260415")
    cd.store_failure_ranking(ranking, table, "20260416")
    cd.store_failure_ranking(ranking.limit(0), table, "20260415")
    assert [r["time"] for r in cd.read_failure_table(spark, table).collect()] == ["20260416"]


def test_decoding_needs_no_shuffle(spark, scratch):
    path = os.path.join(scratch, "one-file")
    spark.createDataFrame([(VALID % 1,)], "line string").coalesce(1).write.text(path)
    plan = dec.decode(cd.read_landed_log(spark, path), "line")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
