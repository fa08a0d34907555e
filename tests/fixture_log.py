"""A small hand-made top-up log with hand-derived answers.

All values are made up for the tests. Lines 1-4 form stream batch 0 and
lines 5-22 batch 1. What the lines cover: 1 hour 00; 2 upper-case service
and unquoted numbers; 3 a failure's fee is ignored; 4 a zero-fee success is
not paid; 5 "00000" is a failure, and the shortest valid failed id; 6
latency across midnight and a repeated dimension code; 7 unknown province,
negative latency, a second day; 8 a late record; 9-15 requests, with the
misspelt key (12), a province without failures (13), no province code (14)
and another day (15); 16 another service, ignored; 17-22 one per reject
reason.
"""

from __future__ import annotations

from decimal import Decimal

PROVINCE_LINES = [
    "100 北京",
    "200 广东",
    "210 上海",
    "220 Old",
    "220 天津 extra",
    "999",
]

LOG_LINES = [
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"1000","requestId":"20170412000500000001","receiveNotifyTime":"20170412000501500","provinceCode":"100"}',
    '{"serviceName":"RECHARGENOTIFYREQ","bussinessRst":"0000","chargefee":2000,"requestId":"20170412090000000002","receiveNotifyTime":"20170412090000250","provinceCode":100}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"9999","chargefee":"3000","requestId":"20170412091500000003","provinceCode":"100"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"0","requestId":"20170412095959999004","receiveNotifyTime":"20170412100000099","provinceCode":"200"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"00000","chargefee":"700","requestId":"201704121000","provinceCode":"200"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"49.99","requestId":"20170412235959900006","receiveNotifyTime":"20170413000000150","provinceCode":"220"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"500","requestId":"20170413090000000007","receiveNotifyTime":"20170413085959900","provinceCode":"777"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0001","requestId":"20170412091530000008","provinceCode":"100"}',
    '{"serviceName":"sendRechargeReq","bussinessRst":"0000","requestId":"20170412080000000009","provinceCode":"100"}',
    '{"serviceName":"sendRechargeReq","bussinessRst":"9999","requestId":"20170412080100000010","provinceCode":"100"}',
    '{"serviceName":"sendRechargeReq","bussinessRst":"00000","chargefee":"100","requestId":"20170412080200000011","provinceCode":"100"}',
    '{"servinceName":"sendRechargeReq","bussinessRst":"9999","requestId":"20170412","provinceCode":"200"}',
    '{"serviceName":"sendRechargeReq","bussinessRst":"0000","requestId":"20170412080400000013","provinceCode":"210"}',
    '{"serviceName":"sendRechargeReq","bussinessRst":"9999","requestId":"20170412080500000014"}',
    '{"serviceName":"sendRechargeReq","bussinessRst":"9999","requestId":"20170413080000000015","provinceCode":"100"}',
    '{"serviceName":"otherReq"}',
    "{not json",
    '{"bussinessRst":"0000","requestId":"20170412090000000018"}',
    '{"serviceName":"reChargeNotifyReq","requestId":"20170412090000000019","provinceCode":"100"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"9999","requestId":"2017","provinceCode":"100"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"abc","requestId":"20170412090000000021","receiveNotifyTime":"20170412090001000","provinceCode":"100"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"100","requestId":"20170412090000000022","provinceCode":"100"}',
]

DAILY_OVERVIEW = {
    ("20170412", 7, Decimal("3049.99"), 4, 2100),
    ("20170413", 1, Decimal("500.00"), 1, -100),
}
DAILY_OVERVIEW_BATCH0 = {("20170412", 4, Decimal("3000.00"), 3, 1850)}

HOURLY_PROVINCE_FAILURES = {
    ("2017041200", "北京", 0),
    ("2017041209", "北京", 2),
    ("2017041209", "广东", 0),
    ("2017041210", "广东", 1),
    ("2017041223", "天津", 0),
    ("2017041309", "未知", 0),
}

PROVINCE_SUCCESS_RANKING = [
    (1, "北京", 4, 50.0),
    (2, "广东", 2, 50.0),
    (3, "天津", 1, 100.0),
    (4, "未知", 1, 100.0),
]

SUCCESS_PER_BATCH = {
    (0, 1, "北京", 3, 66.7),
    (0, 2, "广东", 1, 100.0),
    (1, 1, "北京", 1, 0.0),
    (1, 2, "天津", 1, 100.0),
    (1, 3, "广东", 1, 0.0),
    (1, 4, "未知", 1, 100.0),
}

HOURLY_REVENUE = {
    ("2017041200", 1, Decimal("1000.00")),
    ("2017041209", 1, Decimal("2000.00")),
    ("2017041210", 0, Decimal("0.00")),
    ("2017041223", 1, Decimal("49.99")),
    ("2017041309", 1, Decimal("500.00")),
}

FAILURE_RANKING_20170412 = [
    (1, "20170412", "北京", 2, 66.67),
    (2, "20170412", "广东", 1, 100.0),
    (3, "20170412", "未知", 1, 100.0),
    (4, "20170412", "上海", 0, 0.0),
]

REJECTED = {
    (17, "malformed_json"),
    (18, "missing_service"),
    (19, "missing_result"),
    (20, "bad_request_id"),
    (21, "bad_fee"),
    (22, "bad_notify_time"),
}


def log_frame(spark, lines=None):
    """The log as ``(file_name, line_no, line)``."""
    lines = LOG_LINES if lines is None else lines
    return spark.createDataFrame(
        [("fixture.jsonl", i + 1, line) for i, line in enumerate(lines)],
        "file_name string, line_no bigint, line string",
    )


def topic_frame(spark, lines=None, batch_split=4):
    """The log as topic messages on one partition, offset = line number - 1.

    Broker times put lines before ``batch_split`` in hour 0 of 2026-04-01
    and the rest in hour 1, so arrival-hour batches follow the split.
    """
    import datetime as dt

    lines = LOG_LINES if lines is None else lines
    base = dt.datetime(2026, 4, 1, 0, 30, tzinfo=dt.timezone.utc)
    rows = []
    for i, line in enumerate(lines):
        hour = 0 if i < batch_split else 1
        rows.append((0, i, "topup-log", base + dt.timedelta(hours=hour, seconds=i), None, line))
    return spark.createDataFrame(
        rows,
        "partition_no int, msg_offset bigint, topic string, broker_ts timestamp, msg_key string, payload string",
    )


def province_frame(spark, lines=None):
    lines = PROVINCE_LINES if lines is None else lines
    return spark.createDataFrame(
        [(i + 1, line) for i, line in enumerate(lines)], "line_no int, line string"
    )
