"""Fact rows built from decoded records.

A notification fact carries the time keys of its request, success, the fee
(successes only), the paid flag (a non-zero fee, negative included) and the
latency (successes only). A request fact carries its day, province code and
success. Every valid record gives one fact: repeated ids and redelivered
messages count again, as the reports count them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topuplens.functions.numbers import MONEY_TYPE
from topuplens.functions.timekeys import day_key, hour_key, latency_ms, minute_key
from topuplens.operators.decode import NOTIFICATION, REQUEST, valid_records

TOPIC_KEYS = ["partition_no", "msg_offset"]
LINE_KEYS = ["file_name", "line_no"]

# Decimal digits kept for each part of a message's place in the order of arrival.
ARRIVAL_DIGITS = {"unix_micros(broker_ts)": 16, "partition_no": 7, "msg_offset": 15}
TOPIC_DIGITS = {"partition_no": 19, "msg_offset": 19}

NOTIFICATION_MEASURES = [
    "request_id",
    "day",
    "hour",
    "minute",
    "province_code",
    "is_success",
    "fee",
    "is_paid",
    "latency_ms",
]


def place_number(digits: dict[str, int]) -> Column:
    """One number that sorts like the given expressions, whole numbers from 0, in turn.

    The minimum of a number is kept in a hash table; that of a struct would make Spark sort all rows.
    """
    return F.concat(*[F.lpad(F.expr(part).cast("string"), width, "0") for part, width in digits.items()]).cast("decimal(38,0)")


def notification_fact_columns() -> list:
    """The fact columns of a decoded notification (meaningful for valid ones)."""
    fee = F.when(F.col("is_success"), F.col("fee_amount")).otherwise(F.lit(0).cast(MONEY_TYPE))
    latency = F.when(
        F.col("is_success"), latency_ms("request_instant", "notify_instant")
    ).otherwise(F.lit(0).cast("bigint"))
    return [
        F.col("request_id"),
        day_key("request_id").alias("day"),
        hour_key("request_id").alias("hour"),
        minute_key("request_id").alias("minute"),
        F.col("province_code"),
        F.col("is_success"),
        fee.cast(MONEY_TYPE).alias("fee"),
        (fee != 0).alias("is_paid"),
        latency.cast("bigint").alias("latency_ms"),
    ]


def notification_facts(decoded: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One fact per valid notification.

    ``fee`` is the charge on success, else 0; ``is_paid`` is ``fee != 0``;
    ``latency_ms`` is notify time minus request time on success, else 0.
    """
    keys = keys if keys is not None else TOPIC_KEYS
    return valid_records(decoded, NOTIFICATION).select(*keys, *notification_fact_columns())


def notification_latency(decoded: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Request and notify instants of each successful notification, and the latency."""
    keys = keys if keys is not None else TOPIC_KEYS
    return (
        valid_records(decoded, NOTIFICATION)
        .where(F.col("is_success"))
        .select(
            *keys,
            "request_id",
            F.col("request_instant").alias("request_time"),
            F.col("notify_instant").alias("notify_time"),
            latency_ms("request_instant", "notify_instant").cast("bigint").alias("latency_ms"),
        )
    )


def request_facts(decoded: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One fact per valid request: day, province code and success. The fee is not used."""
    keys = keys if keys is not None else LINE_KEYS
    return valid_records(decoded, REQUEST).select(
        *keys,
        "request_id",
        day_key("request_id").alias("day"),
        "province_code",
        "is_success",
    )
