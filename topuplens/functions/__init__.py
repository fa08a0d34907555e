"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from topuplens.functions.numbers import (
    charge_amount,
    is_plain_decimal,
    percent,
    round_half_up,
)
from topuplens.functions.timekeys import (
    day_key,
    hour_key,
    instant_from_digits,
    instant_from_prefix,
    latency_ms,
    minute_key,
)

__all__ = [
    "charge_amount",
    "day_key",
    "hour_key",
    "instant_from_digits",
    "instant_from_prefix",
    "is_plain_decimal",
    "latency_ms",
    "minute_key",
    "percent",
    "round_half_up",
]
