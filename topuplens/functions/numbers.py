"""Money amounts, percentages and half-up rounding.

Money is ``decimal(18,2)`` so sums do not depend on the order of addition.
Percentages are doubles rounded half-up from the double's exact binary
value: Spark's ``round`` rounds the shortest decimal form of a double
instead, which differs on values such as 0.15 (stored just below 0.15, so
exact half-up gives 0.1 where ``round`` gives 0.2).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"

# A plain decimal number: optional minus, digits, optional fraction.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(text: Column | str) -> Column:
    """True for text such as ``-50``, ``100`` or ``49.99``; false for junk or null."""
    return F.coalesce(_col(text).rlike(PLAIN_DECIMAL), F.lit(False))


def charge_amount(text: Column | str) -> Column:
    """The amount as ``decimal(18,2)``, rounded half-up; null unless plain and in range."""
    s = _col(text)
    return F.when(is_plain_decimal(s), s.try_cast(MONEY_TYPE))


def percent(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` as a double, in that order of operations."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * F.lit(100.0)


def round_half_up(value: Column | str, digits: int) -> Column:
    """Round a double half-up (away from zero) from its exact binary value.

    For ``digits`` of 0, 1 or 2 the double ``a = |value|`` is split into an
    integer mantissa and a power of two, ``a = m / 2**s`` with ``m`` in
    ``[2**52, 2**53)``; both steps are exact. Then
    ``floor(a * 10**d + 1/2) = (2 * m * 10**d + 2**s) >> (s + 1)`` in 64-bit
    integers. Values too small for that range (below 2**-9) round to zero at
    these precisions, and other precisions fall back to Spark's ``round``.
    """
    v = _col(value).cast("double")
    if digits not in (0, 1, 2):
        return F.round(v, digits)
    a = F.abs(v)
    e0 = F.floor(F.log2(a)).cast("int")
    exponent = (
        F.when(F.pow(F.lit(2.0), e0) > a, e0 - 1)
        .when(F.pow(F.lit(2.0), e0 + 1) <= a, e0 + 1)
        .otherwise(e0)
    )
    shift = F.lit(52) - exponent
    mantissa = (a * F.pow(F.lit(2.0), shift)).cast("bigint")
    scale = 10**digits
    numerator = mantissa * F.lit(2 * scale) + F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), shift
    )
    quotient = F.call_function("shiftright", numerator, shift + 1)
    exact = quotient.cast("double") / F.lit(float(scale))
    usable = (shift >= 0) & (shift <= 61)
    magnitude = (
        F.when(a == 0, F.lit(0.0))
        .when(usable, exact)
        .when(shift > 61, F.lit(0.0))
        .otherwise(F.round(a, digits))
    )
    return F.when(v.isNull() | F.isnan(v), v).when(v < 0, -magnitude).otherwise(magnitude)
