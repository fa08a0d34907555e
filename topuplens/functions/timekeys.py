"""Time keys and strict instants taken from request ids and notify times.

Log times are 17-digit strings ``yyyyMMddHHmmssSSS`` in UTC. Spark cannot
parse that pattern directly (adjacent numeric fields with a fraction), so the
digits are rebuilt as ``yyyyMMddHHmmss.SSSZ`` and parsed with an explicit
``Z`` offset. That parse is strict (no month 13, no second 60, no Feb 30) and
does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INSTANT_DIGITS = 17
DAY_DIGITS = 8
HOUR_DIGITS = 10
MINUTE_DIGITS = 12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant_from_digits(text: Column | str) -> Column:
    """Exactly 17 digits ``yyyyMMddHHmmssSSS`` (UTC) as a timestamp, else null."""
    s = _col(text)
    rebuilt = F.concat(F.substring(s, 1, 14), F.lit("."), F.substring(s, 15, 3), F.lit("Z"))
    return F.when(
        s.rlike(r"^[0-9]{17}\z"),
        F.try_to_timestamp(rebuilt, F.lit("yyyyMMddHHmmss.SSSX")),
    )


def instant_from_prefix(text: Column | str, digits: int) -> Column:
    """The first ``digits`` characters as a UTC instant, else null.

    The prefix must be all digits and a valid calendar time down to its
    last field; missing fields are taken as zero (``yyyyMMdd`` is midnight).
    """
    s = _col(text)
    prefix = F.substring(s, 1, digits)
    padded = F.rpad(prefix, INSTANT_DIGITS, "0")
    return F.when(prefix.rlike(rf"^[0-9]{{{digits}}}\z"), instant_from_digits(padded))


def day_key(request_id: Column | str) -> Column:
    """``yyyyMMdd`` of the request time: the first 8 characters of the id."""
    return F.substring(_col(request_id), 1, DAY_DIGITS)


def hour_key(request_id: Column | str) -> Column:
    """``yyyyMMddHH``: the first 10 characters of the id."""
    return F.substring(_col(request_id), 1, HOUR_DIGITS)


def minute_key(request_id: Column | str) -> Column:
    """``yyyyMMddHHmm``: the first 12 characters of the id."""
    return F.substring(_col(request_id), 1, MINUTE_DIGITS)


def latency_ms(start: Column | str, end: Column | str) -> Column:
    """End minus start in milliseconds; negative when the clocks disagree."""
    return F.unix_millis(_col(end)) - F.unix_millis(_col(start))
