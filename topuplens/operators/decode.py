"""Decode top-up log lines into typed records, or a reject reason.

A log line is a JSON object. The jobs read six logical fields; the service
name may also arrive under the misspelt key ``servinceName``. Every field is
read as text (a bare number keeps its literal digits) and typed afterwards,
so quoted and unquoted numbers behave alike and leading zeros survive.

Each line gets exactly one outcome:

- a valid ``notification`` (service ``reChargeNotifyReq``, any case),
- a valid ``request`` (service ``sendRechargeReq``, any case),
- ignored: a well-formed record of another service,
- rejected, with the first reason that applies, in this order:
  ``malformed_json`` (not a JSON object: blank, truncated, ``null``, an
  array, trailing text), ``missing_service``, then for the two known
  services ``missing_result`` and ``bad_request_id`` (the id must start with
  a valid UTC time: 17 digits for a successful notification, 12 for a failed
  one, 8 for a request), then for successful notifications only ``bad_fee``
  (absent or not a plain decimal) and ``bad_notify_time`` (not exactly 17
  digits forming a valid time).

The JSON text is parsed once per line: the parse runs inside a generator
(``explode(array(from_json(...)))``), which Catalyst does not inline into
the later filters and projections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topuplens.functions.numbers import charge_amount
from topuplens.functions.timekeys import instant_from_digits, instant_from_prefix

# Keys of the log record, as the producers spell them.
SERVICE_KEY = "serviceName"
SERVICE_KEY_ALT = "servinceName"
RESULT_KEY = "bussinessRst"
FEE_KEY = "chargefee"
REQUEST_ID_KEY = "requestId"
NOTIFY_TIME_KEY = "receiveNotifyTime"
PROVINCE_KEY = "provinceCode"
LOG_KEYS = [
    SERVICE_KEY,
    SERVICE_KEY_ALT,
    RESULT_KEY,
    FEE_KEY,
    REQUEST_ID_KEY,
    NOTIFY_TIME_KEY,
    PROVINCE_KEY,
]

# Service names of the two record kinds, compared ignoring case.
NOTIFICATION_SERVICE = "reChargeNotifyReq"
REQUEST_SERVICE = "sendRechargeReq"

NOTIFICATION = "notification"
REQUEST = "request"

# The one result code that means success; "00000" and "0000 " are failures.
SUCCESS_CODE = "0000"

# Reject reasons, in the order they are tested.
MALFORMED_JSON = "malformed_json"
MISSING_SERVICE = "missing_service"
MISSING_RESULT = "missing_result"
BAD_REQUEST_ID = "bad_request_id"
BAD_FEE = "bad_fee"
BAD_NOTIFY_TIME = "bad_notify_time"
REJECT_REASONS = [
    MALFORMED_JSON,
    MISSING_SERVICE,
    MISSING_RESULT,
    BAD_REQUEST_ID,
    BAD_FEE,
    BAD_NOTIFY_TIME,
]

# A line is parsed as the first of two array elements. The second, an object with this key, is only found where the
# parser has read the whole line as one value.
END_KEY = "endOfLine"
END_MARK = '{"endOfLine":"1"}'

LOG_SCHEMA = T.StructType([T.StructField(k, T.StringType(), True) for k in [*LOG_KEYS, END_KEY]])
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A log key with a bare JSON number, whose digits the JSON reader would
# rewrite. After a backslash, the key stands inside another text.
BARE_NUMBER = (
    r'(?<!\\)"(' + "|".join(LOG_KEYS) + r')"\s*:\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])'
)

# Digits of the request id that must form a valid time, per record kind.
SUCCESS_ID_DIGITS = 17
FAILURE_ID_DIGITS = 12
REQUEST_ID_DIGITS = 8

# Whitespace JSON allows around a value: space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"

# Columns added by ``decode``.
DECODED_COLUMNS = [
    "service",
    "kind",
    "result_code",
    "charge_fee",
    "request_id",
    "notify_time",
    "province_code",
    "is_success",
    "request_instant",
    "notify_instant",
    "fee_amount",
    "reason",
]


def decode(df: DataFrame, text_col: str) -> DataFrame:
    """Add the decoded fields, the record kind and the reject reason.

    Keeps every input row and column. ``kind`` is ``notification``,
    ``request`` or null (other service, or malformed); ``reason`` is null for
    valid and ignored rows.

    Both the JSON parse and the derived fields sit behind a generator, so
    filters on ``kind`` or ``reason`` are not pushed below them and every
    expression runs once per line.
    """
    quoted = F.regexp_replace(F.col(text_col), BARE_NUMBER, r'"$1":"$2"')
    records = F.from_json(F.concat(F.lit("["), quoted, F.lit(f",{END_MARK}]")), T.ArrayType(LOG_SCHEMA), JSON_OPTIONS)
    parsed = df.select("*", F.explode(F.array(records)).alias("_records"))
    record = F.get("_records", F.lit(0))
    text = F.trim(F.col(text_col), F.lit(JSON_WHITESPACE))
    service = F.coalesce(record[SERVICE_KEY], record[SERVICE_KEY_ALT])
    lowered = F.lower(service)
    kind = F.when(lowered == NOTIFICATION_SERVICE.lower(), F.lit(NOTIFICATION)).when(
        lowered == REQUEST_SERVICE.lower(), F.lit(REQUEST)
    )
    is_object = F.coalesce(text.startswith("{") & text.endswith("}"), F.lit(False))
    is_one = (F.size("_records") == 2) & record.isNotNull() & F.get("_records", F.lit(1))[END_KEY].isNotNull()
    malformed = ~(F.coalesce(is_one, F.lit(False)) & is_object)
    result = record[RESULT_KEY]
    is_success = F.coalesce(result == F.lit(SUCCESS_CODE), F.lit(False))

    stage = parsed.select(
        *[F.col(c) for c in df.columns],
        service.alias("service"),
        F.when(~malformed, kind).alias("kind"),
        result.alias("result_code"),
        record[FEE_KEY].alias("charge_fee"),
        record[REQUEST_ID_KEY].alias("request_id"),
        record[NOTIFY_TIME_KEY].alias("notify_time"),
        record[PROVINCE_KEY].alias("province_code"),
        is_success.alias("is_success"),
        malformed.alias("_malformed"),
    )
    kind_col = F.col("kind")
    success_notification = F.col("is_success") & (kind_col == NOTIFICATION)
    request_instant = (
        F.when(kind_col == REQUEST, instant_from_prefix("request_id", REQUEST_ID_DIGITS))
        .when(success_notification, instant_from_prefix("request_id", SUCCESS_ID_DIGITS))
        .when(kind_col == NOTIFICATION, instant_from_prefix("request_id", FAILURE_ID_DIGITS))
    )
    notify_instant = F.when(success_notification, instant_from_digits("notify_time"))
    fee_amount = F.when(success_notification, charge_amount("charge_fee"))
    typed = stage.select(
        *[c for c in stage.columns],
        success_notification.alias("_success_notification"),
        request_instant.alias("request_instant"),
        notify_instant.alias("notify_instant"),
        fee_amount.alias("fee_amount"),
    )
    reason = (
        F.when(F.col("_malformed"), F.lit(MALFORMED_JSON))
        .when(F.col("service").isNull(), F.lit(MISSING_SERVICE))
        .when(F.col("kind").isNull(), F.lit(None).cast("string"))
        .when(F.col("result_code").isNull(), F.lit(MISSING_RESULT))
        .when(F.col("request_instant").isNull(), F.lit(BAD_REQUEST_ID))
        .when(F.col("_success_notification") & F.col("fee_amount").isNull(), F.lit(BAD_FEE))
        .when(F.col("_success_notification") & F.col("notify_instant").isNull(), F.lit(BAD_NOTIFY_TIME))
    )
    derived = F.struct(
        *[F.col(c) for c in DECODED_COLUMNS if c != "reason"],
        reason.alias("reason"),
    )
    return typed.select(*[F.col(c) for c in df.columns], F.inline(F.array(derived)))


def is_valid(kind: str | None = None) -> Column:
    """Rows that became valid records (of one kind, when given)."""
    valid = F.col("kind").isNotNull() & F.col("reason").isNull()
    if kind is not None:
        valid = valid & (F.col("kind") == kind)
    return valid


def is_rejected() -> Column:
    """Rows that were rejected, with a reason."""
    return F.col("reason").isNotNull()


def valid_records(decoded: DataFrame, kind: str | None = None) -> DataFrame:
    """Valid notifications and requests (or one kind); other services are dropped."""
    return decoded.where(is_valid(kind))


def rejected(decoded: DataFrame) -> DataFrame:
    """Rejected rows, each with its first reason."""
    return decoded.where(is_rejected())


def decode_log(lines: DataFrame, text_col: str = "line", keys: list[str] | None = None) -> DataFrame:
    """Valid notifications and requests of a landed log, all fields as text.

    ``keys`` are the input columns that locate a line (by default
    ``file_name`` and ``line_no``). Repeated lines stay repeated.
    """
    keys = keys if keys is not None else ["file_name", "line_no"]
    return valid_records(decode(lines, text_col)).select(
        *keys,
        "service",
        "result_code",
        "charge_fee",
        "request_id",
        "notify_time",
        "province_code",
    )


def rejected_records(lines: DataFrame, text_col: str = "line", keys: list[str] | None = None) -> DataFrame:
    """Lines that cannot become a valid record, with the raw text and the reason."""
    keys = keys if keys is not None else ["file_name", "line_no"]
    return rejected(decode(lines, text_col)).select(*keys, text_col, "reason")


def reject_reason_counts(decoded: DataFrame) -> DataFrame:
    """Number of rejected rows per reason (reasons that occur at least once)."""
    return rejected(decoded).groupBy("reason").agg(F.count(F.lit(1)).alias("records"))
