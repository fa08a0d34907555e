"""The decoder against a plain-Python statement of the rules, on generated lines.

Every line here is made up for the test: a mix of valid records, dirty
fields and malformed text.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from topuplens.operators import decode as dec

ABSENT = object()

SERVICES = ["reChargeNotifyReq", "RECHARGENOTIFYREQ", "sendRechargeReq", "SendRechargeReq", "otherReq",
            " reChargeNotifyReq", "sendRechargeReq\t", "", None, ABSENT]
RESULTS = ["0000", "9999", "0001", "00000", "0000 ", "", 0, None, ABSENT]
FEES = ["100", "49.99", "19.995", "0", "-50", "abc", "", "1,000", " 5", 100, -50, None, ABSENT]
REQUEST_IDS = ["202604010117235010000354388392", "20260401011723501", "202604010117", "20260401",
               "2026", "2026O4010117235010000354388392", "20261301011723501", "20260230011723501",
               "202604012459", "20260401235960000", None, ABSENT]
NOTIFY_TIMES = ["20260401011726720", "20260401011726", "2026-04-01 01:17:26.720", "20260431011726720",
                "20260401011726720x", None, ABSENT]
CODES = ["100", "012", "", 12, None, ABSENT]
WHOLE = '{"serviceName":"sendRechargeReq","bussinessRst":"0000","requestId":"20260401"}'
BROKEN = ["", "   ", "null", "[1,2]", "{", '{"serviceName":"reChargeNotifyReq"', "{}", "not json", WHOLE + " tail",
          f"{WHOLE}],[{WHOLE}", f"{WHOLE}] }}", f"{WHOLE}] junk {{}}", f"{WHOLE},{WHOLE}", f"{WHOLE},", f"{WHOLE},{{}}",
          WHOLE.replace('"0000"', "NaN"), WHOLE.replace("}", ',"retMsg":-Infinity}'), WHOLE.replace("}", ',"retMsg":NaN}')]


def _no_number(name):
    raise ValueError(name)


@st.composite
def log_line(draw):
    if draw(st.integers(0, 9)) == 0:
        return draw(st.sampled_from(BROKEN))
    record = {}
    for key, pool in [
        ("serviceName", SERVICES),
        ("servinceName", SERVICES),
        ("bussinessRst", RESULTS),
        ("chargefee", FEES),
        ("requestId", REQUEST_IDS),
        ("receiveNotifyTime", NOTIFY_TIMES),
        ("provinceCode", CODES),
        ("phoneno", ["138****0000", ABSENT]),
    ]:
        value = draw(st.sampled_from(pool))
        if value is not ABSENT:
            record[key] = value
    keys = draw(st.permutations(list(record)))
    sep = draw(st.sampled_from([":", ": "]))
    return "{" + ",".join(json.dumps(k) + sep + json.dumps(record[k], ensure_ascii=False) for k in keys) + "}"


def _text(obj, key):
    value = obj.get(key)
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def _instant(text, digits):
    prefix = text[:digits]
    if len(prefix) != digits or not prefix.isdigit() or not prefix.isascii():
        return None
    padded = prefix.ljust(17, "0")
    try:
        return dt.datetime.strptime(padded[:14], "%Y%m%d%H%M%S")
    except ValueError:
        return None


def expected_outcome(line):
    """``(kind, reason)`` of one line, by the rules written out in Python."""
    stripped = line.strip(" \t\n\r")
    if not (stripped.startswith("{") and stripped.endswith("}")):
        return None, "malformed_json"
    try:
        obj = json.loads(line, parse_constant=_no_number)
    except ValueError:
        return None, "malformed_json"
    if not isinstance(obj, dict):
        return None, "malformed_json"
    service = _text(obj, "serviceName")
    if service is None:
        service = _text(obj, "servinceName")
    if service is None:
        return None, "missing_service"
    kind = {"rechargenotifyreq": "notification", "sendrechargereq": "request"}.get(service.lower())
    if kind is None:
        return None, None
    result = _text(obj, "bussinessRst")
    if result is None:
        return kind, "missing_result"
    success = result == "0000"
    digits = 8 if kind == "request" else (17 if success else 12)
    request_id = _text(obj, "requestId")
    if request_id is None or _instant(request_id, digits) is None:
        return kind, "bad_request_id"
    if kind == "notification" and success:
        fee = _text(obj, "chargefee")
        if fee is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", fee) or abs(Decimal(fee)) >= Decimal("1e16"):
            return kind, "bad_fee"
        notify = _text(obj, "receiveNotifyTime")
        if notify is None or not re.fullmatch(r"[0-9]{17}", notify) or _instant(notify, 17) is None:
            return kind, "bad_notify_time"
    return kind, None


def test_broken_lines_are_rejected(spark):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(BROKEN)], "line_no int, line string")
    got = {r.line_no: r.reason for r in dec.decode(df, "line").select("line_no", "reason").collect()}
    assert got == {i: "missing_service" if line == "{}" else "malformed_json" for i, line in enumerate(BROKEN)}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(log_line(), min_size=50, max_size=200))
def test_decoder_matches_the_rules(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no int, line string")
    got = {r.line_no: (r.kind, r.reason) for r in dec.decode(df, "line").select("line_no", "kind", "reason").collect()}
    want = {i: expected_outcome(line) for i, line in enumerate(lines)}
    assert got == want
