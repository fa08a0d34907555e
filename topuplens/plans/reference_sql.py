"""Reference SQL (DuckDB dialect) for the batch reports, used to test them.

Each constant states what a report returns over the tables registered as
views under their own names (``topup_topic``, ``topup_log``,
``province_lines``, ``topic_commits``). The decoding rules are written out
again in plain SQL, independently of the Spark code: JSON object check,
misspelt service key, first-reason rejects, strict 17/12/8-digit request
times, plain-decimal fees rounded half-up, and exact code lookup.

Percentages are rounded half-up from the double's exact binary value, as in
the Spark code, with the same integer method written in SQL.
"""

from __future__ import annotations


def _decoded(source: str, text_col: str, keys: str) -> str:
    """CTEs ``decoded``: every row of ``source`` with its fields, kind and reject reason."""
    return f"""
raw AS (
  SELECT {keys}, {text_col} AS txt FROM {source}
),
shaped AS (
  SELECT *, coalesce(starts_with(trim(txt, ' ' || chr(9) || chr(10) || chr(13)), '{{') AND ends_with(trim(txt, ' ' || chr(9) || chr(10) || chr(13)), '}}')
                     AND json_valid(txt), false) AS is_object
  FROM raw
),
fields AS (
  SELECT *,
    CASE WHEN is_object THEN json_extract_string(txt, '$.serviceName') END AS service_name,
    CASE WHEN is_object THEN json_extract_string(txt, '$.servinceName') END AS service_alt,
    CASE WHEN is_object THEN json_extract_string(txt, '$.bussinessRst') END AS result_code,
    CASE WHEN is_object THEN json_extract_string(txt, '$.chargefee') END AS charge_fee,
    CASE WHEN is_object THEN json_extract_string(txt, '$.requestId') END AS request_id,
    CASE WHEN is_object THEN json_extract_string(txt, '$.receiveNotifyTime') END AS notify_time,
    CASE WHEN is_object THEN json_extract_string(txt, '$.provinceCode') END AS province_code
  FROM shaped
),
kinds AS (
  SELECT *,
    coalesce(service_name, service_alt) AS service,
    CASE WHEN lower(coalesce(service_name, service_alt)) = 'rechargenotifyreq' THEN 'notification'
         WHEN lower(coalesce(service_name, service_alt)) = 'sendrechargereq' THEN 'request' END AS kind,
    coalesce(result_code = '0000', false) AS is_success
  FROM fields
),
digits AS (
  SELECT *,
    CASE WHEN kind = 'request' THEN 8 WHEN kind = 'notification' AND is_success THEN 17 ELSE 12 END AS id_digits
  FROM kinds
),
typed AS (
  SELECT *,
    CASE WHEN length(left(request_id, id_digits)) = id_digits
              AND regexp_full_match(left(request_id, id_digits), '[0-9]+')
         THEN try_strptime(rpad(left(request_id, id_digits), 17, '0'), '%Y%m%d%H%M%S%g') END AS request_ts,
    CASE WHEN regexp_full_match(notify_time, '[0-9]{{17}}')
         THEN try_strptime(notify_time, '%Y%m%d%H%M%S%g') END AS notify_ts,
    CASE WHEN regexp_full_match(charge_fee, '-?[0-9]+(\\.[0-9]+)?')
         THEN try_cast(charge_fee AS DECIMAL(18,2)) END AS fee_amount
  FROM digits
),
decoded AS (
  SELECT *,
    CASE WHEN NOT is_object THEN 'malformed_json'
         WHEN service IS NULL THEN 'missing_service'
         WHEN kind IS NULL THEN NULL
         WHEN result_code IS NULL THEN 'missing_result'
         WHEN request_ts IS NULL THEN 'bad_request_id'
         WHEN kind = 'notification' AND is_success AND fee_amount IS NULL THEN 'bad_fee'
         WHEN kind = 'notification' AND is_success AND notify_ts IS NULL THEN 'bad_notify_time'
    END AS reason
  FROM typed
)"""


_DIMENSION = """
kept_lines AS (
  SELECT line_no, pieces[1] AS province_code, pieces[2] AS province
  FROM (SELECT line_no, string_split(line, ' ') AS pieces FROM province_lines)
  WHERE len(pieces) >= 2 AND pieces[2] <> ''
),
dimension AS (
  SELECT province_code, arg_max(province, line_no) AS province FROM kept_lines GROUP BY province_code
)"""

_TOPIC = _decoded("topup_topic", "payload", "partition_no, msg_offset")
_LOG = _decoded("topup_log", "line", "file_name, line_no, line")

_FACTS = """
facts AS (
  SELECT partition_no, msg_offset, request_id,
    left(request_id, 8) AS day, left(request_id, 10) AS hour, left(request_id, 12) AS minute,
    province_code, is_success,
    CASE WHEN is_success THEN fee_amount ELSE 0::DECIMAL(18,2) END AS fee,
    CASE WHEN is_success THEN fee_amount ELSE 0::DECIMAL(18,2) END <> 0 AS is_paid,
    CASE WHEN is_success THEN epoch_ms(notify_ts) - epoch_ms(request_ts) ELSE 0 END AS latency_ms
  FROM decoded WHERE kind = 'notification' AND reason IS NULL
),
named AS (
  SELECT f.*, coalesce(d.province, '未知') AS province
  FROM facts f LEFT JOIN dimension d ON f.province_code = d.province_code AND f.province_code <> ''
)"""

_REQUESTS = """
requests AS (
  SELECT left(request_id, 8) AS day, province_code, is_success
  FROM decoded WHERE kind = 'request' AND reason IS NULL
),
named_requests AS (
  SELECT r.*, coalesce(d.province, '未知') AS province
  FROM requests r LEFT JOIN dimension d ON r.province_code = d.province_code AND r.province_code <> ''
)"""


def _rate(part: str, whole: str, digits: int) -> str:
    """``part / whole * 100`` as a double, rounded half-up from its exact binary value.

    The double is split exactly into an integer mantissa ``m`` and a power of
    two ``2**-s``; then ``floor(v * 10**d + 1/2) = (2 * m * 10**d + 2**s) >> (s + 1)``
    in 128-bit integers.
    """
    v = f"({part}::DOUBLE / {whole}::DOUBLE * 100)"
    e0 = f"(CASE WHEN {v} > 0 THEN floor(log2({v}))::INTEGER ELSE 0 END)"
    e = f"(CASE WHEN pow(2, {e0}) > {v} THEN {e0} - 1 WHEN pow(2, {e0} + 1) <= {v} THEN {e0} + 1 ELSE {e0} END)"
    s = f"(52 - {e})"
    m = f"CAST({v} * pow(2, {s}) AS BIGINT)"
    q = f"(({m}::HUGEINT * {2 * 10 ** digits} + (1::HUGEINT << {s})) >> ({s} + 1))"
    return (
        f"(CASE WHEN {v} = 0 THEN 0.0 WHEN {s} BETWEEN 0 AND 61 THEN {q}::DOUBLE / {10 ** digits} "
        f"WHEN {s} > 61 THEN 0.0 ELSE round({v}, {digits}) END)"
    )


TOPIC_FACTS_CTE = "WITH" + _TOPIC + "," + _DIMENSION + "," + _FACTS
LOG_REQUESTS_CTE = "WITH" + _LOG + "," + _DIMENSION + "," + _REQUESTS

DAILY_OVERVIEW_SQL = TOPIC_FACTS_CTE + """
SELECT day, count(*)::BIGINT AS total, sum(fee)::DECIMAL(18,2) AS money,
       count(*) FILTER (WHERE is_success)::BIGINT AS success, sum(latency_ms)::BIGINT AS latency_ms
FROM facts GROUP BY day"""

HOURLY_PROVINCE_FAILURES_SQL = TOPIC_FACTS_CTE + """
SELECT hour, province, count(*) FILTER (WHERE NOT is_success)::BIGINT AS failures
FROM named GROUP BY hour, province"""

PROVINCE_SUCCESS_RANKING_SQL = TOPIC_FACTS_CTE + f"""
SELECT (row_number() OVER (ORDER BY total DESC, province))::INTEGER AS rank, province, total,
       {_rate("success", "total", 1)} AS success_rate
FROM (SELECT province, count(*)::BIGINT AS total, count(*) FILTER (WHERE is_success) AS success
      FROM named GROUP BY province)"""

HOURLY_REVENUE_SQL = TOPIC_FACTS_CTE + """
SELECT hour, count(*) FILTER (WHERE is_paid)::BIGINT AS paid_count, sum(fee)::DECIMAL(18,2) AS money
FROM facts GROUP BY hour"""

DAILY_FAILURE_RANKING_SQL = LOG_REQUESTS_CTE + f"""
SELECT (row_number() OVER (ORDER BY failures DESC, province))::INTEGER AS rank, day, province,
       failures::BIGINT AS failures, {_rate("failures", "total", 2)} AS failure_rate
FROM (SELECT day, province, count(*) AS total, count(*) - count(*) FILTER (WHERE is_success) AS failures
      FROM named_requests WHERE day = '20260415' GROUP BY day, province)"""

DAILY_FAILURE_RANKING_ALL_DAYS_SQL = LOG_REQUESTS_CTE + f"""
SELECT (row_number() OVER (PARTITION BY day ORDER BY failures DESC, province))::INTEGER AS rank, day, province,
       failures::BIGINT AS failures, {_rate("failures", "total", 2)} AS failure_rate
FROM (SELECT day, province, count(*) AS total, count(*) - count(*) FILTER (WHERE is_success) AS failures
      FROM named_requests GROUP BY day, province)"""

DAILY_PROVINCE_REQUESTS_SQL = LOG_REQUESTS_CTE + """
SELECT day, province, count(*)::BIGINT AS total, count(*) FILTER (WHERE is_success)::BIGINT AS success,
       (count(*) - count(*) FILTER (WHERE is_success))::BIGINT AS failures
FROM named_requests GROUP BY day, province"""

DAILY_PROVINCE_OVERVIEW_SQL = TOPIC_FACTS_CTE + """
SELECT day, province, count(*)::BIGINT AS total, count(*) FILTER (WHERE is_success)::BIGINT AS success,
       (count(*) - count(*) FILTER (WHERE is_success))::BIGINT AS failures,
       count(*) FILTER (WHERE is_paid)::BIGINT AS paid_count, sum(fee)::DECIMAL(18,2) AS money,
       sum(latency_ms)::BIGINT AS latency_ms
FROM named GROUP BY day, province"""

HOURLY_PROVINCE_OVERVIEW_SQL = TOPIC_FACTS_CTE + """
SELECT hour, province, count(*)::BIGINT AS total, count(*) FILTER (WHERE is_success)::BIGINT AS success,
       (count(*) - count(*) FILTER (WHERE is_success))::BIGINT AS failures,
       count(*) FILTER (WHERE is_paid)::BIGINT AS paid_count, sum(fee)::DECIMAL(18,2) AS money
FROM named GROUP BY hour, province"""

DAILY_SUCCESS_RATE_SQL = TOPIC_FACTS_CTE + f"""
SELECT day, total, success, {_rate("success", "total", 1)} AS success_rate
FROM (SELECT day, count(*)::BIGINT AS total, count(*) FILTER (WHERE is_success)::BIGINT AS success
      FROM facts GROUP BY day)"""

DAILY_PROVINCE_SUCCESS_RANKING_SQL = TOPIC_FACTS_CTE + f"""
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY total DESC, province))::INTEGER AS rank,
       province, total, {_rate("success", "total", 1)} AS success_rate
FROM (SELECT day, province, count(*)::BIGINT AS total, count(*) FILTER (WHERE is_success) AS success
      FROM named GROUP BY day, province)"""

PROVINCE_LATENCY_TOTALS_SQL = TOPIC_FACTS_CTE + """
SELECT province, count(*)::BIGINT AS success, sum(latency_ms)::BIGINT AS latency_ms,
       count(*) FILTER (WHERE latency_ms < 0)::BIGINT AS negative
FROM named WHERE is_success GROUP BY province"""

MINUTE_TOTALS_SQL = TOPIC_FACTS_CTE + """
SELECT minute, count(*)::BIGINT AS total, sum(fee)::DECIMAL(18,2) AS money,
       count(*) FILTER (WHERE is_success)::BIGINT AS success, sum(latency_ms)::BIGINT AS latency_ms,
       count(*) FILTER (WHERE is_paid)::BIGINT AS paid_count
FROM facts GROUP BY minute"""

NOTIFICATION_FACTS_SQL = TOPIC_FACTS_CTE + """
SELECT partition_no, msg_offset, request_id, day, hour, minute, province_code, is_success,
       fee::DECIMAL(18,2) AS fee, is_paid, latency_ms::BIGINT AS latency_ms
FROM facts"""

PROVINCE_LOOKUP_SQL = TOPIC_FACTS_CTE + """
SELECT partition_no, msg_offset, province_code, province FROM named"""

UNKNOWN_PROVINCE_CODES_SQL = TOPIC_FACTS_CTE + """
SELECT province_code, count(*)::BIGINT AS records FROM named
WHERE province_code IS NULL OR province_code NOT IN (SELECT province_code FROM dimension)
GROUP BY province_code"""

REPEATED_NOTIFICATIONS_SQL = TOPIC_FACTS_CTE + """
SELECT request_id, count(*)::BIGINT AS copies FROM facts GROUP BY request_id HAVING count(*) >= 2"""

REJECT_REASON_COUNTS_SQL = "WITH" + _TOPIC + """
SELECT reason, count(*)::BIGINT AS records FROM decoded WHERE reason IS NOT NULL GROUP BY reason"""

DECODE_LOG_SQL = "WITH" + _LOG + """
SELECT file_name, line_no, service, result_code, charge_fee, request_id, notify_time, province_code
FROM decoded WHERE kind IS NOT NULL AND reason IS NULL"""

REJECTED_RECORDS_SQL = "WITH" + _LOG + """
SELECT file_name, line_no, line, reason FROM decoded WHERE reason IS NOT NULL"""

REQUEST_FACTS_SQL = "WITH" + _LOG + """
SELECT file_name, line_no, request_id, left(request_id, 8) AS day, province_code, is_success
FROM decoded WHERE kind = 'request' AND reason IS NULL"""

PROVINCE_DIMENSION_SQL = "WITH" + _DIMENSION + """
SELECT province_code, province FROM dimension"""

PROVINCE_CODE_CONFLICTS_SQL = "WITH" + _DIMENSION + """
SELECT province_code, count(*)::BIGINT AS lines, arg_max(province, line_no) AS province
FROM kept_lines GROUP BY province_code HAVING count(*) >= 2"""

COMMITTED_POSITIONS_SQL = """
SELECT partition_no, next_offset, committed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY partition_no ORDER BY committed_at DESC, next_offset DESC) AS rn
  FROM topic_commits WHERE consumer_group = 'topup-reports'
) WHERE rn = 1"""

CONSUMER_LAG_SQL = "WITH positions AS (" + COMMITTED_POSITIONS_SQL + """
)
SELECT t.partition_no, t.end_offset, coalesce(p.next_offset, 0)::BIGINT AS committed_offset,
       (t.end_offset - coalesce(p.next_offset, 0))::BIGINT AS lag
FROM (SELECT partition_no, (max(msg_offset) + 1)::BIGINT AS end_offset FROM topup_topic GROUP BY partition_no) t
LEFT JOIN positions p USING (partition_no)"""

_TOPIC_ARRIVALS = _decoded("topup_topic", "payload", "partition_no, msg_offset, broker_ts")

LATE_NOTIFICATIONS_SQL = "WITH" + _TOPIC_ARRIVALS + """
SELECT left(request_id, 8) AS day, count(*)::BIGINT AS notifications,
       count(*) FILTER (WHERE epoch_ms(broker_ts) - epoch_ms(request_ts) > 3600000)::BIGINT AS late,
       max(epoch_ms(broker_ts) - epoch_ms(request_ts))::BIGINT AS max_delay_ms
FROM decoded WHERE kind = 'notification' AND reason IS NULL GROUP BY 1"""

REDELIVERED_MESSAGES_SQL = "WITH" + _TOPIC + """
SELECT request_id, partition_no AS first_partition_no, msg_offset AS first_offset, copies FROM (
  SELECT request_id, partition_no, msg_offset,
         row_number() OVER (PARTITION BY txt ORDER BY partition_no, msg_offset) AS rn,
         (count(*) OVER (PARTITION BY txt))::BIGINT AS copies
  FROM decoded WHERE kind IS NOT NULL AND reason IS NULL
) WHERE rn = 1 AND copies >= 2"""

# Derived reports ---------------------------------------------------------------

PROVINCE_SUCCESS_TOP_N_SQL = "SELECT * FROM (" + PROVINCE_SUCCESS_RANKING_SQL + "\n) WHERE rank <= 10"

FAILURE_RANKING_TOP_N_SQL = "SELECT * FROM (" + DAILY_FAILURE_RANKING_SQL + "\n) WHERE rank <= 5"

MINUTE_TO_HOUR_ROLLUP_SQL = HOURLY_REVENUE_SQL

NOTIFICATION_LATENCY_SQL = "WITH" + _TOPIC + """
SELECT partition_no, msg_offset, request_id,
       request_ts::TIMESTAMPTZ AS request_time, notify_ts::TIMESTAMPTZ AS notify_time,
       (epoch_ms(notify_ts) - epoch_ms(request_ts))::BIGINT AS latency_ms
FROM decoded WHERE kind = 'notification' AND reason IS NULL AND is_success"""

CLOCK_SKEW_NOTIFICATIONS_SQL = "WITH" + _TOPIC + """
SELECT partition_no, msg_offset, request_id, (epoch_ms(notify_ts) - epoch_ms(request_ts))::BIGINT AS latency_ms
FROM decoded WHERE kind = 'notification' AND reason IS NULL AND is_success
  AND epoch_ms(notify_ts) - epoch_ms(request_ts) < 0"""

# Stored outputs ------------------------------------------------------------------

DAILY_COUNTERS_KV_SQL = TOPIC_FACTS_CTE + """,
overview AS (
  SELECT day, count(*) AS total, sum(fee)::DECIMAL(18,2) AS money,
         count(*) FILTER (WHERE is_success) AS success, sum(latency_ms) AS latency_ms
  FROM facts GROUP BY day
)
SELECT day AS hash_key, 'total' AS field, total::VARCHAR AS value FROM overview
UNION ALL SELECT day, 'money', money::VARCHAR FROM overview
UNION ALL SELECT day, 'success', success::VARCHAR FROM overview
UNION ALL SELECT day, 'time', latency_ms::BIGINT::VARCHAR FROM overview"""

HOURLY_FAILURES_KV_SQL = TOPIC_FACTS_CTE + """
SELECT hour AS hash_key, province AS field, (count(*) FILTER (WHERE NOT is_success))::VARCHAR AS value
FROM named GROUP BY hour, province"""

KV_COUNTER_UPSERT_SQL = """
WITH new_counters AS (
""" + DAILY_COUNTERS_KV_SQL + """
UNION ALL
SELECT * FROM (""" + HOURLY_FAILURES_KV_SQL + """)
),
amounts AS (
  SELECT hash_key, field, value::DECIMAL(38,10) AS amount FROM counter_snapshot
  UNION ALL SELECT hash_key, field, value::DECIMAL(38,10) FROM new_counters
)
SELECT hash_key, field,
       CASE WHEN field = 'money' AND length(hash_key) = 8
            THEN sum(round(amount, 2))::DECIMAL(38,2)::VARCHAR
            ELSE sum(amount)::DECIMAL(38,0)::BIGINT::VARCHAR END AS value
FROM amounts GROUP BY hash_key, field"""

SUCCESS_RANKING_JDBC_SQL = "SELECT province AS city, success_rate AS cuccess FROM (" + PROVINCE_SUCCESS_RANKING_SQL + "\n)"

HOURLY_REVENUE_JDBC_SQL = "SELECT hour, paid_count AS count, money FROM (" + HOURLY_REVENUE_SQL + "\n)"

NOTIFICATION_FACTS_STORE_SQL = TOPIC_FACTS_CTE + """
SELECT partition_no, msg_offset, request_id, day, hour, minute, province, is_success,
       fee::DECIMAL(18,2) AS fee, is_paid, latency_ms::BIGINT AS latency_ms
FROM named"""

LOG_PUBLISH_AND_SCAN_SQL = "SELECT line FROM topup_log"

LOG_FEEDER_PUBLISH_SQL = "SELECT NULL::VARCHAR AS key, line AS value FROM topup_log"

# Stream outputs -------------------------------------------------------------------

LANDED_TOPIC_RECORDS_SQL = "WITH" + _TOPIC + """
SELECT partition_no, msg_offset, service, result_code, charge_fee, request_id, notify_time, province_code
FROM decoded WHERE kind IS NOT NULL AND reason IS NULL"""

QUARANTINED_TOPIC_MESSAGES_SQL = "WITH" + _decoded("topup_topic", "payload", "partition_no, msg_offset, payload") + """
SELECT partition_no, msg_offset, payload, reason FROM decoded WHERE reason IS NOT NULL"""

ENRICHED_NOTIFICATIONS_SQL = TOPIC_FACTS_CTE + """
SELECT partition_no, msg_offset, day, hour, province, is_success, fee::DECIMAL(18,2) AS fee FROM named"""

REPORT_STREAM_STORE_SQL = DAILY_COUNTERS_KV_SQL + "\nUNION ALL\nSELECT * FROM (" + HOURLY_FAILURES_KV_SQL + "\n)"

_RESUMED = """(
  SELECT t.* FROM topup_topic t
  LEFT JOIN (""" + COMMITTED_POSITIONS_SQL + """
  ) p ON t.partition_no = p.partition_no
  WHERE t.msg_offset >= coalesce(p.next_offset, 0)
) resumed"""

RESUMED_DAILY_OVERVIEW_SQL = "WITH" + _decoded(_RESUMED, "payload", "partition_no, msg_offset") + "," + _DIMENSION + "," + _FACTS + """
SELECT day, count(*)::BIGINT AS total, sum(fee)::DECIMAL(18,2) AS money,
       count(*) FILTER (WHERE is_success)::BIGINT AS success, sum(latency_ms)::BIGINT AS latency_ms
FROM facts GROUP BY day"""

_ARRIVAL_FACTS = "WITH" + _TOPIC_ARRIVALS + "," + _DIMENSION + """,
arrival_facts AS (
  SELECT floor((epoch_ms(broker_ts) - epoch_ms(TIMESTAMPTZ '2026-04-01 00:00:00+00')) / 3600000)::BIGINT AS batch_id,
    left(request_id, 10) AS hour, province_code, is_success,
    CASE WHEN is_success THEN fee_amount ELSE 0::DECIMAL(18,2) END AS fee
  FROM decoded WHERE kind = 'notification' AND reason IS NULL
),
named_arrivals AS (
  SELECT f.*, coalesce(d.province, '未知') AS province
  FROM arrival_facts f LEFT JOIN dimension d ON f.province_code = d.province_code AND f.province_code <> ''
)"""

SUCCESS_RANKING_PER_ARRIVAL_HOUR_SQL = _ARRIVAL_FACTS + f"""
SELECT batch_id, (row_number() OVER (PARTITION BY batch_id ORDER BY total DESC, province))::INTEGER AS rank,
       province, total, {_rate("success", "total", 1)} AS success_rate
FROM (SELECT batch_id, province, count(*)::BIGINT AS total, count(*) FILTER (WHERE is_success) AS success
      FROM named_arrivals GROUP BY batch_id, province)"""

HOURLY_REVENUE_PER_ARRIVAL_HOUR_SQL = _ARRIVAL_FACTS + """
SELECT batch_id, hour, count(*) FILTER (WHERE fee <> 0)::BIGINT AS paid_count, sum(fee)::DECIMAL(18,2) AS money
FROM arrival_facts GROUP BY batch_id, hour"""

RESTART_POSITIONS_SQL = """
WITH held AS (SELECT partition_no, msg_offset FROM retained_topic WHERE topic = 'topup-log'),
bounds AS (
  SELECT h.partition_no, min(msg_offset) AS earliest_offset, coalesce(any_value(s.next_offset), 0) AS saved_offset
  FROM held h LEFT JOIN saved_positions s ON s.partition_no = h.partition_no AND s.topic = 'topup-log'
  GROUP BY h.partition_no)
SELECT b.partition_no, earliest_offset, saved_offset, greatest(earliest_offset, saved_offset) AS start_offset,
  greatest(earliest_offset, saved_offset) - saved_offset AS lost,
  (SELECT count(*) FROM held h WHERE h.partition_no = b.partition_no AND msg_offset >= greatest(earliest_offset, saved_offset)) AS pending
FROM bounds b"""

DAILY_SETTLEMENT_SQL = "WITH" + _TOPIC_ARRIVALS + """,
orders AS (
  SELECT request_id, left(request_id, 8) AS day, fee_amount AS fee,
    row_number() OVER (PARTITION BY request_id ORDER BY broker_ts, partition_no, msg_offset) AS nth
  FROM decoded WHERE kind = 'notification' AND reason IS NULL AND is_success
)
SELECT day, count(*) FILTER (WHERE nth = 1)::BIGINT AS orders,
       coalesce(sum(fee) FILTER (WHERE nth = 1), 0)::DECIMAL(18,2) AS money,
       coalesce(sum(fee) FILTER (WHERE nth > 1), 0)::DECIMAL(18,2) AS repeated_money
FROM orders GROUP BY day"""

PROVINCE_FAILURE_TREND_SQL = TOPIC_FACTS_CTE + f""",
hours AS (
  SELECT hour, province, count(*) AS total, count(*) FILTER (WHERE NOT is_success) AS failures,
         strptime(hour, '%Y%m%d%H') AS at
  FROM named GROUP BY hour, province
),
priors AS (
  SELECT h.hour, h.province, h.total, h.failures, coalesce(sum(p.total), 0)::BIGINT AS prior_total,
         coalesce(sum(p.failures), 0)::BIGINT AS prior_failures
  FROM hours h LEFT JOIN hours p
    ON p.province = h.province AND p.at < h.at AND p.at >= h.at - INTERVAL 24 HOUR
  GROUP BY ALL
)
SELECT hour, province, total, failures, {_rate("failures", "total", 2)} AS failure_rate, prior_total, prior_failures,
       CASE WHEN prior_total > 0 THEN {_rate("prior_failures", "nullif(prior_total, 0)", 2)} END AS prior_rate
FROM priors"""

_RETAINED = "(SELECT * FROM retained_topic WHERE topic = 'topup-log') retained"

REQUEST_OUTCOMES_SQL = "WITH" + _decoded(_RETAINED, "payload", "partition_no, msg_offset") + """,
requests AS (
  SELECT request_id, bool_or(is_success) AS accepted
  FROM decoded WHERE kind = 'request' AND reason IS NULL GROUP BY request_id
),
notified AS (
  SELECT request_id, count(*) AS notifications, bool_or(is_success) AS succeeded
  FROM decoded WHERE kind = 'notification' AND reason IS NULL GROUP BY request_id
)
SELECT r.request_id, accepted, coalesce(notifications, 0) AS notifications,
       CASE WHEN succeeded THEN 'succeeded' WHEN notifications > 0 THEN 'failed' ELSE 'open' END AS outcome
FROM requests r LEFT JOIN notified n ON n.request_id = r.request_id"""

LANDED_LOG_LOAD_SQL = "WITH" + _LOG + """
SELECT DISTINCT ON (file_name, line_no) file_name, line_no, left(request_id, 8) AS day, service, result_code, charge_fee,
       request_id, notify_time, province_code
FROM decoded WHERE kind IS NOT NULL AND reason IS NULL"""

# The messages that a restart still has to read, in place of the topic.
_PENDING = """(
  SELECT h.* FROM retained_topic h
  LEFT JOIN (SELECT partition_no, max(next_offset) AS next_offset FROM saved_positions WHERE topic = 'topup-log'
             GROUP BY partition_no) s ON s.partition_no = h.partition_no
  WHERE h.topic = 'topup-log' AND h.msg_offset >= coalesce(s.next_offset, 0)) pending"""

RESTARTED_COUNTERS_SQL = KV_COUNTER_UPSERT_SQL.replace(" FROM topup_topic\n", f" FROM {_PENDING}\n")

# Subtotals --------------------------------------------------------------------------

_MEASURES = """count(*)::BIGINT AS total, count(*) FILTER (WHERE is_success)::BIGINT AS success,
  count(*) FILTER (WHERE NOT is_success)::BIGINT AS failures, sum(fee)::DECIMAL(18,2) AS money, sum(latency_ms)::BIGINT AS latency_ms
FROM named"""

REPORT_SUBTOTALS_SQL = TOPIC_FACTS_CTE + f"""
SELECT 'hour, province' AS level, NULL AS day, hour, province, {_MEASURES} GROUP BY hour, province
UNION ALL SELECT 'hour', NULL, hour, NULL, {_MEASURES} GROUP BY hour
UNION ALL SELECT 'day, province', day, NULL, province, {_MEASURES} GROUP BY day, province
UNION ALL SELECT 'day', day, NULL, NULL, {_MEASURES} GROUP BY day
UNION ALL SELECT 'province', NULL, NULL, province, {_MEASURES} GROUP BY province
UNION ALL SELECT 'all', NULL, NULL, NULL, {_MEASURES} HAVING count(*) > 0"""

# Orders ---------------------------------------------------------------------------

_ORDERS = "WITH" + _TOPIC_ARRIVALS + """,
orders AS (
  SELECT request_id, left(request_id, 8) AS day, broker_ts, fee_amount AS fee, epoch_ms(broker_ts) - epoch_ms(request_ts) AS lag
  FROM decoded WHERE kind = 'notification' AND reason IS NULL AND is_success
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY broker_ts, partition_no, msg_offset) = 1
)"""

ORDER_SETTLEMENT_LAG_SQL = _ORDERS + """,
ranked AS (
  SELECT day, lag, row_number() OVER (PARTITION BY day ORDER BY lag) AS nth, count(*) OVER (PARTITION BY day) AS orders FROM orders
)
SELECT day, orders, min(lag) FILTER (WHERE 2 * nth >= orders) AS lag_50_ms, min(lag) FILTER (WHERE 100 * nth >= 99 * orders) AS lag_99_ms,
       min(lag) FILTER (WHERE 1000 * nth >= 999 * orders) AS lag_999_ms, max(lag) AS lag_max_ms
FROM ranked GROUP BY day, orders"""

DAILY_BOOKS_SQL = _ORDERS + """,
dated AS (SELECT *, broker_ts >= timezone('UTC', strptime(day, '%Y%m%d') + INTERVAL 48 HOUR) AS late FROM orders)
SELECT day, count(*) FILTER (WHERE NOT late) AS orders, coalesce(sum(fee) FILTER (WHERE NOT late), 0)::DECIMAL(18,2) AS money,
       count(*) FILTER (WHERE late) AS late_orders, coalesce(sum(fee) FILTER (WHERE late), 0)::DECIMAL(18,2) AS late_money
FROM dated GROUP BY day"""

OPEN_REQUESTS_SQL = "WITH" + _decoded(_RETAINED, "payload", "partition_no, msg_offset, broker_ts") + """
SELECT partition_no, msg_offset, request_id, province_code, broker_ts AS arrived_at
FROM decoded r
WHERE kind = 'request' AND reason IS NULL AND is_success
  AND (SELECT max(broker_ts) FROM retained_topic WHERE topic = 'topup-log') > broker_ts + INTERVAL 30 MINUTE
  AND NOT EXISTS (SELECT 1 FROM decoded n WHERE n.kind = 'notification' AND n.reason IS NULL AND n.request_id = r.request_id
                  AND n.broker_ts BETWEEN r.broker_ts - INTERVAL 30 MINUTE AND r.broker_ts + INTERVAL 30 MINUTE)"""

# Failures -------------------------------------------------------------------------

FAILURE_OUTAGES_SQL = TOPIC_FACTS_CTE + """,
minutes AS (SELECT province, minute, bool_or(is_success) AS up FROM named GROUP BY ALL),
down AS (
  SELECT province, minute, (SELECT min(minute) FROM minutes u WHERE u.up AND u.province = m.province AND u.minute > m.minute) AS back_minute
  FROM minutes m WHERE NOT up
)
SELECT d.province, min(d.minute) AS start_minute, max(d.minute) AS end_minute, count(DISTINCT n.request_id) AS lost_orders, back_minute
FROM down d JOIN named n ON n.province = d.province AND n.minute = d.minute
GROUP BY d.province, back_minute HAVING count(DISTINCT n.request_id) >= 3"""

FAILURE_RATE_SHIFTS_SQL = TOPIC_FACTS_CTE + """,
hours AS (SELECT province, hour, count(*) AS n, count(*) FILTER (WHERE NOT is_success) AS f FROM named GROUP BY ALL),
sums AS (
  SELECT h.province, h.hour, sum(e.n) FILTER (WHERE e.hour <= h.hour) AS n1, sum(e.f) FILTER (WHERE e.hour <= h.hour) AS f1,
    sum(e.n) AS n, sum(e.f) AS f, min(e.hour) FILTER (WHERE e.hour > h.hour) AS shift_hour
  FROM hours h JOIN hours e ON e.province = h.province GROUP BY ALL
),
best AS (
  SELECT *, abs(f1 * n - f * n1) AS excess FROM sums WHERE f1 * n <> f * n1
  QUALIFY row_number() OVER (PARTITION BY province ORDER BY abs(f1 * n - f * n1) DESC, hour) = 1
)
SELECT province, shift_hour, f1 / n1 * 100 AS rate_before, (f - f1) / (n - n1) * 100 AS rate_after,
       excess::DOUBLE / n / sqrt(n * (f / n) * (1 - f / n)) AS strength
FROM best"""

FAILURE_TABLE_AUDIT_SQL = "WITH ranking AS (" + DAILY_FAILURE_RANKING_ALL_DAYS_SQL + """),
days AS (SELECT day, province FROM ranking UNION SELECT time, city FROM fail_topn)
SELECT * FROM (
  SELECT d.day, d.province, (SELECT count(*) FROM fail_topn f WHERE f.time = d.day AND f.city = d.province) AS stored_rows,
    (SELECT count(*) FROM fail_topn f WHERE f.time = d.day AND f.city = d.province
      AND NOT coalesce(f.failnumber = r.failures AND f.failrate = r.failure_rate, false)) AS wrong_rows, r.failures, r.failure_rate
  FROM days d LEFT JOIN ranking r ON r.day = d.day AND r.province = d.province)
WHERE stored_rows <> 1 OR wrong_rows > 0"""

REFRESHED_RANKINGS_SQL = LOG_REQUESTS_CTE.replace("left(request_id, 8) AS day,", "DISTINCT file_name, line_no, left(request_id, 8) AS day,") + f""",
totals AS (
  SELECT day, province, count(*) AS total, count(*) FILTER (WHERE NOT is_success) AS failures FROM named_requests GROUP BY ALL
)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY failures DESC, province))::INTEGER AS rank, province, failures,
       {_rate("failures", "total", 2)} AS failure_rate, (SELECT max(file_name) FROM requests r WHERE r.day = t.day) AS newest_file
FROM totals t"""
