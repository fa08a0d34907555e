"""Batch reports over a folder of Parquet tables.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
landed inputs as ``<name>.parquet``:

- ``topup_topic``: topic messages ``(partition_no, msg_offset, topic,
  broker_ts, msg_key, payload)``; the streaming job's input, read in batch.
- ``topup_log``: landed log lines ``(file_name, line_no, line)``; the batch
  job's input.
- ``province_lines``: the province file, one row per line ``(line_no, line)``.
- ``topic_commits``: saved consumer positions.
- ``retained_topic``, ``saved_positions``: messages the broker still holds after a
  long stop, and where the report stream had got to.

Notification reports read the topic; request reports read the landed log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.operators import decode as dec
from topuplens.operators import facts as fx
from topuplens.operators import failures as fail
from topuplens.operators import positions as pos
from topuplens.operators import provinces as prov
from topuplens.operators import quality as qual
from topuplens.operators import reports as rep
from topuplens.sources.logs import read_table

# Report day and list lengths of the standard daily run.
REPORT_DAY = "20260415"
SUCCESS_TOP_N = 10
FAILURE_TOP_N = 5

# The topic that carries the top-up log.
LOG_TOPIC = "topup-log"


def topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topup_topic").select("partition_no", "msg_offset", "payload")


def decoded_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dec.decode(topic_messages(spark, tables_dir), "payload")


def landed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topup_log").select("file_name", "line_no", "line")


def decoded_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dec.decode(landed_log(spark, tables_dir), "line")


def dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prov.province_dimension(read_table(spark, tables_dir, "province_lines"))


def topic_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.notification_facts(decoded_topic(spark, tables_dir))


def named_topic_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prov.attach_province(topic_facts(spark, tables_dir), dimension(spark, tables_dir))


def named_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prov.attach_province(fx.request_facts(decoded_log(spark, tables_dir)), dimension(spark, tables_dir))


# Decoding and facts -------------------------------------------------------


def decode_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid notifications and requests of the landed log, fields as text."""
    return dec.decode_log(landed_log(spark, tables_dir))


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed log lines that cannot become valid records, with the first reason."""
    return dec.rejected_records(landed_log(spark, tables_dir))


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected topic messages per reason."""
    return dec.reject_reason_counts(decoded_topic(spark, tables_dir))


def notification_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fact per valid topic notification."""
    return topic_facts(spark, tables_dir)


def request_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fact per valid request line of the landed log."""
    return fx.request_facts(decoded_log(spark, tables_dir))


def notification_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request and notify instants and latency of successful topic notifications."""
    return fx.notification_latency(decoded_topic(spark, tables_dir))


def clock_skew_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful notifications whose notify time precedes the request time."""
    return rep.clock_skew_notifications(notification_latency(spark, tables_dir), fx.TOPIC_KEYS)


def repeated_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request ids carried by two or more valid notifications."""
    return rep.repeated_notifications(topic_facts(spark, tables_dir))


def late_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request day: notifications, late arrivals (over an hour) and the longest delay."""
    messages = read_table(spark, tables_dir, "topup_topic").select("partition_no", "msg_offset", "broker_ts", "payload")
    return qual.late_notifications(dec.decode(messages, "payload"))


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid topic records whose exact payload arrived more than once."""
    return qual.redelivered_messages(decoded_topic(spark, tables_dir))


def latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request day and province: approximate median and 95th percentile success latency."""
    return qual.latency_quantiles(named_topic_facts(spark, tables_dir))


# Provinces ------------------------------------------------------------------


def province_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One name per province code."""
    return dimension(spark, tables_dir)


def province_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes defined on more than one usable line, with the winning name."""
    return prov.province_code_conflicts(read_table(spark, tables_dir, "province_lines"))


def province_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each notification fact's province name."""
    return named_topic_facts(spark, tables_dir).select(
        "partition_no", "msg_offset", "province_code", "province"
    )


def unknown_province_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notification codes missing from the dimension, with their message counts."""
    return prov.unknown_province_codes(topic_facts(spark, tables_dir), dimension(spark, tables_dir))


# Notification reports -------------------------------------------------------


def daily_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request day: orders, money, successes and summed success latency."""
    return rep.daily_overview(topic_facts(spark, tables_dir))


def daily_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request day: orders, successes and success percentage."""
    return rep.daily_success_rate(topic_facts(spark, tables_dir))


def hourly_province_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request hour and province: failed notifications."""
    return rep.hourly_province_failures(named_topic_facts(spark, tables_dir))


def hourly_province_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request hour and province: all notification measures."""
    return rep.hourly_province_overview(named_topic_facts(spark, tables_dir))


def daily_province_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request day and province: all notification measures."""
    return rep.daily_province_overview(named_topic_facts(spark, tables_dir))


def report_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notification measures by hour, day and province, with all subtotals and the grand total."""
    return rep.report_subtotals(named_topic_facts(spark, tables_dir))


def province_success_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provinces by notification volume, with success percentage."""
    return rep.province_success_ranking(named_topic_facts(spark, tables_dir))


def province_success_top_n(spark: SparkSession, tables_dir: str, n: int = SUCCESS_TOP_N) -> DataFrame:
    """The first n provinces of the success ranking."""
    return rep.province_success_ranking(named_topic_facts(spark, tables_dir), top_n=n)


def daily_province_success_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The success ranking per request day."""
    return rep.daily_province_success_ranking(named_topic_facts(spark, tables_dir))


def province_latency_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per province: successes, summed latency and negative latencies."""
    return rep.province_latency_totals(named_topic_facts(spark, tables_dir))


def hourly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request hour: paid orders and money."""
    return rep.hourly_revenue(topic_facts(spark, tables_dir))


def minute_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request minute: all five notification measures."""
    return rep.minute_totals(topic_facts(spark, tables_dir))


def minute_to_hour_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute money and paid counts rolled up to their hour."""
    return rep.minute_to_hour_rollup(rep.minute_totals(topic_facts(spark, tables_dir)))


def arrival_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notification facts with their arrival time."""
    messages = read_table(spark, tables_dir, "topup_topic").select(*fx.TOPIC_KEYS, "broker_ts", "payload")
    return fx.notification_facts(dec.decode(messages, "payload"), [*fx.TOPIC_KEYS, "broker_ts"])


def daily_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request day: orders and money with each order counted once, and the money that reports count again."""
    return rep.daily_settlement(arrival_facts(spark, tables_dir))


def order_settlement_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request day: how long after the request an order's money can still change."""
    return rep.order_settlement_lag(arrival_facts(spark, tables_dir))


def province_failure_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each province's hourly failure rate against its own previous 24 hours."""
    return rep.province_failure_trend(named_topic_facts(spark, tables_dir))


def failure_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of time in which every top-up of a province failed."""
    return fail.failure_outages(named_topic_facts(spark, tables_dir))


def failure_rate_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each province, the hour from which its failure rate lay at another level."""
    return fail.failure_rate_shifts(named_topic_facts(spark, tables_dir))


# Request reports --------------------------------------------------------------


def failure_table_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the stored failure table ``fail_topn`` that are missing, repeated or no longer match the log."""
    return fail.failure_table_audit(read_table(spark, tables_dir, "fail_topn"), daily_failure_ranking_all_days(spark, tables_dir))


def request_outcomes(spark: SparkSession, tables_dir: str, topic: str = LOG_TOPIC) -> DataFrame:
    """What became of each request of the retained topic; accepted ones that stay open never got a result."""
    messages = read_table(spark, tables_dir, "retained_topic").where(F.col("topic") == topic).select("payload")
    return rep.request_outcomes(dec.decode(messages, "payload"))


def daily_failure_ranking(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """For one day: provinces by failed requests, with failure percentage."""
    return rep.daily_failure_ranking(named_requests(spark, tables_dir), day)


def failure_ranking_top_n(
    spark: SparkSession, tables_dir: str, day: str = REPORT_DAY, n: int = FAILURE_TOP_N
) -> DataFrame:
    """The first n provinces of one day's failure ranking."""
    return rep.daily_failure_ranking(named_requests(spark, tables_dir), day, top_n=n)


def daily_failure_ranking_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The failure ranking of every day in the log."""
    return rep.daily_failure_ranking_all_days(named_requests(spark, tables_dir))


def daily_province_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request day and province: requests, successes and failures."""
    return rep.daily_province_requests(named_requests(spark, tables_dir))


# Stream positions -------------------------------------------------------------


def committed_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart position of each partition for the report stream."""
    return pos.committed_positions(read_table(spark, tables_dir, "topic_commits"))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: messages not yet processed by the report stream."""
    return pos.consumer_lag(
        read_table(spark, tables_dir, "topup_topic").select("partition_no", "msg_offset"),
        read_table(spark, tables_dir, "topic_commits"),
    )


def restart_positions(spark: SparkSession, tables_dir: str, topic: str = LOG_TOPIC) -> DataFrame:
    """Where each partition of a topic would restart after a long stop, with lost and waiting messages."""
    return pos.restart_positions(
        read_table(spark, tables_dir, "retained_topic").select("topic", "partition_no", "msg_offset"),
        read_table(spark, tables_dir, "saved_positions"),
        topic,
    )


def hourly_reject_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the topic's messages rejected in each arrival hour, by reason."""
    messages = read_table(spark, tables_dir, "topup_topic").select("broker_ts", "payload")
    return qual.hourly_reject_rates(dec.decode(messages, "payload"))
