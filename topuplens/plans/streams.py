"""Stream jobs over a folder of tables: the topic is replayed as a stream.

Each function takes ``(spark, tables_dir)``, runs its streaming queries with
an ``availableNow`` trigger until the topic is drained, and returns what the
job stored, read back. Outputs and checkpoints go to a new folder under the
session's shared checkpoint folder. The production job
(``start_report_stream``) is the same code with a Kafka source and a 5-second
trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.operators import counters as cnt
from topuplens.operators import positions as pos
from topuplens.operators import provinces as prov
from topuplens.plans.tables import LOG_TOPIC
from topuplens.session import join_path, path_exists, run_folder, table_path
from topuplens.sinks import kv
from topuplens.sources.logs import read_table
from topuplens.streaming import reports as srep
from topuplens.streaming.daily_books import HOURS_OPEN, DailyBooks, start_daily_books
from topuplens.streaming.open_requests import open_requests
from topuplens.streaming.report_job import start_report_stream
from topuplens.streaming.topic import read_topic_files

# Per-batch reports number their batches in whole hours of broker time from
# the start of the feed.
FEED_START = "2026-04-01T00:00:00Z"


def topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_files(spark, table_path(tables_dir, "topup_topic"))


def dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return srep.cached_dimension(prov.province_dimension(read_table(spark, tables_dir, "province_lines")))


def _run_changelog(
    spark: SparkSession, aggregated: DataFrame, keys: list[str], values: list[str], purpose: str
) -> DataFrame:
    base = run_folder(spark, purpose)
    out = join_path(base, "totals")
    srep.run_to_end(srep.start_changelog_query(aggregated, out, join_path(base, "checkpoint"), keys=keys))
    return srep.current_totals(spark, out, keys, values, aggregated.schema)


def stream_daily_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running daily overview over the topic stream; the current totals after the topic."""
    facts = srep.stream_facts(topic_stream(spark, tables_dir))
    return _run_changelog(
        spark, srep.running_daily_overview(facts), srep.DAILY_KEYS, srep.DAILY_VALUES, "stream-daily"
    )


def stream_hourly_province_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running failures per hour and province; the current values after the topic."""
    named = srep.enrich(srep.stream_facts(topic_stream(spark, tables_dir)), dimension(spark, tables_dir))
    return _run_changelog(
        spark, srep.running_hourly_failures(named), srep.HOURLY_KEYS, srep.HOURLY_VALUES, "stream-hourly"
    )


def _run_per_batch(spark: SparkSession, tables_dir: str, reports: tuple[str, ...]) -> srep.PerBatchOutputs:
    base = run_folder(spark, "stream-per-batch")
    outputs = srep.PerBatchOutputs(join_path(base, "out"))
    handler = srep.per_batch_handler(dimension(spark, tables_dir), outputs, FEED_START, reports=reports)
    srep.run_to_end(
        srep.start_per_batch_query(topic_stream(spark, tables_dir), handler, join_path(base, "checkpoint"))
    )
    return outputs


def stream_province_success_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province success ranking of each arrival-hour batch of the topic."""
    return _run_per_batch(spark, tables_dir, ("success",)).success_ranking(spark)


def stream_hourly_revenue_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly revenue of each arrival-hour batch of the topic."""
    return _run_per_batch(spark, tables_dir, ("revenue",)).hourly_revenue(spark)


def _run_file_sink(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    base = run_folder(spark, purpose)
    out = join_path(base, "table")
    srep.run_to_end(srep.start_file_sink(rows, out, join_path(base, "checkpoint")))
    return spark.read.parquet(out)


def stream_decode_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records of the topic stream, landed in a table keyed by message position."""
    return _run_file_sink(spark, srep.landed_records(topic_stream(spark, tables_dir)), "stream-landed")


def stream_rejected_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected topic messages with their reason, in a quarantine table."""
    return _run_file_sink(spark, srep.quarantined(topic_stream(spark, tables_dir)), "stream-quarantine")


def stream_province_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notification stream joined with the province dimension loaded once."""
    rows = srep.enriched_notifications(topic_stream(spark, tables_dir), dimension(spark, tables_dir))
    return _run_file_sink(spark, rows, "stream-enriched")


def _run_counters(
    spark: SparkSession,
    aggregated: DataFrame,
    to_rows: Callable[[DataFrame], DataFrame],
    purpose: str,
) -> DataFrame:
    base = run_folder(spark, purpose)
    store = kv.FolderHashStore(join_path(base, "store"))
    srep.run_to_end(srep.start_counter_query(aggregated, to_rows, store, join_path(base, "checkpoint")))
    return store.current(spark)


def stream_daily_counters_kv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day hashes of the key-value store kept current from the topic stream."""
    facts = srep.stream_facts(topic_stream(spark, tables_dir))
    return _run_counters(spark, srep.running_daily_overview(facts), cnt.daily_counter_rows, "stream-day-kv")


def stream_hourly_failures_kv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-province failure hashes kept current from the topic stream."""
    named = srep.enrich(srep.stream_facts(topic_stream(spark, tables_dir)), dimension(spark, tables_dir))
    return _run_counters(spark, srep.running_hourly_failures(named), cnt.hourly_failure_rows, "stream-hour-kv")


def recharge_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report stream end to end; returns the hash store after the whole topic."""
    base = run_folder(spark, "report-stream")
    store = kv.FolderHashStore(join_path(base, "store"))
    queries = start_report_stream(
        topic_stream(spark, tables_dir), dimension(spark, tables_dir), store, join_path(base, "out"), available_now=True
    )
    srep.run_to_end(*queries)
    return store.current(spark)


RETAINED_SCHEMA = "topic string, partition_no bigint, msg_offset bigint, broker_ts timestamp, payload string"


def report_stream_restart_job(spark: SparkSession, tables_dir: str, topic: str = LOG_TOPIC) -> DataFrame:
    """Restart the report stream after a long stop, from its saved positions and on top of the stored counters.

    Partitions without a saved position, or whose next messages are no longer held, start at the earliest held.
    """
    base = run_folder(spark, "report-restart")
    store = kv.FolderHashStore(join_path(base, "store"))
    saved = pos.topic_positions(read_table(spark, tables_dir, "saved_positions"), topic)
    held = read_topic_files(spark, table_path(tables_dir, "retained_topic"), schema=RETAINED_SCHEMA)
    queries = start_report_stream(
        pos.messages_from(held.where(F.col("topic") == topic), saved),
        dimension(spark, tables_dir),
        store,
        join_path(base, "out"),
        counters=read_table(spark, tables_dir, "counter_snapshot"),
        positions=saved,
        available_now=True,
    )
    srep.run_to_end(*queries)
    return store.current(spark)


def stream_open_requests(spark: SparkSession, tables_dir: str, topic: str = LOG_TOPIC) -> DataFrame:
    """Accepted requests of the retained topic that got no notification within 30 minutes."""
    held = read_topic_files(spark, table_path(tables_dir, "retained_topic"), schema=RETAINED_SCHEMA)
    return _run_file_sink(spark, open_requests(held.where(F.col("topic") == topic)), "stream-open-requests")


def daily_books_job(spark: SparkSession, tables_dir: str, hours_open: int = HOURS_OPEN) -> DataFrame:
    """Every day's order money after the whole topic, with what was decided after the day's books closed apart."""
    base = run_folder(spark, "daily-books")
    store = kv.FolderHashStore(join_path(base, "store"))
    books = DailyBooks(base, store)
    srep.run_to_end(start_daily_books(topic_stream(spark, tables_dir), books, hours_open, available_now=True))
    return books.read(spark, store)


def stream_resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume the daily overview stream from the saved consumer positions.

    Messages before their partition's saved position were processed by the
    earlier run and are skipped (with Kafka, the positions become the
    source's starting offsets instead); each finished batch stores its daily
    partials and then saves its new positions.
    """
    commits = read_table(spark, tables_dir, "topic_commits")
    base = run_folder(spark, "stream-resume")
    resumed = pos.unprocessed_messages(topic_stream(spark, tables_dir), commits)
    partials = join_path(base, "daily_partials")
    handler = srep.resume_handler(partials, join_path(base, "commits"))
    srep.run_to_end(srep.start_per_batch_query(resumed, handler, join_path(base, "checkpoint")))
    return srep.daily_totals_from_partials(spark.read.parquet(partials))


def main() -> None:
    """Run the report stream from Kafka until stopped (``spark-submit topuplens/plans/streams.py``).

    Settings come from the Spark configuration: ``spark.topuplens.kafkaServers``,
    ``spark.topuplens.topic`` (default ``topup-log``), ``spark.topuplens.provinceFile``,
    ``spark.topuplens.outputDir`` (per-batch tables and checkpoints, on shared
    storage), ``spark.topuplens.redisHost`` and ``spark.topuplens.redisPort``,
    and optionally ``spark.topuplens.maxOffsetsPerTrigger`` and
    ``spark.topuplens.minPartitions`` for the Kafka source.
    When ``spark.topuplens.commitsTable`` names saved consumer positions, a
    first start begins from them and adds to the counters as they stood there,
    a table ``(hash_key, field, value)`` at ``spark.topuplens.countersTable``;
    ``spark.topuplens.topicPartitions`` is the topic's number of partitions.
    Later starts resume from the checkpoint.
    """
    import functools

    from topuplens.session import build_session
    from topuplens.sources.logs import read_kafka_topic, read_province_file
    from topuplens.streaming.topic import starting_offsets_json

    spark = build_session(app_name="topup-report-stream")
    conf = spark.conf
    servers = conf.get("spark.topuplens.kafkaServers")
    topic = conf.get("spark.topuplens.topic", "topup-log")
    max_offsets = int(conf.get("spark.topuplens.maxOffsetsPerTrigger", "0")) or None
    min_partitions = int(conf.get("spark.topuplens.minPartitions", "0")) or None
    starting, positions, counters, options = "earliest", None, None, None
    commits = conf.get("spark.topuplens.commitsTable", None)
    if commits:
        positions = pos.committed_positions(spark.read.parquet(commits))
        starting = starting_offsets_json(positions, topic, int(conf.get("spark.topuplens.topicPartitions")))
        counters = spark.read.parquet(conf.get("spark.topuplens.countersTable"))
        if not path_exists(spark, join_path(conf.get("spark.topuplens.outputDir"), "checkpoint")):
            # Kafka may have dropped what comes next after a saved position. The first start then begins with the
            # earliest message it holds; later ones stop when messages that were still unread are lost.
            options = {"failOnDataLoss": "false"}
    store = kv.ClientHashStore(
        functools.partial(
            kv.RedisHashClient,
            host=conf.get("spark.topuplens.redisHost", "localhost"),
            port=int(conf.get("spark.topuplens.redisPort", "6379")),
        )
    )
    dim = srep.cached_dimension(
        prov.province_dimension(read_province_file(spark, conf.get("spark.topuplens.provinceFile")))
    )
    messages = read_kafka_topic(
        spark,
        servers,
        topic,
        starting_offsets=starting,
        options=options,
        max_offsets_per_trigger=max_offsets,
        min_partitions=min_partitions,
    )
    start_report_stream(messages, dim, store, conf.get("spark.topuplens.outputDir"), counters, positions)
    spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
