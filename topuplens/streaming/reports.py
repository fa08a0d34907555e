"""Structured Streaming versions of the reports.

Two kinds of stream report exist:

- **Running totals** (daily overview, hourly failures per province) are
  streaming aggregations in ``update`` mode. Spark keeps the totals in the
  query's state store, so they survive restarts through the checkpoint and
  never expire: there is no watermark, and a message however late updates
  the day or hour of its request. After each batch the updated groups are
  written as absolute values, either to an epoch-keyed changelog table or to
  the key-value hash store, so a replayed batch writes the same values.

- **Per-batch reports** (province success ranking, hourly revenue) describe
  the messages of one batch. A batch is an arrival slot: whole
  ``slot_seconds`` (an hour by default) of broker time counted from
  ``slot_origin``. Each micro-batch stores its partial counts per slot under
  its own epoch, replacing an earlier attempt of the same epoch, and stores
  the finished reports of the slots it touched anew. The result is the same
  however the engine splits the stream into micro-batches and however often
  a batch is retried.

Stateless outputs (landed records, quarantine, enriched facts) use Spark's
file sink, whose commit log makes them exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topuplens.functions.numbers import MONEY_TYPE, percent, round_half_up
from topuplens.operators import decode as dec
from topuplens.operators import facts as fx
from topuplens.operators import provinces as prov
from topuplens.operators import reports as rep
from topuplens.session import join_path, path_exists
from topuplens.sinks import kv
from topuplens.sinks import tables as tbl
from topuplens.streaming.topic import start_with_partitions, trigger_args

TOPIC_KEYS = ["partition_no", "msg_offset"]
SLOT_SECONDS = 3600

DAILY_KEYS = ["day"]
DAILY_VALUES = ["total", "money", "success", "latency_ms"]
HOURLY_KEYS = ["hour", "province"]
HOURLY_VALUES = ["failures"]


# Facts on a stream ------------------------------------------------------------


def stream_facts(messages: DataFrame, text_col: str = "payload", keys: list[str] | None = None) -> DataFrame:
    """Notification facts of a stream of messages (same rules as in batch)."""
    keys = keys if keys is not None else TOPIC_KEYS
    return fx.notification_facts(dec.decode(messages, text_col), keys=keys)


def cached_dimension(dimension: DataFrame) -> DataFrame:
    """Load the dimension once before the stream starts and keep it in memory.

    A stream-static join would otherwise re-read the file on every batch.
    """
    dim = dimension.cache()
    dim.count()
    return dim


def enrich(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Stream-static lookup of the province name; no message is dropped."""
    return prov.attach_province(facts, dimension)


# Running totals -----------------------------------------------------------------


def running_daily_overview(facts: DataFrame) -> DataFrame:
    """Cumulative daily overview of a fact stream (``update`` mode)."""
    return rep.daily_overview(facts)


def running_hourly_failures(named_facts: DataFrame) -> DataFrame:
    """Cumulative failures per request hour and province (``update`` mode)."""
    return rep.hourly_province_failures(named_facts)


# Running-total changelogs write a snapshot every this many batches, so reads
# never scan more than this many batch folders after the newest snapshot.
SNAPSHOT_EVERY = 1000


def start_changelog_query(
    aggregated: DataFrame,
    output_path: str,
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
    keys: list[str] | None = None,
    snapshot_every: int | None = SNAPSHOT_EVERY,
    partitions: int | None = None,
) -> StreamingQuery:
    """Write the groups each batch updates to an epoch-keyed changelog table.

    With ``keys`` (the grouping columns), every ``snapshot_every`` batches the
    current values are also written as a snapshot (see ``snapshot_changelog``).
    """
    values = [c for c in aggregated.columns if c not in (keys or [])]

    def write(batch: DataFrame, epoch_id: int) -> None:
        # One row per day (or hour and province) updated in this batch.
        tbl.write_epoch(batch, output_path, epoch_id, files=1)
        if keys and snapshot_every and epoch_id > 0 and epoch_id % snapshot_every == 0:
            tbl.snapshot_changelog(batch.sparkSession, output_path, keys, values, batch.schema, as_of=epoch_id)

    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(**trigger_args(available_now))
    )
    if name:
        writer = writer.queryName(name)
    return start_with_partitions(writer, aggregated.sparkSession, partitions)


def current_totals(
    spark: SparkSession, output_path: str, keys: list[str], values: list[str], schema=None
) -> DataFrame:
    """The current value of every group in a running-totals changelog.

    ``schema`` (the aggregate's schema) lets a changelog with no batch yet
    read as empty.
    """
    return tbl.read_current(spark, output_path, keys, values, schema)


def start_counter_query(
    aggregated: DataFrame,
    to_rows: Callable[[DataFrame], DataFrame],
    store: kv.HashStore,
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Keep key-value hashes current: each batch sets the updated groups' absolute values."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        kv.write_hashes(to_rows(batch), store, version=epoch_id)

    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(**trigger_args(available_now))
    )
    if name:
        writer = writer.queryName(name)
    return start_with_partitions(writer, aggregated.sparkSession, partitions)


# Per-batch reports ----------------------------------------------------------------


def arrival_slot(broker_ts: Column | str, slot_origin: str, slot_seconds: int = SLOT_SECONDS) -> Column:
    """Whole ``slot_seconds`` from ``slot_origin`` (an ISO instant) to the arrival time."""
    ts = F.col(broker_ts) if isinstance(broker_ts, str) else broker_ts
    origin = F.to_timestamp(F.lit(slot_origin))
    elapsed = F.unix_micros(ts) - F.unix_micros(origin)
    return F.floor(elapsed / F.lit(slot_seconds * 1_000_000)).cast("bigint")


def success_partials(named_facts: DataFrame) -> DataFrame:
    """Per slot and province: notifications and successes of one micro-batch."""
    return named_facts.groupBy("batch_id", "province").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_success")).alias("success"),
    )


def revenue_partials(facts: DataFrame) -> DataFrame:
    """Per slot and request hour: paid orders and money of one micro-batch."""
    return facts.groupBy("batch_id", "hour").agg(
        F.count_if(F.col("is_paid")).alias("paid_count"),
        F.coalesce(F.sum("fee"), F.lit(0)).cast(MONEY_TYPE).alias("money"),
    )


def per_batch_success_ranking(partials: DataFrame) -> DataFrame:
    """Province success ranking of each batch, from the stored partials."""
    per_batch = partials.groupBy("batch_id", "province").agg(
        F.sum("total").cast("bigint").alias("total"),
        F.sum("success").cast("bigint").alias("success"),
    )
    order = Window.partitionBy("batch_id").orderBy(F.desc("total"), F.asc("province"))
    return per_batch.select(
        "batch_id",
        F.row_number().over(order).cast("int").alias("rank"),
        "province",
        "total",
        round_half_up(percent("success", "total"), rep.SUCCESS_RATE_DIGITS).alias("success_rate"),
    )


def per_batch_hourly_revenue(partials: DataFrame) -> DataFrame:
    """Hourly revenue of each batch, from the stored partials."""
    return partials.groupBy("batch_id", "hour").agg(
        F.sum("paid_count").cast("bigint").alias("paid_count"),
        F.coalesce(F.sum("money"), F.lit(0)).cast(MONEY_TYPE).alias("money"),
    )


# Partials are partitioned by slot block and epoch, read back as numbers.
SUCCESS_PARTIALS_SCHEMA = (
    "batch_id bigint, province string, total bigint, success bigint, epoch_id bigint, slot_block bigint"
)
REVENUE_PARTIALS_SCHEMA = (
    "batch_id bigint, hour string, paid_count bigint, money decimal(18,2), epoch_id bigint, slot_block bigint"
)
SUCCESS_RANKING_SCHEMA = "batch_id bigint, rank int, province string, total bigint, success_rate double"
HOURLY_REVENUE_SCHEMA = "batch_id bigint, hour string, paid_count bigint, money decimal(18,2)"
QUARANTINE_SCHEMA = "partition_no int, msg_offset bigint, payload string, reason string"


class PerBatchOutputs:
    """The per-batch job's tables: finished reports by slot, and the partial counts that they are made of.

    Both are stored by blocks of slots. Each micro-batch adds its partial counts, then replaces the reports of the
    blocks it touched.
    """

    def __init__(self, base: str):
        self.base = base
        self.success = join_path(base, "success_partials")
        self.revenue = join_path(base, "revenue_partials")
        self.success_report = join_path(base, "success_ranking")
        self.revenue_report = join_path(base, "hourly_revenue")
        self.quarantine = join_path(base, "quarantine")

    def store_success(self, partials: DataFrame, epoch_id: int) -> None:
        tbl.write_slot_epoch(partials, self.success, epoch_id)
        self._finish(partials.sparkSession, self.success, SUCCESS_PARTIALS_SCHEMA, epoch_id, per_batch_success_ranking, self.success_report)

    def store_revenue(self, partials: DataFrame, epoch_id: int) -> None:
        tbl.write_slot_epoch(partials, self.revenue, epoch_id)
        self._finish(partials.sparkSession, self.revenue, REVENUE_PARTIALS_SCHEMA, epoch_id, per_batch_hourly_revenue, self.revenue_report)

    @staticmethod
    def _finish(spark: SparkSession, path: str, schema: str, epoch_id: int, report: Callable[[DataFrame], DataFrame], out: str) -> None:
        """Replace the reports of the blocks that a micro-batch touched."""
        spark.catalog.refreshByPath(path)
        partials = spark.read.schema(schema).parquet(path)
        blocks = [r["slot_block"] for r in partials.where(F.col("epoch_id") == epoch_id).select("slot_block").distinct().collect()]
        if blocks:
            rows = report(partials.where(F.col("slot_block").isin(blocks)))
            tbl.replace_partition(rows.withColumn("slot_block", tbl.slot_block("batch_id")).repartition(1), out, "slot_block")

    @staticmethod
    def _reports(spark: SparkSession, path: str, schema: str, batch_ids) -> DataFrame:
        if not path_exists(spark, path):
            return spark.createDataFrame([], schema)
        spark.catalog.refreshByPath(path)
        rows = spark.read.schema(f"{schema}, slot_block bigint").parquet(path)
        if batch_ids is not None:
            ids = [int(b) for b in batch_ids]
            blocks = sorted({b // tbl.SLOTS_PER_BLOCK for b in ids})
            rows = rows.where(F.col("slot_block").isin(blocks) & F.col("batch_id").isin(ids))
        return rows.drop("slot_block")

    def success_ranking(self, spark: SparkSession, batch_ids=None) -> DataFrame:
        """The ranking of every batch, or of the given batches (reading only their folders)."""
        return self._reports(spark, self.success_report, SUCCESS_RANKING_SCHEMA, batch_ids)

    def hourly_revenue(self, spark: SparkSession, batch_ids=None) -> DataFrame:
        """Hourly revenue of every batch, or of the given batches."""
        return self._reports(spark, self.revenue_report, HOURLY_REVENUE_SCHEMA, batch_ids)

    def rejected(self, spark: SparkSession) -> DataFrame:
        return tbl.read_epochs(spark, self.quarantine, QUARANTINE_SCHEMA).drop("epoch_id")


def per_batch_handler(
    dimension: DataFrame,
    outputs: PerBatchOutputs,
    slot_origin: str,
    slot_seconds: int = SLOT_SECONDS,
    reports: tuple[str, ...] = ("success", "revenue", "quarantine"),
    on_written: Callable[[int], None] | None = None,
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` body: decode once, then store each per-batch output.

    The typed batch is cached while the outputs are written and released afterwards. ``on_written(epoch_id)`` runs after
    the writes and before Spark records the batch as done (for metrics or
    alerts).
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        decoded = typed_messages(batch).persist()
        try:
            rejects, facts = rejects_of(decoded), facts_of(decoded)
            if "quarantine" in reports:
                tbl.write_epoch(rejects, outputs.quarantine, epoch_id)
            facts = facts.withColumn("batch_id", arrival_slot("broker_ts", slot_origin, slot_seconds))
            if "success" in reports:
                named = prov.attach_province(facts, dimension)
                outputs.store_success(success_partials(named), epoch_id)
            if "revenue" in reports:
                outputs.store_revenue(revenue_partials(facts), epoch_id)
        finally:
            decoded.unpersist()
        if on_written is not None:
            on_written(epoch_id)

    return handle


def start_per_batch_query(
    messages: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
    partitions: int | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``handler`` on every batch; ``partitions`` is the width of its shuffles (see ``stream_partitions``)."""
    writer = (
        messages.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(**trigger_args(available_now))
    )
    if name:
        writer = writer.queryName(name)
    return start_with_partitions(writer, messages.sparkSession, partitions)


# Decoded batches -----------------------------------------------------------------------


def typed_messages(messages: DataFrame) -> DataFrame:
    """Topic messages as compact typed rows, cheap to keep while a batch's outputs are written.

    The fact columns are meaningful for valid notifications; only rejected messages keep their payload.
    """
    return dec.decode(messages, "payload").select(
        *TOPIC_KEYS,
        "broker_ts",
        "kind",
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"),
        *fx.notification_fact_columns(),
    )


def facts_of(typed: DataFrame) -> DataFrame:
    """Notification facts, with arrival time, of typed messages."""
    return typed.where((F.col("kind") == dec.NOTIFICATION) & F.col("reason").isNull()).select(
        *TOPIC_KEYS, "broker_ts", *fx.NOTIFICATION_MEASURES
    )


def rejects_of(typed: DataFrame) -> DataFrame:
    """Rejected ones of typed messages, with the raw payload and the reason."""
    return typed.where(F.col("reason").isNotNull()).select(*TOPIC_KEYS, "payload", "reason")


# Resuming from saved positions --------------------------------------------------------


def daily_partials(facts: DataFrame) -> DataFrame:
    """The daily overview of one micro-batch; partials of all batches add up to the totals."""
    return rep.daily_overview(facts)


def daily_totals_from_partials(partials: DataFrame) -> DataFrame:
    """Cumulative daily overview: the sum of every stored batch's partials."""
    return partials.groupBy("day").agg(
        F.sum("total").cast("bigint").alias("total"),
        F.coalesce(F.sum("money"), F.lit(0)).cast(MONEY_TYPE).alias("money"),
        F.sum("success").cast("bigint").alias("success"),
        F.sum("latency_ms").cast("bigint").alias("latency_ms"),
    )


def batch_positions(batch: DataFrame, group: str) -> DataFrame:
    """Commit rows for a batch: the next offset of every partition it read."""
    return batch.groupBy("partition_no").agg(
        (F.max("msg_offset") + 1).cast("bigint").alias("next_offset")
    ).select(
        F.lit(group).alias("consumer_group"),
        "partition_no",
        "next_offset",
        F.current_timestamp().alias("committed_at"),
    )


def resume_handler(
    partials_path: str, commits_path: str, group: str = "topup-reports"
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` body of the resumed daily overview.

    Stores the batch's daily partials under its epoch, then saves the batch's
    positions in the commits shape ``(consumer_group, partition_no,
    next_offset, committed_at)``. A replayed batch rewrites both.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            tbl.write_epoch(daily_partials(stream_facts(batch)), partials_path, epoch_id, files=1)
            tbl.write_epoch(batch_positions(batch, group), commits_path, epoch_id, files=1)
        finally:
            batch.unpersist()

    return handle


# Stateless outputs -------------------------------------------------------------------


def start_file_sink(
    rows: DataFrame,
    output_path: str,
    checkpoint: str,
    available_now: bool = True,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Append a stream to files, exactly once (Spark's file sink commit log)."""
    writer = (
        rows.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", output_path)
        .trigger(**trigger_args(available_now))
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return start_with_partitions(writer, rows.sparkSession, partitions)


def landed_records(messages: DataFrame) -> DataFrame:
    """Valid notifications and requests of a message stream, six fields as text."""
    return dec.valid_records(dec.decode(messages, "payload")).select(
        *TOPIC_KEYS,
        "service",
        "result_code",
        "charge_fee",
        "request_id",
        "notify_time",
        "province_code",
    )


def quarantined(messages: DataFrame) -> DataFrame:
    """Rejected messages of a stream, with the raw payload and the reason."""
    return dec.rejected(dec.decode(messages, "payload")).select(*TOPIC_KEYS, "payload", "reason")


def enriched_notifications(messages: DataFrame, dimension: DataFrame) -> DataFrame:
    """Notification facts of a stream with province names."""
    return enrich(stream_facts(messages), dimension).select(
        *TOPIC_KEYS, "day", "hour", "province", "is_success", "fee"
    )


def run_to_end(*queries: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for ``availableNow`` queries to drain their input, and surface the first error."""
    errors = []
    for query in queries:
        try:
            query.awaitTermination(timeout_s)
        except StreamingQueryException as error:
            errors.append(error)
        if query.isActive:
            query.stop()
    if errors:
        raise errors[0]
