"""The report stream: counters, per-batch reports, rejects and positions, kept current by two queries.

- The **counters** query adds up the notifications of each day, and of each hour and province, in Spark's streaming
  state. After a batch it sets the changed counters in the hash store, on top of those that stood there at the start.
- The **tables** query stores each batch's province success ranking, hourly revenue, rejected messages and next
  positions as finished rows under the batch's own number.

Both write absolute values or replace their batch's rows, so a batch that Spark runs again counts nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topuplens.operators import counters as cnt
from topuplens.operators import provinces as prov
from topuplens.operators import reports as rep
from topuplens.session import join_path, path_exists
from topuplens.sinks import kv
from topuplens.streaming import reports as srep

COUNTERS_SCHEMA = "hash_key string, field string, value string"
POSITIONS_SCHEMA = "partition_no bigint, next_offset bigint, batch_id int"


class ReportTables:
    """What the report stream stores under one folder.

    ``ranking``, ``revenue``, ``rejects`` and the positions are plain Parquet tables partitioned by ``batch_id``.
    """

    def __init__(self, base: str):
        self.base = base
        self.ranking = join_path(base, "success_ranking")
        self.revenue = join_path(base, "hourly_revenue")
        self.rejects = join_path(base, "rejects")
        self.positions_path = join_path(base, "positions")
        self.starting = join_path(base, "starting_counters")

    def start(self, spark: SparkSession, counters: DataFrame | None, positions: DataFrame | None, store: kv.HashStore) -> None:
        """Keep a fixed copy of the counters and positions that the job begins with.

        Later starts find it complete and change nothing.
        """
        if path_exists(spark, join_path(self.starting, "_SUCCESS")):
            return
        if positions is not None:
            saved = positions.select(F.col("partition_no").cast("bigint"), "next_offset")
            saved.write.mode("overwrite").parquet(join_path(self.positions_path, "batch_id=-1"))
        known = spark.createDataFrame([], COUNTERS_SCHEMA)
        if counters is not None:
            known = cnt.merge_counters(counters, known).persist()
            kv.write_hashes(known, store, version=-1)
        known.write.mode("overwrite").parquet(self.starting)
        known.unpersist()

    def starting_counters(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(COUNTERS_SCHEMA).parquet(self.starting)

    def positions(self, spark: SparkSession) -> DataFrame:
        """Next offset of each partition, after all batches stored so far."""
        if not path_exists(spark, self.positions_path):
            return spark.createDataFrame([], POSITIONS_SCHEMA).drop("batch_id")
        spark.catalog.refreshByPath(self.positions_path)
        stored = spark.read.schema(POSITIONS_SCHEMA).parquet(self.positions_path)
        return stored.groupBy("partition_no").agg(F.max("next_offset").alias("next_offset"))


def counters_handler(starting: DataFrame, store: kv.HashStore) -> Callable[[DataFrame, int], None]:
    """Sets the counters that a batch changed: what the stream counted so far, on top of ``starting``."""

    def handle(totals: DataFrame, batch_id: int) -> None:
        changed = cnt.merge_counters(starting, cnt.running_counter_rows(totals), changed_only=True)
        kv.write_hashes(changed, store, version=batch_id)

    return handle


def tables_handler(dimension: DataFrame, out: ReportTables) -> Callable[[DataFrame, int], None]:
    def put(rows: DataFrame, path: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(join_path(path, f"batch_id={batch_id}"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = srep.typed_messages(batch).persist()
        try:
            named = prov.attach_province(srep.facts_of(decoded), dimension)
            put(rep.province_success_ranking(named).repartition(1), out.ranking, batch_id)
            put(rep.hourly_revenue(named).repartition(1), out.revenue, batch_id)
            put(srep.rejects_of(decoded), out.rejects, batch_id)
            read = decoded.groupBy(F.col("partition_no").cast("bigint")).agg((F.max("msg_offset") + 1).alias("next_offset"))
            put(read.repartition(1), out.positions_path, batch_id)
        finally:
            decoded.unpersist()

    return handle


def start_report_stream(
    messages: DataFrame,
    dimension: DataFrame,
    store: kv.HashStore,
    output_base: str,
    counters: DataFrame | None = None,
    positions: DataFrame | None = None,
    available_now: bool = False,
    partitions: int | None = None,
    on_written: Callable[[str, int], None] | None = None,
) -> list[StreamingQuery]:
    """Start the report stream's two queries, or continue them from their checkpoints under ``output_base``.

    ``counters`` are the hash fields ``(hash_key, field, value)`` as they stood at ``positions``, the next offset of
    each partition; the job adds to them. ``messages`` must begin there too (``messages_from`` for files,
    ``starting_offsets_json`` for Kafka). ``partitions`` is the width of the shuffles and of the counters' state.
    Refreshes every 5 seconds, or reads what is there and stops with ``available_now``. ``on_written(query, batch_id)``
    runs after the writes of ``counters`` or ``tables`` and before Spark records the batch as done.
    """
    out = ReportTables(output_base)
    spark = messages.sparkSession
    out.start(spark, counters, positions, store)
    starting = out.starting_counters(spark).cache()

    def told(name: str, handler: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
        def handle(batch: DataFrame, batch_id: int) -> None:
            handler(batch, batch_id)
            if on_written is not None:
                on_written(name, batch_id)

        return handle

    totals = cnt.running_counters(srep.enrich(srep.stream_facts(messages), dimension))
    each = {"counters": (totals, "update", counters_handler(starting, store)), "tables": (messages, "append", tables_handler(dimension, out))}
    return [
        srep.start_per_batch_query(rows, told(name, handler), join_path(output_base, "checkpoint", name), available_now, partitions=partitions, output_mode=mode)
        for name, (rows, mode, handler) in each.items()
    ]
