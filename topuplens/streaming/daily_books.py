"""Daily books: each day's order money kept current from the stream, closed at a set time, every order counted once.

An order is one request id with a successful notification; the first one to arrive decides its fee. Two of Spark's
streaming states do the work: one remembers the orders, the other adds up the days. Redelivered and repeated
notifications therefore change nothing, however late they come, and a restart goes on from the checkpoint.

A day's books close ``hours_open`` after the day ends. What is decided from then on is booked apart, as late.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topuplens.functions.numbers import MONEY_TYPE
from topuplens.functions.timekeys import DAY_DIGITS, instant_from_prefix
from topuplens.session import join_path
from topuplens.sinks import kv
from topuplens.sinks import tables as tbl
from topuplens.streaming import reports as srep
from topuplens.streaming.topic import STATE_ON_DISK, start_with_partitions, trigger_args

HOURS_OPEN = 24
ARRIVAL = ["arrived_us", "partition_no", "msg_offset"]
ORDER_SCHEMA = "request_id string, day string, fee decimal(18,2), arrived_us bigint, partition_no int, msg_offset bigint"
TOTALS = ["orders", "money", "late_orders", "late_money"]
BOOKS_SCHEMA = "day string, orders bigint, money decimal(18,2)"

# Groups of orders that are looked through one at a time within a batch. A group holds a small part of the batch.
ORDER_GROUPS = 512


def new_orders(messages: DataFrame) -> DataFrame:
    """Each order of a message stream once, with the fee and arrival of the notification that decides it.

    The stream must come in order of arrival. Within a micro-batch the earliest notification of an order is picked
    first, so the result does not depend on how the stream is divided.
    """

    # Defined here so that executors need not have this package.
    def earliest(rows: pa.Table) -> pa.Table:
        """The first message to arrive of each order."""
        rows = rows.sort_by([(c, "ascending") for c in ARRIVAL])
        ids = rows["request_id"].combine_chunks().dictionary_encode()
        return rows.take(np.unique(ids.indices.to_numpy(), return_index=True)[1])

    def earliest_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from earliest(pa.Table.from_batches([batch])).to_batches()

    facts = srep.facts_of(srep.typed_messages(messages)).where("is_success")
    rows = facts.select("request_id", "day", "fee", F.unix_micros("broker_ts").alias("arrived_us"), F.col("partition_no").cast("int"), "msg_offset")
    fewer = rows.mapInArrow(earliest_of_batches, ORDER_SCHEMA)  # an id repeated over and over is not gathered in one task
    group = F.pmod(F.xxhash64("request_id"), F.lit(ORDER_GROUPS))
    orders = fewer.groupBy(group).applyInArrow(earliest, ORDER_SCHEMA).dropDuplicates(["request_id"])
    return orders.select("request_id", "day", "fee", F.timestamp_micros("arrived_us").alias("broker_ts"))


def closing_time(hours_open: int = HOURS_OPEN) -> Column:
    """When the books of ``day`` close, in UTC."""
    return F.timestamp_seconds(F.unix_seconds(instant_from_prefix("day", DAY_DIGITS)) + (24 + hours_open) * 3600)


def daily_totals(orders: DataFrame, hours_open: int = HOURS_OPEN) -> DataFrame:
    """Per day: orders and money decided before the close and after it, and the last arrival."""
    late = F.col("broker_ts") >= closing_time(hours_open)
    money = lambda counted: F.sum(F.when(counted, F.col("fee")).otherwise(0)).cast(MONEY_TYPE)
    return orders.groupBy("day").agg(
        F.count_if(~late).alias("orders"),
        money(~late).alias("money"),
        F.count_if(late).alias("late_orders"),
        money(late).alias("late_money"),
        F.max("broker_ts").alias("last_arrival"),
    )


class DailyBooks:
    """Where the job keeps its results: closed books as a table, the days' current totals in a hash store.

    The hash of a day has the fields ``orders``, ``money``, ``late_orders`` and ``late_money``.
    """

    def __init__(self, base: str, store: kv.HashStore):
        self.closed_path = join_path(base, "closed")
        self.checkpoint = join_path(base, "checkpoint")
        self.store = store

    def closed(self, spark: SparkSession) -> DataFrame:
        """The closed books, with the batch that wrote them as ``epoch_id``."""
        return tbl.read_epochs(spark, self.closed_path, BOOKS_SCHEMA)

    def handler(self, hours_open: int, on_written: Callable[[int], None] | None) -> Callable[[DataFrame, int], None]:
        def handle(days: DataFrame, batch_id: int) -> None:
            days = days.persist()  # one row for each day
            try:
                fields = F.create_map(*[x for name in TOTALS for x in (F.lit(name), F.col(name).cast("string"))])
                kv.write_hashes(days.select(F.col("day").alias("hash_key"), F.explode(fields).alias("field", "value")), self.store, version=batch_id)
                now = days.agg(F.max("last_arrival")).first()[0]
                due = days.where(closing_time(hours_open) <= F.lit(now)).select("day", "orders", "money")
                known = self.closed(days.sparkSession).where(F.col("epoch_id") < batch_id)
                closing = due.join(F.broadcast(known.select("day")), "day", "left_anti")
                if not closing.isEmpty():
                    tbl.write_epoch(closing, self.closed_path, batch_id, files=1)
            finally:
                days.unpersist()
            if on_written is not None:
                on_written(batch_id)

        return handle

    def read(self, spark: SparkSession, store: kv.ReadableHashStore) -> DataFrame:
        """One row per day: closed books as they were written, open ones as they stand, and what came late."""
        stored = store.current(spark).groupBy("hash_key").pivot("field", TOTALS).agg(F.first("value"))
        types = {name: "bigint" if name.endswith("orders") else MONEY_TYPE for name in TOTALS}
        current = stored.select(F.col("hash_key").alias("day"), *[F.col(n).cast(t).alias(n) for n, t in types.items()])
        closed = self.closed(spark).select("day", F.col("orders").alias("_orders"), F.col("money").alias("_money"))
        return current.join(closed, "day", "left").select(
            "day", F.coalesce("_orders", "orders").alias("orders"), F.coalesce("_money", "money").alias("money"), "late_orders", "late_money"
        )


def start_daily_books(
    messages: DataFrame,
    books: DailyBooks,
    hours_open: int = HOURS_OPEN,
    available_now: bool = False,
    partitions: int | None = None,
    on_written: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start the books job, or continue it from its checkpoint.

    After each batch the days' totals are set in the store. A day's books are written with the first order that arrives
    at their closing time or later. The remembered orders lie on the executors' disks; ``partitions``, fixed at the
    first start, spreads them. ``on_written(batch_id)`` runs before Spark records the batch as done.
    """
    totals = daily_totals(new_orders(messages), hours_open)
    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", books.checkpoint)
        .foreachBatch(books.handler(hours_open, on_written))
        .trigger(**trigger_args(available_now))
    )
    return start_with_partitions(writer, messages.sparkSession, partitions, STATE_ON_DISK)
