"""As-of join: give each row the value that was valid at its time, from a table of dated changes.

A change holds from its time, that instant included, until the key's next one. A short history is broadcast as
intervals. A long one is merged with the rows in order of time. The merge works through blocks of time, each opened
with the value that holds as it begins, so one key with most of the rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A history is broadcast up to so many changes in all, and so many of one key, each of which is tried for a row.
MAX_BROADCAST_CHANGES = 100_000
MAX_CHANGES_OF_A_KEY = 100

BLOCK_SECONDS = 3600


def _by_intervals(rows: DataFrame, changes: DataFrame, key: str, at: str, to: str) -> DataFrame:
    following = Window.partitionBy("_key").orderBy("_since", "_turn")
    # Of changes at the same instant, all but the last get an empty interval.
    intervals = changes.withColumn("_until", F.lead("_since").over(following)).drop("_turn")
    held = (F.col(key) == F.col("_key")) & (F.col(at) >= F.col("_since")) & (F.col("_until").isNull() | (F.col(at) < F.col("_until")))
    return rows.join(F.broadcast(intervals), held, "left").withColumn(to, F.col("_value")).drop("_key", "_since", "_until", "_value")


def _by_merge(rows: DataFrame, changes: DataFrame, key: str, at: str, to: str, block_seconds: int) -> DataFrame:
    block = lambda time: F.floor(F.unix_seconds(time) / block_seconds)
    # Values are wrapped, so that a change to null counts as one. Rows come after the changes of their instant.
    told = changes.select("_key", F.col("_since").alias("_at"), F.struct("_turn").alias("_order"), F.struct("_value").alias("_held"), F.lit(False).alias("_asks"))
    asked = rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row"))

    # What holds as each block begins: a merge of the changes with one row for each block.
    blocks = asked.where("_key is not null and _at is not null").select("_key", block(F.col("_at")).alias("_block")).distinct()
    begins = blocks.select("_key", F.timestamp_seconds(F.col("_block") * block_seconds).alias("_at"), F.lit(True).alias("_asks"))
    so_far = Window.partitionBy("_key").orderBy("_at", "_asks", "_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opened = told.unionByName(begins, allowMissingColumns=True).withColumn("_held", F.last("_held", ignorenulls=True).over(so_far)).where("_asks")

    changed = told.select("_key", "_at", "_order", "_held", F.lit(1).alias("_kind"))
    opening = opened.select("_key", "_at", "_held", F.lit(0).alias("_kind"))
    everything = (
        asked.withColumn("_kind", F.lit(2)).unionByName(changed, allowMissingColumns=True).unionByName(opening, allowMissingColumns=True)
    ).withColumn("_block", block(F.col("_at")))
    within = Window.partitionBy("_key", "_block").orderBy("_at", "_kind", "_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keyed = everything.where("_key is not null and _at is not null").withColumn("_held", F.last("_held", ignorenulls=True).over(within))
    without = everything.where("_kind = 2 and (_key is null or _at is null)").withColumn("_held", F.lit(None).cast(told.schema["_held"].dataType))
    return keyed.where("_kind = 2").unionByName(without).select("_row.*", F.col("_held._value").alias(to))


def value_as_of(
    rows: DataFrame,
    changes: DataFrame,
    key: str,
    at: str,
    since: str,
    value: str,
    turn: Column | None = None,
    max_broadcast: int = MAX_BROADCAST_CHANGES,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """``rows`` with the column ``value`` as it stood for their ``key`` at the time ``at``; null where none held yet.

    ``changes`` has the columns ``key``, ``since`` and ``value``. Of several changes of a key at one instant, the one
    with the greatest ``turn`` holds. Every row is kept exactly once; rows without key or time get null.
    """
    dated = changes.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(
        F.col(key).alias("_key"), F.col(since).alias("_since"), (F.lit(0) if turn is None else turn).alias("_turn"), F.col(value).alias("_value")
    )
    each = dated.groupBy("_key").agg(F.count("*").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.coalesce(F.max("n"), F.lit(0)).alias("most")).first()
    kept = rows.drop(value)
    if each["total"] <= max_broadcast and each["most"] <= MAX_CHANGES_OF_A_KEY:
        return _by_intervals(kept, dated, key, at, value)
    return _by_merge(kept, dated, key, at, value, block_seconds)
