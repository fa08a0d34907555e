"""Stream positions: saved consumer commits, restart points and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topuplens.operators.provinces import sized_broadcast

# Consumer group of the report stream.
REPORT_GROUP = "topup-reports"

# A topic has at most this many partitions; positions are one row each.
MAX_PARTITIONS = 1_000_000


def committed_positions(commits: DataFrame, group: str = REPORT_GROUP) -> DataFrame:
    """The restart position of each partition: its group's latest commit.

    Latest by ``committed_at``, ties broken by the greater ``next_offset``;
    repeated commit rows count once and other groups are ignored.
    """
    latest = F.max_by(
        F.struct("next_offset", "committed_at"),
        F.struct("committed_at", "next_offset"),
    )
    return (
        commits.where(F.col("consumer_group") == F.lit(group))
        .groupBy("partition_no")
        .agg(latest.alias("_latest"))
        .select(
            "partition_no",
            F.col("_latest.next_offset").alias("next_offset"),
            F.col("_latest.committed_at").alias("committed_at"),
        )
    )


def topic_end_offsets(topic: DataFrame) -> DataFrame:
    """Per partition: one past the greatest offset present."""
    return topic.groupBy("partition_no").agg(
        (F.max("msg_offset") + 1).cast("bigint").alias("end_offset")
    )


def consumer_lag(topic: DataFrame, commits: DataFrame, group: str = REPORT_GROUP) -> DataFrame:
    """Per topic partition: end offset, committed offset (0 if none) and the lag."""
    ends = topic_end_offsets(topic)
    positions = committed_positions(commits, group).select(
        "partition_no", F.col("next_offset").alias("committed_offset")
    )
    joined = ends.join(sized_broadcast(positions, MAX_PARTITIONS), "partition_no", "left")
    committed = F.coalesce(F.col("committed_offset"), F.lit(0).cast("bigint"))
    return joined.select(
        "partition_no",
        "end_offset",
        committed.alias("committed_offset"),
        (F.col("end_offset") - committed).alias("lag"),
    )


def unprocessed_messages(topic: DataFrame, commits: DataFrame, group: str = REPORT_GROUP) -> DataFrame:
    """Messages at or after their partition's restart position (offset 0 when none)."""
    return messages_from(topic, committed_positions(commits, group))


def messages_from(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages at or after the ``next_offset`` of their partition; all of them where none is given."""
    restart = positions.select("partition_no", F.col("next_offset").alias("_restart"))
    joined = messages.join(sized_broadcast(restart, MAX_PARTITIONS), "partition_no", "left")
    return joined.where(
        F.col("msg_offset") >= F.coalesce(F.col("_restart"), F.lit(0).cast("bigint"))
    ).drop("_restart")


def topic_positions(saved: DataFrame, topic: str) -> DataFrame:
    """The saved ``next_offset`` of each partition of one topic."""
    return saved.where(F.col("topic") == topic).groupBy("partition_no").agg(F.max("next_offset").alias("next_offset"))


def restart_positions(messages: DataFrame, saved: DataFrame, topic: str) -> DataFrame:
    """Per partition with held messages: where a restart begins, what was dropped unread, and what waits.

    A restart begins at the saved position (0 if none), or at the earliest message still held if that is later.
    Every held message lies at or after the earliest, so one pass over the messages is enough.
    """
    known = topic_positions(saved, topic).withColumnRenamed("next_offset", "saved_offset")
    held = messages.where(F.col("topic") == topic).join(sized_broadcast(known, MAX_PARTITIONS), "partition_no", "left")
    saved_offset = F.coalesce("saved_offset", F.lit(0).cast("bigint"))
    found = held.groupBy("partition_no").agg(
        F.min("msg_offset").alias("earliest_offset"),
        F.max(saved_offset).alias("saved_offset"),
        F.count(F.when(F.col("msg_offset") >= saved_offset, 1)).alias("pending"),
    )
    start = F.greatest("earliest_offset", "saved_offset")
    return found.select(
        "partition_no", "earliest_offset", "saved_offset", start.alias("start_offset"),
        (start - F.col("saved_offset")).alias("lost"), "pending",
    )
