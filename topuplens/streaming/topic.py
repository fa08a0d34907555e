"""Streaming sources and triggers for the report streams.

In production the topic comes from Spark's Kafka source
(``topuplens.sources.read_kafka_topic``). A folder of topic files with the
same columns (Parquet or JSON) works the same way, which is how backfills
replay archived messages and how the jobs run where no broker is reachable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topuplens.sources.logs import TOPIC_SCHEMA

# The report streams refresh on this interval until stopped.
REFRESH_INTERVAL = "5 seconds"

# Stream states are keyed by day, or by hour and province: small and bounded
# by time, not by data volume. Their shuffle width is set when a query
# starts and is kept in its checkpoint for good.
MAX_STREAM_PARTITIONS = 64


def read_topic_files(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    schema=TOPIC_SCHEMA,
) -> DataFrame:
    """Stream topic messages from files as they land in ``path``.

    ``path`` is a folder (or glob); a single file is read through a glob
    that names exactly that file, since the file source watches folders.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(single_file_glob(spark, path))


def single_file_glob(spark: SparkSession, path: str) -> str:
    """``<dir>/{name}`` when ``path`` is one file, else ``path`` unchanged."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        parent = path.rstrip("/").rsplit("/", 1)
        if len(parent) == 2:
            return f"{parent[0]}/{{{parent[1]}}}"
    return path


def stream_partitions(spark: SparkSession) -> int:
    """Shuffle width for stream queries: the cluster's cores, at most ``MAX_STREAM_PARTITIONS``."""
    return max(1, min(spark.sparkContext.defaultParallelism, MAX_STREAM_PARTITIONS))


# Keeps state on the executors' disks instead of in their memory, for queries that remember every order.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_with_partitions(writer, spark: SparkSession, partitions: int | None = None, settings: dict[str, str] | None = None):
    """Start a stream query whose shuffles (and state store) use ``partitions``.

    The query copies the session settings when it starts, so the session's
    own settings are restored right after. ``settings`` are further ones for
    the query alone.
    """
    wanted = {"spark.sql.shuffle.partitions": str(partitions or stream_partitions(spark)), **(settings or {})}
    previous = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def trigger_args(available_now: bool) -> dict:
    """``availableNow`` drains what is there and stops (tests, backfills);
    otherwise refresh every ``REFRESH_INTERVAL`` until stopped."""
    if available_now:
        return {"availableNow": True}
    return {"processingTime": REFRESH_INTERVAL}


def starting_offsets_json(positions: DataFrame, topic: str, partitions: int) -> str:
    """Kafka ``startingOffsets`` from saved positions ``(partition_no, next_offset)``.

    Kafka's source wants every one of the topic's ``partitions`` listed;
    those without a position start from the earliest offset (-2). Positions
    are one row per partition, the only thing gathered on the driver.
    """
    import json

    saved = {r.partition_no: int(r.next_offset) for r in positions.select("partition_no", "next_offset").collect()}
    return json.dumps({topic: {str(p): saved.get(p, -2) for p in range(max([partitions, *(p + 1 for p in saved)]))}})
