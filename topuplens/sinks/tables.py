"""Table sinks that stay correct when a task, job or stream batch is retried.

- ``write_epoch`` / ``latest_by_key``: a changelog table with one folder per
  stream batch. A replayed batch overwrites its own folder; the current
  value of a key is the one from its latest batch.
- ``replace_partition``: replace the rows of one partition value (a day, a
  batch) of a partitioned Parquet table and leave the rest untouched.
- ``append_jdbc`` / ``replace_jdbc_rows``: relational tables through Spark's
  JDBC writer; the replace deletes the key's rows first, then appends, so a
  rerun does not duplicate (safe to retry, not atomic for readers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StructType

from topuplens.session import join_path, path_exists


def write_epoch(batch: DataFrame, path: str, epoch_id: int, files: int | None = None) -> None:
    """Write one stream batch's rows to ``<path>/epoch_id=<n>``, replacing an earlier attempt.

    ``files`` caps the number of files, for outputs whose size is bounded
    (aggregated partials), so a fast trigger does not leave a file per shuffle
    partition behind every batch.
    """
    if files:
        batch = batch.repartition(files)  # not coalesce, which would run the states before it in as few tasks
    batch.write.mode("overwrite").parquet(join_path(path, f"epoch_id={int(epoch_id)}"))


def read_epochs(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """All batches of a changelog table, with their ``epoch_id``.

    With ``schema`` (the rows' columns, without ``epoch_id``), a table that no
    batch has written yet reads as empty instead of failing.
    """
    if schema is not None and not path_exists(spark, path):
        empty = spark.createDataFrame([], schema)
        return empty.withColumn("epoch_id", F.lit(None).cast("int"))
    # Batches land while the table is read; never use a cached listing.
    spark.catalog.refreshByPath(path)
    return spark.read.parquet(path)


def latest_by_key(changelog: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The latest value of each key across the batches of a changelog table."""
    latest = F.max_by(F.struct(*values), F.col("epoch_id"))
    return changelog.groupBy(*keys).agg(latest.alias("_latest")).select(
        *keys, *[F.col(f"_latest.{v}").alias(v) for v in values]
    )


SNAPSHOT_FOLDER = "_snapshot"


def snapshot_changelog(
    spark: SparkSession,
    path: str,
    keys: list[str],
    values: list[str],
    schema: StructType | str | None = None,
    as_of: int | None = None,
) -> int | None:
    """Write the current value of every key, as of batch ``as_of``, to a snapshot.

    The snapshot sits in ``<path>/_snapshot/epoch_id=<n>`` (hidden from plain
    reads of the changelog). ``read_current`` then reads the newest snapshot
    plus only the batches after it, so the read cost stops growing with the
    number of batches. Older batch folders are left in place for the table's
    own retention. ``as_of`` defaults to the latest batch; returns the
    snapshot's batch, or None when there is no batch yet.
    """
    if as_of is None:
        as_of = read_epochs(spark, path, schema).agg(F.max("epoch_id")).first()[0]
        if as_of is None:
            return None
    current = _current(spark, path, keys, values, schema, as_of)
    current.coalesce(1).write.mode("overwrite").parquet(join_path(path, SNAPSHOT_FOLDER, f"epoch_id={int(as_of)}"))
    return int(as_of)


def read_current(
    spark: SparkSession, path: str, keys: list[str], values: list[str], schema: StructType | str | None = None
) -> DataFrame:
    """The latest value of each key: the newest snapshot, updated by later batches."""
    return _current(spark, path, keys, values, schema, None)


def _current(spark, path, keys, values, schema, as_of):
    changelog = read_epochs(spark, path, schema)
    if as_of is not None:
        changelog = changelog.where(F.col("epoch_id") <= as_of)
    snapshots_path = join_path(path, SNAPSHOT_FOLDER)
    newest = None
    if path_exists(spark, snapshots_path):
        spark.catalog.refreshByPath(snapshots_path)
        snapshots = spark.read.parquet(snapshots_path)
        if as_of is not None:
            # Never read the snapshot that is about to be rewritten.
            snapshots = snapshots.where(F.col("epoch_id") < as_of)
        newest = snapshots.agg(F.max("epoch_id")).first()[0]
    if newest is None:
        return latest_by_key(changelog, keys, values)
    base = snapshots.where(F.col("epoch_id") == newest).select(*keys, *values, "epoch_id")
    newer = changelog.where(F.col("epoch_id") > newest).select(*keys, *values, "epoch_id")
    return latest_by_key(base.unionByName(newer), keys, values)


def replace_partition(rows: DataFrame, path: str, partition_col: str | list[str]) -> None:
    """Overwrite only the partitions (of one or more columns) present in ``rows``."""
    cols = [partition_col] if isinstance(partition_col, str) else list(partition_col)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def replace_day(rows: DataFrame, path: str, day_col: str, day: str) -> None:
    """Replace one day of a table stored by day; a day without new rows becomes empty."""
    folder = join_path(path, f"{day_col}={day}")
    rows.drop(day_col).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)


# Slots are stored in blocks of this many (a day of hourly slots), so a
# backfill batch spanning a month writes about 30 folders, a live batch one.
SLOTS_PER_BLOCK = 24


def slot_block(batch_id) -> F.Column:
    """The storage block of a slot number."""
    col = F.col(batch_id) if isinstance(batch_id, str) else batch_id
    return F.floor(col / F.lit(SLOTS_PER_BLOCK)).cast("bigint")


def write_slot_epoch(rows: DataFrame, path: str, epoch_id: int) -> None:
    """Store one stream batch's per-slot rows under ``epoch_id=<n>/slot_block=<b>``.

    A replayed epoch overwrites its own folder, and a reader of some slots
    reads only their blocks. Rows are aggregated partials (bounded by slots
    times groups), so one task writes them, one file per block.
    """
    blocked = rows.withColumn("slot_block", slot_block("batch_id")).repartition(1)
    blocked.write.mode("overwrite").partitionBy("slot_block").parquet(join_path(path, f"epoch_id={int(epoch_id)}"))


def append_jdbc(
    rows: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
    num_partitions: int | None = None,
) -> None:
    """Append rows to a relational table through Spark's JDBC writer."""
    writer = rows.write.mode("append").option("batchsize", str(batch_size))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.jdbc(url, table, properties=properties or {})


def replace_jdbc_rows(
    spark: SparkSession,
    rows: DataFrame,
    url: str,
    table: str,
    key_column: str,
    key_value: str,
    properties: dict[str, str] | None = None,
) -> None:
    """Delete the table's rows with ``key_column = key_value``, then append ``rows``."""
    props = properties or {}
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    if "driver" in props:
        jvm.java.lang.Class.forName(props["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        stmt = conn.prepareStatement(f"DELETE FROM {table} WHERE {key_column} = ?")
        stmt.setString(1, key_value)
        stmt.executeUpdate()
        stmt.close()
    finally:
        conn.close()
    append_jdbc(rows, url, table, props)
