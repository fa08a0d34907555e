"""Key-value hash sink: ``hash_key -> field -> value`` counters.

Reports are stored as absolute values (``HSET``), not increments, so a
retried task or a replayed stream batch writes the same contents again.

A store is anything with ``write(rows)`` taking ``(hash_key, field, value)``
rows. Two are provided:

- ``ClientHashStore(factory)`` sends each partition through a client made on
  the executor by a caller-supplied factory (any object with
  ``hset(key, mapping)`` and ``close()``; ``RedisHashClient`` wraps the
  ``redis`` package when installed). Connections are opened where the data
  is, never on the driver.
- ``FolderHashStore(path)`` keeps the hashes as JSON files in a shared
  folder, written by Spark's own writer; the value of a field is its latest
  write. Reading it back is a Spark job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.session import path_exists

HASH_COLUMNS = ["hash_key", "field", "value"]
_WRITES_SCHEMA = "hash_key string, field string, value string, version bigint, written_us bigint"


class HashClient(Protocol):
    def hset(self, key: str, mapping: dict[str, str]) -> None: ...

    def close(self) -> None: ...


class HashStore(Protocol):
    def write(self, rows: DataFrame, version: int = 0) -> None: ...


class ReadableHashStore(HashStore, Protocol):
    def current(self, spark: SparkSession) -> DataFrame: ...


def write_hashes(rows: DataFrame, store: HashStore, version: int = 0) -> None:
    """Set the ``(hash_key, field, value)`` rows in the store; streams give their batch number as ``version``."""
    store.write(rows.select(*HASH_COLUMNS), version)


class ClientHashStore:
    """Writes through clients made on the executors by ``client_factory``.

    Fields of one hash are grouped into one ``hset`` call per ``batch_fields``
    rows.
    """

    def __init__(self, client_factory: Callable[[], HashClient], batch_fields: int = 1000):
        self.client_factory = client_factory
        self.batch_fields = batch_fields

    def write(self, rows: DataFrame, version: int = 0) -> None:
        factory, batch_fields = self.client_factory, self.batch_fields

        def send(partition: Iterable) -> None:
            client = factory()
            try:
                pending: dict[str, dict[str, str]] = {}
                count = 0
                for row in partition:
                    pending.setdefault(row["hash_key"], {})[row["field"]] = row["value"]
                    count += 1
                    if count >= batch_fields:
                        for key, mapping in pending.items():
                            client.hset(key, mapping)
                        pending, count = {}, 0
                for key, mapping in pending.items():
                    client.hset(key, mapping)
            finally:
                client.close()

        rows.select(*HASH_COLUMNS).foreachPartition(send)


class RedisHashClient:
    """``HashClient`` over a Redis connection (needs the ``redis`` package)."""

    PIPELINE_COMMANDS = 100  # sent together, so that a large partition never waits in memory

    def __init__(self, host: str = "localhost", port: int = 6379, db: int = 0, **kwargs):
        import redis

        self._conn = redis.Redis(host=host, port=port, db=db, **kwargs)
        self._pipe = self._conn.pipeline(transaction=False)

    def hset(self, key: str, mapping: dict[str, str]) -> None:
        self._pipe.hset(key, mapping=mapping)
        if len(self._pipe) >= self.PIPELINE_COMMANDS:
            self._pipe.execute()

    def close(self) -> None:
        self._pipe.execute()
        self._conn.close()


class FolderHashStore:
    """A hash store kept as JSON files in a folder that all executors can reach.

    Each write appends its rows with their version and the write's start time.
    The current value of a field has the greatest version; only among equal
    versions does the clock decide, so a stream that restarts on a machine
    whose clock is behind still sets its values.
    """

    def __init__(self, path: str):
        self.path = path

    def write(self, rows: DataFrame, version: int = 0) -> None:
        stamped = rows.select(
            *HASH_COLUMNS,
            F.lit(version).cast("bigint").alias("version"),
            F.unix_micros(F.current_timestamp()).alias("written_us"),
        )
        stamped.write.mode("append").json(self.path)

    def current(self, spark: SparkSession) -> DataFrame:
        """The store's contents: one ``(hash_key, field, value)`` per field (empty before any write)."""
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], "hash_key string, field string, value string")
        spark.catalog.refreshByPath(self.path)
        writes = spark.read.schema(_WRITES_SCHEMA).json(self.path)
        return writes.groupBy("hash_key", "field").agg(
            F.max_by("value", F.struct("version", "written_us")).alias("value")
        )

    def compact_to(self, spark: SparkSession, path: str) -> FolderHashStore:
        """Copy the current contents, one write per field, into a new store at ``path``.

        Every write stays in this store's folder (it only ever grows); switch
        writers and readers to the returned store to read one row per field.
        """
        compacted = FolderHashStore(path)
        compacted.write(self.current(spark))
        return compacted
