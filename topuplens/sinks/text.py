"""Text and topic outputs: log lines as JSON-lines files, and as topic messages.

Lines are written and read with ``\\n`` as the only separator, so a line's
text (carriage returns, blanks, any Unicode) comes back byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.session import join_path

LINE_SEPARATOR = "\n"


def write_lines(lines: DataFrame, folder: str, line_col: str = "line") -> None:
    """Write one text line per row into ``folder`` (replacing an earlier attempt)."""
    lines.select(F.col(line_col).alias("value")).write.mode("overwrite").option(
        "lineSep", LINE_SEPARATOR
    ).text(folder)


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line of the text files in ``folder`` as ``line``."""
    return spark.read.option("lineSep", LINE_SEPARATOR).text(folder).select(F.col("value").alias("line"))


def publish_lines(
    lines: DataFrame,
    topic: str,
    line_col: str = "line",
    bootstrap_servers: str | None = None,
    folder: str | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Publish each line unchanged and without a key as a message of ``topic``.

    With ``bootstrap_servers`` the messages go to Kafka through Spark's Kafka
    writer (``acks=1`` as the log producers use). Otherwise they are written
    as a topic folder, ``<folder>/<topic>``, that the stream jobs can read.
    """
    messages = lines.select(
        F.lit(None).cast("string").alias("key"),
        F.col(line_col).alias("value"),
    )
    if bootstrap_servers:
        writer = (
            messages.write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("kafka.acks", "1")
            .option("topic", topic)
        )
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    if folder is None:
        raise ValueError("give bootstrap_servers or a folder for the topic")
    messages.write.mode("append").parquet(join_path(folder, topic))


def read_published(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Messages published to a topic folder, as ``(key, value)``."""
    return spark.read.parquet(join_path(folder, topic)).select("key", "value")
