"""Readers for the raw inputs: landed log files and tables, the topic, the
province file and the consumer positions.

All readers are lazy and column-pruned; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topuplens.session import table_path

# Columns of a topic message as the report jobs read it.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("partition_no", T.IntegerType(), False),
        T.StructField("msg_offset", T.LongType(), False),
        T.StructField("topic", T.StringType(), True),
        T.StructField("broker_ts", T.TimestampType(), True),
        T.StructField("msg_key", T.StringType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table from a folder of tables (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines log files as ``(file_name, line)``, one row per line.

    Lines are kept byte for byte (no trimming); blank lines are empty strings.
    """
    return spark.read.text(path).select(
        F.input_file_name().alias("file_name"),
        F.col("value").alias("line"),
    )


def read_province_file(spark: SparkSession, path: str) -> DataFrame:
    """The province text file as ``(line_no, line)``.

    The file is small and read whole, so each line keeps its position; the
    last of a repeated code must win.
    """
    whole = spark.read.text(path, wholetext=True)
    return whole.select(
        F.posexplode(F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n", -1)).alias(
            "pos", "line"
        )
    ).select((F.col("pos") + 1).cast("int").alias("line_no"), "line")


def topic_from_kafka(kafka: DataFrame) -> DataFrame:
    """Map Spark's Kafka source columns to the topic message columns."""
    return kafka.select(
        F.col("partition").cast("int").alias("partition_no"),
        F.col("offset").cast("bigint").alias("msg_offset"),
        F.col("topic"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )


def read_kafka_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    options: dict[str, str] | None = None,
    stream: bool = True,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """The topic through Spark's Kafka connector (needs the connector on the classpath).

    ``max_offsets_per_trigger`` bounds one micro-batch (a first start against a
    long backlog otherwise reads all of it at once); ``min_partitions`` splits
    large topic partitions into more tasks without a shuffle.
    """
    reader = spark.readStream if stream else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger and stream:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return topic_from_kafka(reader.load())
