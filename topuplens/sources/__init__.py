"""Sources: landed log files and tables, the topic, the province file."""

from topuplens.sources.logs import (
    TOPIC_SCHEMA,
    read_kafka_topic,
    read_log_files,
    read_province_file,
    read_table,
    topic_from_kafka,
)

__all__ = [
    "TOPIC_SCHEMA",
    "read_kafka_topic",
    "read_log_files",
    "read_province_file",
    "read_table",
    "topic_from_kafka",
]
