"""Where report lines come from: drop files, the message topic, or tables."""
from delaywatch.sources.tables import load_table, read_written
from delaywatch.sources.topic import (
    KAFKA_COLUMNS,
    TOPIC,
    read_topic,
    read_topic_archive,
    topic_lines,
)

__all__ = [
    "KAFKA_COLUMNS",
    "TOPIC",
    "load_table",
    "read_topic",
    "read_topic_archive",
    "read_written",
    "topic_lines",
]
