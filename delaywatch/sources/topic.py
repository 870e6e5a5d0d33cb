"""The message topic of report records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC = "bus_delay_reports"

# Columns of a record as Spark's Kafka source delivers them.
KAFKA_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str = TOPIC,
               streaming: bool = True, starting_offsets: str = "earliest",
               max_offsets_per_trigger: int | None = None, **options: str) -> DataFrame:
    """Subscribe to the report topic with Spark's Kafka source.

    Reads from the earliest offsets by default; a streaming query records the
    consumed offsets in its checkpoint, so a restart resumes without gaps or
    repeats. A batch read takes everything retained, earliest to latest.
    Needs the spark-sql-kafka package on the classpath.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if not streaming:
        reader = reader.option("endingOffsets", "latest")
    if streaming and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def read_topic_archive(spark: SparkSession, folder: str, pattern: str | None = None,
                       streaming: bool = False, files_per_trigger: int | None = None,
                       max_file_age: str = "36500d") -> DataFrame:
    """Read records of the topic archived as Parquet files with the Kafka
    source's columns (``key``, ``value``, ``topic``, ``partition``,
    ``offset``, ``timestamp``, ``timestampType``), as a batch or as a
    replayed stream. Files in subfolders are included; ``pattern`` selects
    files by name; a replay takes ``files_per_trigger`` files per
    micro-batch, oldest first. It reads a file however much older than the
    newest one it is; a shorter ``max_file_age`` skips files beyond that age."""
    batch = spark.read.format("parquet").option("recursiveFileLookup", "true")
    if pattern:
        batch = batch.option("pathGlobFilter", pattern)
    if not streaming:
        return batch.load(folder)
    reader = (spark.readStream.schema(batch.load(folder).schema).format("parquet")
              .option("recursiveFileLookup", "true").option("maxFileAge", max_file_age))
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.load(folder)


def topic_lines(records: DataFrame) -> DataFrame:
    """Turn topic records into text lines with their ingest time.

    ``value`` bytes are decoded as UTF-8 with each invalid sequence replaced by
    U+FFFD; one trailing newline is removed and nothing else changes. The key
    is ignored. Returns ``partition``, ``offset``, ``ingest_ts`` (the record
    timestamp) and ``value``.
    """
    text = F.make_valid_utf8(F.col("value").cast("string"))
    return records.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").alias("ingest_ts"),
        F.regexp_replace(F.coalesce(text, F.lit("")), r"\n\z", "").alias("value"),
    )
