"""Batch jobs over the message topic (``report_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaywatch.operators import dedup, render, windowed
from delaywatch.operators.decode import decode_lines
from delaywatch.plans.inputs import topic_records
from delaywatch.plans.output import publish
from delaywatch.session import new_run_dir
from delaywatch.sources import read_written, topic_lines
from delaywatch.sources.topic import TOPIC
from delaywatch.streaming.topic import topic_line_stream


LINE_SCHEMA = "partition INT, offset BIGINT, ingest_ts TIMESTAMP, value STRING"


def read_kafka_lines(spark: SparkSession, tables_dir: str | None, run_dir: str | None = None,
                     bootstrap_servers: str | None = None, topic: str = TOPIC) -> DataFrame:
    """Land every record of the topic as a text line with its partition, offset and ingest time.

    Reads from the earliest offsets. The offsets read are committed in
    ``checkpoint`` of the run folder, so another run on it reads only new
    records, without gaps or repeats. Returns all ``lines`` landed there.
    """
    run_dir = run_dir or new_run_dir(spark, "topic-lines")
    landed = f"{run_dir}/lines"
    lines = topic_line_stream(spark, tables_dir, bootstrap_servers, topic=topic)
    lines.writeStream.format("parquet").option("checkpointLocation", f"{run_dir}/checkpoint").trigger(
        availableNow=True).start(landed).awaitTermination()
    return read_written(spark, landed, LINE_SCHEMA)


def kafka_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: offset range, record count, time range, empty values."""
    records = topic_records(spark, tables_dir)
    return records.groupBy("partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("n_records"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_if(F.length("value") == 0).alias("n_empty"),
    )


KAFKA_OFFSET_RANGES_SQL = (
    "SELECT partition, min(\"offset\") AS first_offset, max(\"offset\") AS last_offset, count(*) AS n_records, "
    "min(\"timestamp\") AS first_ts, max(\"timestamp\") AS last_ts, "
    "count(*) FILTER (WHERE octet_length(value) = 0) AS n_empty FROM report_messages GROUP BY partition"
)


def dedup_redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per distinct (key, value): the earliest delivery."""
    first = dedup.first_deliveries(topic_records(spark, tables_dir))
    lines = topic_lines(first)
    return lines.select("partition", "offset", F.col("ingest_ts").alias("timestamp"), "value")


def backfill_borough_delay_from_topic(spark: SparkSession, tables_dir: str, hours: int = 24,
                                      output_dir: str | None = None) -> DataFrame:
    """Daily borough averages recomputed from everything retained in the
    topic, read once as a batch; nothing is late, every record counts.

    Overwrites ``outputquery1_<hours>.out`` in ``output_dir``, or writes it to
    a fresh folder, and returns the written rows.
    """
    averages = windowed.borough_delay(decode_lines(topic_lines(topic_records(spark, tables_dir))), hours)
    return publish(averages, render.render_borough_report, render.report_file_name(1, hours), output_dir)
