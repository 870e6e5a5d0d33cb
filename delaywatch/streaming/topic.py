"""Streaming reports read from the message topic.

With ``bootstrap_servers`` the jobs subscribe to the live topic through
Spark's Kafka source. Without it they replay the topic's Parquet archive
(``report_messages`` in the tables folder), which has the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaywatch.session import new_run_dir, use_utc
from delaywatch.sources import read_topic, read_topic_archive, topic_lines
from delaywatch.sources.topic import TOPIC
from delaywatch.streaming.reports import run_report_stream


# Archived files that a replay takes per micro-batch.
ARCHIVE_FILES = 64


def topic_line_stream(spark: SparkSession, tables_dir: str | None = None,
                      bootstrap_servers: str | None = None,
                      max_offsets_per_trigger: int | None = None, topic: str = TOPIC) -> DataFrame:
    """Stream of the records of ``topic`` as text lines with ``ingest_ts``; on a
    live topic ``max_offsets_per_trigger`` bounds each micro-batch."""
    use_utc(spark)
    if bootstrap_servers:
        records = read_topic(spark, bootstrap_servers, topic, max_offsets_per_trigger=max_offsets_per_trigger)
    else:
        records = read_topic_archive(spark, f"{tables_dir}/report_messages.parquet", streaming=True,
                                     files_per_trigger=ARCHIVE_FILES).where(F.col("topic") == topic)
    return topic_lines(records)


def topic_report(spark: SparkSession, tables_dir: str, report: str, hours: int,
                 run_dir: str | None = None, bootstrap_servers: str | None = None,
                 max_offsets_per_trigger: int | None = None, topic: str = TOPIC,
                 available_now: bool = True) -> DataFrame:
    """Run one report over the topic and return the windows it emitted; see
    :func:`~delaywatch.streaming.reports.run_report_stream`."""
    run_dir = run_dir or new_run_dir(spark, f"topic-{report}-{int(hours)}h")
    lines = topic_line_stream(spark, tables_dir, bootstrap_servers, max_offsets_per_trigger, topic)
    return run_report_stream(lines, report, hours, run_dir, available_now=available_now)


def stream_borough_delay_daily(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Borough delay averages per closed 24-hour event-time window."""
    return topic_report(spark, tables_dir, "borough", 24, run_dir)


def stream_borough_delay_monthly(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                                 hours: int = 720) -> DataFrame:
    """Borough delay averages per closed 720-hour window (size is an argument)."""
    return topic_report(spark, tables_dir, "borough", hours, run_dir)


def stream_top_reasons_daily(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Top three reasons per slot per closed 24-hour window."""
    return topic_report(spark, tables_dir, "reasons", 24, run_dir)


def stream_top_reasons_weekly(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                              hours: int = 168) -> DataFrame:
    """Top three reasons per slot per closed 168-hour window."""
    return topic_report(spark, tables_dir, "reasons", hours, run_dir)


def stream_top_companies_daily(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Top five companies by score per closed 24-hour window."""
    return topic_report(spark, tables_dir, "companies", 24, run_dir)


def stream_top_companies_weekly(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                                hours: int = 168) -> DataFrame:
    """Top five companies by score per closed 168-hour window."""
    return topic_report(spark, tables_dir, "companies", hours, run_dir)
