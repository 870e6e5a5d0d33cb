"""Inputs shared by the jobs, read with only the columns each job needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaywatch.operators.decode import decode_bus_log, decode_lines
from delaywatch.session import use_utc
from delaywatch.sources import load_table, topic_lines


def report_lines(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The ``report_lines`` table, pruned to ``columns`` (all if none)."""
    use_utc(spark)
    df = load_table(spark, tables_dir, "report_lines")
    return df.select(*columns) if columns else df


def bus_log(spark: SparkSession, tables_dir: str, *keep: str) -> DataFrame:
    """``bus_log`` rows decoded from the drop-file lines, keyed by ``line_id``."""
    return decode_bus_log(report_lines(spark, tables_dir, "line_id", *keep, "value"))


def report_rows(spark: SparkSession, tables_dir: str, *keep: str) -> DataFrame:
    """Every drop-file line decoded in place with its ``_decoded`` flag, the
    input of the windowed reports (they apply the flag inside the aggregate)."""
    return decode_lines(report_lines(spark, tables_dir, *keep, "value"))


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archived topic ``report_messages`` (Kafka source columns)."""
    use_utc(spark)
    return load_table(spark, tables_dir, "report_messages")


def topic_bus_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``bus_log`` rows of the topic with ``partition``, ``offset`` and
    ``ingest_ts`` (the record timestamp)."""
    return decode_bus_log(topic_lines(topic_records(spark, tables_dir)))


def emit_times(spark: SparkSession, tables_dir: str, query_name: str, hours: int) -> DataFrame:
    """Earliest emission time per window of one report and window size.

    A window emitted again after a restart keeps its first emission.
    """
    use_utc(spark)
    clock = load_table(spark, tables_dir, "emit_clock")
    return (
        clock.where((F.col("query_name") == query_name) & (F.col("window_hours") == int(hours)))
        .groupBy("window_start")
        .agg(F.min("emitted_at").alias("emit_ts"))
    )
