"""Continuous decoding of topic records into an append-only ``bus_log`` table."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from delaywatch.operators.decode import BUS_LOG_COLUMNS, decode_bus_log, rejected_lines
from delaywatch.session import new_run_dir
from delaywatch.sources import read_written
from delaywatch.streaming.topic import topic_line_stream

BUS_LOG_SCHEMA = (
    "partition INT, offset BIGINT, ingest_ts TIMESTAMP, occurred_on TIMESTAMP, boro STRING, "
    "delay_min BIGINT, reason STRING, company STRING, slot STRING"
)
QUARANTINE_SCHEMA = "partition INT, offset BIGINT, ingest_ts TIMESTAMP, value STRING, n_fields INT, reject_reason STRING"


@dataclass
class DecodeWriter:
    """``foreachBatch`` sink writing decoded rows to ``bus_log`` and rejected
    records to ``quarantine``, each under ``epoch=<id>`` in overwrite mode, so
    a replayed epoch replaces its own output and nothing is duplicated."""

    output_dir: str

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        lines = batch.persist()
        try:
            decoded = decode_bus_log(lines).select("partition", "offset", "ingest_ts", *BUS_LOG_COLUMNS)
            decoded.write.mode("overwrite").parquet(os.path.join(self.output_dir, "bus_log", f"epoch={epoch_id}"))
            rejects = rejected_lines(lines).select("partition", "offset", "ingest_ts", "value",
                                                   "n_fields", "reject_reason")
            rejects.write.mode("overwrite").parquet(os.path.join(self.output_dir, "quarantine", f"epoch={epoch_id}"))
        finally:
            lines.unpersist()


def start_persist_stream(lines: DataFrame, output_dir: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append every decodable record to ``bus_log`` and every other record to
    ``quarantine`` (with its reason). No watermark: nothing is dropped as
    late; redeliveries and repeats are kept."""
    writer = (
        lines.writeStream.foreachBatch(DecodeWriter(output_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def read_table(spark: SparkSession, output_dir: str, name: str, schema: str) -> DataFrame:
    """Content of ``bus_log`` or ``quarantine`` written so far."""
    return read_written(spark, os.path.join(output_dir, name), f"{schema}, epoch BIGINT").drop("epoch")


def stream_persist_bus_log(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                           bootstrap_servers: str | None = None) -> DataFrame:
    """Decode the topic continuously into ``bus_log``; returns the table after
    all available records are processed."""
    run_dir = run_dir or new_run_dir(spark, "topic-bus-log")
    lines = topic_line_stream(spark, tables_dir, bootstrap_servers)
    query = start_persist_stream(lines, os.path.join(run_dir, "output"), os.path.join(run_dir, "checkpoint"))
    query.awaitTermination()
    return read_table(spark, os.path.join(run_dir, "output"), "bus_log", BUS_LOG_SCHEMA)
