"""Live wall-clock latency of a streaming report, measured while it runs.

A record of the live topic arrives at its own timestamp, one of a replayed
archive with the micro-batch that reads it. When a window closes, the
micro-batch that emits it writes it and then reads the wall clock; the latency
is that time minus the last arrival of a row counted in the window.
"""

from __future__ import annotations

import datetime
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaywatch.functions import tumbling_window
from delaywatch.operators.decode import decode_bus_log
from delaywatch.session import new_run_dir
from delaywatch.sources import read_written
from delaywatch.streaming.reports import REPORT_ROWS, WATERMARK_DELAY
from delaywatch.streaming.topic import topic_line_stream

LATENCY_SCHEMA = ("window_start TIMESTAMP, n_rows BIGINT, last_arrival TIMESTAMP, "
                  "emitted_at TIMESTAMP, latency_ms BIGINT")


@dataclass
class LatencyWriter:
    """Writes closed windows to ``windows``, then their latency to ``latency``."""

    output_dir: str

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        windows = os.path.join(self.output_dir, "windows", f"epoch={epoch_id}")
        batch.write.mode("overwrite").parquet(windows)
        emitted_at = datetime.datetime.now(datetime.timezone.utc)
        rows = batch.sparkSession.read.schema(batch.schema).parquet(windows).select(
            "window_start", "n_rows", "last_arrival",
            F.lit(emitted_at).cast("timestamp").alias("emitted_at"),
        ).withColumn("latency_ms", F.unix_millis("emitted_at") - F.unix_millis("last_arrival"))
        rows.write.mode("overwrite").parquet(os.path.join(self.output_dir, "latency", f"epoch={epoch_id}"))


def window_arrivals(lines: DataFrame, hours: int, report: str = "borough", live: bool = False) -> DataFrame:
    """Per closed window of ``report``: rows and their last arrival, which is
    ``ingest_ts`` on a ``live`` topic."""
    stamped = lines.select("value", (F.col("ingest_ts") if live else F.current_timestamp()).alias("arrived_at"))
    bus_log = decode_bus_log(stamped).withWatermark("occurred_on", WATERMARK_DELAY)
    keep = REPORT_ROWS[report]()
    per_window = bus_log.groupBy(tumbling_window("occurred_on", hours).alias("window")).agg(
        F.count_if(keep).alias("n_rows"),
        F.max(F.when(keep, F.col("arrived_at"))).alias("last_arrival"),
    )
    return per_window.where(F.col("n_rows") > 0).select(
        F.col("window.start").alias("window_start"), "n_rows", "last_arrival")


def live_window_latency(spark: SparkSession, tables_dir: str, hours: int = 24, run_dir: str | None = None,
                        bootstrap_servers: str | None = None, report: str = "borough") -> DataFrame:
    """Run the windows of ``report`` (borough, reasons or companies) over the
    topic and return, per emitted window, its wall-clock emission latency in
    milliseconds."""
    run_dir = run_dir or new_run_dir(spark, "topic-live-latency")
    out = os.path.join(run_dir, "output")
    query = (
        window_arrivals(topic_line_stream(spark, tables_dir, bootstrap_servers), hours, report, live=bool(bootstrap_servers))
        .writeStream.outputMode("append").foreachBatch(LatencyWriter(out))
        .option("checkpointLocation", os.path.join(run_dir, "checkpoint"))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return read_written(spark, os.path.join(out, "latency"), f"{LATENCY_SCHEMA}, epoch BIGINT").drop("epoch")


def live_ranking_latency(spark: SparkSession, tables_dir: str, hours: int = 24, run_dir: str | None = None,
                         bootstrap_servers: str | None = None) -> DataFrame:
    """:func:`live_window_latency` of the top-reasons and the top-companies report, with the name of the ``report``."""
    run_dir = run_dir or new_run_dir(spark, "topic-ranking-latency")
    each = [live_window_latency(spark, tables_dir, hours, os.path.join(run_dir, report), bootstrap_servers, report)
            .select(F.lit(report).alias("report"), "*") for report in ("reasons", "companies")]
    return each[0].unionByName(each[1])
