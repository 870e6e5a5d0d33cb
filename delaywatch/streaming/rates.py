"""How many rows a running report takes in, kept as a table while it runs."""

from __future__ import annotations

import datetime
import os
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from delaywatch.operators.metrics import running_total
from delaywatch.session import new_run_dir
from delaywatch.sources import read_written
from delaywatch.streaming.reports import start_report_stream
from delaywatch.streaming.stopping import run_until_stopped
from delaywatch.streaming.topic import topic_line_stream

RATE_SCHEMA = "started_at TIMESTAMP, seconds DOUBLE, n_rows BIGINT"


class RateWriter(StreamingQueryListener):
    """Writes what a stream observes of each micro-batch to ``batch=<id>`` in a folder, overwriting.

    It listens to the stream that observes ``metric`` and leaves others alone.
    """

    def __init__(self, spark: SparkSession, metric: str, folder: str):
        self.spark, self.metric, self.folder = spark, metric, folder
        self.ended: set[str] = set()
        self.change = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        observed = progress.observedMetrics.get(self.metric)
        if observed is None or not progress.numInputRows:
            return
        started = datetime.datetime.fromisoformat(progress.timestamp)
        row = (started, max(progress.batchDuration, 1) / 1000, observed["n_rows"])
        self.spark.createDataFrame([row], RATE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(self.folder, f"batch={progress.batchId}"))

    def onQueryTerminated(self, event) -> None:
        with self.change:
            self.ended.add(str(event.runId))
            self.change.notify_all()

    def wait_for(self, run_id: str, timeout_s: float = 60) -> None:
        """Wait until all progress of a run that has ended is written."""
        with self.change:
            self.change.wait_for(lambda: run_id in self.ended, timeout_s)


def read_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch so far: ``started_at``, ``n_rows``, ``rows_per_s`` and ``total_rows`` since the start of the stream."""
    rates = read_written(spark, folder, f"{RATE_SCHEMA}, batch BIGINT").withColumn("_ms", F.unix_millis("started_at"))
    return running_total(rates, "_ms", "n_rows", "total_rows").select(
        "batch", "started_at", "n_rows", (F.col("n_rows") / F.col("seconds")).alias("rows_per_s"), "total_rows")


def live_input_rate(spark: SparkSession, tables_dir: str | None, report: str = "borough", hours: int = 24, run_dir: str | None = None,
                    bootstrap_servers: str | None = None, until_stopped: bool = False) -> DataFrame:
    """Run ``report`` over the topic and keep a table of the rows that pass its filters, per second and in total.

    The table lies in ``rates`` of the run folder and can be read with
    :func:`read_rates` while the stream runs; a later run on the same folder
    adds to it.
    """
    run_dir = run_dir or new_run_dir(spark, f"rates-{report}-{hours}h")
    metric, rates = f"report_rows_{uuid.uuid4().hex[:8]}", os.path.join(run_dir, "rates")
    listener = RateWriter(spark, metric, rates)
    spark.streams.addListener(listener)
    try:
        stream = start_report_stream(topic_line_stream(spark, tables_dir, bootstrap_servers), report, hours, os.path.join(run_dir, "output"),
                                     os.path.join(run_dir, "checkpoint"), available_now=not until_stopped, rows_metric=metric)
        if until_stopped:
            run_until_stopped(stream, run_dir)
        else:
            stream.awaitTermination()
        listener.wait_for(str(stream.runId))
    finally:
        spark.streams.removeListener(listener)
    return read_rates(spark, rates)
