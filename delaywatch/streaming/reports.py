"""Windowed reports on streams of report lines."""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.util import inheritable_thread_target

from delaywatch.operators import ranking, render, windowed
from delaywatch.operators.decode import decode_bus_log
from delaywatch.operators.filters import borough_report_rows, company_report_rows, in_service_hours
from delaywatch.sources import read_written
from delaywatch.streaming.stopping import run_until_stopped

WATERMARK_DELAY = "1 second"
DEFAULT_K = {"borough": None, "reasons": 3, "companies": 5}
# The rows that each report counts.
REPORT_ROWS = {"borough": borough_report_rows, "reasons": in_service_hours, "companies": company_report_rows}
REPORT_NUMBER = {"borough": 1, "reasons": 2, "companies": 3}


def with_event_time(bus_log: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Event time for a stream of ``bus_log`` rows: the watermark trails the
    largest ``occurred_on`` seen so far by ``delay``. It is set on every
    decoded row, before any report filter."""
    return bus_log.withWatermark("occurred_on", delay)


def closed_window_partials(bus_log: DataFrame, report: str, hours: int) -> DataFrame:
    """The per-(window, key) aggregate of ``report`` on a watermarked stream.

    The report's row filter is applied inside the aggregate, never before it,
    so rows it removes still advance the watermark.
    """
    if report == "borough":
        return windowed.borough_delay(bus_log, hours, streaming=True)
    if report == "reasons":
        return windowed.reason_slot_counts(bus_log, hours, streaming=True)
    if report == "companies":
        return windowed.company_severity_counts(bus_log, hours, streaming=True)
    raise ValueError(f"unknown report {report!r}; use borough, reasons or companies")


def finish_windows(rows: DataFrame, report: str, k: int | None = None) -> DataFrame:
    """Rank closed windows exactly as the batch report does."""
    k = k or DEFAULT_K[report]
    if report == "borough":
        return rows
    if report == "reasons":
        return ranking.top_reasons(rows, k)
    return ranking.top_companies(windowed.company_scores(rows), k)


def render_windows(rows: DataFrame, report: str) -> DataFrame:
    """Text lines of finished windows."""
    if report == "borough":
        return render.render_borough_report(rows)
    if report == "reasons":
        return render.render_reason_report(rows)
    return render.render_company_report(rows)


@dataclass
class EpochWriter:
    """``foreachBatch`` sink: ranks the windows closed in a micro-batch and
    writes rows (Parquet) and report lines (text) to ``epoch=<id>`` folders,
    overwriting, so replaying an epoch after a failure leaves no duplicates."""

    report: str
    output_dir: str
    k: int | None = None
    prepare: Callable[[DataFrame], DataFrame] | None = None
    # Whether micro-batches close so few windows that one task finishes them faster than a shuffle.
    small: bool = False

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        # Only finished rows are kept, a few per window, never the aggregates that they are ranked from. They lie in one
        # partition, so neither output shuffles them again, and counting them runs the stateful plan once, and whole.
        closed = batch.coalesce(1) if self.small else batch
        rows = finish_windows(self.prepare(closed) if self.prepare else closed, self.report, self.k)
        rows = (rows if self.small else rows.repartition(1)).persist()
        try:
            if not rows.count():
                return
            lines = render_windows(rows, self.report).sortWithinPartitions("window_start").select("line")
            outputs = [lambda: rows.write.mode("overwrite").parquet(os.path.join(self.output_dir, "rows", f"epoch={epoch_id}")),
                       lambda: lines.write.mode("overwrite").text(os.path.join(self.output_dir, "report", f"epoch={epoch_id}"))]
            session = batch.sparkSession
            inherit = inheritable_thread_target(session)  # the session itself where threads share one JVM thread
            with ThreadPoolExecutor(len(outputs)) as pool:
                for written in [pool.submit(write if inherit is session else inherit(write)) for write in outputs]:
                    written.result()
        finally:
            rows.unpersist()


def start_report_stream(lines: DataFrame, report: str, hours: int, output_dir: str,
                        checkpoint_dir: str, k: int | None = None, available_now: bool = True,
                        flush_closed_windows: bool = True,
                        watermark_delay: str = WATERMARK_DELAY, rows_metric: str | None = None,
                        partitions: int | None = None) -> StreamingQuery:
    """Start a streaming report over a stream of report lines.

    ``lines`` has a ``value`` column (other columns pass through decoding).
    Lines without 21 fields or a valid time are dropped without failing. The
    watermark trails the largest decoded event time by ``watermark_delay``;
    rows whose window had closed when they arrived are ignored. Offsets,
    window state and the output's epochs live under ``checkpoint_dir``.

    ``flush_closed_windows=False`` stops the run after its last data batch
    without the extra batch that emits windows closed by the final watermark,
    so a later run on the same checkpoint continues exactly where this one
    stopped. ``rows_metric`` names an observed metric with the number of rows
    (``n_rows``) that pass the report's filters in each micro-batch.
    ``partitions`` is the number of parts that window state is kept in, by
    default the session's shuffle partitions; every micro-batch reads and
    writes each part, and a checkpoint keeps the number of its first run.
    """
    spark = lines.sparkSession
    bus_log = with_event_time(decode_bus_log(lines.select("value")), watermark_delay)
    if rows_metric:
        bus_log = bus_log.observe(rows_metric, F.count_if(REPORT_ROWS[report]()).alias("n_rows"))
    partials = closed_window_partials(bus_log, report, hours)
    writer = (
        partials.writeStream.outputMode("append")
        .foreachBatch(EpochWriter(report, output_dir, k, small=partitions is not None))
        .option("checkpointLocation", checkpoint_dir)
        .queryName(f"{report}_{int(hours)}h_{os.path.basename(output_dir.rstrip('/'))}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    # A query keeps the settings that it starts with.
    settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "true" if flush_closed_windows else "false"}
    if partitions:
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    previous = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


# Columns of each report's rows.
REPORT_SCHEMAS = {
    "borough": "window_start TIMESTAMP, boro STRING, avg_delay DOUBLE",
    "reasons": "window_start TIMESTAMP, slot STRING, rank INT, reason STRING, n_events BIGINT",
    "companies": "window_start TIMESTAMP, rank INT, company STRING, score DOUBLE",
}


def read_report_output(spark: SparkSession, output_dir: str, report: str) -> DataFrame:
    """Every row the stream has emitted so far, all epochs together."""
    return read_written(spark, os.path.join(output_dir, "rows"), f"{REPORT_SCHEMAS[report]}, epoch BIGINT").drop("epoch")


def read_report_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every report line the stream has written so far."""
    return spark.read.text(os.path.join(output_dir, "report")).select(F.col("value").alias("line"))


def run_report_stream(lines: DataFrame, report: str, hours: int, run_dir: str,
                      k: int | None = None, flush_closed_windows: bool = True,
                      available_now: bool = True, partitions: int | None = None) -> DataFrame:
    """Run a report stream over everything available now and return its rows.

    ``run_dir`` holds ``checkpoint`` and ``output``; running again on the same
    folder resumes from the checkpoint. Without ``available_now`` the stream
    goes on taking new input until a stop is requested for its run folder.
    """
    query = start_report_stream(lines, report, hours, os.path.join(run_dir, "output"),
                                os.path.join(run_dir, "checkpoint"), k=k,
                                available_now=available_now, flush_closed_windows=flush_closed_windows,
                                partitions=partitions)
    if available_now:
        query.awaitTermination()
    else:
        run_until_stopped(query, run_dir)
    return read_report_output(lines.sparkSession, os.path.join(run_dir, "output"), report)
