"""One report, chosen by number and window size, kept up to date from a topic."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from delaywatch.plans.select import supported_pair
from delaywatch.session import new_run_dir
from delaywatch.sources.topic import TOPIC
from delaywatch.streaming.reports import REPORT_NUMBER, read_report_output, start_report_stream
from delaywatch.streaming.stopping import run_until_stopped, stop_between_batches
from delaywatch.streaming.topic import topic_line_stream

REPORTS = {number: report for report, number in REPORT_NUMBER.items()}


def run_selected_stream(spark: SparkSession, tables_dir: str | None, query: int = 1, hours: int = 24, topic: str = TOPIC,
                        run_dir: str | None = None, bootstrap_servers: str | None = None,
                        max_offsets_per_trigger: int | None = None, until_stopped: bool = False) -> DataFrame:
    """Keep emitting report ``query`` at window size ``hours`` from ``topic`` and return all that was emitted.

    The stream takes new records as they come. It is stopped once it has read
    all there are, or, with ``until_stopped``, only when
    :func:`~delaywatch.streaming.stopping.request_stop` is called for its run
    folder. Each closed window is written once. A later run on the same
    ``run_dir`` goes on where this one left off, wherever it was stopped.

    Records of other topics are ignored. Unsupported pairs raise
    :class:`~delaywatch.plans.select.UnsupportedReport` before anything is
    read or written.
    """
    number, hours = supported_pair(query, hours)
    report = REPORTS[number]
    run_dir = run_dir or new_run_dir(spark, f"selected-{report}-{hours}h")
    lines = topic_line_stream(spark, tables_dir, bootstrap_servers, max_offsets_per_trigger, topic)
    stream = start_report_stream(lines, report, hours, os.path.join(run_dir, "output"), os.path.join(run_dir, "checkpoint"),
                                 available_now=False)
    if until_stopped:
        run_until_stopped(stream, run_dir)
    else:
        try:
            stream.processAllAvailable()
        finally:
            stop_between_batches(stream)
    return read_report_output(spark, os.path.join(run_dir, "output"), report)
