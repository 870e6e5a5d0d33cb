"""Reports written once and returned as written."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from delaywatch.operators.render import write_report
from delaywatch.session import new_run_dir


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting, and return the written table."""
    rows.write.mode("overwrite").parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def output_folder(rows: DataFrame, output_dir: str | None) -> str:
    """``output_dir``, or a fresh folder below the shared checkpoint folder."""
    return (output_dir or new_run_dir(rows.sparkSession, "reports")).rstrip("/")


def publish(rows: DataFrame, to_lines: Callable[[DataFrame], DataFrame], file_name: str, output_dir: str | None = None) -> DataFrame:
    """Compute a report once: its rows go to ``rows/<file_name>``, the text lines made from them to ``<file_name>``.

    Returns the written rows, so that using them computes nothing again.
    """
    folder = output_folder(rows, output_dir)
    written = write_table(rows, f"{folder}/rows/{file_name}")
    write_report(to_lines(written), f"{folder}/{file_name}")
    return written


def publish_lines(lines: DataFrame, file_name: str, output_dir: str | None = None) -> DataFrame:
    """:func:`publish` for rows that are text lines already (``window_start``, ``line``)."""
    return publish(lines, lambda written: written, file_name, output_dir)
