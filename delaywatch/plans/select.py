"""Run one report chosen by query number and window size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delaywatch.plans.borough import borough_delay_report
from delaywatch.plans.companies import top_companies_report
from delaywatch.plans.reasons import top_reasons_report

# Supported (query, window hours) pairs: 1 = borough delay, 2 = top reasons,
# 3 = top companies.
ALLOWED = ((1, 24), (1, 168), (1, 720), (2, 24), (2, 168), (3, 24), (3, 168))

_REPORTS = {1: borough_delay_report, 2: top_reasons_report, 3: top_companies_report}


class UnsupportedReport(ValueError):
    """A (query, window size) pair outside :data:`ALLOWED`."""


def supported_pair(query: int, hours: int) -> tuple[int, int]:
    """``query`` and ``hours`` as numbers; raises :class:`UnsupportedReport`, naming the allowed pairs, if no report has them."""
    try:
        pair = (int(query), int(hours))
    except (TypeError, ValueError):
        pair = None
    if pair not in ALLOWED:
        allowed = ", ".join(f"({q}, {h})" for q, h in ALLOWED)
        raise UnsupportedReport(f"unsupported report (query, hours) = ({query}, {hours}); allowed: {allowed}")
    return pair


def run_selected_report(spark: SparkSession, tables_dir: str, query: int = 1, hours: int = 24,
                        output_dir: str | None = None) -> DataFrame:
    """Rows of report ``query`` at window size ``hours``.

    Unsupported pairs raise :class:`UnsupportedReport` naming the allowed
    pairs, before anything is read or written. The rendered report goes to
    ``outputquery<query>_<hours>.out`` in ``output_dir``, or in a fresh folder.
    """
    q, h = supported_pair(query, hours)
    return _REPORTS[q](spark, tables_dir, h, output_dir=output_dir)
