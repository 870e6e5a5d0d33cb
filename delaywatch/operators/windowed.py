"""Keyed aggregates over epoch-aligned tumbling windows.

Each aggregate is one hash aggregation on (window, key): Spark combines rows
map-side before the shuffle, so a borough, reason or company that holds a large
share of all rows costs no more than any other key.

The report's row filter is applied inside the aggregate, never before it.
In batch jobs, whose input is every decoded line (see
``decode.decode_lines``), this keeps the optimizer from copying the cleaning
expressions into a pushed-down filter, so each runs once per line. On
streams, rows the filter removes still advance the event-time watermark, as
the report semantics require. Batch windows are computed arithmetically;
streams use ``window()``, whose end the watermark closes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaywatch.functions import tumbling_window, window_start_of
from delaywatch.operators.decode import DECODED
from delaywatch.operators.filters import (
    borough_report_rows,
    company_report_rows,
    in_service_hours,
)

MECHANICAL = "Mechanical Problem"
TRAFFIC = "Heavy Traffic"
# Score weights in tenths: 0.5 mechanical, 0.3 traffic, 0.2 other.
SCORE_TENTHS = {"mechanical": 5, "traffic": 3, "other": 2}
# A delay strictly above this many minutes counts twice.
HEAVY_DELAY_MIN = 30


def _decoded(rows: DataFrame) -> Column:
    """Rows of :func:`decode_lines` carry a ``_decoded`` flag; ``bus_log``
    rows are all decoded."""
    return F.col(DECODED) if DECODED in rows.columns else F.lit(True)


def _window(hours: int, streaming: bool) -> Column:
    if streaming:
        return tumbling_window("occurred_on", hours).alias("window")
    return window_start_of("occurred_on", hours).alias("window_start")


def _start(rows: DataFrame) -> Column:
    return F.col("window.start").alias("window_start") if "window" in rows.columns else F.col("window_start")


def borough_sums(rows: DataFrame) -> list[Column]:
    """Aggregates ``delay_sum`` and ``n_rows`` over the rows of the borough report."""
    gate = _decoded(rows) & borough_report_rows()
    return [F.sum(F.when(gate, F.col("delay_min"))).alias("delay_sum"), F.count_if(gate).alias("n_rows")]


def borough_delay_sums(rows: DataFrame, hours: int = 24, streaming: bool = False, also_by: Sequence[str] = ()) -> DataFrame:
    """Per window and borough (and ``also_by``): ``delay_sum`` and ``n_rows`` of report rows."""
    return rows.groupBy(*also_by, _window(hours, streaming), "boro").agg(*borough_sums(rows))


def borough_averages(sums: DataFrame) -> DataFrame:
    """``window_start, boro, avg_delay`` from :func:`borough_delay_sums`."""
    return sums.where(F.col("n_rows") > 0).select(
        _start(sums), "boro", (F.col("delay_sum") / F.col("n_rows")).alias("avg_delay"),
    )


def borough_delay(rows: DataFrame, hours: int = 24, streaming: bool = False) -> DataFrame:
    """Mean delay per borough in each ``hours``-hour window.

    Keeps rows with a valid delay (0 included), a borough that is not exactly
    '' and a time in service hours; repeated lines count each time.
    """
    return borough_averages(borough_delay_sums(rows, hours, streaming))


def reason_sums(rows: DataFrame) -> list[Column]:
    """Aggregates ``am_count`` and ``pm_count`` over the rows in service hours."""
    gate = _decoded(rows) & in_service_hours()
    return [F.count_if(gate & (F.col("slot") == slot)).alias(f"{slot.lower()}_count") for slot in ("AM", "PM")]


def counted_reasons(sums: DataFrame) -> DataFrame:
    """``window_start, reason, am_count, pm_count`` of reasons with a row that counts."""
    return sums.where(F.col("am_count") + F.col("pm_count") > 0).select(_start(sums), "reason", "am_count", "pm_count")


def reason_slot_counts(rows: DataFrame, hours: int = 24, streaming: bool = False) -> DataFrame:
    """``window_start, reason, am_count, pm_count`` in one pass.

    Every reason with at least one service-hour row in the window gets a row,
    so a reason seen only in the morning still has ``pm_count = 0``. Invalid
    delays count.
    """
    return counted_reasons(rows.groupBy(_window(hours, streaming), "reason").agg(*reason_sums(rows)))


def company_sums(rows: DataFrame) -> list[Column]:
    """Aggregates ``n_mechanical``, ``n_traffic`` and ``n_other``, weighted, and ``_n``, all rows of the company report."""
    gate = _decoded(rows) & company_report_rows()
    weight = F.when(F.col("delay_min") > HEAVY_DELAY_MIN, F.lit(2)).otherwise(F.lit(1)).cast("bigint")
    reason = F.col("reason")

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(gate & cond, weight).otherwise(F.lit(0).cast("bigint")))

    return [
        weighted(reason == MECHANICAL).alias("n_mechanical"),
        weighted(reason == TRAFFIC).alias("n_traffic"),
        weighted((reason != MECHANICAL) & (reason != TRAFFIC)).alias("n_other"),
        F.count_if(gate).alias("_n"),
    ]


def counted_companies(sums: DataFrame) -> DataFrame:
    """``window_start, company, n_mechanical, n_traffic, n_other`` of companies with a row that counts."""
    return sums.where(F.col("_n") > 0).select(_start(sums), "company", "n_mechanical", "n_traffic", "n_other")


def company_severity_counts(rows: DataFrame, hours: int = 24, streaming: bool = False) -> DataFrame:
    """Weighted mechanical, traffic and other counts per window and company.

    A row weighs 2 when its delay is over 30 minutes, else 1. Reasons match
    exactly; every other reason, '' and case variants included, is "other".
    """
    return counted_companies(rows.groupBy(_window(hours, streaming), "company").agg(*company_sums(rows)))


def company_scores(counts: DataFrame) -> DataFrame:
    """``score = 0.5 * mechanical + 0.3 * traffic + 0.2 * other``.

    Computed in integer tenths and divided once, so scores are the nearest
    doubles to exact multiples of 0.1 (0.9, never 0.8999999999999999).
    """
    tenths = (
        F.col("n_mechanical") * SCORE_TENTHS["mechanical"]
        + F.col("n_traffic") * SCORE_TENTHS["traffic"]
        + F.col("n_other") * SCORE_TENTHS["other"]
    )
    return counts.select("window_start", "company", (tenths / F.lit(10.0)).alias("score"))
