"""Text rendering of report windows and the text sink.

Lines start with the window start in UTC as ``yyyy-MM-ddTHH:mm``. Numbers use
Spark's double-to-string form: the shortest decimal that reads back, with at
least one fractional digit, and ``d.dddE7`` style from 10^7 on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTE_FORMAT = "yyyy-MM-dd'T'HH:mm"


def minute_label(ts: Column | str) -> Column:
    """Window start as ``yyyy-MM-ddTHH:mm``; the session time zone must be UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, MINUTE_FORMAT)


def _pairs(items: Column, key: str, value: str) -> Column:
    return F.array_join(
        F.transform(items, lambda x: F.concat(F.lit(", "), x[key], F.lit(", "), x[value].cast("string"))),
        "",
    )


def render_borough_report(averages: DataFrame) -> DataFrame:
    """``start, boro, avg, boro, avg, ...`` with boroughs in code-point order."""
    per_window = averages.groupBy("window_start").agg(
        F.array_sort(F.collect_list(F.struct("boro", "avg_delay"))).alias("_items"))
    return per_window.select(
        "window_start",
        F.concat(minute_label("window_start"), _pairs(F.col("_items"), "boro", "avg_delay")).alias("line"),
    )


def render_company_report(top: DataFrame) -> DataFrame:
    """``start, company, score, ...`` in rank order."""
    per_window = top.groupBy("window_start").agg(
        F.array_sort(F.collect_list(F.struct("rank", "company", "score"))).alias("_items"))
    return per_window.select(
        "window_start",
        F.concat(minute_label("window_start"), _pairs(F.col("_items"), "company", "score")).alias("line"),
    )


def _reason_lists(top: DataFrame, extra: list[str] | None = None) -> DataFrame:
    extra = extra or []
    return top.groupBy("window_start", *extra).agg(
        F.array_sort(F.collect_list(F.when(F.col("slot") == "AM", F.struct("rank", "reason")))).alias("_am"),
        F.array_sort(F.collect_list(F.when(F.col("slot") == "PM", F.struct("rank", "reason")))).alias("_pm"),
    )


def _joined(items: Column) -> Column:
    return F.array_join(F.transform(items, lambda x: x["reason"]), ", ")


def _reason_text(am: Column, pm: Column) -> Column:
    return F.concat(F.lit(",  AM: "), _joined(am), F.lit("; PM: "), _joined(pm))


def render_reason_report(top: DataFrame) -> DataFrame:
    """``start,  AM: r1, r2, r3; PM: r1, r2, r3``; counts are not printed."""
    lists = _reason_lists(top)
    return lists.select(
        "window_start",
        F.concat(minute_label("window_start"), _reason_text(F.col("_am"), F.col("_pm"))).alias("line"),
    )


def render_latency_report(latency: DataFrame, separator: str = "; ") -> DataFrame:
    """``start; latency_ms`` (borough report); the company report's latency
    lines use ``separator=";"``."""
    return latency.select(
        "window_start",
        F.concat(minute_label("window_start"), F.lit(separator), F.col("latency_ms").cast("string")).alias("line"),
    )


def render_reason_latency_report(top_with_latency: DataFrame) -> DataFrame:
    """``start;latency_ms,  AM: r1, r2, r3; PM: r1, r2, r3``."""
    lists = _reason_lists(top_with_latency, ["latency_ms"])
    return lists.select(
        "window_start",
        F.concat(minute_label("window_start"), F.lit(";"), F.col("latency_ms").cast("string"),
                 _reason_text(F.col("_am"), F.col("_pm"))).alias("line"),
    )


def write_report(lines: DataFrame, path: str) -> None:
    """Write ``line`` ordered by ``window_start`` as one text file, overwriting.

    A report has one line per window, so one output task is enough.
    """
    (lines.repartition(1).sortWithinPartitions("window_start").select("line")
     .write.mode("overwrite").text(path))


def report_file_name(query: int, hours: int) -> str:
    """File name of a report, by query number and window size."""
    return f"outputquery{int(query)}_{int(hours)}.out"
