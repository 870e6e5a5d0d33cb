"""Most frequent delay reasons per morning and afternoon slot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delaywatch.operators import ranking, render, windowed
from delaywatch.plans.cleaning import with_bus_log
from delaywatch.plans.inputs import report_rows
from delaywatch.plans.output import publish, publish_lines


def reason_slot_counts(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """AM and PM counts per reason and window, for every reason of the window."""
    return windowed.reason_slot_counts(report_rows(spark, tables_dir), hours)


def reason_slot_counts_sql(hours: int) -> str:
    """DuckDB: AM and PM counts per reason and ``hours``-hour window."""
    return with_bus_log(
        f"SELECT time_bucket(INTERVAL '{int(hours)} hours', occurred_on, TIMESTAMP '1970-01-01') AS window_start, "
        "reason, count(*) FILTER (WHERE slot = 'AM') AS am_count, count(*) FILTER (WHERE slot = 'PM') AS pm_count "
        "FROM bus_log WHERE slot IS NOT NULL GROUP BY 1, 2"
    )


REASON_SLOT_COUNTS_SQL = reason_slot_counts_sql(24)


def top_reasons(spark: SparkSession, tables_dir: str, hours: int = 24, k: int = 3) -> DataFrame:
    """``window_start, slot, rank, reason, n_events``: top ``k`` reasons per
    slot; every reason of a window enters both rankings, zero counts included."""
    return ranking.top_reasons(reason_slot_counts(spark, tables_dir, hours), k)


def top_reasons_report(spark: SparkSession, tables_dir: str, hours: int = 24, k: int = 3,
                       output_dir: str | None = None) -> DataFrame:
    """Write :func:`top_reasons` as the report ``outputquery2_<hours>.out`` and return the written rows."""
    return publish(top_reasons(spark, tables_dir, hours, k), render.render_reason_report, render.report_file_name(2, hours), output_dir)


def top_reasons_daily(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Top three reasons per slot in each 24-hour window."""
    return top_reasons_report(spark, tables_dir, 24, output_dir=output_dir)


def top_reasons_weekly(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Top three reasons per slot in each 168-hour window."""
    return top_reasons_report(spark, tables_dir, 168, output_dir=output_dir)


def top_reasons_sql(hours: int, k: int = 3) -> str:
    """DuckDB: top ``k`` reasons per slot and ``hours``-hour window."""
    counts = reason_slot_counts_sql(hours)
    return (
        f"WITH c AS ({counts}),\n"
        "l AS (SELECT window_start, 'AM' AS slot, reason, am_count AS n_events FROM c "
        "UNION ALL SELECT window_start, 'PM', reason, pm_count FROM c),\n"
        "r AS (SELECT *, row_number() OVER (PARTITION BY window_start, slot "
        "ORDER BY n_events DESC, reason ASC) AS rank FROM l)\n"
        f"SELECT window_start, slot, rank::INTEGER AS rank, reason, n_events FROM r WHERE rank <= {int(k)}"
    )


TOP_REASONS_DAILY_SQL = top_reasons_sql(24)
TOP_REASONS_WEEKLY_SQL = top_reasons_sql(168)


def render_reason_report(spark: SparkSession, tables_dir: str, hours: int = 24,
                         output_dir: str | None = None) -> DataFrame:
    """The daily top-reasons report as text lines, one per window."""
    lines = render.render_reason_report(top_reasons(spark, tables_dir, hours))
    return publish_lines(lines, render.report_file_name(2, hours), output_dir)


RENDER_REASON_REPORT_SQL = (
    f"WITH t AS ({TOP_REASONS_DAILY_SQL})\n"
    "SELECT window_start, strftime(window_start, '%Y-%m-%dT%H:%M') || ',  AM: ' || "
    "string_agg(reason, ', ' ORDER BY rank) FILTER (WHERE slot = 'AM') || '; PM: ' || "
    "string_agg(reason, ', ' ORDER BY rank) FILTER (WHERE slot = 'PM') AS line FROM t GROUP BY window_start"
)
