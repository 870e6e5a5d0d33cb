"""Average delay per borough over tumbling windows (daily, weekly, 30-day)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaywatch.operators import ranking, render, windowed
from delaywatch.operators.filters import borough_report_rows
from delaywatch.functions import window_start_of
from delaywatch.operators.decode import DECODED
from delaywatch.plans.cleaning import with_bus_log
from delaywatch.plans.inputs import report_rows
from delaywatch.plans.output import publish, publish_lines

WINDOW_SIZES = (24, 168, 720)


def borough_delays(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """``window_start, boro, avg_delay`` per ``hours``-hour window, not yet computed."""
    return windowed.borough_delay(report_rows(spark, tables_dir), hours)


def borough_delay_report(spark: SparkSession, tables_dir: str, hours: int = 24,
                         output_dir: str | None = None) -> DataFrame:
    """Write :func:`borough_delays` as a report, one line per window.

    The report is ``outputquery1_<hours>.out`` in ``output_dir``, overwritten;
    without one, in a fresh folder of the run. Returns the written rows.
    """
    return publish(borough_delays(spark, tables_dir, hours), render.render_borough_report, render.report_file_name(1, hours), output_dir)


def borough_delay_daily(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Average delay per borough in each 24-hour window."""
    return borough_delay_report(spark, tables_dir, 24, output_dir)


def borough_delay_weekly(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Average delay per borough in each 168-hour window (Thursday to Wednesday)."""
    return borough_delay_report(spark, tables_dir, 168, output_dir)


def borough_delay_monthly(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Average delay per borough in each 720-hour (fixed 30-day) window."""
    return borough_delay_report(spark, tables_dir, 720, output_dir)


def borough_delay_sql(hours: int) -> str:
    """DuckDB: average delay per borough over ``hours``-hour windows."""
    return with_bus_log(
        f"SELECT time_bucket(INTERVAL '{int(hours)} hours', occurred_on, TIMESTAMP '1970-01-01') AS window_start, "
        "boro, avg(delay_min) AS avg_delay FROM bus_log "
        "WHERE delay_min IS NOT NULL AND boro <> '' AND slot IS NOT NULL GROUP BY 1, 2"
    )


BOROUGH_DELAY_DAILY_SQL = borough_delay_sql(24)
BOROUGH_DELAY_WEEKLY_SQL = borough_delay_sql(168)
BOROUGH_DELAY_MONTHLY_SQL = borough_delay_sql(720)


def borough_delay_all_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borough averages for 24, 168 and 720-hour windows in one pass.

    Lines are summed up by day and borough once. Every longer window is made
    of whole days, so the daily sums are added up for each size.
    """
    days = windowed.borough_delay_sums(report_rows(spark, tables_dir), 24).where(F.col("n_rows") > 0)
    sized = days.withColumn("window_hours", F.explode(F.array(*[F.lit(h) for h in WINDOW_SIZES])))
    ms = F.unix_millis("window_start")
    size_ms = F.col("window_hours").cast("bigint") * F.lit(3_600_000)
    return (
        sized.groupBy("window_hours", F.timestamp_millis(ms - F.pmod(ms, size_ms)).alias("window_start"), "boro")
        .agg((F.sum("delay_sum") / F.sum("n_rows")).alias("avg_delay"))
        .select("window_hours", "window_start", "boro", "avg_delay")
    )


BOROUGH_DELAY_ALL_SIZES_SQL = with_bus_log(
    "SELECT h::INTEGER AS window_hours, time_bucket(to_hours(h), occurred_on, TIMESTAMP '1970-01-01') AS window_start, "
    "boro, avg(delay_min) AS avg_delay FROM bus_log, (VALUES (24), (168), (720)) v(h) "
    "WHERE delay_min IS NOT NULL AND boro <> '' AND slot IS NOT NULL GROUP BY 1, 2, 3"
)


def window_result_lists(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """One row per window with all (boro, avg_delay) results, sorted by boro."""
    return ranking.window_result_lists(borough_delays(spark, tables_dir, hours))


def borough_rank_by_average(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """Every borough of each window ranked by average delay, highest first."""
    return ranking.rank_by_average(borough_delays(spark, tables_dir, hours))


BOROUGH_RANK_BY_AVERAGE_SQL = (
    f"WITH d AS ({BOROUGH_DELAY_DAILY_SQL})\n"
    "SELECT window_start, (row_number() OVER (PARTITION BY window_start "
    "ORDER BY avg_delay DESC, boro ASC))::INTEGER AS rank, boro, avg_delay FROM d"
)


def render_borough_report(spark: SparkSession, tables_dir: str, hours: int = 24,
                          output_dir: str | None = None) -> DataFrame:
    """The daily borough report as text lines, one per window."""
    lines = render.render_borough_report(borough_delays(spark, tables_dir, hours))
    return publish_lines(lines, render.report_file_name(1, hours), output_dir)


def java_double_text_sql(x: str) -> str:
    """DuckDB expression printing double ``x`` as Spark does: the shortest
    digits that read back, at least one fractional digit, and ``d.dddE<n>``
    from 10^7 up and below 10^-3."""
    s = f"({x})::VARCHAR"
    plain_int = f"regexp_replace(split_part({s}, '.', 1), '-', '')"
    plain_frac = f"split_part({s}, '.', 2)"
    sign = f"CASE WHEN ({x}) < 0 THEN '-' ELSE '' END"
    big_digits = f"rtrim({plain_int} || {plain_frac}, '0')"
    small_digits = f"ltrim({plain_frac}, '0')"
    small_exp = f"-(length({plain_frac}) - length(ltrim({plain_frac}, '0')) + 1)"

    def sci(digits: str, exp: str) -> str:
        return (f"{sign} || left({digits}, 1) || '.' || coalesce(nullif(substr({digits}, 2), ''), '0') "
                f"|| 'E' || ({exp})::VARCHAR")

    return (
        f"CASE WHEN contains({s}, 'e') THEN "
        f"(CASE WHEN contains(split_part({s}, 'e', 1), '.') THEN split_part({s}, 'e', 1) "
        f"ELSE split_part({s}, 'e', 1) || '.0' END) || 'E' || split_part({s}, 'e', 2)::INTEGER::VARCHAR "
        f"WHEN abs({x}) >= 1e7 THEN {sci(big_digits, f'length({plain_int}) - 1')} "
        f"WHEN ({x}) <> 0 AND abs({x}) < 1e-3 THEN {sci(small_digits, small_exp)} "
        f"WHEN contains({s}, '.') THEN {s} ELSE {s} || '.0' END"
    )


# DuckDB: the daily borough report lines, boroughs in code-point order.
RENDER_BOROUGH_REPORT_SQL = (
    f"WITH d AS ({BOROUGH_DELAY_DAILY_SQL})\n"
    "SELECT window_start, strftime(window_start, '%Y-%m-%dT%H:%M') || "
    f"string_agg(', ' || boro || ', ' || {java_double_text_sql('avg_delay')}, '' ORDER BY boro) AS line "
    "FROM d GROUP BY window_start"
)


def approx_delay_quantiles(spark: SparkSession, tables_dir: str, hours: int = 168,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile delay per borough and window, beside the exact average.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    cost does not grow with the size of a busy borough; the rank error is at
    most ``n_rows / accuracy`` and small groups are exact.
    """
    rows = report_rows(spark, tables_dir)
    gate = F.col(DECODED) & borough_report_rows()
    kept_delay = F.when(gate, F.col("delay_min"))
    q = F.percentile_approx(kept_delay, F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (
        rows.groupBy(window_start_of("occurred_on", hours).alias("window_start"), "boro")
        .agg(*windowed.borough_sums(rows), q.alias("_q"))
        .where(F.col("n_rows") > 0)
        .select("window_start", "boro", "n_rows", (F.col("delay_sum") / F.col("n_rows")).alias("avg_delay"),
                F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"))
    )
