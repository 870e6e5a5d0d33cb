"""How the daily borough averages change as files land and reports are revised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaywatch.functions import window_start_of
from delaywatch.operators import dedup, windowed
from delaywatch.operators.filters import borough_report_rows
from delaywatch.plans.cleaning import CLEANED_LINES_SQL
from delaywatch.plans.inputs import report_lines, report_rows
from delaywatch.plans.output import write_table
from delaywatch.plans.quality import report_versions, utc_day
from delaywatch.session import new_run_dir


def restated_borough_delays(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """The average of each window and borough before and after every landing day that brought rows for it.

    Lines are summed up by landing day, window and borough once; the averages
    are made from running sums of these, at most one row per landing day.
    """
    rows = report_rows(spark, tables_dir, "file_modified").withColumn("landed_on", utc_day("file_modified"))
    days = windowed.borough_delay_sums(rows, hours, also_by=["landed_on"]).where("n_rows > 0")
    key = Window.partitionBy("window_start", "boro").orderBy("landed_on")
    before, now = key.rowsBetween(Window.unboundedPreceding, -1), key.rowsBetween(Window.unboundedPreceding, 0)

    def mean(landed) -> F.Column:
        return F.sum("delay_sum").over(landed) / F.sum("n_rows").over(landed)

    return days.select("landed_on", "window_start", "boro", F.col("n_rows").alias("n_new"), mean(before).alias("previous_avg"),
                       mean(now).alias("avg_delay"))


_KEPT_SQL = "occurred_on IS NOT NULL AND delay_min IS NOT NULL AND boro <> '' AND slot IS NOT NULL"
_DAY_SQL = "time_bucket(INTERVAL '24 hours', occurred_on, TIMESTAMP '1970-01-01')"

# DuckDB: averages over all rows landed so far, by window functions.
RESTATED_BOROUGH_DELAYS_SQL = (
    "WITH cleaned AS (" + CLEANED_LINES_SQL + "),\n"
    f"days AS (SELECT CAST(file_modified AS DATE) AS landed_on, {_DAY_SQL} AS window_start, boro, count(*) AS n_new, "
    f"sum(delay_min) AS total FROM cleaned WHERE {_KEPT_SQL} GROUP BY 1, 2, 3)\n"
    "SELECT landed_on, window_start, boro, n_new, sum(total) OVER earlier / sum(n_new) OVER earlier AS previous_avg, "
    "sum(total) OVER so_far / sum(n_new) OVER so_far AS avg_delay FROM days "
    "WINDOW earlier AS (PARTITION BY window_start, boro ORDER BY landed_on ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), "
    "so_far AS (PARTITION BY window_start, boro ORDER BY landed_on)"
)


def revision_effect_on_borough_delay(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """Borough averages over every delivered line beside those over each report's current version.

    A newer version withdraws the older one from its window and borough and
    counts in its own, if it counts at all. Lines are decoded once.
    """
    lines = report_lines(spark, tables_dir, "line_id", "file_modified", "value")
    counts = F.coalesce(borough_report_rows(), F.lit(False)).alias("counts")
    versions = write_table(report_versions(lines).select(
        "report_id", "updated_at", "file_modified", "line_id", window_start_of("occurred_on", hours).alias("window_start"),
        "boro", "delay_min", counts), new_run_dir(spark, "versions"))

    def means(rows: DataFrame, n: str, avg: str) -> DataFrame:
        sums = rows.where("counts").groupBy("window_start", "boro").agg(F.count(F.lit(1)).alias(n), F.sum("delay_min").alias("_sum"))
        return sums.select("window_start", "boro", n, (F.col("_sum") / F.col(n)).alias(avg))

    current = means(dedup.current_versions(versions), "n_reports", "current_avg")
    return means(versions, "n_lines", "delivered_avg").join(current, ["window_start", "boro"], "left").select(
        "window_start", "boro", "n_lines", "delivered_avg", F.coalesce("n_reports", F.lit(0)).alias("n_reports"), "current_avg")


# DuckDB: the same two averages, with versions numbered per report.
REVISION_EFFECT_ON_BOROUGH_DELAY_SQL = (
    "WITH cleaned AS (" + CLEANED_LINES_SQL + "),\n"
    f"versions AS (SELECT {_DAY_SQL} AS window_start, boro, delay_min, {_KEPT_SQL} AS counts, row_number() OVER ("
    "PARTITION BY report_id ORDER BY updated_at DESC NULLS LAST, file_modified DESC, line_id DESC) = 1 AS newest "
    "FROM cleaned WHERE occurred_on IS NOT NULL)\n"
    "SELECT window_start, boro, count(*) AS n_lines, avg(delay_min) AS delivered_avg, count(*) FILTER (WHERE newest) AS n_reports, "
    "avg(delay_min) FILTER (WHERE newest) AS current_avg FROM versions WHERE counts GROUP BY 1, 2"
)
