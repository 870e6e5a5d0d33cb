"""All reports at every window size from one reading of the drop files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaywatch.functions import window_start_of
from delaywatch.operators import ranking, render, windowed
from delaywatch.plans.inputs import report_rows
from delaywatch.plans.output import output_folder, write_table
from delaywatch.plans.select import ALLOWED

#: Per query: the column that its windows are grouped by, and the report lines made from its sums.
_QUERIES = {
    1: ("boro", lambda sums: render.render_borough_report(windowed.borough_averages(sums))),
    2: ("reason", lambda sums: render.render_reason_report(ranking.top_reasons(windowed.counted_reasons(sums)))),
    3: ("company", lambda sums: render.render_company_report(
        ranking.top_companies(windowed.company_scores(windowed.counted_companies(sums))))),
}


def daily_sums(rows: DataFrame) -> DataFrame:
    """Everything that the reports add up, per day and borough, day and reason, and day and company, in one aggregation.

    ``query`` tells which of the three a row belongs to and ``key`` holds the
    borough, reason or company.
    """
    keys = [key for key, _ in _QUERIES.values()]
    days = rows.withColumn("window_start", window_start_of("occurred_on", 24))
    sums = days.groupingSets([[F.col("window_start"), F.col(key)] for key in keys], "window_start", *keys).agg(
        F.grouping_id().alias("_set"), *windowed.borough_sums(rows), *windowed.reason_sums(rows), *windowed.company_sums(rows))
    # The grouping id has a bit for each of the four columns that is left out: 0011, 0101 and 0110.
    query = F.when(F.col("_set") == 3, 1).when(F.col("_set") == 5, 2).otherwise(3)
    key = F.when(query == 1, F.col("boro")).when(query == 2, F.col("reason")).otherwise(F.col("company"))
    return sums.withColumns({"query": query, "key": key}).drop("_set", *keys)


def write_all_reports(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the seven reports, each to its own ``outputquery<query>_<hours>.out``, overwriting.

    Lines are read and decoded once and summed up by day. Every window is
    made of whole days, so all sizes are added up from the daily sums. Returns
    the lines of all reports with ``query``, ``window_hours`` and
    ``window_start``; they are those of each report run alone.
    """
    rows = report_rows(spark, tables_dir)
    folder = output_folder(rows, output_dir)
    days = write_table(daily_sums(rows), f"{folder}/rows/daily_sums")
    amounts = [c for c in days.columns if c not in ("window_start", "query", "key")]

    def lines(query: int, hours: int) -> DataFrame:
        key, to_lines = _QUERIES[query]
        sums = days.where(F.col("query") == query).groupBy(window_start_of("window_start", hours).alias("window_start"), F.col("key").alias(key)).agg(
            *(F.sum(c).alias(c) for c in amounts))
        return to_lines(sums).select(F.lit(query).alias("query"), F.lit(hours).alias("window_hours"), "window_start", "line")

    written = write_table(reduce(DataFrame.unionByName, (lines(*pair) for pair in ALLOWED)), f"{folder}/rows/all_reports")
    for query, hours in ALLOWED:
        own = written.where((F.col("query") == query) & (F.col("window_hours") == hours))
        render.write_report(own, f"{folder}/{render.report_file_name(query, hours)}")
    return written
