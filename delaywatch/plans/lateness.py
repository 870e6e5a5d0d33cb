"""Which rows the drop-file stream ignores as late, computed as a batch job.

Files arrive one per trigger, ordered by landing time then name. After file
k the watermark is W(k) = the largest event time decoded from files 1..k,
minus 1 s. A row of file k is late when its window ended at or before
W(k-2): the stream filters late rows with the watermark of the previous
micro-batch, which gives one file of grace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaywatch.functions import field, parse_report_time, split_fields, window_start_of
from delaywatch.functions.fields import N_FIELDS, OCCURRED_ON
from delaywatch.operators.decode import DECODED, decode_lines
from delaywatch.operators.filters import borough_report_rows
from delaywatch.operators.scan import in_ranges, running
from delaywatch.plans.cleaning import CLEANED_LINES_SQL
from delaywatch.plans.inputs import report_lines
from delaywatch.session import cut_lineage
from delaywatch.sources import report_file_lines

WATERMARK_DELAY_MS = 1000


def file_watermarks(lines: DataFrame) -> DataFrame:
    """Per drop file: ``file_name``, ``pos`` (arrival order, from 1) and
    ``late_before_ms``: rows of the file whose window ends at or before this
    epoch millisecond are late (NULL: nothing is late yet).

    ``lines`` holds every line of every file (``file_name``,
    ``file_modified``, ``line_no``, ``value``); a file without decodable rows
    still takes its turn.
    """
    f = split_fields("value")
    ts = F.when((F.size(f) == N_FIELDS) & (F.col("line_no") != 0), parse_report_time(field(f, OCCURRED_ON)))
    files = lines.groupBy("file_name", "file_modified").agg(F.max(F.unix_millis(ts)).alias("file_max_ms"))
    arrival = ["file_modified", "file_name"]
    seen = running(in_ranges(files, *arrival), {"pos": ("sum", F.lit(1).cast("long")), "seen_max_ms": ("max", F.col("file_max_ms"))}, arrival)
    # One row per file, used twice: written once.
    seen = cut_lineage(seen.select("file_name", "pos", "seen_max_ms"))
    two_back = seen.select((F.col("pos") + 2).alias("pos"),
                           (F.col("seen_max_ms") - WATERMARK_DELAY_MS).alias("late_before_ms"))
    return seen.select("file_name", "pos").join(two_back, "pos", "left")


def late_rows_by_window(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """Per window: rows of the borough report that the drop-file stream
    ignored as late (``n_late``) and how many files they came from.

    Rows are first counted per (file, window), so the join with the per-file
    thresholds moves a few rows per file, not every line.
    """
    lines = report_lines(spark, tables_dir, "file_name", "file_modified", "line_no", "value")
    thresholds = file_watermarks(lines)
    rows = decode_lines(report_file_lines(lines).select("file_name", "value"))
    keep = F.col(DECODED) & borough_report_rows()
    per_file_window = (rows.groupBy("file_name", window_start_of("occurred_on", hours).alias("window_start"))
                       .agg(F.count_if(keep).alias("n")).where(F.col("n") > 0))
    end_ms = F.unix_millis("window_start") + F.lit(int(hours) * 3_600_000)
    late = per_file_window.join(thresholds, "file_name").where(end_ms <= F.col("late_before_ms"))
    return late.groupBy("window_start").agg(
        F.sum("n").alias("n_late"), F.count_distinct("file_name").alias("n_files"))


# DuckDB: late rows per window, with the files numbered by one global window
# function (the Spark job scans in ranges instead).
LATE_ROWS_BY_WINDOW_SQL = (
    "WITH cleaned AS (" + CLEANED_LINES_SQL + "),\n"
    "files AS (SELECT r.file_name, r.file_modified, max(epoch_ms(c.occurred_on)) AS file_max "
    "FROM report_lines r LEFT JOIN cleaned c ON c.line_id = r.line_id AND r.line_no <> 0 GROUP BY 1, 2),\n"
    "ordered AS (SELECT *, row_number() OVER (ORDER BY file_modified, file_name) AS pos FROM files),\n"
    "seen AS (SELECT pos, max(file_max) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) "
    "AS seen_max FROM ordered),\n"
    "thresholds AS (SELECT o.file_name, s.seen_max - 1000 AS late_before FROM ordered o "
    "LEFT JOIN seen s ON s.pos = o.pos - 2),\n"
    "kept AS (SELECT r.file_name, time_bucket(INTERVAL '24 hours', c.occurred_on, TIMESTAMP '1970-01-01') AS ws "
    "FROM cleaned c JOIN report_lines r USING (line_id) WHERE r.line_no <> 0 AND c.occurred_on IS NOT NULL "
    "AND c.delay_min IS NOT NULL AND c.boro <> '' AND c.slot IS NOT NULL)\n"
    "SELECT ws AS window_start, count(*) AS n_late, count(DISTINCT kept.file_name) AS n_files "
    "FROM kept JOIN thresholds USING (file_name) WHERE epoch_ms(ws) + 86400000 <= late_before GROUP BY ws"
)
