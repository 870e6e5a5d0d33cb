"""Cleaning jobs: from raw drop-file lines to ``bus_log`` and its rejects."""

from __future__ import annotations

import logging
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaywatch.operators import decode as dec
from delaywatch.operators import filters as flt
from delaywatch.plans.inputs import bus_log, report_lines
from delaywatch.plans.output import output_folder, write_table
from delaywatch.session import new_run_dir
from delaywatch.sources import report_file_lines

# DuckDB: every line of report_lines with 21 fields, with its raw and cleaned
# fields (occurred_on is NULL where the time is invalid).
CLEANED_LINES_SQL = r"""
SELECT line_id, file_modified, value, report_id, reason, boro, delay_text, company_text, t, occurred_on, updated_at,
  CASE WHEN ms >= 18000000 AND ms < 43200000 THEN 'AM'
       WHEN ms >= 43200000 AND ms <= 68400000 THEN 'PM' END AS slot,
  month_min,
  CASE WHEN t = '' THEN 0
       WHEN NOT regexp_matches(t, '^[0-9]') THEN
         CASE WHEN contains(t, '---') THEN NULL WHEN contains(t, '-') THEN month_min END
       WHEN n IS NULL OR n > 2147483647 THEN NULL
       WHEN contains(t, 'h') THEN CASE WHEN 60 * n <= 2147483647 THEN 60 * n END
       WHEN n <= 720 THEN n END::BIGINT AS delay_min,
  CASE WHEN cs = '' THEN NULL ELSE regexp_replace(cs, '[,(](?s:.)+', '') END AS company
FROM (
  SELECT *, epoch_ms(occurred_on) % 86400000 AS ms,
    TRY_CAST(regexp_extract(t, '^[0-9]+') AS HUGEINT) AS n,
    nullif(coalesce(list_position(
      ['gen', 'feb', 'mar', 'apr', 'mag', 'giu', 'lug', 'ago', 'set', 'ott', 'nov', 'dic'],
      split_part(t, '-', 1)), 0), 0)::BIGINT AS month_min
  FROM (
    SELECT line_id, file_modified, value, f[2] AS report_id, f[6] AS reason, f[10] AS boro,
      f[12] AS delay_text, f[11] AS company_text,
      CASE WHEN regexp_full_match(f[8], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
           THEN try_strptime(f[8], '%Y-%m-%dT%H:%M:%S.%g') END AS occurred_on,
      CASE WHEN regexp_full_match(f[19], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
           THEN try_strptime(f[19], '%Y-%m-%dT%H:%M:%S.%g') END AS updated_at,
      lower(regexp_replace(f[12], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS t,
      regexp_replace(f[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS cs
    FROM (SELECT line_id, file_modified, value, string_split(value, ';') AS f FROM report_lines)
    WHERE len(f) = 21
  )
)
"""

# DuckDB: the bus_log rows of report_lines.
BUS_LOG_SQL = (
    "SELECT line_id, occurred_on, boro, delay_min, reason, company, slot "
    f"FROM ({CLEANED_LINES_SQL}) WHERE occurred_on IS NOT NULL"
)


LOG = logging.getLogger("delaywatch")


def with_cleaned_lines(select_sql: str) -> str:
    """Prefix a DuckDB query with the ``cleaned`` common table expression."""
    return f"WITH cleaned AS ({CLEANED_LINES_SQL})\n{select_sql}"


def with_bus_log(select_sql: str) -> str:
    """Prefix a DuckDB query with the ``bus_log`` common table expression."""
    return f"WITH bus_log AS ({BUS_LOG_SQL})\n{select_sql}"


def read_report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-file lines without each file's header (line 0), kept whole."""
    lines = report_lines(spark, tables_dir, "line_id", "file_name", "line_no", "value")
    return report_file_lines(lines)


READ_REPORT_FILES_SQL = "SELECT line_id, file_name, line_no, value FROM report_lines WHERE line_no <> 0"


def complete_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with exactly 21 ';'-separated fields."""
    return dec.complete_lines(report_lines(spark, tables_dir, "line_id", "value"))


COMPLETE_LINES_SQL = "SELECT line_id, value FROM report_lines WHERE len(string_split(value, ';')) = 21"


def parse_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, occurred_on`` of complete lines with a valid time."""
    return dec.parse_event_times(report_lines(spark, tables_dir, "line_id", "value")).select(
        "line_id", "occurred_on")


PARSE_EVENT_TIMES_SQL = with_bus_log("SELECT line_id, occurred_on FROM bus_log")


def normalize_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, delay_text, delay_min`` for complete lines."""
    return dec.normalize_delays(report_lines(spark, tables_dir, "line_id", "value"))


NORMALIZE_DELAYS_SQL = with_cleaned_lines("SELECT line_id, delay_text, delay_min FROM cleaned")


def repair_month_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, delay_text, repaired_min`` for month-mangled delays."""
    return dec.repair_month_delays(report_lines(spark, tables_dir, "line_id", "value"))


REPAIR_MONTH_DELAYS_SQL = with_cleaned_lines(
    "SELECT line_id, delay_text, month_min AS repaired_min FROM cleaned "
    "WHERE t <> '' AND NOT regexp_matches(t, '^[0-9]') AND contains(t, '-') AND NOT contains(t, '---')"
)


def normalize_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, company_text, company`` for complete lines."""
    return dec.normalize_companies(report_lines(spark, tables_dir, "line_id", "value"))


NORMALIZE_COMPANIES_SQL = with_cleaned_lines("SELECT line_id, company_text, company FROM cleaned")


def assign_time_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, occurred_on, slot`` for lines with a valid time."""
    return dec.assign_time_slots(report_lines(spark, tables_dir, "line_id", "value"))


ASSIGN_TIME_SLOTS_SQL = with_bus_log("SELECT line_id, occurred_on, slot FROM bus_log")


def decode_bus_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed ``bus_log`` table of the drop-file lines."""
    return bus_log(spark, tables_dir)


DECODE_BUS_LOG_SQL = with_bus_log("SELECT * FROM bus_log")


def valid_delay_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``bus_log`` rows with a valid delay (0 included)."""
    return flt.filter_valid_delay(bus_log(spark, tables_dir))


VALID_DELAY_REPORTS_SQL = with_bus_log("SELECT * FROM bus_log WHERE delay_min IS NOT NULL")


def known_borough_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``bus_log`` rows whose borough is not exactly ''."""
    return flt.filter_known_borough(bus_log(spark, tables_dir))


KNOWN_BOROUGH_REPORTS_SQL = with_bus_log("SELECT * FROM bus_log WHERE boro <> ''")


def service_hour_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``bus_log`` rows from 05:00 to 19:00 UTC inclusive."""
    return flt.filter_service_hours(bus_log(spark, tables_dir))


SERVICE_HOUR_REPORTS_SQL = with_bus_log("SELECT * FROM bus_log WHERE slot IS NOT NULL")


def known_company_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``bus_log`` rows with a company ('' included)."""
    return flt.filter_known_company(bus_log(spark, tables_dir))


KNOWN_COMPANY_REPORTS_SQL = with_bus_log("SELECT * FROM bus_log WHERE company IS NOT NULL")


def quarantine_rejected_lines(spark: SparkSession, tables_dir: str,
                              output_dir: str | None = None) -> DataFrame:
    """Non-header lines that cannot be decoded, with ``n_fields`` and
    ``reject_reason`` ('field_count' or 'bad_time').

    Writes them as the table ``quarantine`` in ``output_dir``, or in a fresh
    folder, logs their number per reason and returns the written table."""
    lines = report_file_lines(report_lines(spark, tables_dir, "line_id", "file_name", "line_no", "value"))
    return _write_quarantine(lines, output_folder(lines, output_dir))


def _write_quarantine(lines: DataFrame, folder: str) -> DataFrame:
    rejects = write_table(dec.rejected_lines(lines).select(
        "line_id", "file_name", "line_no", "value", "n_fields", "reject_reason"), f"{folder}/quarantine")
    for row in reject_counts(rejects).collect():
        LOG.info("quarantined %d lines: %s", row["count"], row["reject_reason"])
    return rejects


QUARANTINE_REJECTED_LINES_SQL = with_bus_log(
    "SELECT line_id, file_name, line_no, value, coalesce(len(string_split(value, ';')), 0)::INTEGER AS n_fields, "
    "CASE WHEN coalesce(len(string_split(value, ';')), 0) <> 21 THEN 'field_count' ELSE 'bad_time' END "
    "AS reject_reason "
    "FROM report_lines WHERE line_no <> 0 AND line_id NOT IN (SELECT line_id FROM bus_log)"
)


def reject_counts(rejects: DataFrame) -> DataFrame:
    """Rejected lines per reason, for the run log."""
    return rejects.groupBy("reject_reason").count()


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reject reason: how many non-header lines were quarantined and from
    how many drop files, the figures a decoding run logs."""
    rejects = quarantine_rejected_lines(spark, tables_dir)
    return rejects.groupBy("reject_reason").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("file_name").alias("n_files"))


REJECT_REASON_COUNTS_SQL = (
    f"WITH q AS ({QUARANTINE_REJECTED_LINES_SQL})\n"
    "SELECT reject_reason, count(*) AS n_lines, count(DISTINCT file_name) AS n_files FROM q GROUP BY reject_reason"
)


def persist_bus_log(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Decode all drop files once into ``bus_log`` partitioned by UTC day.

    Writes ``bus_log`` (Parquet, partitioned by ``day``) and the ``quarantine``
    of rejected lines to ``output_dir``, or to a fresh folder, overwriting, and
    returns ``bus_log`` as written; a rerun replaces both with the same content.
    """
    lines = report_file_lines(report_lines(spark, tables_dir, "line_id", "file_name", "line_no", "value"))
    decoded = F.col(dec.DECODED)
    # Both tables start from one decoding; only rejected lines keep their text.
    once = write_table(dec.decode_lines(lines, keep_value=True).withColumn("value", F.when(~decoded, F.col("value"))),
                       f"{new_run_dir(spark, 'persist')}/decoded")
    folder = output_folder(lines, output_dir)
    day = F.date_from_unix_date(F.floor(F.unix_millis("occurred_on") / 86_400_000).cast("int"))
    table = once.where(decoded).select("line_id", day.alias("day"), *dec.BUS_LOG_COLUMNS)
    # Ranges of (day, line) give each task few days and each day few files; a busy day is split over several tasks.
    ranges = table.repartitionByRange("day", "line_id").sortWithinPartitions("day")
    written = write_table(ranges, f"{folder}/bus_log", "day")
    LOG.info("decoded %d lines into %s/bus_log", written.count(), folder)
    _write_quarantine(once.where(~decoded).select("line_id", "file_name", "line_no", "value"), folder)
    return written.select("line_id", "day", *dec.BUS_LOG_COLUMNS)


PERSIST_BUS_LOG_SQL = with_bus_log(
    "SELECT b.line_id, CAST(b.occurred_on AS DATE) AS day, b.occurred_on, b.boro, b.delay_min, "
    "b.reason, b.company, b.slot FROM bus_log b JOIN report_lines r USING (line_id) WHERE r.line_no <> 0"
)
