"""Data-quality and audit jobs over the drop-file lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaywatch.functions import (
    company_key,
    delay_minutes,
    field,
    parse_report_time,
    split_fields,
    time_slot,
)
from delaywatch.functions.fields import BORO, COMPANY, DELAY, N_FIELDS, OCCURRED_ON
from delaywatch.operators import decode as dec
from delaywatch.operators import dedup
from delaywatch.operators.filters import (
    borough_report_rows,
    company_report_rows,
    has_known_borough,
    has_known_company,
    has_valid_delay,
    in_service_hours,
)
from delaywatch.plans.cleaning import CLEANED_LINES_SQL, with_bus_log
from delaywatch.plans.inputs import report_lines
from delaywatch.plans.output import output_folder
from delaywatch.session import cut_lineage
from delaywatch.sources import report_file_lines


def utc_day(ts) -> F.Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_millis(ts) / 86_400_000).cast("int"))


def filter_funnel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines survive each cleaning and filtering stage, per UTC day.

    One pass and one aggregation: every non-header line is decoded in place;
    lines rejected before a time exists are counted in a single row whose day
    is NULL.
    """
    lines = report_file_lines(report_lines(spark, tables_dir, "line_no", "value"))
    f = split_fields("value")
    ts = parse_report_time(field(f, OCCURRED_ON))
    ok = (F.size(f) == N_FIELDS) & ts.isNotNull()
    staged = lines.select(
        ok.alias("_ok"),
        F.when(ok, utc_day(ts)).alias("day"),
        delay_minutes(field(f, DELAY)).alias("delay_min"),
        field(f, BORO).alias("boro"),
        time_slot(ts).alias("slot"),
        company_key(field(f, COMPANY)).alias("company"),
    )
    ok = F.col("_ok")
    return staged.groupBy("day").agg(
        F.count_if(~ok).alias("n_rejected"),
        F.count_if(ok).alias("n_decoded"),
        F.count_if(ok & has_valid_delay()).alias("n_valid_delay"),
        F.count_if(ok & has_known_borough()).alias("n_known_boro"),
        F.count_if(ok & in_service_hours()).alias("n_service_hours"),
        F.count_if(ok & has_known_company()).alias("n_known_company"),
        F.count_if(ok & borough_report_rows()).alias("n_q1_input"),
        F.count_if(ok & company_report_rows()).alias("n_q3_input"),
    )


FILTER_FUNNEL_COUNTS_SQL = with_bus_log(
    "SELECT CAST(b.occurred_on AS DATE) AS day, 0::BIGINT AS n_rejected, count(*) AS n_decoded, "
    "count(*) FILTER (WHERE delay_min IS NOT NULL) AS n_valid_delay, "
    "count(*) FILTER (WHERE boro <> '') AS n_known_boro, "
    "count(*) FILTER (WHERE slot IS NOT NULL) AS n_service_hours, "
    "count(*) FILTER (WHERE company IS NOT NULL) AS n_known_company, "
    "count(*) FILTER (WHERE delay_min IS NOT NULL AND boro <> '' AND slot IS NOT NULL) AS n_q1_input, "
    "count(*) FILTER (WHERE delay_min IS NOT NULL AND company IS NOT NULL AND slot IS NOT NULL) AS n_q3_input "
    "FROM bus_log b JOIN report_lines r USING (line_id) WHERE r.line_no <> 0 GROUP BY 1\n"
    "UNION ALL\n"
    "SELECT NULL::DATE, count(*), 0, 0, 0, 0, 0, 0, 0 FROM report_lines r "
    "WHERE r.line_no <> 0 AND r.line_id NOT IN (SELECT line_id FROM bus_log) HAVING count(*) > 0"
)


def delay_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw delay texts that gave no minutes, with counts and first/last times."""
    rows = dec.decode_lines(report_lines(spark, tables_dir, "value"), raw_fields={"delay_text": DELAY})
    failed = F.col(dec.DECODED) & F.col("delay_min").isNull()
    return (
        rows.groupBy("delay_text")
        .agg(F.count_if(failed).alias("n_lines"),
             F.min(F.when(failed, F.col("occurred_on"))).alias("first_seen"),
             F.max(F.when(failed, F.col("occurred_on"))).alias("last_seen"))
        .where(F.col("n_lines") > 0)
    )


DELAY_PARSE_FAILURES_SQL = (
    "WITH cleaned AS (" + CLEANED_LINES_SQL + ")\n"
    "SELECT delay_text, count(*) AS n_lines, min(occurred_on) AS first_seen, max(occurred_on) AS last_seen "
    "FROM cleaned WHERE occurred_on IS NOT NULL AND delay_min IS NULL GROUP BY delay_text"
)


def line_digest(value: str) -> F.Column:
    """SHA-256 of a line: 32 bytes to shuffle and compare in place of its text."""
    return F.unhex(F.sha2(value, 256))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines delivered more than once across the drop files (exact bytes).

    Lines are grouped by digest; only repeated ones fetch their text, from
    their first line.
    """
    lines = report_file_lines(report_lines(spark, tables_dir, "line_id", "file_name", "line_no", "value"))
    lines = lines.withColumn("digest", line_digest("value"))
    repeated = cut_lineage(
        lines.groupBy("digest")
        .agg(F.count(F.lit(1)).alias("n_copies"),
             F.count_distinct("file_name").alias("n_files"),
             F.min("line_id").alias("first_line_id"),
             F.max("line_id").alias("last_line_id"))
        .where(F.col("n_copies") >= 2))
    first = F.col("line_id").eqNullSafe(F.col("first_line_id")) & F.col("l.digest").eqNullSafe(F.col("r.digest"))
    # A line id that occurs twice still gives one row.
    return (lines.alias("l").join(repeated.alias("r"), first)
            .groupBy("r.digest", "n_copies", "n_files", "first_line_id", "last_line_id").agg(F.first("value").alias("value"))
            .select("value", "n_copies", "n_files", "first_line_id", "last_line_id"))


REPEATED_LINES_SQL = (
    "SELECT value, count(*) AS n_copies, count(DISTINCT file_name) AS n_files, "
    "min(line_id) AS first_line_id, max(line_id) AS last_line_id "
    "FROM report_lines WHERE line_no <> 0 GROUP BY value HAVING count(*) >= 2"
)


def report_revision_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report numbers seen on two or more decoded lines, with distinct versions."""
    rows = dec.with_report_version(report_lines(spark, tables_dir, "line_id", "value"))
    return (
        rows.groupBy("report_id")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct(line_digest("value")).alias("n_versions"))
        .where(F.col("n_lines") >= 2)
    )


REPORT_REVISION_COUNTS_SQL = with_bus_log(
    "SELECT string_split(r.value, ';')[2] AS report_id, count(*) AS n_lines, count(DISTINCT r.value) AS n_versions "
    "FROM bus_log b JOIN report_lines r USING (line_id) GROUP BY 1 HAVING count(*) >= 2"
)


def report_versions(lines: DataFrame) -> DataFrame:
    """Decoded lines as versions: ``report_id``, ``updated_at``,
    ``file_modified``, ``line_id`` and the six ``bus_log`` columns."""
    return dec.with_report_version(lines.select("line_id", "file_modified", "value")).drop("value")


def upsert_batch(spark: SparkSession, incoming: DataFrame, output_path: str,
                 current_path: str | None = None) -> DataFrame:
    """Merge a batch of drop-file lines into the current-version table.

    Reads the current snapshot at ``current_path`` (none for the first batch),
    keeps per report the newer of the stored and incoming versions, inserts
    unseen report ids, and writes the result as the next snapshot at
    ``output_path``. Snapshots are never overwritten in place, so a failed run
    leaves the current one intact and can simply be repeated.
    """
    versions = report_versions(incoming)
    if current_path:
        versions = dedup.merge_versions(spark.read.parquet(current_path).select(*versions.columns), versions)
    else:
        versions = dedup.current_versions(versions)
    versions.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def upsert_bus_log(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """One current row per report number: the latest revision wins.

    Latest means greatest ``updated_at`` (field 18; NULL lowest), then the
    file that landed last, then the greatest ``line_id``. The lines of each
    landing year are one batch, merged into the snapshot of those before by
    :func:`upsert_batch`; batches in any order give the same table. Snapshots
    go to ``output_dir``, or to a fresh folder; the last one is returned.
    """
    lines = report_lines(spark, tables_dir, "line_id", "file_modified", "value")
    folder, current = output_folder(lines, output_dir), None
    first, last = lines.agg(F.min(F.year("file_modified")), F.max(F.year("file_modified"))).first()
    landed = F.col("file_modified")
    # Each year is a range of landing times, so a scan skips the files and row groups of other years.
    batches = [("undated", landed.isNull())] if first is None else [
        (year, (landed >= F.make_timestamp(*map(F.lit, (year, 1, 1, 0, 0, 0)))) & (landed < F.make_timestamp(*map(F.lit, (year + 1, 1, 1, 0, 0, 0)))))
        for year in range(first, last + 1)]
    for year, own in batches:
        path = f"{folder}/current-{year}"
        upsert_batch(spark, lines.where(own), path, current)
        current = path
    return spark.read.parquet(current).select(*dedup.VERSION_COLUMNS)


# DuckDB: the latest decoded version of each report.
UPSERT_BUS_LOG_SQL = (
    "WITH cleaned AS (" + CLEANED_LINES_SQL + ")\n"
    "SELECT report_id, line_id, updated_at, occurred_on, boro, delay_min, reason, company, slot FROM ("
    "SELECT *, row_number() OVER (PARTITION BY report_id "
    "ORDER BY updated_at DESC NULLS LAST, file_modified DESC, line_id DESC) AS rn "
    "FROM cleaned WHERE occurred_on IS NOT NULL) WHERE rn = 1"
)
