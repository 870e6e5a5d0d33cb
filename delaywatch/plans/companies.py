"""Weighted disruption scores of bus companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaywatch.functions import window_start_of
from delaywatch.operators import ranking, render, windowed
from delaywatch.operators import decode as dec
from delaywatch.operators.decode import DECODED
from delaywatch.plans.cleaning import with_bus_log, with_cleaned_lines
from delaywatch.plans.inputs import report_lines, report_rows
from delaywatch.plans.output import publish, publish_lines


def company_severity_counts(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """Weighted mechanical, traffic and other counts per company and window."""
    return windowed.company_severity_counts(report_rows(spark, tables_dir), hours)


def company_severity_sql(hours: int) -> str:
    """DuckDB: weighted severity counts per company and ``hours``-hour window."""
    w = "CASE WHEN delay_min > 30 THEN 2 ELSE 1 END"
    return with_bus_log(
        f"SELECT time_bucket(INTERVAL '{int(hours)} hours', occurred_on, TIMESTAMP '1970-01-01') AS window_start, "
        f"company, sum(CASE WHEN reason = 'Mechanical Problem' THEN {w} ELSE 0 END)::BIGINT AS n_mechanical, "
        f"sum(CASE WHEN reason = 'Heavy Traffic' THEN {w} ELSE 0 END)::BIGINT AS n_traffic, "
        f"sum(CASE WHEN reason NOT IN ('Mechanical Problem', 'Heavy Traffic') THEN {w} ELSE 0 END)::BIGINT AS n_other "
        "FROM bus_log WHERE delay_min IS NOT NULL AND company IS NOT NULL AND slot IS NOT NULL GROUP BY 1, 2"
    )


COMPANY_SEVERITY_COUNTS_SQL = company_severity_sql(24)


def company_scores(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """Score of every company in each window, without the top-five cut."""
    return windowed.company_scores(company_severity_counts(spark, tables_dir, hours))


def company_scores_sql(hours: int) -> str:
    """DuckDB: exact scores in tenths, divided once."""
    return (
        f"WITH c AS ({company_severity_sql(hours)})\n"
        "SELECT window_start, company, (5 * n_mechanical + 3 * n_traffic + 2 * n_other) / 10.0 AS score FROM c"
    )


COMPANY_SCORES_SQL = company_scores_sql(24)


def top_companies(spark: SparkSession, tables_dir: str, hours: int = 24, k: int = 5) -> DataFrame:
    """``window_start, rank, company, score``: top ``k`` companies per window."""
    return ranking.top_companies(company_scores(spark, tables_dir, hours), k)


def top_companies_report(spark: SparkSession, tables_dir: str, hours: int = 24, k: int = 5,
                         output_dir: str | None = None) -> DataFrame:
    """Write :func:`top_companies` as the report ``outputquery3_<hours>.out`` and return the written rows."""
    return publish(top_companies(spark, tables_dir, hours, k), render.render_company_report, render.report_file_name(3, hours), output_dir)


def top_companies_daily(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Five companies with the highest score in each 24-hour window."""
    return top_companies_report(spark, tables_dir, 24, output_dir=output_dir)


def top_companies_weekly(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Five companies with the highest score in each 168-hour window."""
    return top_companies_report(spark, tables_dir, 168, output_dir=output_dir)


def top_companies_sql(hours: int, k: int = 5) -> str:
    """DuckDB: top ``k`` companies by score per ``hours``-hour window."""
    return (
        f"WITH s AS ({company_scores_sql(hours)}),\n"
        "r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY score DESC, company ASC) AS rank FROM s)\n"
        f"SELECT window_start, rank::INTEGER AS rank, company, score FROM r WHERE rank <= {int(k)}"
    )


TOP_COMPANIES_DAILY_SQL = top_companies_sql(24)
TOP_COMPANIES_WEEKLY_SQL = top_companies_sql(168)


def render_company_report(spark: SparkSession, tables_dir: str, hours: int = 24,
                          output_dir: str | None = None) -> DataFrame:
    """The daily top-companies report as text lines, one per window."""
    lines = render.render_company_report(top_companies(spark, tables_dir, hours))
    return publish_lines(lines, render.report_file_name(3, hours), output_dir)


# DuckDB: the daily company report lines; scores are exact tenths, which
# print the same in both engines.
RENDER_COMPANY_REPORT_SQL = (
    f"WITH t AS ({TOP_COMPANIES_DAILY_SQL})\n"
    "SELECT window_start, strftime(window_start, '%Y-%m-%dT%H:%M') || "
    "string_agg(', ' || company || ', ' || score::VARCHAR, '' ORDER BY rank) AS line FROM t GROUP BY window_start"
)


def approx_distinct_companies(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """Number of distinct companies reporting in each window.

    Counted as distinct (window, company) pairs, then pairs per window: two
    aggregations that combine map-side, so the work is proportional to the
    pairs and not to the rows, and the figure is exact (well inside the 5%
    a sketch would allow, and exact for small windows where a sketch is not).
    """
    rows = report_rows(spark, tables_dir)
    gate = F.col(DECODED) & F.col("company").isNotNull()
    pairs = (rows.groupBy(window_start_of("occurred_on", hours).alias("window_start"), "company")
             .agg(F.count_if(gate).alias("_n")).where(F.col("_n") > 0))
    return pairs.groupBy("window_start").agg(F.count(F.lit(1)).alias("n_companies"))


APPROX_DISTINCT_COMPANIES_SQL = with_bus_log(
    "SELECT time_bucket(INTERVAL '24 hours', occurred_on, TIMESTAMP '1970-01-01') AS window_start, "
    "count(DISTINCT company) AS n_companies FROM bus_log WHERE company IS NOT NULL GROUP BY 1"
)


def company_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How raw company spellings collapse under the cleaning rule.

    Per cleaned company: ``n_lines``, ``n_variants`` (distinct raw texts) and
    ``top_variant`` (most frequent raw text, ties to the smallest).
    """
    names = dec.normalize_companies(report_lines(spark, tables_dir, "line_id", "value"))
    per_text = (names.where(F.col("company").isNotNull())
                .groupBy("company", "company_text").agg(F.count(F.lit(1)).alias("n")))
    return per_text.groupBy("company").agg(
        F.sum("n").alias("n_lines"),
        F.count(F.lit(1)).alias("n_variants"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("company_text"))).company_text.alias("top_variant"),
    )


COMPANY_NAME_VARIANTS_SQL = with_cleaned_lines(
    "SELECT company, sum(n)::BIGINT AS n_lines, count(*) AS n_variants, "
    "arg_min(company_text, (-n, company_text)) AS top_variant FROM ("
    "SELECT company, company_text, count(*) AS n FROM cleaned WHERE company IS NOT NULL GROUP BY 1, 2"
    ") GROUP BY company"
)
