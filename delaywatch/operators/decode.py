"""From raw report lines to the typed ``bus_log`` table.

The line is split once; the six ``bus_log`` columns are projections of its
fields, and every other input column passes through unchanged. Nothing here
raises on dirty input: short lines, bad times and odd delays become rejected
lines or NULLs, never a failed job.
"""

from __future__ import annotations

import functools
import itertools

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaywatch.functions import (
    company_key,
    delay_minutes,
    field,
    parse_report_time,
    split_fields,
    time_slot,
)
from delaywatch.functions.delay import is_month_mangled, month_delay_minutes
from delaywatch.functions.fields import (
    BORO,
    COMPANY,
    DELAY,
    N_FIELDS,
    OCCURRED_ON,
    REASON,
    REPORT_ID,
    LAST_UPDATED_ON,
)

BUS_LOG_COLUMNS = ["occurred_on", "boro", "delay_min", "reason", "company", "slot"]

_FIELDS = "_fields"


def _passthrough(df: DataFrame, drop=("value",)) -> list[str]:
    return [c for c in df.columns if c not in drop and c != _FIELDS]


def with_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add the split fields of ``value`` as an array column."""
    return lines.withColumn(_FIELDS, split_fields(value))


def complete_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Keep lines with exactly 21 ';'-separated fields (20 separators).

    Header lines qualify like any other; repeated lines each stay.
    """
    return lines.where(F.size(split_fields(value)) == N_FIELDS)


def parse_event_times(lines: DataFrame, value: str = "value") -> DataFrame:
    """Complete lines with a valid occurrence time, as ``occurred_on`` (UTC).

    Lines whose field 7 is empty or not exactly ``yyyy-MM-ddTHH:mm:ss.SSS``
    are dropped, so are header lines.
    """
    f = split_fields(value)
    return (
        lines.withColumn("occurred_on", parse_report_time(field(f, OCCURRED_ON)))
        .where((F.size(f) == N_FIELDS) & F.col("occurred_on").isNotNull())
    )


def normalize_delays(lines: DataFrame, value: str = "value") -> DataFrame:
    """Complete lines with their raw ``delay_text`` and cleaned ``delay_min``."""
    f = split_fields(value)
    return complete_lines(lines, value).select(
        *_passthrough(lines, (value,)),
        field(f, DELAY).alias("delay_text"),
        delay_minutes(field(f, DELAY)).alias("delay_min"),
    )


def repair_month_delays(lines: DataFrame, value: str = "value") -> DataFrame:
    """Complete lines whose delay is a month-mangled range, with the minutes
    recovered from the month (``repaired_min``, NULL for an unknown month)."""
    f = split_fields(value)
    delay_text = field(f, DELAY)
    return complete_lines(lines, value).where(is_month_mangled(delay_text)).select(
        *_passthrough(lines, (value,)),
        delay_text.alias("delay_text"),
        month_delay_minutes(delay_text).cast("bigint").alias("repaired_min"),
    )


def normalize_companies(lines: DataFrame, value: str = "value") -> DataFrame:
    """Complete lines with their raw ``company_text`` and grouping ``company``."""
    f = split_fields(value)
    return complete_lines(lines, value).select(
        *_passthrough(lines, (value,)),
        field(f, COMPANY).alias("company_text"),
        company_key(field(f, COMPANY)).alias("company"),
    )


def assign_time_slots(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines with a valid time, labelled ``slot`` AM, PM or NULL."""
    timed = parse_event_times(lines, value)
    return timed.select(*_passthrough(lines, (value,)), "occurred_on",
                        time_slot("occurred_on").alias("slot"))


DECODED = "_decoded"


@functools.lru_cache(maxsize=8)
def _cleaning_columns(context_id: int) -> tuple[Column, ...]:
    """The cleaning expressions over the split fields.

    They refer to columns by name only, so one set serves every query of a
    Spark context; building them costs a few hundred py4j calls.
    """
    f = F.col(_FIELDS)
    return (
        F.size(f).alias("_n_fields"),
        parse_report_time(field(f, OCCURRED_ON)).alias("occurred_on"),
        field(f, BORO).alias("boro"),
        delay_minutes(field(f, DELAY)).alias("delay_min"),
        field(f, REASON).alias("reason"),
        company_key(field(f, COMPANY)).alias("company"),
    )


def _context_id() -> int:
    return id(SparkContext._active_spark_context)


def decode_lines(lines: DataFrame, value: str = "value", keep_value: bool = False,
                 raw_fields: dict[str, int] | None = None) -> DataFrame:
    """Decode every line in place, dropping nothing.

    Adds a boolean ``_decoded`` (21 fields and a valid time) and the six
    ``bus_log`` columns. Aggregations use this form and apply ``_decoded``
    inside the aggregate: with no filter before it, the optimizer has nothing
    to push below the decoding projection, so each cleaning expression runs
    once per line instead of once in a filter and again in the projection.
    """
    f = F.col(_FIELDS)
    keep = _passthrough(lines, () if keep_value else (value,))
    extra = [field(f, i).alias(name) for name, i in (raw_fields or {}).items()]
    decoded = with_fields(lines, value).select(*keep, *extra, *_cleaning_columns(_context_id()))
    ok = (F.col("_n_fields") == N_FIELDS) & F.col("occurred_on").isNotNull()
    return decoded.select(
        *keep, *[name for name in (raw_fields or {})], ok.alias(DECODED),
        F.when(ok, F.col("occurred_on")).alias("occurred_on"),
        "boro", "delay_min", "reason", "company",
        time_slot(F.when(ok, F.col("occurred_on"))).alias("slot"),
    )


_OBSERVED = itertools.count()


def decode_reports(lines: DataFrame, value: str = "value", keep_value: bool = False,
                   raw_fields: dict[str, int] | None = None) -> DataFrame:
    """Decode report lines into ``bus_log`` rows.

    One row per line with 21 fields and a valid time; every other line gives
    no row. Input columns other than ``value`` pass through (``value`` too if
    ``keep_value``), followed by ``occurred_on``, ``boro`` (verbatim),
    ``delay_min``, ``reason`` (verbatim), ``company`` and ``slot``.
    ``raw_fields`` maps extra output names to raw field positions.

    The lines read and decoded are reported as observed metrics
    (``decoded_lines_<n>``: ``n_lines``, ``n_decoded``). The metric node also
    keeps the optimizer from pushing this filter, or any filter a caller adds
    on the decoded columns, below the decoding, where every cleaning
    expression would be copied into the filter and run twice.
    """
    decoded = decode_lines(lines, value, keep_value, raw_fields)
    observed = decoded.observe(
        f"decoded_lines_{next(_OBSERVED)}",
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col(DECODED)).alias("n_decoded"),
    )
    return observed.where(F.col(DECODED)).drop(DECODED)


def decode_bus_log(lines: DataFrame, value: str = "value") -> DataFrame:
    """``line_id`` (or whatever key columns the input carries) and the six
    ``bus_log`` columns. Repeats and revisions each keep their own row."""
    return decode_reports(lines, value)


def with_report_version(lines: DataFrame, value: str = "value") -> DataFrame:
    """Decoded rows with ``report_id`` (field 1, verbatim) and ``updated_at``
    (field 18 parsed like the occurrence time, NULL if invalid)."""
    decoded = decode_reports(lines, value, keep_value=True,
                             raw_fields={"report_id": REPORT_ID, "_updated_text": LAST_UPDATED_ON})
    return decoded.withColumn("updated_at", parse_report_time("_updated_text")).drop("_updated_text")


def rejected_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines that cannot become ``bus_log`` rows, with ``n_fields`` and
    ``reject_reason``: 'field_count' without exactly 21 fields, else 'bad_time'.

    Together with :func:`decode_reports` this holds each input line once.
    """
    f = split_fields(value)
    # A missing line has no fields at all.
    n_fields = F.coalesce(F.size(f), F.lit(0)).cast("int")
    time_ok = F.coalesce(parse_report_time(field(f, OCCURRED_ON)).isNotNull(), F.lit(False))
    return (
        lines.withColumn("n_fields", n_fields)
        .where((F.col("n_fields") != N_FIELDS) | ~time_ok)
        .withColumn("reject_reason",
                    F.when(F.col("n_fields") != N_FIELDS, F.lit("field_count"))
                    .otherwise(F.lit("bad_time")))
    )
