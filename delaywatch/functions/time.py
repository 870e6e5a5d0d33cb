"""Event time, time slots and tumbling windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from delaywatch.functions.fields import _col

# Exact shape of a report time: yyyy-MM-ddTHH:mm:ss.SSS, nothing before or after.
_TIME_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 24 * MS_PER_HOUR
AM_START_MS = 5 * MS_PER_HOUR
PM_START_MS = 12 * MS_PER_HOUR
SERVICE_END_MS = 19 * MS_PER_HOUR


def parse_report_time(text: Column | str) -> Column:
    """Parse a report time as UTC, to the millisecond; NULL unless the text is
    exactly ``yyyy-MM-ddTHH:mm:ss.SSS`` and a real calendar time.

    The zone is appended explicitly so the result does not depend on the
    session time zone.
    """
    t = _col(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))
    return F.when(t.rlike(_TIME_SHAPE), parsed)


def time_slot(ts: Column | str) -> Column:
    """'AM' for [05:00, 12:00), 'PM' for [12:00, 19:00:00.000] (closed at the
    top), NULL outside service hours. Times of day are UTC milliseconds."""
    m = F.pmod(F.unix_millis(_col(ts)), F.lit(MS_PER_DAY))
    return (
        F.when((m >= AM_START_MS) & (m < PM_START_MS), F.lit("AM"))
        .when((m >= PM_START_MS) & (m <= SERVICE_END_MS), F.lit("PM"))
    )


def tumbling_window(ts: Column | str, hours: int) -> Column:
    """Epoch-aligned tumbling window struct<start, end> of ``hours`` hours.

    Weeks (168 h) therefore start on Thursday 00:00 UTC and a 720 h "month"
    is a fixed 30 days. On a stream with a watermark on ``ts`` this is the
    window that Spark closes when the watermark passes its end.
    """
    return F.window(_col(ts), f"{int(hours)} hours")


def window_start_of(ts: Column | str, hours: int) -> Column:
    """Start of the epoch-aligned ``hours``-hour window holding ``ts``."""
    size_ms = int(hours) * MS_PER_HOUR
    ms = F.unix_millis(_col(ts))
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(size_ms)))
