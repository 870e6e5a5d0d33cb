"""Column expressions that clean the free-text fields of a report line.

Each function takes and returns a :class:`pyspark.sql.Column`, so the rules run
inside Spark's generated code for batch and streaming plans alike.
"""

from delaywatch.functions.fields import field, field_count, split_fields, strip_control
from delaywatch.functions.delay import delay_minutes, month_delay_minutes, MONTH_PREFIXES
from delaywatch.functions.company import company_key
from delaywatch.functions.time import (
    parse_report_time,
    time_slot,
    tumbling_window,
    window_start_of,
)

__all__ = [
    "MONTH_PREFIXES",
    "company_key",
    "delay_minutes",
    "field",
    "field_count",
    "month_delay_minutes",
    "parse_report_time",
    "split_fields",
    "strip_control",
    "time_slot",
    "tumbling_window",
    "window_start_of",
]
