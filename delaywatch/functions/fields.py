"""Splitting a report line into its fields and trimming them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ";"
N_FIELDS = 21

# Positions (from 0) of the fields the reports read.
REPORT_ID = 1
REASON = 5
OCCURRED_ON = 7
BORO = 9
COMPANY = 10
DELAY = 11
LAST_UPDATED_ON = 18

# Leading and trailing characters U+0000 to U+0020, the set that Java's
# String.trim removes. Spark's trim removes spaces only, so a regular
# expression does it; \A and \z avoid '$' matching before a final newline.
_EDGE_CONTROL = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def split_fields(value: Column | str) -> Column:
    """Split a line at every ';', keeping empty leading and trailing fields.

    There is no quote handling: a ';' inside double quotes still separates.
    """
    return F.split(_col(value), SEPARATOR, -1)


def field_count(value: Column | str) -> Column:
    """Number of ';'-separated fields of a line (n separators give n + 1)."""
    return F.size(split_fields(value)).cast("int")


def field(fields: Column | str, index: int) -> Column:
    """Field ``index`` (from 0) of a split line, or NULL if the line is shorter."""
    return F.get(_col(fields), index)


def strip_control(text: Column | str) -> Column:
    """Remove characters U+0000 to U+0020 from both ends; a no-break space stays."""
    return F.regexp_replace(_col(text), _EDGE_CONTROL, "")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
