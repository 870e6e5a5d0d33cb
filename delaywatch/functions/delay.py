"""Free-text delay to whole minutes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from delaywatch.functions.fields import strip_control

# Italian month abbreviations, January to December. Spreadsheets turned delay
# ranges such as "10-15" into dates, which come back as "ott-15".
MONTH_PREFIXES = ["gen", "feb", "mar", "apr", "mag", "giu", "lug", "ago", "set", "ott", "nov", "dic"]

# Largest plain minute count taken at face value (12 hours).
MAX_MINUTES = 720
# Results must fit a 32-bit signed integer.
INT_MAX = 2147483647


def _normalized(text: Column | str) -> Column:
    return F.lower(strip_control(text))


def month_delay_minutes(text: Column | str) -> Column:
    """Month number (1-12) of the text before the first '-', else NULL.

    'ott-15' gives 10 and 'MAG-10' gives 5; 'oct-15', '-5' and '-' give NULL.
    """
    t = _normalized(text)
    prefix = F.substring_index(t, "-", 1)
    position = F.array_position(F.array(*[F.lit(m) for m in MONTH_PREFIXES]), prefix)
    return F.when(position > 0, position)


def delay_minutes(text: Column | str) -> Column:
    """Minutes of delay as BIGINT, or NULL when the text is not a valid delay.

    After trimming and lower-casing, the first rule that applies wins:

    * empty text is 0 minutes;
    * text not starting with an ASCII digit is NULL, except a month-mangled
      range ('ott-15' is 10); text containing '---' is always NULL;
    * otherwise n is the leading run of ASCII digits: an 'h' anywhere means
      hours (60 * n, uncapped), else n up to 720 minutes;
    * anything above 2147483647 is NULL.
    """
    t = _normalized(text)
    n = F.regexp_extract(t, r"^([0-9]+)", 1).try_cast("bigint")
    hours = n * F.lit(60)
    return (
        F.when(t == "", F.lit(0).cast("bigint"))
        .when(~t.rlike(r"^[0-9]"),
              F.when(t.contains("---"), F.lit(None))
              .when(t.contains("-"), month_delay_minutes(text)))
        .when(n.isNull() | (n > INT_MAX), F.lit(None))
        .when(t.contains("h"), F.when(hours <= INT_MAX, hours))
        .when(n <= MAX_MINUTES, n)
        .cast("bigint")
    )


def is_month_mangled(text: Column | str) -> Column:
    """True where the month rule decides the delay: non-empty text that does
    not start with an ASCII digit, contains '-' and does not contain '---'."""
    t = _normalized(text)
    return (t != "") & ~t.rlike(r"^[0-9]") & t.contains("-") & ~t.contains("---")


__all__ = ["MONTH_PREFIXES", "delay_minutes", "is_month_mangled", "month_delay_minutes"]
