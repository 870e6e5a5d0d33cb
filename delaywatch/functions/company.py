"""Company names cut to a grouping key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from delaywatch.functions.fields import strip_control


def company_key(text: Column | str) -> Column:
    """Cut a company name at its first ',' or '(' so written variants group.

    The name is trimmed (U+0000 to U+0020) first; blank gives NULL. The cut part
    is not trimmed again and keeps its case, so 'ACME (B2)' gives 'ACME '. A
    delimiter that is the last character cuts nothing ('ACME,' stays), and a
    leading one gives ''.
    """
    s = strip_control(text)
    return F.when(s != "", F.regexp_replace(s, r"(?s)[,(].+", ""))
