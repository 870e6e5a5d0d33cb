"""Row filters on ``bus_log`` (all columns unchanged)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def has_valid_delay() -> Column:
    """The delay text gave minutes; a delay of 0 counts as valid."""
    return F.col("delay_min").isNotNull()


def has_known_borough() -> Column:
    """The borough is not exactly ''; ' ' and 'Queens ' are kept as they are."""
    return F.col("boro") != ""


def in_service_hours() -> Column:
    """05:00:00.000 to 19:00:00.000 UTC, both ends included."""
    return F.col("slot").isNotNull()


def has_known_company() -> Column:
    """The cleaned company is not NULL; '' still counts as known."""
    return F.col("company").isNotNull()


def borough_report_rows() -> Column:
    """Rows the borough delay report averages."""
    return has_valid_delay() & has_known_borough() & in_service_hours()


def company_report_rows() -> Column:
    """Rows the company score report counts."""
    return has_valid_delay() & has_known_company() & in_service_hours()


def filter_valid_delay(bus_log: DataFrame) -> DataFrame:
    return bus_log.where(has_valid_delay())


def filter_known_borough(bus_log: DataFrame) -> DataFrame:
    return bus_log.where(has_known_borough())


def filter_service_hours(bus_log: DataFrame) -> DataFrame:
    return bus_log.where(in_service_hours())


def filter_known_company(bus_log: DataFrame) -> DataFrame:
    return bus_log.where(has_known_company())
