"""Deduplication: topic redeliveries and report revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaywatch.operators.decode import BUS_LOG_COLUMNS

# Columns of the current-version table; ``file_modified`` is kept beside them
# so that later merges can break ties the same way.
VERSION_COLUMNS = ["report_id", "line_id", "updated_at", *BUS_LOG_COLUMNS]


def first_deliveries(records: DataFrame) -> DataFrame:
    """One record per group of copies (same key and value bytes, NULL keys
    equal): the earliest by timestamp, then partition, then offset.

    Records are grouped by digests of key and value, keeping the minimum of a
    struct, so a record redelivered many times is combined before the shuffle
    and no sort compares whole values.
    """
    first = F.min(F.struct("timestamp", "partition", "offset", "key", "value")).alias("_first")
    return records.groupBy(F.sha2("key", 256).alias("_key"), F.sha2("value", 256).alias("_value")).agg(first).select(
        *[F.col(f"_first.{c}").alias(c) for c in ("partition", "offset", "timestamp", "key", "value")])


def current_versions(rows: DataFrame) -> DataFrame:
    """Latest version per ``report_id`` by (updated_at, file_modified, line_id).

    NULL ``updated_at`` sorts lowest. Exact repeats collapse to one row. The
    maximum of a struct is an ordinary aggregate, combined map-side, so a
    report revised many times stays cheap.
    """
    order = ["updated_at", "file_modified", "line_id"]
    payload = [c for c in rows.columns if c not in order and c != "report_id"]
    latest = F.max(F.struct(*order, *payload)).alias("_v")
    return rows.groupBy("report_id").agg(latest).select("report_id", "_v.*")


def merge_versions(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge a batch of versions into a current-version table.

    Unseen report ids are inserted and a row is replaced only by a newer
    version, so merging batches one after another, in any order, equals
    :func:`current_versions` of all of them at once.
    """
    return current_versions(current.unionByName(incoming))
