"""What the topic streams make of records that arrive late, computed as batch jobs.

A record arrives at the latest broker time found in its partition up to its
own offset; streams read records by arrival, then partition, then offset. The
watermark before a record trails the latest event time read so far by one
second, and a row whose window ended at or before it is ignored as late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaywatch.functions import window_start_of
from delaywatch.operators.decode import DECODED, decode_lines
from delaywatch.operators.filters import borough_report_rows, company_report_rows, in_service_hours
from delaywatch.operators.scan import in_ranges, running
from delaywatch.plans.inputs import topic_records
from delaywatch.plans.lateness import WATERMARK_DELAY_MS
from delaywatch.plans.output import write_table
from delaywatch.session import new_run_dir, use_utc
from delaywatch.sources import load_table, topic_lines

MS_PER_HOUR = 3_600_000

#: The reports of the topic streams: name in the emission log, window sizes, rows counted.
STREAMED_REPORTS = {
    "borough_delay": ((24, 168, 720), borough_report_rows),
    "top_reasons": ((24, 168), in_service_hours),
    "top_companies": ((24, 168), company_report_rows),
}


def in_reading_order(records: DataFrame) -> DataFrame:
    """Topic records decoded and scanned in the order in which streams read them.

    One row per record: ``partition``, ``offset``, ``occurred_on`` (NULL if
    the record gives no report), ``boro``, ``delay_min``, a flag per report of
    :data:`STREAMED_REPORTS` for the rows that it counts, and ``seen_ms``, the
    latest event time of all records read before (NULL before the first).
    The order in which ``records`` are stored does not matter.
    """
    decoded = decode_lines(topic_lines(records))
    flags = [(F.col(DECODED) & F.coalesce(rows(), F.lit(False))).alias(name) for name, (_, rows) in STREAMED_REPORTS.items()]
    narrow = decoded.select("partition", "offset", "ingest_ts", "occurred_on", "boro", "delay_min", *flags)
    stored = ["partition", "offset"]
    arrived = running(in_ranges(narrow, *stored), {"arrived_at": ("max", F.col("ingest_ts"))}, stored, within="partition")
    read = ["arrived_at", *stored]
    return running(in_ranges(arrived.drop("ingest_ts"), *read), {"seen_ms": ("max", F.unix_millis("occurred_on"))}, read, own=False)


def window_end_ms(hours: int, ts: str = "occurred_on") -> Column:
    return F.unix_millis(window_start_of(ts, hours)) + hours * MS_PER_HOUR


def is_late(hours: int) -> Column:
    """Whether a stream of ``hours``-hour windows ignores a row of :func:`in_reading_order`."""
    return F.coalesce(window_end_ms(hours) <= F.col("seen_ms") - WATERMARK_DELAY_MS, F.lit(False))


def topic_late_rows_by_window(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """Per window with a late row: rows of the borough report that its topic stream ignores (``n_late``) and all (``n_rows``)."""
    rows = in_reading_order(topic_records(spark, tables_dir)).where("borough_delay")
    return (rows.groupBy(window_start_of("occurred_on", hours).alias("window_start"))
            .agg(F.count_if(is_late(hours)).alias("n_late"), F.count(F.lit(1)).alias("n_rows")).where("n_late > 0"))


def stream_backfill_differences(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """The late records behind each difference between streamed and backfilled borough averages.

    A window and borough differ if the stream counted none of their rows, or
    if the means with and without the late rows are unequal as exact
    fractions. Taking the returned records out of the backfill gives the
    stream's averages.
    """
    rows = in_reading_order(topic_records(spark, tables_dir)).where("borough_delay").select(
        window_start_of("occurred_on", hours).alias("window_start"), "boro", "partition", "offset", "delay_min", is_late(hours).alias("late"))
    rows = write_table(rows, new_run_dir(spark, "late-rows"))
    on_time = ~F.col("late")
    sums = rows.groupBy("window_start", "boro").agg(
        F.sum("delay_min").alias("all_sum"), F.count(F.lit(1)).alias("all_n"),
        F.sum(F.when(on_time, F.col("delay_min"))).alias("kept_sum"), F.count_if(on_time).alias("kept_n"))

    def exact(sum_: str, n: str) -> Column:
        return F.col(sum_).cast("decimal(19,0)") * F.col(n).cast("decimal(19,0)")

    differ = sums.where((F.col("kept_n") == 0) | (exact("all_sum", "kept_n") != exact("kept_sum", "all_n"))).select(
        "window_start", "boro", F.when(F.col("kept_n") > 0, F.col("kept_sum") / F.col("kept_n")).alias("stream_avg"),
        (F.col("all_sum") / F.col("all_n")).alias("backfill_avg"))
    return rows.where("late").join(differ, ["window_start", "boro"]).select(
        "window_start", "boro", "stream_avg", "backfill_avg", "partition", "offset", "delay_min")


def audit_emitted_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows that the topic streams owed and did not emit exactly once.

    A window is owed if a row of its report was not late and the final
    watermark has passed its end. Rows are first summed up by day: whether one
    of them was in time depends only on the least ``seen_ms`` among them.
    """
    first = F.coalesce("seen_ms", F.lit(-(1 << 62)))  # nothing read before: never late
    days = in_reading_order(topic_records(spark, tables_dir)).groupBy(window_start_of("occurred_on", 24).alias("day")).agg(
        F.max(F.unix_millis("occurred_on")).alias("last_ms"), *(F.min(F.when(F.col(name), first)).alias(name) for name in STREAMED_REPORTS))
    days = write_table(days, new_run_dir(spark, "owed-windows"))
    sized = F.explode(F.array(*(F.struct(F.lit(name).alias("query_name"), F.lit(hours).alias("window_hours"), F.col(name).alias("seen_ms"))
                                for name, (sizes, _) in STREAMED_REPORTS.items() for hours in sizes)))
    rows = days.where("day IS NOT NULL").select("day", sized.alias("r")).select("day", "r.*").where("seen_ms IS NOT NULL")
    size, day = F.col("window_hours") * F.lit(MS_PER_HOUR).cast("long"), F.unix_millis("day")
    windows = rows.groupBy("query_name", "window_hours", (day - F.pmod(day, size)).alias("start_ms")).agg(F.min("seen_ms").alias("seen_ms"))
    end = F.col("start_ms") + size
    final = days.agg((F.max("last_ms") - WATERMARK_DELAY_MS).alias("final_ms"))  # one row
    owed = windows.join(F.broadcast(final), (end > F.col("seen_ms") - WATERMARK_DELAY_MS) & (end <= F.col("final_ms"))).select(
        "query_name", "window_hours", F.timestamp_millis("start_ms").alias("window_start"))
    use_utc(spark)
    emitted = load_table(spark, tables_dir, "emit_clock").groupBy("query_name", "window_hours", "window_start").agg(
        F.count_distinct("emitted_at").alias("n"), F.min("emitted_at").alias("first_emitted_at"), F.max("emitted_at").alias("last_emitted_at"))
    found = owed.join(emitted, ["query_name", "window_hours", "window_start"], "left")
    return found.select("query_name", "window_hours", "window_start", F.coalesce("n", F.lit(0)).alias("n_emitted"),
                        "first_emitted_at", "last_emitted_at").where("n_emitted != 1")


def choose_watermark_delay(spark: SparkSession, tables_dir: str, one_in: tuple[int, ...] = (10, 100, 1000)) -> DataFrame:
    """The shortest watermark delay at which the borough streams lose at most one row in ``one_in``, per window size.

    A row is late at every delay up to the time by which its window had ended
    when it was read. Rows are counted by that time, and the counts added up
    from the longest down; the delay is one millisecond above the first time
    at which too many rows are late.
    """
    sizes = STREAMED_REPORTS["borough_delay"][0]
    rows = in_reading_order(topic_records(spark, tables_dir)).where("borough_delay")
    behind = F.explode(F.array(*(F.struct(F.lit(h).alias("window_hours"), (F.col("seen_ms") - window_end_ms(h)).alias("behind_ms")) for h in sizes)))
    # Rows in time at any delay count together, as the lowest value.
    behind_ms = F.when(F.col("behind_ms") >= 0, F.col("behind_ms")).otherwise(-1)
    counts = rows.select(behind.alias("b")).select("b.*").groupBy("window_hours", behind_ms.alias("behind_ms")).agg(F.count(F.lit(1)).alias("n"))
    order = ["window_hours", F.desc("behind_ms")]
    counts = in_ranges(counts, *order)
    summed = running(counts, {"n_late": ("sum", F.col("n"))}, order, within="window_hours")
    total = counts.groupBy("window_hours").agg(F.sum("n").alias("n_rows"))  # one row a size
    each = summed.join(F.broadcast(total), "window_hours").withColumn("one_in", F.explode(F.array(*map(F.lit, one_in))))
    late = F.col("behind_ms") >= 0
    too_many = late & (F.col("n_late") * F.col("one_in") > F.col("n_rows"))
    stop = F.max(F.when(too_many, F.struct("behind_ms", (F.col("n_late") - F.col("n")).alias("n_late"))))
    return each.groupBy("window_hours", "one_in", "n_rows").agg(stop.alias("stop"), F.max(F.when(late, F.col("n_late"))).alias("all_late")).select(
        "window_hours", "one_in", F.coalesce(F.col("stop.behind_ms") + 1, F.lit(0)).alias("delay_ms"),
        F.coalesce("stop.n_late", "all_late", F.lit(0)).alias("n_late"), "n_rows")
