"""Top reasons per slot with bounded state per window (Misra-Gries).

Each window keeps at most ``capacity`` counters per slot, however many
distinct reasons arrive. Merging a micro-batch into the summary and cutting
back to ``capacity`` counters subtracts the (capacity + 1)-th largest count
from all of them (the mergeable form of the Misra-Gries summary), so every
estimate is at most the true count and falls short of it by at most
N / (capacity + 1) for a slot with N rows.

A window's summary is split into groups by a hash of the whole row, so the
rows of a busy window, and those of one dominant reason, are counted by several
tasks. A reason's counters are added up over the groups, and so are their
errors: N / (capacity + 1) in all. In the micro-batch whose watermark has
passed the window's end, all groups hand over their counters together, and the
window is ranked once with the batch ranking.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from delaywatch.functions import tumbling_window
from delaywatch.operators.decode import decode_bus_log
from delaywatch.session import new_run_dir, ship_package
from delaywatch.streaming.reports import EpochWriter, read_report_output, with_event_time
from delaywatch.streaming.topic import topic_line_stream

DEFAULT_CAPACITY = 1000
# Each window's summary is split over this many groups by a hash of the row,
# so a window, or a reason, holding a large share of the rows is spread over
# as many tasks.
DEFAULT_SALTS = 16
COUNTER_SCHEMA = "window_start TIMESTAMP, slot STRING, reason STRING, n_events BIGINT"
STATE_SCHEMA = ("am_reasons ARRAY<STRING>, am_counts ARRAY<BIGINT>, "
                "pm_reasons ARRAY<STRING>, pm_counts ARRAY<BIGINT>")


def merge_counters(counters: dict[str, int], batch: dict[str, int], capacity: int) -> dict[str, int]:
    """Add ``batch`` counts to a summary and cut it back to ``capacity``."""
    merged = dict(counters)
    for reason, n in batch.items():
        merged[reason] = merged.get(reason, 0) + int(n)
    if len(merged) <= capacity:
        return merged
    cut = sorted(merged.values(), reverse=True)[capacity]
    return {r: n - cut for r, n in merged.items() if n > cut}


def _summary_update(capacity: int):
    def closed(window, am: dict[str, int], pm: dict[str, int]) -> pd.DataFrame:
        rows = [(window["start"], slot, reason, n)
                for slot, counters in (("AM", am), ("PM", pm)) for reason, n in counters.items()]
        return pd.DataFrame(rows, columns=["window_start", "slot", "reason", "n_events"])

    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        window = key[0]
        if state.exists:
            am_r, am_c, pm_r, pm_c = state.get
            am, pm = dict(zip(am_r, am_c)), dict(zip(pm_r, pm_c))
        else:
            am, pm = {}, {}
        if state.hasTimedOut:
            # The window has closed: hand over this group's counters.
            state.remove()
            yield closed(window, am, pm)
            return
        for pdf in batches:
            in_hours = pdf[pdf["slot"].notna()]
            for slot, target in (("AM", am), ("PM", pm)):
                counts = in_hours.loc[in_hours["slot"] == slot, "reason"].value_counts()
                merged = merge_counters(target, counts.to_dict(), capacity)
                target.clear()
                target.update(merged)
        end_ms = int(pd.Timestamp(window["end"]).value // 1_000_000)
        if end_ms <= state.getCurrentWatermarkMs():
            # Rows that came just in time: the window's other groups time out
            # in this same micro-batch, and later rows are late.
            if state.exists:
                state.remove()
            yield closed(window, am, pm)
            return
        state.update((list(am), list(am.values()), list(pm), list(pm.values())))
        state.setTimeoutTimestamp(end_ms - 1)
        yield pd.DataFrame([], columns=["window_start", "slot", "reason", "n_events"])
    return update


def window_counters(bus_log: DataFrame, hours: int = 24, capacity: int = DEFAULT_CAPACITY,
                    salts: int = DEFAULT_SALTS) -> DataFrame:
    """Streaming Misra-Gries counters per slot of each closed window.

    ``bus_log`` must carry a watermark on ``occurred_on``. Columns that tell
    rows apart, such as their place in the topic, spread them evenly. Only the
    window struct, slot, reason and the salt reach the stateful step, so rows are
    late exactly when their window has closed; rows outside service hours
    still move the watermark. Each (window, salt) group keeps at most
    ``capacity`` counters per slot.
    """
    ship_package(bus_log.sparkSession)
    rows = bus_log.select(
        tumbling_window("occurred_on", hours).alias("window"),
        F.pmod(F.xxhash64(*bus_log.columns), F.lit(int(salts))).alias("salt"),
        "slot", "reason",
    )
    return rows.groupBy("window", "salt").applyInPandasWithState(
        _summary_update(capacity), COUNTER_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.EventTimeTimeout)


def counters_as_slot_counts(counters: DataFrame) -> DataFrame:
    """Counters of all groups of a window as ``window_start, reason,
    am_count, pm_count``; a reason counted in one slot only gets 0 in the
    other, so it still enters both rankings."""
    return counters.groupBy("window_start", "reason").agg(
        F.sum(F.when(F.col("slot") == "AM", F.col("n_events")).otherwise(F.lit(0))).cast("bigint").alias("am_count"),
        F.sum(F.when(F.col("slot") == "PM", F.col("n_events")).otherwise(F.lit(0))).cast("bigint").alias("pm_count"),
    )


def start_approx_top_reasons(lines: DataFrame, output_dir: str, checkpoint_dir: str, hours: int = 24,
                             capacity: int = DEFAULT_CAPACITY, salts: int = DEFAULT_SALTS,
                             k: int = 3) -> StreamingQuery:
    """Run the bounded top-reasons report over report lines. Closed windows'
    counters are ranked in ``foreachBatch`` with the batch ranking and written
    per epoch (see :class:`~delaywatch.streaming.reports.EpochWriter`)."""
    bus_log = with_event_time(decode_bus_log(lines))
    writer = EpochWriter("reasons", output_dir, k, prepare=counters_as_slot_counts)
    return (
        window_counters(bus_log, hours, capacity, salts)
        .writeStream.outputMode("append").foreachBatch(writer)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True).start()
    )


def approx_top_reasons_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                              hours: int = 24, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Approximate top reasons per slot of each closed window of the topic."""
    run_dir = run_dir or new_run_dir(spark, "topic-approx-reasons")
    query = start_approx_top_reasons(topic_line_stream(spark, tables_dir), os.path.join(run_dir, "output"),
                                     os.path.join(run_dir, "checkpoint"), hours, capacity)
    query.awaitTermination()
    return read_report_output(spark, os.path.join(run_dir, "output"), "reasons")
