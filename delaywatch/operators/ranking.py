"""Rankings within a window: top-k lists and full orderings.

Ranks come from ``row_number`` over the window's rows, so ties never widen a
list: equal values are ordered by key in code-point order. With a limit,
Spark plans a ``WindowGroupLimit`` that keeps only the top rows of each window
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                k: int | None = None, rank_col: str = "rank") -> DataFrame:
    """Number rows 1..n within each partition; keep ranks up to ``k`` if given."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= k) if k else ranked


def slot_counts_long(counts: DataFrame) -> DataFrame:
    """One row per window, slot and reason from ``am_count``/``pm_count``.

    Every reason of a window appears in both slots, zero counts included.
    """
    return counts.select(
        "window_start", "reason",
        F.expr("stack(2, 'AM', am_count, 'PM', pm_count) AS (slot, n_events)"),
    )


def top_reasons(counts: DataFrame, k: int = 3) -> DataFrame:
    """``window_start, slot, rank, reason, n_events``: top ``k`` per slot."""
    ranked = rank_within(slot_counts_long(counts), ["window_start", "slot"],
                         [F.desc("n_events"), F.asc("reason")], k)
    return ranked.select("window_start", "slot", "rank", "reason", "n_events")


def top_companies(scores: DataFrame, k: int = 5) -> DataFrame:
    """``window_start, rank, company, score``: top ``k`` by score."""
    ranked = rank_within(scores, ["window_start"], [F.desc("score"), F.asc("company")], k)
    return ranked.select("window_start", "rank", "company", "score")


def rank_by_average(averages: DataFrame) -> DataFrame:
    """Every borough of a window by average delay, highest first, no limit."""
    ranked = rank_within(averages, ["window_start"], [F.desc("avg_delay"), F.asc("boro")])
    return ranked.select("window_start", "rank", "boro", "avg_delay")


def window_result_lists(averages: DataFrame) -> DataFrame:
    """One row per window with ``results``: (boro, avg_delay) sorted by boro.

    The list holds one entry per borough of the window, a handful of rows
    after aggregation.
    """
    return averages.groupBy("window_start").agg(
        F.array_sort(F.collect_list(F.struct("boro", "avg_delay"))).alias("results")
    )
