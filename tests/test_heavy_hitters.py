"""Bounded top-reason summaries against exact counts."""

import random
from collections import Counter

import datetime as dt

from delaywatch.operators import ranking
from delaywatch.streaming.heavy_hitters import counters_as_slot_counts, merge_counters


def test_summary_error_bounds():
    rnd = random.Random(11)
    for capacity in (2, 5, 20):
        for _ in range(20):
            stream = [f"r{min(int(rnd.expovariate(0.3)), 60)}" for _ in range(rnd.randint(1, 400))]
            summary = {}
            i = 0
            while i < len(stream):
                step = rnd.randint(1, 50)
                summary = merge_counters(summary, Counter(stream[i:i + step]), capacity)
                i += step
                assert len(summary) <= capacity
            true = Counter(stream)
            slack = len(stream) / (capacity + 1)
            for reason, count in true.items():
                est = summary.get(reason, 0)
                assert est <= count
                assert est >= count - slack


def test_exact_when_few_reasons():
    summary = merge_counters({}, {"a": 3, "b": 1}, 10)
    summary = merge_counters(summary, {"b": 4, "c": 2}, 10)
    assert summary == {"a": 3, "b": 5, "c": 2}


def test_counters_rank_like_the_batch_report(spark):
    w = dt.datetime(2015, 9, 1)
    counters = spark.createDataFrame(
        [(w, "AM", "a", 1), (w, "PM", "z", 4), (w, "PM", "b", 2), (w, "AM", "c", 5)],
        "window_start TIMESTAMP, slot STRING, reason STRING, n_events BIGINT")
    top = ranking.top_reasons(counters_as_slot_counts(counters), 3).collect()
    got = sorted((r.slot, r.rank, r.reason, r.n_events) for r in top)
    # A reason counted in one slot only still enters the other slot's list with 0.
    assert got == [("AM", 1, "c", 5), ("AM", 2, "a", 1), ("AM", 3, "b", 0),
                   ("PM", 1, "z", 4), ("PM", 2, "b", 2), ("PM", 3, "a", 0)]
