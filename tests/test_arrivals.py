"""Late records of the topic streams against a plain loop over the records in reading order."""

import datetime as dt
from collections import defaultdict

import pytest

from delaywatch.operators.scan import in_ranges, running
from delaywatch.plans import arrivals, topic
from tests.test_topic_bruteforce import emits, epoch_ms, records, window_start

UTC = dt.timezone.utc
FIXTURES = (records, emits)
HOUR = 3_600_000

#: Rows that each report counts.
KEEP = {
    "borough_delay": lambda r: r["delay"] is not None and r["boro"] != "" and r["slot"] is not None,
    "top_reasons": lambda r: r["slot"] is not None,
    "top_companies": lambda r: r["delay"] is not None and r["company"] is not None and r["slot"] is not None,
}


@pytest.fixture(scope="module")
def read(records):
    """Decoded records in reading order, each with the latest event time read before it."""
    arrived, out, seen = {}, [], None
    for r in sorted(records, key=lambda r: (r["partition"], r["offset"])):
        r["arrived"] = arrived[r["partition"]] = max(r["ingest"], arrived.get(r["partition"], r["ingest"]))
    for r in sorted(records, key=lambda r: (r["arrived"], r["partition"], r["offset"])):
        if r["decoded"]:
            out.append((r, seen))
            seen = max(seen or 0, epoch_ms(r["ts"]))
    return out, seen


def late(row, seen, hours, delay=1000):
    return seen is not None and window_start(row["ts"], hours) + hours * HOUR <= seen - delay


def ms(ts):
    return epoch_ms(ts.replace(tzinfo=UTC))


def test_late_rows_by_window(spark, sf001, read):
    expected = defaultdict(lambda: [0, 0])
    for r, seen in read[0]:
        if KEEP["borough_delay"](r):
            counts = expected[window_start(r["ts"], 24)]
            counts[0] += late(r, seen, 24)
            counts[1] += 1
    found = {ms(r.window_start): [r.n_late, r.n_rows] for r in arrivals.topic_late_rows_by_window(spark, sf001).collect()}
    assert found and found == {w: c for w, c in expected.items() if c[0]}


def test_storage_order_does_not_matter(spark, sf0001):
    from delaywatch.sources import load_table
    table = load_table(spark, sf0001, "report_messages")
    rows = [sorted(map(tuple, arrivals.in_reading_order(t).drop("_part").collect()), key=str)
            for t in (table, table.orderBy("value").repartition(7))]
    assert rows[0] == rows[1]


def test_differences_explain_the_stream(spark, sf001, read):
    """Without the listed records, the backfill is what a stream in reading order emits."""
    stream, whole = defaultdict(list), defaultdict(dict)
    for r, seen in read[0]:
        if KEEP["borough_delay"](r):
            key = (window_start(r["ts"], 24), r["boro"])
            whole[key][r["partition"], r["offset"]] = r["delay"]
            if not late(r, seen, 24):
                stream[key].append(r["delay"])
    listed = arrivals.stream_backfill_differences(spark, sf001).collect()
    backfill = {(ms(r.window_start), r.boro): r.avg_delay for r in topic.backfill_borough_delay_from_topic(spark, sf001).collect()}
    changed = set()
    for r in listed:
        key = (ms(r.window_start), r.boro)
        changed.add(key)
        assert whole[key].pop((r.partition, r.offset)) == r.delay_min
        assert r.backfill_avg == backfill[key]
        assert r.stream_avg == (sum(stream[key]) / len(stream[key]) if stream[key] else None)
    assert changed
    for key, delays in whole.items():
        if key in changed:
            assert sorted(delays.values()) == sorted(stream[key])
        else:
            assert sum(delays.values()) * len(stream[key]) == sum(stream[key]) * len(delays) and stream[key]


def test_audit_lists_owed_windows_not_emitted_once(spark, sf001, read):
    import os
    import pyarrow.parquet as pq
    clock = defaultdict(set)
    for r in pq.read_table(os.path.join(sf001, "emit_clock.parquet")).to_pylist():
        clock[r["query_name"], r["window_hours"], epoch_ms(r["window_start"])].add(epoch_ms(r["emitted_at"]))
    owed = {(name, hours, window_start(r["ts"], hours)) for name, (sizes, _) in arrivals.STREAMED_REPORTS.items() for hours in sizes
            for r, seen in read[0] if KEEP[name](r) and not late(r, seen, hours)
            and window_start(r["ts"], hours) + hours * HOUR <= read[1] - 1000}
    expected = {(*w, len(clock[w]), min(clock[w], default=None), max(clock[w], default=None)) for w in owed if len(clock[w]) != 1}
    found = {(r.query_name, r.window_hours, ms(r.window_start), r.n_emitted, r.first_emitted_at and ms(r.first_emitted_at),
              r.last_emitted_at and ms(r.last_emitted_at)) for r in arrivals.audit_emitted_windows(spark, sf001).collect()}
    assert found and found == expected


def test_watermark_delay_is_the_shortest(spark, sf001, read):
    rows = [(r, seen) for r, seen in read[0] if KEEP["borough_delay"](r)]

    def lost(hours, delay):
        return sum(late(r, seen, hours, delay) for r, seen in rows)

    found = arrivals.choose_watermark_delay(spark, sf001).collect()
    assert {(r.window_hours, r.one_in) for r in found} == {(h, n) for h in (24, 168, 720) for n in (10, 100, 1000)}
    for r in found:
        assert r.n_rows == len(rows) and r.n_late == lost(r.window_hours, r.delay_ms)
        assert r.n_late * r.one_in <= r.n_rows
        assert r.delay_ms == 0 or lost(r.window_hours, r.delay_ms - 1) * r.one_in > r.n_rows


def test_running_aggregates_match_loops(spark):
    """Groups that reach over several ranges, groups within one, null groups and null values."""
    rows = [((i * 7919) % 997, None if i % 11 == 0 else ["a", "b", "a", None][i % 4] if i % 5 else f"g{i}", i % 13 or None) for i in range(997)]
    df = spark.createDataFrame(rows, "k long, g string, v long").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        from pyspark.sql import functions as F
        values = {"total": ("sum", F.col("v")), "top": ("max", F.col("v")), "mixed": ("bit_xor", F.col("v"))}
        whole = running(in_ranges(df, "k"), values, ["k"]).collect()
        apart = running(in_ranges(df, "g", "k"), values, ["g", "k"], within="g", own=False).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    def check(found, group, own):
        state = defaultdict(lambda: (0, None, 0))
        for r in sorted(found, key=lambda r: r.k):
            before = state[group(r)]
            after = before if r.v is None else (before[0] + r.v, max(before[1] or r.v, r.v), before[2] ^ r.v)
            state[group(r)] = after
            assert (r.total, r.top, r.mixed) == (after if own else before)

    assert len(whole) == len(apart) == len(rows) and len({r._part for r in whole}) > 2
    check(whole, lambda r: 0, True)
    check(apart, lambda r: r.g, False)
