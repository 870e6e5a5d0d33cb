"""Topic jobs at sf0.01 against a plain-Python computation of the same rules."""

import datetime as dt
import math
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from delaywatch.plans import topic
from tests.test_cleaning import brute_company, brute_delay

TIME_RE = re.compile(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\Z")
UTC = dt.timezone.utc


def brute_time(text):
    if not TIME_RE.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%f").replace(tzinfo=UTC)
    except ValueError:
        return None


def brute_slot(ts):
    ms = (ts.hour * 3600 + ts.minute * 60 + ts.second) * 1000 + ts.microsecond // 1000
    if 5 * 3_600_000 <= ms < 12 * 3_600_000:
        return "AM"
    if 12 * 3_600_000 <= ms <= 19 * 3_600_000:
        return "PM"
    return None


def epoch_ms(ts):
    return int(round(ts.timestamp() * 1000))


def window_start(ts, hours):
    size = hours * 3_600_000
    ms = epoch_ms(ts)
    return ms - ms % size


@pytest.fixture(scope="module")
def records(sf001):
    out = []
    for r in pq.read_table(os.path.join(sf001, "report_messages.parquet")).to_pylist():
        text = (r["value"] or b"").decode("utf-8", "replace")
        if text.endswith("\n"):
            text = text[:-1]
        fields = text.split(";")
        row = {"partition": r["partition"], "offset": r["offset"], "ingest": r["timestamp"], "text": text,
               "key": r["key"], "raw": r["value"], "decoded": False}
        if len(fields) == 21:
            ts = brute_time(fields[7])
            if ts is not None:
                row.update(decoded=True, ts=ts, boro=fields[9], delay=brute_delay(fields[11]), reason=fields[5],
                           company=brute_company(fields[10]), slot=brute_slot(ts))
        out.append(row)
    return out


@pytest.fixture(scope="module")
def emits(sf001):
    first = {}
    for r in pq.read_table(os.path.join(sf001, "emit_clock.parquet")).to_pylist():
        k = (r["query_name"], r["window_hours"], epoch_ms(r["window_start"]))
        first[k] = min(first.get(k, r["emitted_at"]), r["emitted_at"])
    return first


def _ms_rows(df, *cols):
    out = []
    for r in df.collect():
        out.append(tuple(epoch_ms(v.replace(tzinfo=UTC)) if isinstance(v, dt.datetime) else v
                         for v in (r[c] for c in cols)))
    return sorted(out)


def _latency(records, emits, name, hours, keep):
    last = {}
    for r in records:
        if not (r["decoded"] and keep(r)):
            continue
        w = window_start(r["ts"], hours)
        emit = emits.get((name, hours, w))
        if emit is not None and r["ingest"] <= emit:
            last[w] = max(last.get(w, r["ingest"]), r["ingest"])
    return {w: epoch_ms(emits[(name, hours, w)]) - epoch_ms(t) for w, t in last.items()}


def test_read_dedup_and_backfill(spark, sf001, records):
    got = {(r.partition, r.offset): r.value for r in topic.read_kafka_lines(spark, sf001).collect()}
    assert got == {(r["partition"], r["offset"]): r["text"] for r in records}
    first = {}
    for r in records:
        k = (r["key"], r["raw"])
        cand = (r["ingest"], r["partition"], r["offset"])
        first[k] = min(first.get(k, cand), cand)
    got = sorted((r.partition, r.offset) for r in topic.dedup_redelivered_messages(spark, sf001).collect())
    assert got == sorted((p, o) for _, p, o in first.values())
    sums = defaultdict(lambda: [0, 0])
    for r in records:
        if r["decoded"] and r["delay"] is not None and r["boro"] != "" and r["slot"] is not None:
            s = sums[(window_start(r["ts"], 24), r["boro"])]
            s[0] += r["delay"]
            s[1] += 1
    expected = sorted((w, b, s / n) for (w, b), (s, n) in sums.items())
    got = _ms_rows(topic.backfill_borough_delay_from_topic(spark, sf001), "window_start", "boro", "avg_delay")
    assert len(got) == len(expected)
    assert all(g[:2] == e[:2] and math.isclose(g[2], e[2], rel_tol=1e-12) for g, e in zip(got, expected))
