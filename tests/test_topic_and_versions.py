"""Topic records, redeliveries, report revisions."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from delaywatch.operators import dedup
from delaywatch.operators.decode import with_report_version
from delaywatch.sources import topic_lines
from tests.conftest import make_line

KAFKA = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"
T0 = dt.datetime(2015, 9, 1, 8, 0, 0)


def _record(key, value, partition, offset, seconds):
    return (key, value, "bus_delay_reports", partition, offset, T0 + dt.timedelta(seconds=seconds), 0)


def test_topic_lines_decode_values(spark):
    # Made-up record values: valid UTF-8, Latin-1, cut mid-character, empty.
    values = [b"caf\xc3\xa9;x\n", b"caf\xe9;x\n", b"ab\xe2\x82", b"", b"a\r\n", b"two\n\n"]
    df = spark.createDataFrame([_record(None, v, 0, i, i) for i, v in enumerate(values)], KAFKA)
    got = [r.value for r in topic_lines(df).orderBy("offset").collect()]
    assert got == ["café;x", "caf�;x", "ab�", "", "a\r", "two\n"]
    assert topic_lines(df).columns == ["partition", "offset", "ingest_ts", "value"]


def test_first_deliveries(spark):
    rows = [
        _record(b"BD-1", b"line1\n", 0, 10, 5), _record(b"BD-1", b"line1\n", 1, 3, 60),
        _record(None, b"line2\n", 1, 4, 7), _record(None, b"line2\n", 0, 11, 7),
        _record(b"BD-2", b"line2\n", 2, 1, 1), _record(None, b"line3\n", 0, 12, 9),
    ]
    df = spark.createDataFrame(rows, KAFKA)
    got = sorted((r.partition, r.offset) for r in dedup.first_deliveries(df).collect())
    # line2 with a NULL key: equal timestamps, so the lower partition wins.
    assert got == [(0, 10), (0, 11), (0, 12), (2, 1)]


def _version_rows(spark, specs):
    lines = [(i, T0 + dt.timedelta(hours=fm), make_line(report_id=rid, updated=upd, delay=str(i)))
             for i, (rid, upd, fm) in enumerate(specs)]
    df = spark.createDataFrame(lines, "line_id BIGINT, file_modified TIMESTAMP, value STRING")
    return with_report_version(df).drop("value")


SPECS = [
    ("1", "2015-09-01T10:00:00.000", 0), ("1", "2015-09-01T12:00:00.000", 1), ("1", "", 2),
    ("2", "", 0), ("2", "", 0), ("3", "2015-09-02T10:00:00.000", 3), ("3", "2015-09-02T10:00:00.000", 1),
    ("4", "bad", 5),
]


def test_current_versions(spark):
    got = {r.report_id: r.line_id for r in dedup.current_versions(_version_rows(spark, SPECS)).collect()}
    assert got == {"1": 1, "2": 4, "3": 5, "4": 7}


@settings(max_examples=5, deadline=None)
@given(st.randoms(use_true_random=False), st.integers(min_value=1, max_value=4))
def test_merge_in_any_order_and_batches(spark, rnd, n_batches):
    rows = _version_rows(spark, SPECS).collect()
    expected = sorted(map(tuple, dedup.current_versions(_version_rows(spark, SPECS)).collect()))
    order = list(rows)
    rnd.shuffle(order)
    schema = _version_rows(spark, SPECS).schema
    current = spark.createDataFrame([], schema)
    for b in range(n_batches):
        part = order[b::n_batches]
        current = dedup.merge_versions(current, spark.createDataFrame(part, schema)) if part else current
    once_more = dedup.merge_versions(current, spark.createDataFrame(order[:2], schema))
    assert sorted(map(tuple, current.collect())) == expected
    assert sorted(map(tuple, once_more.collect())) == expected
