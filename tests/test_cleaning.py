"""Cleaning rules: delay, month repair, company, time and slot."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from delaywatch.functions import company_key, delay_minutes, parse_report_time, time_slot
from delaywatch.functions.delay import MONTH_PREFIXES, month_delay_minutes
from tests.conftest import make_line

from delaywatch.operators import decode as dec


def java_trim(s):
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def brute_delay(text):
    """The delay rule written out directly in Python, to check the Spark expression against."""
    t = java_trim(text).lower()
    if t == "":
        return 0
    if not ("0" <= t[0] <= "9"):
        if "---" in t:
            return None
        if "-" in t:
            prefix = t.split("-", 1)[0]
            return MONTH_PREFIXES.index(prefix) + 1 if prefix in MONTH_PREFIXES else None
        return None
    n = int(re.match(r"[0-9]+", t).group(0))
    if n > 2147483647:
        return None
    if "h" in t:
        return 60 * n if 60 * n <= 2147483647 else None
    return n if n <= 720 else None


def brute_company(text):
    s = java_trim(text)
    if s == "":
        return None
    for i, ch in enumerate(s):
        if ch in ",(":
            return s if i == len(s) - 1 else s[:i]
    return s


DELAY_CASES = [
    ("", 0), ("   ", 0), ("15", 15), (" 15 MINS ", 15), ("15-ott", 15), ("20-30", 20), ("720", 720),
    ("721", None), ("1 hr", 60), ("1 hr 30 min", 60), ("1/2 hour", 60), ("1.5 hours", 60), ("13h", 780),
    ("45min-1hr", 2700), ("ott-15", 10), ("ott-", 10), ("MAG-10", 5), ("oct-15", None), ("ott", None),
    ("ott---", None), ("-5", None), ("unknown", None), ("----", None), ("-", None), ("--", None),
    ("99999999999", None), ("40000000h", None), ("15 min", 15), ("١٥", None),
    ("\t25\t", 25), ("0", 0), ("000000000000000000000015", 15), ("?", None),
]

COMPANY_CASES = [
    ("ACME", "ACME"), (" ACME ", "ACME"), ("ACME, INC.", "ACME"), ("ACME (B2)", "ACME "),
    ("ACME,", "ACME,"), ("ACME(", "ACME("), (",", ","), ("A,,", "A"), ("(B2) ACME", ""),
    ("", None), ("   ", None), ("ACME ", "ACME "), ("\tacme\r", "acme"),
]


def _eval(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v STRING")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_delay_cases(spark):
    texts = [t for t, _ in DELAY_CASES]
    got = _eval(spark, texts, delay_minutes)
    assert got == [m for _, m in DELAY_CASES]
    assert [brute_delay(t) for t in texts] == [m for _, m in DELAY_CASES]


def test_month_repair(spark):
    got = _eval(spark, ["ott-15", "MAG-10", "gen-1", "dic-9", "oct-15", "-5", "-"], month_delay_minutes)
    assert got == [10, 5, 1, 12, None, None, None]


def test_company_cases(spark):
    got = _eval(spark, [t for t, _ in COMPANY_CASES], company_key)
    assert got == [c for _, c in COMPANY_CASES]


PIECES = list("0123456789 -hH,(mM\t otgenMAGxy:/.") + ["---", "ott-", "mag-"]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=8).map("".join), min_size=1, max_size=30))
def test_cleaning_matches_brute_force(spark, texts):
    assert _eval(spark, texts, delay_minutes) == [brute_delay(t) for t in texts]
    assert _eval(spark, texts, company_key) == [brute_company(t) for t in texts]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=20))
def test_cleaning_never_raises(spark, texts):
    lines = [";".join([t] * 21) for t in texts] + texts
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id BIGINT, value STRING")
    decoded = dec.decode_bus_log(df).collect()
    rejected = dec.rejected_lines(df).collect()
    assert len(decoded) + len(rejected) == len(lines)


TIME_CASES = [
    ("2015-09-01T06:00:00.000", "2015-09-01 06:00:00"), ("", None), ("not a date", None), ("N/A", None),
    ("2015-09-01T06:00:00", None), ("2015-13-01T06:00:00.000", None), ("2015-09-01T06:00:00.000Z", None),
    ("2015-09-01 06:00:00.000", None), ("2015-02-30T06:00:00.000", None), ("2015-09-01T24:00:00.000", None),
    ("09/01/2015 06:00", None), (" 2015-09-01T06:00:00.000", None), ("2015-09-01T06:00:00.5", None),
    ("2016-02-29T23:59:59.999", "2016-02-29 23:59:59.999"),
]


def test_time_cases(spark):
    got = _eval(spark, [t for t, _ in TIME_CASES], lambda c: parse_report_time(c).cast("string"))
    assert got == [e for _, e in TIME_CASES]


def test_slot_boundaries(spark):
    times = ["2015-09-01T04:59:59.999", "2015-09-01T05:00:00.000", "2015-09-01T11:59:59.999",
             "2015-09-01T12:00:00.000", "2015-09-01T19:00:00.000", "2015-09-01T19:00:00.001",
             "2015-09-01T00:00:00.000"]
    got = _eval(spark, times, lambda c: time_slot(parse_report_time(c)))
    assert got == [None, "AM", "AM", "PM", "PM", None, None]


def test_line_shape(spark):
    lines = [
        make_line(), make_line(n_fields=20), make_line(n_fields=22), make_line(time=""),
        ";".join(["x"] * 7 + ["2015-09-01T06:00:00.000"] + ["x"] * 4 + [""] * 9),
        make_line() + "\r",
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id BIGINT, value STRING")
    kept = sorted(r.line_id for r in dec.decode_bus_log(df).collect())
    assert kept == [0, 4, 5]
    reasons = {r.line_id: (r.n_fields, r.reject_reason) for r in dec.rejected_lines(df).collect()}
    assert reasons == {1: (20, "field_count"), 2: (22, "field_count"), 3: (21, "bad_time")}


def test_missing_line_is_quarantined(spark):
    df = spark.createDataFrame([(1, None), (2, make_line())], "line_id BIGINT, value STRING")
    assert [r.line_id for r in dec.decode_bus_log(df).collect()] == [2]
    assert [(r.line_id, r.n_fields, r.reject_reason) for r in dec.rejected_lines(df).collect()] == [(1, 0, "field_count")]


def test_decode_columns(spark):
    df = spark.createDataFrame([(7, make_line(company="ACME (B2)", delay="1 hr", boro="Queens "))],
                               "line_id BIGINT, value STRING")
    row = dec.decode_bus_log(df).first()
    assert row.asDict() == {
        "line_id": 7, "occurred_on": row.occurred_on, "boro": "Queens ", "delay_min": 60,
        "reason": "Heavy Traffic", "company": "ACME ", "slot": "AM",
    }
    assert str(row.occurred_on) == "2015-09-01 05:00:00"
