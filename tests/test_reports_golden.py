"""The three reports over ten hand-written rows, as rows and as text lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from delaywatch.operators import ranking, render, windowed
from delaywatch.operators.decode import decode_bus_log
from tests.conftest import make_line

# Made-up reports covering the slot boundaries, a company cut at '(' and a
# reason that appears only in the morning.
GOLDEN = [
    ("2015-09-01T04:59:59.999", "Heavy Traffic", "Bronx", "ACME", "10"),
    ("2015-09-01T05:00:00.000", "Heavy Traffic", "Bronx", "ACME, INC.", "30 MIN"),
    ("2015-09-01T07:15:00.000", "Mechanical Problem", "Bronx", "ACME", "31"),
    ("2015-09-01T08:00:00.000", "Heavy Traffic", "Queens", "ACME (B2)", "1 hr"),
    ("2015-09-01T11:59:59.999", "Flat Tire", "Queens", "BETA", "ott-15"),
    ("2015-09-01T12:00:00.000", "Other", "", "BETA", ""),
    ("2015-09-01T15:00:00.000", "Other", "Brooklyn", "GAMMA", "unknown"),
    ("2015-09-01T19:00:00.000", "Flat Tire", "Brooklyn", "", "20-30"),
    ("2015-09-01T19:00:00.001", "Other", "Brooklyn", "GAMMA", "5"),
    ("2015-09-03T06:00:00.000", "Heavy Traffic", "Bronx", "BETA", "15"),
]


@pytest.fixture(scope="module")
def bus_log(spark):
    lines = [(i + 1, make_line(reason=r, time=t, boro=b, company=c, delay=d)) for i, (t, r, b, c, d) in enumerate(GOLDEN)]
    return decode_bus_log(spark.createDataFrame(lines, "line_id BIGINT, value STRING"))


def _lines(df):
    return [r.line for r in df.orderBy("window_start").collect()]


def test_borough_report(bus_log):
    rows = windowed.borough_delay(bus_log, 24)
    assert sorted((str(r.window_start), r.boro, r.avg_delay) for r in rows.collect()) == [
        ("2015-09-01 00:00:00", "Bronx", 30.5), ("2015-09-01 00:00:00", "Brooklyn", 20.0),
        ("2015-09-01 00:00:00", "Queens", 35.0), ("2015-09-03 00:00:00", "Bronx", 15.0),
    ]
    assert _lines(render.render_borough_report(rows)) == [
        "2015-09-01T00:00, Bronx, 30.5, Brooklyn, 20.0, Queens, 35.0",
        "2015-09-03T00:00, Bronx, 15.0",
    ]


def test_reason_report(bus_log):
    top = ranking.top_reasons(windowed.reason_slot_counts(bus_log, 24))
    assert _lines(render.render_reason_report(top)) == [
        "2015-09-01T00:00,  AM: Heavy Traffic, Flat Tire, Mechanical Problem; PM: Other, Flat Tire, Heavy Traffic",
        "2015-09-03T00:00,  AM: Heavy Traffic; PM: Heavy Traffic",
    ]
    zero = [r for r in top.collect() if r.slot == "PM" and r.reason == "Heavy Traffic"]
    assert [(r.rank, r.n_events) for r in zero] == [(3, 0), (1, 0)] or [(r.rank, r.n_events) for r in zero] == [(1, 0), (3, 0)]


def test_company_report(bus_log):
    scores = windowed.company_scores(windowed.company_severity_counts(bus_log, 24))
    top = ranking.top_companies(scores)
    assert _lines(render.render_company_report(top)) == [
        "2015-09-01T00:00, ACME, 1.3, ACME , 0.6, BETA, 0.4",
        "2015-09-03T00:00, BETA, 0.3",
    ]


@pytest.mark.parametrize("hours,starts", [(168, ["2015-08-27", "2015-09-03"]), (720, ["2015-08-03", "2015-09-02"])])
def test_larger_windows(bus_log, hours, starts):
    rows = windowed.borough_delay(bus_log, hours)
    assert sorted({r.window_start.date().isoformat() for r in rows.collect()}) == starts
    assert all(r.window_start.weekday() == 3 for r in rows.collect()) or hours != 168


def test_scores_are_exact_tenths(spark):
    counts = spark.createDataFrame([(dt.datetime(2015, 9, 1), "A", 0, 3, 0), (dt.datetime(2015, 9, 1), "B", 1, 0, 2)],
                                   "window_start TIMESTAMP, company STRING, n_mechanical BIGINT, n_traffic BIGINT, n_other BIGINT")
    got = {r.company: r.score for r in windowed.company_scores(counts).collect()}
    assert got == {"A": 0.9, "B": 0.9}


def test_rendered_numbers(spark):
    rows = spark.createDataFrame([(dt.datetime(2015, 9, 1), "Q", 2.4e7), (dt.datetime(2015, 9, 1), "R", 1e-4)],
                                 "window_start TIMESTAMP, boro STRING, avg_delay DOUBLE")
    assert _lines(render.render_borough_report(rows)) == ["2015-09-01T00:00, Q, 2.4E7, R, 1.0E-4"]


def test_results_ignore_order_and_partitioning(spark):
    # Golden rows repeated, plus odd lines: short, wrong time, 22 fields.
    lines = [make_line(reason=r, time=t, boro=b, company=c, delay=d) for t, r, b, c, d in GOLDEN] * 3
    lines += ["x;y", make_line(time="2015-09-01T25:00:00.000"), make_line() + ";extra"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id BIGINT, value STRING")

    def results(frame):
        rows = decode_bus_log(frame)
        return (
            sorted(map(tuple, windowed.borough_delay(rows, 24).collect())),
            sorted(map(tuple, ranking.top_reasons(windowed.reason_slot_counts(rows, 24)).collect())),
            sorted(map(tuple, ranking.top_companies(
                windowed.company_scores(windowed.company_severity_counts(rows, 24))).collect())),
        )

    expected = results(df)
    assert results(df.repartition(5)) == expected
    assert results(df.orderBy(F.desc("line_id")).coalesce(1)) == expected
    assert results(df.repartition(3, "value")) == expected
