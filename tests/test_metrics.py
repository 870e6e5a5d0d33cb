"""Running totals, latency from supplied clocks, throughput."""

import datetime as dt
import random

T0 = dt.datetime(2015, 9, 1)


def test_latency_lines(spark):
    from delaywatch.operators import render
    df = spark.createDataFrame([(dt.datetime(2015, 8, 3), 5210)], "window_start TIMESTAMP, latency_ms BIGINT")
    assert render.render_latency_report(df).first().line == "2015-08-03T00:00; 5210"
    assert render.render_latency_report(df, separator=";").first().line == "2015-08-03T00:00;5210"
