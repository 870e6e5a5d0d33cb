"""Batch queries over the sf0.01 tables against DuckDB SQL stating their expected result."""

import math
import os

import duckdb
import pytest

from delaywatch.plans import borough, cleaning, companies, reasons, topic


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sorted(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["report_lines", "report_messages", "emit_clock"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_root, 'sf0.01', t)}.parquet')")
    return con


def test_odd_tables_decode_like_sql(spark, data_root):
    odd = os.path.join(data_root, "odd")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW report_lines AS SELECT * FROM read_parquet('{odd}/report_lines.parquet')")
    for query, sql in [(cleaning.decode_bus_log, cleaning.DECODE_BUS_LOG_SQL),
                       (borough.borough_delay_daily, borough.BOROUGH_DELAY_DAILY_SQL),
                       (reasons.top_reasons_daily, reasons.TOP_REASONS_DAILY_SQL),
                       (companies.top_companies_daily, companies.TOP_COMPANIES_DAILY_SQL)]:
        assert _sorted(query(spark, odd).collect()) == _sorted(con.execute(sql).fetchall())


def test_window_lists_explode_back(spark, sf001):
    lists = borough.window_result_lists(spark, sf001)
    exploded = lists.selectExpr("window_start", "inline(results)")
    assert _sorted(exploded.collect()) == _sorted(borough.borough_delay_daily(spark, sf001).collect())
    assert all(len(r.results) > 0 and [x.boro for x in r.results] == sorted(x.boro for x in r.results)
               for r in lists.collect())


def test_all_sizes_add_up(spark, sf001):
    all_sizes = borough.borough_delay_all_sizes(spark, sf001)
    for hours, job in [(24, borough.borough_delay_daily), (168, borough.borough_delay_weekly),
                       (720, borough.borough_delay_monthly)]:
        part = all_sizes.where(f"window_hours = {hours}").drop("window_hours")
        assert _sorted(part.collect()) == _sorted(job(spark, sf001).collect())


def test_quantiles_within_rank_tolerance(spark, sf001):
    from delaywatch.operators.decode import decode_bus_log
    from delaywatch.plans.inputs import report_lines
    from delaywatch.functions import window_start_of
    from pyspark.sql import functions as F
    got = {(r.window_start, r.boro): r for r in borough.approx_delay_quantiles(spark, sf001).collect()}
    rows = decode_bus_log(report_lines(spark, sf001, "line_id", "value")).where(
        "delay_min IS NOT NULL AND boro <> '' AND slot IS NOT NULL")
    groups = rows.groupBy(window_start_of("occurred_on", 168).alias("w"), "boro").agg(
        F.sort_array(F.collect_list("delay_min")).alias("v")).collect()
    assert len(groups) == len(got)
    averages = {(r.window_start, r.boro): r.avg_delay for r in borough.borough_delays(spark, sf001, 168).collect()}
    assert {k: r.avg_delay for k, r in got.items()} == averages
    for g in groups:
        r = got[(g.w, g.boro)]
        n = len(g.v)
        assert r.n_rows == n
        for p, value in ((0.5, r.p50), (0.9, r.p90)):
            target, tol = math.ceil(p * n), math.ceil(0.01 * n)
            positions = [i + 1 for i, x in enumerate(g.v) if x == value]
            assert positions and min(abs(pos - target) for pos in positions) <= tol
            if n <= 100:
                assert value == g.v[target - 1]


def test_number_text_matches_spark(spark):
    from pyspark.sql import functions as F
    values = [0.0, 20.0, 30.5, 2.4e7, 1e7, 9999999.5, 24000000.5, 1e20, 1.5e-5, 0.0005, 0.001, 0.00099,
              123456789012.25, 1 / 3, 2147483647.0, 1e-10, 0.1 + 0.2, 99999999.99, -2.5e8]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "d DOUBLE")
           .select(F.col("d").cast("string")).collect()]
    con = duckdb.connect()
    expected = [con.execute(f"SELECT {borough.java_double_text_sql('x')} FROM (SELECT {v!r}::DOUBLE AS x)").fetchone()[0]
                for v in values]
    assert got == expected
