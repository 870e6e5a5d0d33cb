"""Plans, report selection, drop-file reading and written outputs."""

import contextlib
import io
import os
import re

import pytest

from delaywatch.operators import render
from delaywatch.plans import borough, cleaning, companies, reasons, select, topic


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [borough.borough_delays, reasons.top_reasons, companies.top_companies,
                                 borough.borough_delay_all_sizes])
def test_report_plans_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan
    # At most the aggregation and ranking shuffles; a round-robin spread of a
    # single-partition scan is not a shuffle of the plan.
    exchanges = [sec for sec in plan.split("\n\n") if re.match(r"\(\d+\) Exchange", sec)]
    assert len([sec for sec in exchanges if "RoundRobinPartitioning" not in sec]) <= 2
    # Only the line text is read from the table.
    assert "ReadSchema: struct<value:string>" in plan
    # No filter runs before the aggregate, so no cleaning expression is copied into one.
    filters = re.findall(r"^\(\d+\) Filter\n.*\nCondition : (.*)$", plan, re.M)
    assert all("split(" not in cond for cond in filters)


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(companies.top_companies(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan


def test_selected_report(spark, sf001, tmp_path):
    rows = select.run_selected_report(spark, sf001, 2, 168, output_dir=str(tmp_path))
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, reasons.top_reasons_weekly(spark, sf001).collect()))
    assert os.path.isdir(tmp_path / "outputquery2_168.out")
    for bad in [(2, 720), (3, 720), (4, 24), (1, 25), ("x", 24)]:
        with pytest.raises(select.UnsupportedReport, match=r"\(1, 24\)"):
            select.run_selected_report(spark, sf001, *bad, output_dir=str(tmp_path / "bad"))
    assert not os.path.exists(tmp_path / "bad")


def test_written_report_round_trips(spark, sf001, tmp_path):
    out = str(tmp_path)
    rows = borough.borough_delay_daily(spark, sf001, output_dir=out)
    written = [r.value for r in spark.read.text(os.path.join(out, "outputquery1_24.out")).collect()]
    expected = [r.line for r in render.render_borough_report(rows).orderBy("window_start").collect()]
    assert written == expected
    assert len([f for f in os.listdir(os.path.join(out, "outputquery1_24.out")) if f.startswith("part-")]) == 1
    borough.borough_delay_daily(spark, sf001, output_dir=out)
    assert [r.value for r in spark.read.text(os.path.join(out, "outputquery1_24.out")).collect()] == expected


def test_persist_bus_log_writes_partitioned_tables(spark, sf001, tmp_path):
    out = str(tmp_path)
    table = cleaning.persist_bus_log(spark, sf001, output_dir=out)
    first = sorted(map(tuple, table.collect()))
    decoded = cleaning.decode_bus_log(spark, sf001)
    assert len(first) == decoded.count()
    assert any(d.startswith("day=") for d in os.listdir(os.path.join(out, "bus_log")))
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    non_header = cleaning.read_report_files(spark, sf001).count()
    assert quarantine.count() + len(first) == non_header
    again = cleaning.persist_bus_log(spark, sf001, output_dir=out)
    assert sorted(map(tuple, again.collect())) == first


@pytest.mark.parametrize("job, name", [
    (borough.render_borough_report, "outputquery1_24.out"), (reasons.render_reason_report, "outputquery2_24.out"),
    (companies.render_company_report, "outputquery3_24.out"),
    (topic.backfill_borough_delay_from_topic, "outputquery1_24.out")])
def test_rendered_reports_are_written_in_window_order(spark, sf0001, tmp_path, job, name):
    rows = job(spark, sf0001, output_dir=str(tmp_path))
    written = [r.value for r in spark.read.text(str(tmp_path / name)).collect()]
    lines = rows if "line" in rows.columns else render.render_borough_report(rows)
    assert written and written == [r.line for r in lines.orderBy("window_start").collect()]


def test_upsert_batches_into_snapshots(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    from delaywatch.plans import quality
    from delaywatch.plans.inputs import report_lines
    lines = report_lines(spark, sf001, "line_id", "file_name", "file_modified", "value")
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    # Later files first, in three batches, to show order does not matter.
    batches = [files[i::3] for i in (2, 0, 1)]
    current = None
    for i, names in enumerate(batches):
        path = str(tmp_path / f"snapshot-{i}")
        quality.upsert_batch(spark, lines.where(F.col("file_name").isin(names)), path, current)
        current = path
    final = spark.read.parquet(current).select(*quality.dedup.VERSION_COLUMNS)
    expected = quality.upsert_bus_log(spark, sf001)
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, expected.collect()))


def test_all_reports_equal_each_report_alone(spark, sf0001, tmp_path):
    from delaywatch.plans.all_reports import write_all_reports
    alone, together = str(tmp_path / "alone"), str(tmp_path / "together")
    for query, hours in select.ALLOWED:
        select.run_selected_report(spark, sf0001, query, hours, output_dir=alone)
    rows = None
    for _ in range(2):  # a second run leaves the same files
        rows = write_all_reports(spark, sf0001, together)
    for query, hours in select.ALLOWED:
        name = f"outputquery{query}_{hours}.out"
        lines = [r.value for r in spark.read.text(f"{together}/{name}").collect()]
        assert lines == [r.value for r in spark.read.text(f"{alone}/{name}").collect()] and lines
        own = rows.where(f"query = {query} AND window_hours = {hours}").orderBy("window_start").collect()
        assert [r.line for r in own] == lines


def test_last_restatement_is_the_report(spark, sf0001):
    from delaywatch.plans.history import restated_borough_delays
    last = {}
    for r in restated_borough_delays(spark, sf0001).orderBy("landed_on").collect():
        key = (r.window_start, r.boro)
        assert r.previous_avg == last.get(key)
        last[key] = r.avg_delay
    assert last == {(r.window_start, r.boro): r.avg_delay for r in borough.borough_delays(spark, sf0001).collect()}
