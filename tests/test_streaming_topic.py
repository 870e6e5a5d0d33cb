"""Topic streams replayed from Kafka-shaped Parquet files, one file per trigger."""

import datetime as dt
import os
import time
from collections import Counter

from pyspark.sql import functions as F

from delaywatch.sources import read_topic_archive, topic_lines
from delaywatch.streaming import heavy_hitters, latency, reports
from tests.conftest import make_line

KAFKA = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"
T0 = dt.datetime(2015, 9, 1)


def _write_batches(spark, folder, batches):
    """Each batch of lines becomes one Parquet file of topic records."""
    offset = 0
    for i, lines in enumerate(batches):
        rows = []
        for line in lines:
            rows.append((None, (line + "\n").encode("utf-8"), "bus_delay_reports", 0, offset,
                         T0 + dt.timedelta(seconds=offset), 0))
            offset += 1
        path = os.path.join(folder, f"batch-{i:03d}")
        spark.createDataFrame(rows, KAFKA).coalesce(1).write.parquet(path)
        t = 1_600_000_000 + i
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (t, t))


def _row(day, hour, delay, reason="Heavy Traffic"):
    return make_line(time=f"2015-09-{day:02d}T{hour:02d}:00:00.000", delay=str(delay), reason=reason)


def _lines(spark, folder):
    records = read_topic_archive(spark, folder, "*.parquet", streaming=True, files_per_trigger=1)
    return topic_lines(records)


def test_topic_replay_drops_late_records(spark, tmp_path):
    folder = str(tmp_path / "topic")
    _write_batches(spark, folder, [[_row(1, 6, 10)], [_row(2, 6, 20)], [_row(3, 6, 30)], [_row(1, 7, 99)],
                                   [_row(5, 6, 1)]])
    rows = reports.run_report_stream(_lines(spark, folder), "borough", 24, str(tmp_path / "run"))
    got = sorted((r.window_start.day, r.avg_delay) for r in rows.collect())
    assert got == [(1, 10.0), (2, 20.0), (3, 30.0)]


def test_bounded_heavy_hitters_stay_within_bounds(spark, tmp_path):
    folder = str(tmp_path / "topic")
    reasons = [f"R{i % 7}" if i % 3 else "Heavy Traffic" for i in range(60)]
    batches = [[_row(1, 6 + (i % 5), 5, reason=r) for i, r in enumerate(reasons[j:j + 12])] for j in range(0, 60, 12)]
    batches.append([_row(3, 6, 5)])
    _write_batches(spark, folder, batches)
    true = Counter(reasons)
    n = len(reasons)
    exact_third = sorted(true.values(), reverse=True)[2]
    for salts in (1, 4):
        run = str(tmp_path / f"run-{salts}")
        query = heavy_hitters.start_approx_top_reasons(_lines(spark, folder), os.path.join(run, "out"),
                                                       os.path.join(run, "ck"), 24, capacity=3, salts=salts)
        query.awaitTermination()
        got = reports.read_report_output(spark, os.path.join(run, "out"), "reasons").collect()
        am = [r for r in got if r.slot == "AM"]
        assert sorted(r.rank for r in am) == [1, 2, 3]
        for r in am:
            assert r.n_events <= true[r.reason]
            assert r.n_events >= true[r.reason] - n / 4
            assert true[r.reason] >= exact_third - n / 2
        assert [r.reason for r in am if r.rank == 1] == ["Heavy Traffic"]


def test_each_approximate_window_is_emitted_once(spark, tmp_path):
    """The third file has a row of a window that the second one closes; it still counts."""
    folder, run = str(tmp_path / "topic"), str(tmp_path / "run")
    first = [_row(1, 6, i, reason=f"R{i % 5}") for i in range(30)]
    _write_batches(spark, folder, [first, [_row(3, 6, 5)], [_row(1, 7, 5, reason="R0")], [_row(6, 6, 5)], [_row(9, 6, 5)]])
    heavy_hitters.start_approx_top_reasons(_lines(spark, folder), os.path.join(run, "out"),
                                           os.path.join(run, "ck"), 24, salts=8).awaitTermination()
    got = reports.read_report_output(spark, os.path.join(run, "out"), "reasons").collect()
    keys = [(r.window_start, r.slot, r.rank) for r in got]
    assert len(keys) == len(set(keys))
    assert [(r.reason, r.n_events) for r in got if (r.window_start.day, r.slot, r.rank) == (1, "AM", 1)] == [("R0", 7)]


def test_latency_includes_the_write(spark, tmp_path):
    @F.udf("long")
    def slow(n):
        time.sleep(1.5)
        return n

    rows = spark.createDataFrame([(T0, 2, dt.datetime.now(dt.timezone.utc))], "window_start TIMESTAMP, n_rows BIGINT, last_arrival TIMESTAMP")
    latency.LatencyWriter(str(tmp_path))(rows.withColumn("n_rows", slow("n_rows")), 0)
    assert spark.read.parquet(str(tmp_path / "latency")).first().latency_ms >= 1500


def test_live_latency_is_measured_per_emitted_window(spark, tmp_path):
    folder = str(tmp_path / "topic")
    _write_batches(spark, folder, [[_row(1, 6, 10), _row(1, 8, 20)], [_row(2, 6, 5)], [_row(3, 6, 1)]])
    lines = _lines(spark, folder)
    run = str(tmp_path / "run")
    query = (latency.window_arrivals(lines, 24).writeStream.outputMode("append")
             .foreachBatch(latency.LatencyWriter(os.path.join(run, "out")))
             .option("checkpointLocation", os.path.join(run, "ck")).trigger(availableNow=True).start())
    query.awaitTermination()
    got = spark.read.parquet(os.path.join(run, "out", "latency")).orderBy("window_start").collect()
    assert [(r.window_start.day, r.n_rows) for r in got] == [(1, 2), (2, 1)]
    assert all(r.latency_ms >= 0 and r.emitted_at >= r.last_arrival for r in got)
