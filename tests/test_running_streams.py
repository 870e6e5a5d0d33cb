"""Continuous jobs on a topic: stops, restarts, offsets, files of any age and live figures."""

import os
import threading
import time
from collections import Counter

import pytest

from delaywatch.plans import topic as topic_jobs
from delaywatch.plans.select import UnsupportedReport
from delaywatch.sources import read_topic
from delaywatch.streaming import latency, rates, selected
from tests.test_streaming_topic import KAFKA, T0, _row


class Archive:
    """A folder of archived topic records to which files are added; all lines are made up."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.n = spark, str(folder), 0
        self.path = os.path.join(self.folder, "report_messages.parquet")

    def add(self, *lines, topic="bus_delay_reports", age_days=0):
        rows = [(None, (line + "\n").encode(), topic, 0, 100 * self.n + i, T0, 0) for i, line in enumerate(lines)]
        staged = os.path.join(self.folder, f"staged-{self.n}")
        self.spark.createDataFrame(rows, KAFKA).coalesce(1).write.parquet(staged)
        os.makedirs(self.path, exist_ok=True)
        (part,) = [f for f in os.listdir(staged) if f.endswith(".parquet")]
        t = time.time() - 1000 + self.n - 86_400 * age_days
        os.utime(os.path.join(staged, part), (t, t))
        os.replace(os.path.join(staged, part), os.path.join(self.path, f"file-{self.n:03d}.parquet"))
        self.n += 1


def averages(rows):
    return sorted((r.window_start.day, r.avg_delay) for r in rows.collect())


def test_second_run_lands_only_new_records(spark, tmp_path):
    archive, run = Archive(spark, tmp_path), str(tmp_path / "run")
    archive.add("a", "b")
    assert Counter(r.value for r in topic_jobs.read_kafka_lines(spark, archive.folder, run).collect()) == {"a": 1, "b": 1}
    first = set(os.listdir(os.path.join(run, "lines")))
    # Archived two weeks before the newest file, and arriving after it.
    archive.add("older", "b", age_days=14)
    found = topic_jobs.read_kafka_lines(spark, archive.folder, run).collect()
    assert Counter(r.value for r in found) == {"a": 1, "b": 2, "older": 1}
    assert {(r.partition, r.offset) for r in found} == {(0, 0), (0, 1), (0, 100), (0, 101)}
    assert first < set(os.listdir(os.path.join(run, "lines")))
    assert topic_jobs.read_kafka_lines(spark, archive.folder, run).count() == 4


def test_selected_stream_refuses_other_pairs_before_reading(spark, tmp_path):
    with pytest.raises(UnsupportedReport, match=r"\(1, 24\)"):
        selected.run_selected_stream(spark, str(tmp_path / "nothing-here"), 2, 720, run_dir=str(tmp_path / "run"))
    assert not os.path.exists(tmp_path / "run")


def test_selected_stream_reads_one_topic_and_resumes(spark, tmp_path):
    archive, run = Archive(spark, tmp_path), str(tmp_path / "run")
    archive.add(_row(1, 6, 10), _row(2, 6, 20))
    archive.add(_row(1, 6, 99), _row(9, 6, 99), topic="another")
    assert averages(selected.run_selected_stream(spark, archive.folder, run_dir=run)) == [(1, 10.0)]
    archive.add(_row(2, 7, 40), _row(3, 6, 1))
    assert averages(selected.run_selected_stream(spark, archive.folder, run_dir=run)) == [(1, 10.0), (2, 30.0)]
    top = selected.run_selected_stream(spark, archive.folder, 3, 24, run_dir=str(tmp_path / "companies"))
    assert top.columns == ["window_start", "rank", "company", "score"] and top.count() == 2
    assert averages(selected.run_selected_stream(spark, archive.folder, topic="another")) == [(1, 99.0)]


def test_input_rate_counts_rows_that_pass_the_filters(spark, tmp_path):
    archive, run = Archive(spark, tmp_path), str(tmp_path / "run")
    archive.add(_row(1, 6, 10), _row(1, 7, 10), _row(1, 3, 10), "short;line")
    first = rates.live_input_rate(spark, archive.folder, run_dir=run).collect()
    assert [(r.n_rows, r.total_rows) for r in first] == [(2, 2)] and first[0].rows_per_s > 0
    archive.add(_row(2, 6, 10), _row(2, 3, 10), _row(2, 8, 10), _row(3, 8, 10))
    again = rates.live_input_rate(spark, archive.folder, run_dir=run).orderBy("batch").collect()
    assert [(r.n_rows, r.total_rows) for r in again] == [(2, 2), (3, 5)]


def test_ranking_latency_of_both_rankings(spark, tmp_path):
    archive = Archive(spark, tmp_path)
    archive.add(_row(1, 6, 10), _row(3, 6, 10))
    rows = latency.live_ranking_latency(spark, archive.folder, run_dir=str(tmp_path / "run")).collect()
    assert sorted(r.report for r in rows) == ["companies", "reasons"]
    assert all(r.n_rows == 1 and r.latency_ms >= 0 for r in rows)


class Recorder:
    """Stands in for Spark's reader and keeps the options set on it."""

    def __init__(self):
        self.options = {}
        self.read = self.readStream = self

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, name, value):
        self.options[name] = value
        return self

    def load(self):
        return self.options


def test_topic_subscription_options():
    live = read_topic(Recorder(), "broker:9092", "reports", max_offsets_per_trigger=500, groupIdPrefix="x")
    assert live == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "reports", "startingOffsets": "earliest",
                    "failOnDataLoss": "true", "maxOffsetsPerTrigger": "500", "groupIdPrefix": "x"}
    batch = read_topic(Recorder(), "broker:9092", streaming=False)
    assert batch["endingOffsets"] == "latest" and "maxOffsetsPerTrigger" not in batch
