"""Streaming reports over drop files: lateness, watermark, restart."""

import os
import time

import pytest
from delaywatch.streaming.reports import EpochWriter, read_report_lines, read_report_output
from tests.conftest import make_line
from tests.test_reports_golden import GOLDEN

HEADER = ";".join(f"h{i}" for i in range(21))


class Drops:
    """Writes one drop file per call, each landing one second after the last."""

    def __init__(self, folder):
        self.folder = folder
        self.n = 0
        self.t0 = time.time() - 10_000

    def add(self, *lines):
        path = os.path.join(self.folder, f"day{self.n // 10}", f"delays-{self.n:04d}.csv")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join([HEADER, *lines]) + "\n")
        t = self.t0 + self.n
        os.utime(path, (t, t))
        self.n += 1


def _row(day, hour, delay, boro="Bronx"):
    return make_line(time=f"2015-09-{day:02d}T{hour:02d}:00:00.000", boro=boro, delay=str(delay))


@pytest.mark.parametrize("small", [True, False])
def test_windows_of_a_micro_batch_are_finished_in_one_part(spark, tmp_path, small):
    """Both outputs are written from one part of finished rows, without another shuffle for each."""
    closed = spark.sql("SELECT timestamp_seconds(id * 86400) AS window_start, 'Bronx' AS boro, double(id) AS avg_delay FROM range(0, 20, 1, 5)")
    EpochWriter("borough", str(tmp_path), small=small)(closed, 3)
    assert len([f for f in os.listdir(tmp_path / "rows" / "epoch=3") if f.endswith(".parquet")]) == 1
    assert read_report_output(spark, str(tmp_path), "borough").exceptAll(closed).isEmpty()
    lines = [r.line for r in read_report_lines(spark, str(tmp_path)).collect()]
    assert len(lines) == 20 and lines == sorted(lines)


CLOSED = {
    "companies": ("company", "id AS n_mechanical, 0L AS n_traffic, 0L AS n_other", ["19", "18", "17", "16", "15"]),
    "reasons": ("reason", "id AS am_count, 0L AS pm_count", ["19", "18", "17"]),
}


@pytest.mark.parametrize("report", CLOSED)
def test_one_task_ranks_windows_across_parts_of_state(spark, tmp_path, report):
    key, counts, first = CLOSED[report]
    closed = spark.sql(f"SELECT timestamp'2015-09-01' AS window_start, string(id) AS {key}, {counts} FROM range(0, 20, 1, 5)")
    EpochWriter(report, str(tmp_path), small=True)(closed, 0)
    rows = read_report_output(spark, str(tmp_path), report).orderBy("rank").collect()
    assert [r[key] for r in rows if report == "companies" or r.slot == "AM"] == first


def _golden_lines():
    ordered = sorted(GOLDEN)
    lines = [make_line(reason=r, time=t, boro=b, company=c, delay=d) for t, r, b, c, d in ordered]
    far = make_line(time="2016-01-01T06:00:00.000")
    return lines, far


EXPECTED = {
    "borough": ["2015-09-01T00:00, Bronx, 30.5, Brooklyn, 20.0, Queens, 35.0", "2015-09-03T00:00, Bronx, 15.0"],
    "reasons": ["2015-09-01T00:00,  AM: Heavy Traffic, Flat Tire, Mechanical Problem; PM: Other, Flat Tire, Heavy Traffic",
                "2015-09-03T00:00,  AM: Heavy Traffic; PM: Heavy Traffic"],
    "companies": ["2015-09-01T00:00, ACME, 1.3, ACME , 0.6, BETA, 0.4", "2015-09-03T00:00, BETA, 0.3"],
}
