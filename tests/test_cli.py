"""The command line."""

import os

from delaywatch.__main__ import main


def test_report_command_writes_the_chosen_report(spark, sf0001, tmp_path, capsys):
    assert main(["report", "--tables", sf0001, "--out", str(tmp_path), "--query", "3", "--hours", "24"]) == 0
    lines = [r.value for r in spark.read.text(str(tmp_path / "outputquery3_24.out")).collect()]
    assert lines and all(line[:16].count("-") == 2 and line[10] == "T" for line in lines)
    assert "wrote" in capsys.readouterr().out


def test_report_command_rejects_unsupported_pairs(sf0001, tmp_path, capsys):
    assert main(["report", "--tables", sf0001, "--out", str(tmp_path), "--query", "2", "--hours", "720"]) == 2
    assert "(1, 24)" in capsys.readouterr().err
    assert not os.listdir(tmp_path)


def test_persist_command_reports_counts(sf0001, tmp_path, capsys):
    assert main(["persist", "--tables", sf0001, "--out", str(tmp_path)]) == 0
    out = capsys.readouterr().out
    assert "decoded" in out and "rejected" in out
    assert os.path.isdir(tmp_path / "bus_log") and os.path.isdir(tmp_path / "quarantine")
