"""The command-line runner lists every report and writes one as Parquet."""

from __future__ import annotations

import os

from queuecast.__main__ import main, reports


def test_list_names_every_report(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out.splitlines()
    assert len(printed) == len(reports()) >= 80
    assert all(len(line.split(None, 1)) == 2 for line in printed)


def test_runs_a_report(spark, data_root, tmp_path):
    assert main(["weekly_trend", f"{data_root}/sf0.001", str(tmp_path)]) == 0
    assert spark.read.parquet(os.path.join(tmp_path, "weekly_trend")).count() > 0
