"""The command line lists jobs and writes a job's result."""

import glob
import os
import tempfile

from seatwise.__main__ import main


def test_list(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "overlap_report:" in out and "chronology_table:" in out


def test_run_writes_csv(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "headcount")
    assert main(["run", "term_headcount", "--input", small_dir, "--output", out, "--csv"]) == 0
    lines = []
    for part in glob.glob(os.path.join(out, "part-*.csv")):
        lines += open(part, encoding="utf-8").read().splitlines()
    assert lines[0] == "term_no,positions,members"
    assert len(lines) > 1
