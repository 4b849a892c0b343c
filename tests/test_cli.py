"""The command-line runner lists every job and runs one over a tables folder."""

from __future__ import annotations

from ledgerlake.__main__ import jobs, main

from .conftest import tables_dir


def test_lists_jobs_with_descriptions(spark, capsys):
    main(["list"])
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(jobs()) >= 60
    assert all(len(line.split(None, 1)) == 2 for line in out)


def test_runs_a_job(spark, capsys):
    main(["run", "metadata_conflicts", "--tables", tables_dir("sf0.001"), "--show", "5"])
    assert "decimals_values" in capsys.readouterr().out
