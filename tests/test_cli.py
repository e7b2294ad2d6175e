"""The command-line runner."""

from __future__ import annotations

import pytest

from returnflow.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "provincial_success" in listed and "claims_silver" not in listed
    assert set(listed) == set(available_jobs())


def test_runs_a_job_with_parameters(spark, sf0001, tmp_path):
    out = tmp_path / "top"
    assert main(["top_layoff_employers", sf0001, "--param", "k=3", "--output", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == 3


def test_rejects_unknown_parameters(sf0001):
    with pytest.raises(SystemExit):
        main(["top_layoff_employers", sf0001, "--param", "nope=1"])
