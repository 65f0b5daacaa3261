"""The job catalogue and the command-line runner."""

from __future__ import annotations

from jobtide import __main__ as cli
from jobtide.jobs import JOB_NAMES, job
from jobtide.session import run_dir
from tests.conftest import tables


def test_every_listed_job_exists():
    for name in JOB_NAMES:
        assert callable(job(name))
    assert len(set(JOB_NAMES)) == len(JOB_NAMES)


def test_cli_writes_a_result(spark, capsys):
    out = run_dir(spark, "test-cli") + "/out"
    assert cli.main(["late_postings", "--tables", tables("sf0.01"), "--out", out]) == 0
    assert spark.read.parquet(out).count() >= 0
    assert cli.main(["target_null_key_check", "--tables", tables("sf0.01"), "--show", "1"]) == 0
    assert "target_null_key_check: 1 rows" in capsys.readouterr().out
