"""The command line lists the jobs and runs one."""

import os

from dqforge.__main__ import jobs, main


def test_every_job_is_listed():
    names = set(jobs())
    assert {"profile_tables", "check_orphans", "inject_defect_suite", "stream_null_profile", "gen_orders"} <= names
    assert "retail_tables" not in names and "arriving_file" not in names


def test_runs_a_job_to_parquet(spark, sf0001, scratch):
    out = os.path.join(scratch, "orphans")
    assert main(["check_orphans", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 3


def test_lists(capsys):
    assert main(["--list"]) == 0
    assert "profile_tables" in capsys.readouterr().out
