"""The command-line runner writes a job's result."""

from __future__ import annotations

import os

from conftest import tables_dir

from dwell.__main__ import discover_jobs, main
from dwell.session import new_output_dir


def test_jobs_are_discovered():
    jobs = discover_jobs()
    assert "device_report" in jobs and "stream_ingest" in jobs


def test_runs_a_job_into_a_folder(spark):
    out = new_output_dir(spark, "cli").replace("file:", "")
    assert main(["latest_battery", tables_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert os.path.isdir(out)
