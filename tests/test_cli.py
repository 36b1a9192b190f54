"""The command-line runner lists every job and runs one."""

from __future__ import annotations

import os

from trialspark.__main__ import main


def test_runs_a_job_to_parquet(spark, data_root, tmp_path):
    out = str(tmp_path / "top")
    assert main(["registry_top_organizations", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
