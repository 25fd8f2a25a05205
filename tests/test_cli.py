"""The command-line runner finds the jobs and stores a result."""

from __future__ import annotations

import os
import tempfile

from tessera.cli import main


def test_run_and_store(spark, tables_tiny):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "levels")
    assert main(["applicants_levels", tables_tiny, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
