"""The command-line runner writes a job's result."""

from __future__ import annotations

import os
import subprocess
import sys


def test_runner_writes_parquet(spark, workdir):
    out = os.path.join(workdir, "top")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run(
        [sys.executable, "-m", "tillroll", "top_products_by_region", os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), out,
         "--master", "local[2]"],
        check=True, cwd=repo, timeout=600, capture_output=True,
    )
    result = spark.read.parquet(out)
    assert result.count() > 0
    assert result.columns[:4] == ["store_region", "sales_year", "sales_month", "rank"]
