"""The command line writes each named query's result as Parquet."""

from __future__ import annotations

import os
import tempfile

from cashtrail.__main__ import available_queries, main


def test_cli_writes_results(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "results")
    main([sf_small, "case_band_summary", "outcome_kpis", "--output", out])
    assert spark.read.parquet(os.path.join(out, "outcome_kpis")).count() == 1
    assert spark.read.parquet(os.path.join(out, "case_band_summary")).count() >= 1
    assert "exception_detection" in available_queries()
