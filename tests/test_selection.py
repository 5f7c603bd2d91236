"""Medians by selection, amounts rounded once, and reads of a single case."""

from __future__ import annotations

import statistics
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import functions as F

from cashtrail.catalog import catalogue_frame
from cashtrail.operators.outcomes import simulate_outcomes
from cashtrail.operators.profiling import exact_median
from cashtrail.plans.pipeline import pipeline_for


def test_exact_medians(spark):
    random = np.random.default_rng(7)
    groups = {"one": [3.5], "two": [1.0, 2.0], "ties": [1.0] * 4000 + [9.0] * 4000, "hot": random.lognormal(3, 2, 30_000).round(2).tolist(),
              None: random.normal(size=1001).tolist()}
    rows = [(g, v) for g, values in groups.items() for v in [*values, None]]
    got = {r.g: r.median for r in exact_median(spark.createDataFrame(rows, "g string, v double"), "g", "v").collect()}
    assert got == {g: statistics.median(v) for g, v in groups.items()}


def test_recovered_amounts_are_rounded_once(spark):
    """Against exact decimals, for amounts where a cent is easily lost."""
    catalogue = catalogue_frame(spark)
    cases = spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("detection_key"), F.lit("Underbilling").alias("exception_type"),
                                       (F.col("id") * 7 + 1).cast("decimal(16,2)").alias("estimated_recoverable"))
    rate = catalogue.where("exception_type = 'Underbilling'").first()
    got = simulate_outcomes(cases, catalogue).where("status = 'Resolved'").join(cases.drop("exception_type"), "detection_key").select(
        "estimated_recoverable", "actual_recovered", F.conv(F.substring(F.md5(F.concat("detection_key", F.lit("-time"))), 1, 8), 16, 10).cast("long").alias("h"))
    for r in got.collect():
        exact = r.estimated_recoverable * (rate.recovery_base * 2**32 + r.h * rate.recovery_spread) / Decimal(2**32)
        assert r.actual_recovered == exact.quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_a_single_case_reads_one_bucket(spark, sf_small):
    run = pipeline_for(spark, sf_small)
    key = run.current_cases().first().detection_key
    for table in (run.current_cases(), run.evidence(), run.case_factors()):
        one = table.where(F.col("detection_key") == key)
        assert len(one.collect()) == 1
        scan = one._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
        assert 0 < scan.metrics().apply("numOutputRows").value() < table.count() / 3


def test_a_queue_is_sorted_once(spark, sf_small):
    run = pipeline_for(spark, sf_small)
    for queue in (run.queue, run.worklist, lambda: run.queue(status="Open")):
        first = queue()
        again = queue()
        assert "Sort" not in again._jdf.queryExecution().executedPlan().toString()
        assert first.inputFiles() == again.inputFiles()
