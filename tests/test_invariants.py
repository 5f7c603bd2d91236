"""Business invariants that hold on any input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cashtrail.plans import jobs
from cashtrail.plans.pipeline import pipeline_for
from cashtrail.sources.raw import RAW_COLUMNS


@pytest.fixture(scope="module", params=["sf_medium", "sf_odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_staging_keeps_every_row(spark, folder):
    p = pipeline_for(spark, folder)
    for t in RAW_COLUMNS:
        assert p.raw(t).count() == p.staging(t).count(), t


def test_scores_and_bands(spark, folder):
    cases = pipeline_for(spark, folder).cases()
    assert cases.where((F.col("priority_score") < 0) | (F.col("priority_score") > 100)).count() == 0
    late = cases.where(F.col("exception_type") == "Late fulfillment")
    assert late.where(F.col("priority_band") != "P3 - Routine").count() == 0
    assert late.where(F.col("estimated_recoverable") != 0).count() == 0


def test_disjoint_rules(spark, folder):
    def records(rule):
        return {r.source_record_id for r in getattr(jobs, rule)(spark, folder).collect()}

    assert not records("det_partial_payment") & records("det_overdue_payment")
    assert not records("det_price_mismatch") & records("det_underbilling")


def test_reject_report_balances(spark, folder):
    rejects = {}
    for r in jobs.core_reject_report(spark, folder).collect():
        rejects[r.table_name] = rejects.get(r.table_name, 0) + r.rows
    for r in jobs.core_build(spark, folder).collect():
        assert r.staging_rows == r.core_rows + rejects.get(r.table_name, 0), r.table_name


def test_current_cases_keep_recovery_within_exposure(spark, folder):
    cur = pipeline_for(spark, folder).current_cases()
    assert cur.where((F.col("actual_recovered") < 0)
                     | (F.col("actual_recovered") > F.col("estimated_recoverable"))).count() == 0
    closed = F.col("status").isin("Resolved", "Dismissed")
    assert cur.where(closed != F.col("resolved_at").isNotNull()).count() == 0
