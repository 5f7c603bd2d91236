"""Analysts' work carried over to a later run, on the stored tables and on cases made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cashtrail.operators.cases import build_cases
from cashtrail.plans import carry_over, jobs
from cashtrail.plans.pipeline import pipeline_for

FIRST, SECOND = dt.date(2026, 7, 31), dt.date(2026, 8, 31)


def by_record(df, *columns):
    out = {}
    for r in df.collect():
        out.setdefault((r.exception_type, r.source_record_id), []).append(tuple(r[c] for c in columns))
    return out


def test_every_record_of_both_runs(spark, sf_small):
    run = pipeline_for(spark, sf_small)
    got = {(r.exception_type, r.source_record_id): r for r in jobs.case_carry_over(spark, sf_small).collect()}
    before, now = (by_record(carry_over.cases_as_of(run, d), "estimated_recoverable") for d in (FIRST, SECOND))
    assert got.keys() == before.keys() | now.keys()
    updated = {(u.exception_type, u.source_record_id) for u in run.case_updates().collect()
               if (u.status or "").strip() in ("Open", "Investigating", "Resolved", "Dismissed")}
    for key, r in got.items():
        assert r.change == ("new" if key not in before else "kept" if key in now else "gone")
        assert (r.recoverable_before, r.recoverable_now) == tuple(sum(v for v, in found.get(key, [(Decimal(0),)])) for found in (before, now))
        if r.change == "new" or key not in updated:
            assert (r.status, r.action_taken, r.actual_recovered) == ("Open", None, 0)
    assert {r.change for r in got.values()} >= {"new", "kept"}


def test_carried_cases_and_tickets(spark, sf_small):
    run = pipeline_for(spark, sf_small)
    detected = run.detections().limit(2).collect()
    old = build_cases(spark.createDataFrame(detected, run.detections().schema), run.catalogue(), run.params.opened_at)
    moved = [r.asDict() | {"detection_key": f"later-{i}"} for i, r in enumerate(old.collect())]
    now = spark.createDataFrame([tuple(r.values()) for r in moved], old.schema)
    worked = old.withColumn("status", carry_over.F.lit("Resolved")).withColumn("actual_recovered", carry_over.F.lit(5).cast("decimal(16,2)"))
    assert {(r.detection_key, r.status, r.actual_recovered) for r in carry_over.carried_cases(now, worked).collect()} == {
        ("later-0", "Resolved", 5), ("later-1", "Resolved", 5)}
    tickets = old.select("detection_key").union(spark.createDataFrame([("gone",)], "detection_key string"))
    assert {r.detection_key for r in carry_over.relinked_tickets(tickets, old, now).collect()} == {"later-0", "later-1", "gone"}
