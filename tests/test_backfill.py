"""The backfill in one pass against the detector run once for every date."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cashtrail.catalog import EXCEPTION_TYPES
from cashtrail.operators.detection import base_detections
from cashtrail.plans import backfill
from cashtrail.plans.pipeline import pipeline_for

KNOWN_SINCE = {"orders": "order_date", "shipments": "ship_date", "invoices": "invoice_date", "payments": "payment_date"}


def detected_on(run, day):
    """{(type, record): (gross, recoverable)} from core rows known on a day."""
    known = {t: df.where(F.col(KNOWN_SINCE[t]) <= F.lit(day)) if t in KNOWN_SINCE else df for t, df in run.core_tables().items()}
    found = base_detections(known, replace(run.params, as_of=day, payment_as_of=day)).groupBy("exception_type", "source_record_id").agg(
        F.sum("gross_exposure"), F.sum("estimated_recoverable"))
    return {(r[0], r[1]): (r[2], r[3]) for r in found.collect()}


@pytest.mark.parametrize("name", ["sf_small", "sf_odd"])
def test_equals_a_run_for_every_date(spark, request, name):
    run = pipeline_for(spark, request.getfixturevalue(name))
    dates = backfill.month_ends(dt.date(2025, 6, 30), run.params.as_of)[2::4]
    got = {(r.as_of, r.exception_type): tuple(r)[2:] for r in backfill.detection_backfill(run, dates).collect()}
    assert len(got) == len(dates) * len(EXCEPTION_TYPES)
    before = {}
    for day in dates:
        now = detected_on(run, day)
        for t in EXCEPTION_TYPES:
            mine, last = ({k: v for k, v in found.items() if k[0] == t.name} for found in (now, before))
            assert got[day, t.name] == (len(mine), len(mine.keys() - last.keys()), len(last.keys() - mine.keys()),
                                        sum(v[0] for v in mine.values()), sum(v[1] for v in mine.values())), (day, t.name)
        before = now


def test_core_tables_are_read_once(spark, sf_small):
    run = pipeline_for(spark, sf_small)
    plans = [backfill.detection_spans(run, backfill.month_ends(dt.date(2026, first, 1), run.params.as_of))
             ._jdf.queryExecution().optimizedPlan().toString().count("Relation") for first in (8, 1)]
    assert plans[0] == plans[1]  # one date or eight: the same scans
