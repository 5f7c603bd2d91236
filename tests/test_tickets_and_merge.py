"""Analyst updates: last writer wins, recovery capped; ticket appends are idempotent."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from cashtrail.operators.outcomes import apply_updates
from cashtrail.operators.tickets import latest_ticket_per_case, new_tickets, tickets_from_updates

CASE_SCHEMA = ("detection_key string, exception_type string, source_record_id string, "
               "estimated_recoverable decimal(16,2), status string, action_taken string, "
               "resolution_reason string, actual_recovered decimal(16,2), priority_band string, "
               "opened_at timestamp_ntz, resolved_at timestamp_ntz")
UPDATE_SCHEMA = ("update_id bigint, exception_type string, source_record_id string, status string, "
                 "action_taken string, resolution_reason string, actual_recovered decimal(16,2), "
                 "assigned_team string, updated_by string, updated_at timestamp_ntz")

T0 = dt.datetime(2026, 9, 1)


def _cases(spark):
    return spark.createDataFrame([
        ("k1", "Underbilling", "INV1", D("100.00"), "Open", None, None, D("0.00"), "P2 - High", T0, None),
        ("k2", "Underbilling", "INV2", D("50.00"), "Open", None, None, D("0.00"), "P3 - Routine", T0, None),
        ("k3", "Missing invoice", "ORD1", D("10.00"), "Open", None, None, D("0.00"), "P1 - Immediate", T0, None),
        ("k4", "Missing invoice", "ORD1", D("10.00"), "Open", None, None, D("0.00"), "P1 - Immediate", T0, None),
    ], CASE_SCHEMA)


def _updates(spark):
    # Made-up analyst updates, including messy values.
    t = dt.datetime(2026, 9, 10)
    return spark.createDataFrame([
        (1, "Underbilling", "INV1", "Resolved", "  Billed  ", "", D("250.00"), "Billing", "a", t),
        (2, "Underbilling", "INV1", "Investigating", "later", "x", None, None, "a", t + dt.timedelta(days=1)),
        (3, "Underbilling", "INV2", "resolved ", "x", "y", D("5.00"), None, "a", t),       # bad status: ignored
        (4, "Underbilling", "INV2", "Dismissed", " ", "ok", D("-3.00"), None, "a", t),
        (5, "Underbilling", "INV2", "Resolved", "tie", "ok", D("20.00"), "Billing", "a", t),  # same time, higher id wins
        (6, "Missing invoice", "ORD1", "Resolved", "done", "ok", D("99.00"), "Finance", "a", t),
        (7, "Price mismatch", "INV9", "Resolved", "none", "ok", D("1.00"), "Billing", "a", t),  # names no case
    ], UPDATE_SCHEMA)


def test_last_writer_wins_and_caps(spark):
    merged = {r.detection_key: r for r in apply_updates(_cases(spark), _updates(spark)).collect()}
    assert merged["k1"].status == "Investigating" and merged["k1"].resolved_at is None
    assert merged["k1"].actual_recovered == D("0.00") and merged["k1"].resolution_reason == "x"
    assert merged["k2"].status == "Resolved" and merged["k2"].action_taken == "tie"
    assert merged["k2"].actual_recovered == D("20.00") and merged["k2"].resolved_at == dt.datetime(2026, 9, 10)
    assert merged["k3"].actual_recovered == D("10.00") and merged["k4"].status == "Resolved"


def test_ticket_append_is_idempotent(spark):
    cases, updates = _cases(spark), _updates(spark)
    candidates = tickets_from_updates(cases, updates)
    first = new_tickets(candidates, None)
    assert first.count() == 4  # update 1 -> k1, 5 -> k2, 6 -> k3 and k4
    again = new_tickets(candidates, first)
    assert again.count() == 0
    latest = {r.detection_key: (r.update_id, r.tickets) for r in latest_ticket_per_case(first).collect()}
    assert latest == {"k1": (1, 1), "k2": (5, 1), "k3": (6, 1), "k4": (6, 1)}


def test_single_case_reads(spark, sf_small):
    from cashtrail.operators.serving import case_for_key, case_picker, evidence_for_case
    from cashtrail.plans.pipeline import pipeline_for

    p = pipeline_for(spark, sf_small)
    cases = p.current_cases()
    picked = case_picker(cases).orderBy("rank").collect()
    assert [r.rank for r in picked] == list(range(1, cases.count() + 1))
    key = picked[0].detection_key
    assert evidence_for_case(p.evidence(), key).count() == 1
    assert case_for_key(cases, p.core("customers"), p.case_factors(), key).count() >= 1
