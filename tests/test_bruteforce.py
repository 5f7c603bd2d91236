"""Queries without a SQL definition, checked against plain-Python brute force."""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict

import pytest

from cashtrail.plans import jobs
from cashtrail.plans.pipeline import pipeline_for
from cashtrail.plans.reference_sql import reference_sql
from tests.compare import diff, duckdb_over


@pytest.fixture(scope="module")
def folder(sf_medium):
    return sf_medium


def test_constraints_all_hold(spark, folder):
    bad = [r for r in jobs.core_constraint_violations(spark, folder).collect() if r.violations != 0]
    assert bad == []


def test_constraints_hold_on_odd_rows(spark, sf_odd):
    bad = [r for r in jobs.core_constraint_violations(spark, sf_odd).collect() if r.violations != 0]
    assert bad == []


def test_raw_ingest_counts(spark, folder):
    rows = {r.table_name: r.rows_loaded for r in jobs.raw_extract_ingest(spark, folder).collect()}
    p = pipeline_for(spark, folder)
    for t in ("customers", "order_items", "ground_truth"):
        assert rows[t] == p.raw(t).count()
    assert rows["total"] == sum(v for k, v in rows.items() if k != "total")


def test_detections_match_reference_apart_from_wording(spark, folder):
    duck = duckdb_over(folder)
    cols = ("detection_key, exception_type, source_table, source_record_id, customer_id, detected_date, "
            "severity, confidence, gross_exposure, estimated_recoverable, recurrence_count_30d")
    sql = reference_sql("detection_recurrence_30d").rsplit("SELECT", 1)[0] + f"SELECT {cols} FROM dets"
    ref = duck.execute(sql).fetchall()
    got = jobs.exception_detection(spark, folder).select(*[c.strip() for c in cols.split(",")]).collect()
    assert not diff(got, ref), diff(got, ref)
    assert jobs.exception_detection(spark, folder).where("evidence_summary IS NULL").count() == 0


def test_evidence_and_factors_apart_from_wording(spark, folder):
    ev = jobs.case_evidence(spark, folder).collect()
    dets = {r.detection_key: r for r in jobs.exception_detection(spark, folder).collect()}
    assert len(ev) == len(dets) == len({r.detection_key for r in ev})
    for r in ev:
        d = dets[r.detection_key]
        assert r.related_table == d.source_table and r.related_record_id == d.source_record_id
        assert d.evidence_summary in r.evidence_description
    duck = duckdb_over(folder)
    sql = (reference_sql("contributing_factor_build").rsplit("SELECT", 1)[0]
           + "SELECT detection_key, exception_type, factor_dimension, factor_value FROM factors")
    got = jobs.case_factors(spark, folder).select("detection_key", "exception_type", "factor_dimension",
                                                  "factor_value").collect()
    assert not diff(got, duck.execute(sql).fetchall())


def test_biased_quota_sample(spark, folder):
    p = pipeline_for(spark, folder)
    planted = {r.order_id for r in p.truth_orders().collect()}
    stratum = {r.order_id for r in p.core("shipments").where("fulfillment_center IN ('FC-Delta', 'FC-Sierra')")
               .select("order_id").collect()}
    cands = sorted({r.order_id for r in p.core("orders").select("order_id").collect()} - planted)
    key = lambda o: (hashlib.md5(("review" + o).encode()).hexdigest(), o)
    s = sorted([o for o in cands if o in stratum], key=key)
    rest = sorted([o for o in cands if o not in stratum], key=key)
    want_s, want_r = 600, 400
    take_s = min(len(s), want_s + max(0, want_r - len(rest)))
    take_r = min(len(rest), want_r + max(0, want_s - len(s)))
    want = {(o, True) for o in s[:take_s]} | {(o, False) for o in rest[:take_r]}
    got = {(r.order_id, r.in_stratum) for r in jobs.biased_quota_sample(spark, folder).collect()}
    assert got == want and len(got) == 1000


def test_next_key_allocation(spark, folder):
    p = pipeline_for(spark, folder)
    ids = [r.invoice_id for r in p.raw("invoices").select("invoice_id").collect() if r.invoice_id]
    suffixes = [m.group(1) for m in (re.fullmatch(r"INV([0-9]+)", i) for i in ids) if m]
    top, width = max(int(x) for x in suffixes), max(len(x) for x in suffixes)
    resolved = sorted(r.update_id for r in p.case_updates().collect() if r.status.strip() == "Resolved")
    want = {u: "INV" + str(top + i).zfill(width) for i, u in enumerate(resolved, 1)}
    got = {r.update_id: r.new_invoice_id for r in jobs.next_key_allocation(spark, folder).collect()}
    assert got == want
    assert not set(got.values()) & set(ids)


def test_duplicate_clusters_are_pair_components(spark, folder):
    pairs = [(r.customer_id_a, r.customer_id_b) for r in jobs.near_duplicate_customers(spark, folder).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    want = {(x, min(m), len(m)) for m in members.values() for x in m}
    got = {(r.customer_id, r.cluster_id, r.cluster_size) for r in jobs.customer_duplicate_clusters(spark, folder).collect()}
    assert got == want


def test_approximations_within_bounds(spark, folder):
    dets = jobs.exception_detection(spark, folder).collect()
    exact = defaultdict(lambda: (set(), set()))
    for d in dets:
        exact[d.exception_type][0].add(d.customer_id)
        exact[d.exception_type][1].add(d.source_record_id)
    for r in jobs.approx_customers_per_type(spark, folder).collect():
        c, rec = exact[r.exception_type]
        assert abs(r.approx_customers - len(c)) <= 0.05 * len(c)
        assert abs(r.approx_records - len(rec)) <= 0.05 * len(rec)
    facts = jobs.invoice_payment_summary(spark, folder).collect()
    dims = {r.order_id: r.segment for r in pipeline_for(spark, folder).order_dimensions().collect()}
    days = defaultdict(list)
    for f in facts:
        if f.latest_payment_date is not None:
            days[dims.get(f.order_id)].append((f.latest_payment_date - f.invoice_date).days)
    for r in jobs.approx_days_to_pay_quantiles(spark, folder).collect():
        v = sorted(days[r.segment])
        n = len(v)
        assert r.invoices == n
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            lo = max(0, math.ceil(q * n) - 1 - math.ceil(0.01 * n))
            hi = min(n - 1, math.ceil(q * n) - 1 + math.ceil(0.01 * n))
            assert v[lo] <= got <= v[hi]


def test_heavy_hitters_exact_top(spark, folder):
    items = pipeline_for(spark, folder).core("order_items").collect()
    counts, value = defaultdict(int), defaultdict(int)
    for i in items:
        counts[i.product_id] += 1
        value[i.product_id] += i.line_total
    want = sorted(counts, key=lambda p: (-counts[p], p))[:20]
    got = jobs.heavy_hitter_products(spark, folder).collect()
    assert [r.product_id for r in got] == want
    assert all(r.line_value == value[r.product_id] for r in got)


def test_duplicate_payment_alerts_brute_force(spark, folder):
    from cashtrail.streaming import payments as pay_stream

    raw = pipeline_for(spark, folder).raw("payments")
    good = raw.where(~pay_stream.malformed_payment()).collect()
    best = {}
    for r in good:
        key = (r.invoice_id, r.payment_date, r.payment_amount, r.status)
        if r.payment_id not in best or key < best[r.payment_id][0]:
            best[r.payment_id] = (key, r)
    per_inv = defaultdict(list)
    for pid, (_, r) in best.items():
        per_inv[r.invoice_id].append((r.payment_date, pid))
    want = {inv: sorted(v)[1][1] for inv, v in per_inv.items() if len(v) >= 2}
    got = {r.invoice_id: r.second_payment_id for r in jobs.stream_duplicate_payment_alerts(spark, folder).collect()}
    assert got == want


def test_ticket_append_brute_force_and_idempotent(spark, folder):
    p = pipeline_for(spark, folder)
    cases = {}
    for c in p.cases().select("detection_key", "exception_type", "source_record_id").collect():
        cases.setdefault((c.exception_type, c.source_record_id), []).append(c.detection_key)
    want = {(u.update_id, k) for u in p.case_updates().collect() if u.assigned_team is not None
            for k in cases.get((u.exception_type, u.source_record_id), [])}
    got = [(r.update_id, r.detection_key) for r in jobs.ticket_handoff_append(spark, folder).collect()]
    assert set(got) == want and len(got) == len(want)
