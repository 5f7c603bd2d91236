"""Planted exceptions are found by the detector, and nothing else is."""

from __future__ import annotations

from collections import Counter

import pytest

from cashtrail.operators.planting import MARKS, quotas
from cashtrail.operators.quality import PLANTED_TARGET_PCT
from cashtrail.plans.jobs import exception_planting
from cashtrail.plans.pipeline import OrderToCash, pipeline_for
from cashtrail.sources.raw import ENTITIES
from cashtrail.sources.store import LayerStore


def test_detector_finds_exactly_what_was_planted(spark, sf_medium, tmp_path):
    log = exception_planting(spark, sf_medium).collect()
    assert len({r.order_id for r in log}) == len({r.ground_truth_id for r in log}) == len(log) > 0
    assert all((r.expected_financial_impact is None) == (r.exception_type == "late_fulfillment") for r in log)

    p = pipeline_for(spark, sf_medium)
    tables = {t: p.store.read("planted_extracts", t) for t in ENTITIES}
    orders = tables["orders"].count()
    wanted = {name: int(float(pct) * orders / 100 + 0.5) for name, pct in PLANTED_TARGET_PCT}
    assert Counter(r.exception_type for r in log) == wanted

    found = OrderToCash(spark, "", p.params, LayerStore(spark, str(tmp_path)), tables).detections().collect()
    order_of = {r.invoice_id: r.order_id for r in tables["invoices"].collect()} | {
        r.shipment_id: r.order_id for r in tables["shipments"].collect()}
    found = {(r.exception_type.lower().replace(" ", "_"), order_of.get(r.source_record_id, r.source_record_id)) for r in found}
    planted = {(r.exception_type, r.order_id) for r in log}
    assert planted <= found
    second = {("overdue_payment", r.order_id) for r in log if r.exception_type == "duplicate_invoice"}
    assert found - planted <= second  # a second invoice stays unpaid


@pytest.mark.parametrize("size", [0, 1, 7, 1000])
def test_quotas_never_use_an_order_twice(size):
    kinds = {tuple(bool(i >> b & 1) for b in range(len(MARKS))): size + i % 3 for i in range(1 << len(MARKS))}
    used = Counter()
    for kind, _, first, last in sorted(quotas(kinds), key=lambda x: (x[0], x[2])):
        assert first == used[kind] + 1 and last >= first
        used[kind] = last
    assert all(n <= kinds[tuple(bool(kind >> b & 1) for b in range(len(MARKS)))] for kind, n in used.items())
