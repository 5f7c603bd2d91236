"""Batches taken in one after another give the detections of a full rebuild, and leave other customers' files alone."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from cashtrail.plans.incremental import UNOWNED, DetectionHistory, linked
from cashtrail.plans.pipeline import OrderToCash
from cashtrail.sources.raw import ENTITIES, read_raw


def test_linked_buckets():
    assert linked({1}, {(1, 2), (3, 2), (4, 5)}) == {1, 2, 3}
    assert linked(set(), {(1, 2)}) == set()


def test_batches_equal_a_full_rebuild(spark, sf_small, monkeypatch):
    raw = {t: read_raw(spark, sf_small, t) for t in ENTITIES}
    customer = raw["orders"].groupBy("customer_id").count().orderBy(F.desc("count"), "customer_id").first().customer_id
    own = raw["orders"].where(F.col("customer_id") == customer).select("order_id").distinct()
    # The second batch: half of one customer's orders, while all their lines, shipments and invoices came before; and payments.
    late = {"orders": raw["orders"].join(own, "order_id", "left_semi").where(F.crc32(F.col("order_id").cast("binary")) % 2 == 0)}
    bills = raw["invoices"].join(own, "order_id", "left_semi").select("invoice_id")
    late["payments"] = raw["payments"].join(bills, "invoice_id", "left_semi")
    before = raw | {t: raw[t].exceptAll(df) for t, df in late.items()}
    history = DetectionHistory(spark, tempfile.mkdtemp(prefix="history-"), buckets=10)
    history.refresh(before, "1")

    write = history.store.write_parts
    def stop(df, layer, table, by):
        if layer == "detections":
            raise RuntimeError("stopped")  # made up for the test: the run is lost before its result is written
        write(df, layer, table, by)
    monkeypatch.setattr(history.store, "write_parts", stop)
    with pytest.raises(RuntimeError):
        history.refresh(late, "2")
    assert history.batches() == ["1"]
    monkeypatch.undo()
    got = sorted(map(tuple, history.refresh(late, "2").collect()))

    assert got == sorted(map(tuple, OrderToCash(spark, "", raw_tables=raw).detections().collect()))
    rewritten = {b for pair in history._links("2") for b in pair}
    assert UNOWNED not in rewritten and len(rewritten) < 5
    assert sorted(map(tuple, history.refresh({}, "2").collect())) == got  # a finished batch is not taken in again
    with pytest.raises(ValueError):
        history.refresh(late, "0")
