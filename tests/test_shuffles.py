"""Rows of large tables are moved between tasks once where one move is enough."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from cashtrail.operators.ordering import equal_row_number, occurrence_number
from cashtrail.operators.outcomes import apply_outcomes
from cashtrail.operators.planting import SOURCES, extracts, planned_flow
from cashtrail.operators.staging import stage_table
from cashtrail.plans import jobs
from cashtrail.plans.backfill import invoice_states
from cashtrail.plans.incremental import UNOWNED, DetectionHistory
from cashtrail.plans.pipeline import OrderToCash, pipeline_for
from cashtrail.sources.raw import RAW_COLUMNS
from cashtrail.sources.store import LayerStore


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_broadcasts(spark):
    """Joins as they are planned over tables too large to be sent to every task."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.fixture
def run(spark, sf_small, tmp_path):
    return OrderToCash(spark, sf_small, store=LayerStore(spark, str(tmp_path / "layers")))


def test_invoices_are_numbered_where_their_order_was_looked_up(spark, no_broadcasts):
    raw = {t: spark.createDataFrame([], ", ".join(f"{c} string" for c in RAW_COLUMNS[t])) for t in ("invoices", "orders")}
    assert plan_of(stage_table("invoices", raw)).count("Exchange hashpartitioning") == 2  # invoices and orders, once each


def test_orders_are_looked_up_among_contracts_only(no_broadcasts, run):
    """A contract in core has its customer there, so the order's customer needs no join of its own."""
    run.core("contracts")
    assert plan_of(run.classified("orders")).count("Join") == 1 + plan_of(run.classified("contracts")).count("Join")


def test_shipments_are_dealt_out_once_for_look_up_and_storing(no_broadcasts, run, monkeypatch):
    written = []
    monkeypatch.setattr(run.store, "write", lambda df, layer, table, key=None, buckets=0, write=run.store.write: (
        written.append((table, plan_of(df.repartition(buckets, key)) if key else "")), write(df, layer, table, key, buckets))[1])
    run.core("shipments")
    assert dict(written)["shipments"].count("Exchange hashpartitioning") == 1


def test_stored_tables_are_compressed_well(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    store.write(spark.range(3), "core", "plain")
    store.write(spark.range(3), "core", "dealt", "id", 2)
    files = [f for _, _, names in os.walk(tmp_path) for f in names if f.startswith("part-")]
    assert files and all(".zstd" in f for f in files)


def test_rows_with_a_key_of_their_own_are_not_moved(spark):
    df = spark.createDataFrame([("a", "2"), ("a", "1"), ("b", "1"), (None, "1"), (None, "0")], "k string, v string")
    numbered = occurrence_number(df, ["k"], ["v"], "n")
    assert sorted((r.k or "", r.v, r.n) for r in numbered.collect()) == [("", "0", 1), ("", "1", 2), ("a", "1", 1), ("a", "2", 2), ("b", "1", 1)]
    assert re.search("BroadcastHashJoin .*LeftAnti", plan_of(numbered))


def test_orders_that_occur_once_are_not_moved(spark):
    rows = [("a", "1"), ("a", "1"), ("a", None), ("a", None), (None, "a"), ("b", "1")]
    numbered = equal_row_number(spark.createDataFrame(rows, "order_id string, customer_id string"), "n")
    assert sorted((r.order_id or "", r.customer_id or "", r.n) for r in numbered.collect()) == [
        ("", "a", 1), ("a", "", 1), ("a", "", 2), ("a", "1", 1), ("a", "1", 2), ("b", "1", 1)]
    raw = spark.createDataFrame([], ", ".join(f"{c} string" for c in RAW_COLUMNS["orders"]))
    assert re.search("BroadcastHashJoin .*LeftAnti", plan_of(stage_table("orders", {"orders": raw})))


def test_batch_rows_are_stored_where_their_customer_was_looked_up(spark, no_broadcasts, tmp_path):
    history = DetectionHistory(spark, str(tmp_path))
    orders = spark.createDataFrame([("O1", "C1"), ("O2", "C2")], "order_id string, customer_id string")
    for c in RAW_COLUMNS["orders"][2:]:
        orders = orders.withColumn(c, F.lit("1"))
    history.store.write_parts(history._placed("orders", orders, "1", []), "rows/orders", "1", "bucket")
    lines = spark.createDataFrame([("L1", "O1"), ("L2", "O3")], "order_item_id string, order_id string")
    placed = history._placed("order_items", lines, "1", [])
    assert plan_of(placed).count("Exchange hashpartitioning") == 2  # lines and orders, once each
    assert {r.order_item_id: r.bucket == UNOWNED for r in placed.collect()} == {"L1": False, "L2": True}
    history.store.write_parts(spark.range(0, 8, 1, 4).withColumn("bucket", F.lit(UNOWNED)), "rows/any", "1", "bucket")
    assert len([f for _, _, names in os.walk(tmp_path / "rows" / "any") for f in names if f.startswith("part-")]) == 4


def test_cases_meet_their_outcomes_where_they_are_stored(spark, sf_small, no_broadcasts):
    run = pipeline_for(spark, sf_small)
    assert "Exchange" not in plan_of(apply_outcomes(run.cases(), run.outcomes()))


def test_payments_are_summed_where_their_invoice_is_stored(spark, sf_small, no_broadcasts):
    run = pipeline_for(spark, sf_small)
    states = invoice_states(run.core("invoices").withColumn("since", F.lit(0)), run.core("payments"), [dt.date(2026, 7, 31), dt.date(2026, 8, 31)])
    assert "Exchange" not in plan_of(states)


def test_exceptions_are_planted_where_orders_are_stored(spark, sf_small, no_broadcasts, run, monkeypatch):
    run.buckets = 3
    monkeypatch.setattr(jobs, "pipeline_for", lambda *_: run)
    jobs.exception_planting(spark, sf_small)
    assert run.store.tables("core") == sorted(SOURCES)  # the planted invoices and payments are new
    planted = extracts({t: run.core(t) for t in SOURCES}, planned_flow(run.store.read("analytics", "planting_plan")))
    assert all("Exchange" not in plan_of(df) for df in planted.values())
    clean_run = LayerStore(spark, f"{run.store.root}/clean_run")
    assert clean_run.complete_path("core", "orders").endswith(".order_id.3")
