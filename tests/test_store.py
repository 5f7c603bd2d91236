"""Layer store: tables are written once, and a restarted run reuses what it finished."""

from __future__ import annotations

import glob
import os
import tempfile

from cashtrail.operators import detection as det
from cashtrail.plans.pipeline import OrderToCash
from cashtrail.sources.raw import ENTITIES
from cashtrail.sources.store import LayerStore


def test_restart_reuses_finished_tables(spark, sf_small):
    root = os.path.join(tempfile.mkdtemp(prefix="store-"), "layers")
    first = OrderToCash(spark, sf_small, store=LayerStore(spark, root))
    for t in ENTITIES:  # a run stopped after the staging layer
        first.staging(t)
    staged = sorted(glob.glob(os.path.join(root, "staging", "*", "attempt=*")))

    restarted = OrderToCash(spark, sf_small, store=LayerStore(spark, root))
    resumed = sorted(map(tuple, restarted.detections().collect()))
    assert sorted(glob.glob(os.path.join(root, "staging", "*", "attempt=*"))) == staged

    fresh_root = os.path.join(tempfile.mkdtemp(prefix="store-"), "layers")
    fresh = OrderToCash(spark, sf_small, store=LayerStore(spark, fresh_root))
    assert resumed == sorted(map(tuple, fresh.detections().collect()))


def test_incomplete_attempt_is_ignored(spark, sf_small):
    root = os.path.join(tempfile.mkdtemp(prefix="store-"), "layers")
    store = LayerStore(spark, root)
    # An attempt folder without the commit marker, as left by a stopped write.
    os.makedirs(os.path.join(root, "core", "customers", "attempt=stopped"))
    assert not store.has("core", "customers")
    p = OrderToCash(spark, sf_small, store=store)
    assert p.core("customers").count() > 0
    assert store.complete_path("core", "customers").rsplit("/", 1)[-1] != "attempt=stopped"


def test_joins_of_bucketed_tables_do_not_shuffle(spark, sf_small):
    root = os.path.join(tempfile.mkdtemp(prefix="store-"), "layers")
    run = OrderToCash(spark, sf_small, store=LayerStore(spark, root))
    run.build_core_layers()
    for table in spark.catalog.listTables():  # as in a new application, whose catalogue is empty
        if table.name.startswith("cashtrail_"):
            spark.sql(f"DROP TABLE {table.name}")  # external: the files stay
    run = OrderToCash(spark, sf_small, store=LayerStore(spark, root))
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # at this size all joins would be broadcast
    try:
        paid = det.invoice_payment_summary(run.core("invoices"), run.core("payments"))
        valued = run.core("orders").join(det.line_totals(run.core("order_items")), "order_id", "left")
        counted = det.shipment_value(run.core("shipments"), run.core("orders"), run.line_totals())
        for df in (paid, valued, counted):
            assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, counted.collect())) == sorted(map(tuple, run.shipment_values().collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
