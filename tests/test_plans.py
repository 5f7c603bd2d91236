"""Physical plans: no cartesian products, pruned scans, hot keys split across tasks."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from cashtrail.operators.ordering import global_positions, split_group_number
from cashtrail.plans import jobs

SKIP = {"raw_extract_ingest", "full_refresh_run", "stream_payment_ledger",
        "stream_duplicate_payment_alerts", "stream_late_shipment_alerts"}


def _query_functions():
    for name, f in vars(jobs).items():
        if name.startswith("_") or name in SKIP or not callable(f):
            continue
        if getattr(f, "__module__", "") != jobs.__name__:
            continue
        params = list(inspect.signature(f).parameters)
        if params[:2] == ["spark", "source_dir"]:
            yield name, f


@pytest.mark.parametrize("name,query", list(_query_functions()))
def test_no_cartesian_or_nested_loop_join(spark, sf_small, name, query):
    plan = query(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_scans_read_only_needed_columns(spark, sf_small):
    # The trend needs five detection columns; the long evidence text must not be read.
    plan = jobs.monthly_exception_trend(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan
    assert "evidence_summary" not in plan


def test_hot_key_is_split_across_tasks(spark):
    # Made-up skew: one key holds a third of all rows.
    n = 30000
    df = (spark.range(n).repartition(12)
          .withColumn("k", F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")))
          .withColumn("v", (F.col("id") * 7919) % 1000))
    # At this size adaptive execution would merge the range partitions back into one.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pos = global_positions(df.where(F.col("k") == "hot"), ["k", "v", "id"], "p")
        tasks = pos.select(F.spark_partition_id().alias("part")).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert tasks > 1
    numbered = split_group_number(df, ["k"], ["v", "id"], "n")
    hot = numbered.where(F.col("k") == "hot").agg(F.min("n"), F.max("n"), F.count_distinct("n")).first()
    assert tuple(hot) == (1, n // 3, n // 3)
