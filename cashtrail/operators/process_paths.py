"""The ways that orders take from order to cash: an event log, and orders by their sequence of events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtrail.operators.profiling import exact_median


def event_log(orders: DataFrame, shipments: DataFrame, invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per event of an order: order_id, step, event, date, record.  Steps order events of the same day."""
    billed = payments.join(invoices.select("invoice_id", "order_id"), "invoice_id")
    sources = [(orders, "ordered", "order_date", "order_id"), (shipments, "shipped", "ship_date", "shipment_id"),
               (invoices, "invoiced", "invoice_date", "invoice_id"), (billed, "paid", "payment_date", "payment_id")]
    parts = [df.select("order_id", F.lit(i).alias("step"), F.lit(event).alias("event"), F.col(day).alias("date"), F.col(record).alias("record"))
             for i, (df, event, day, record) in enumerate(sources)]
    return reduce(DataFrame.unionByName, parts)


def process_paths(events: DataFrame, detected: DataFrame) -> DataFrame:
    """Per sequence of events: orders, their share, median days from first to last event, and the exceptions on the way.

    ``detected`` has one row per exception: order_id and estimated_recoverable.
    """
    steps = F.array_sort(F.collect_list(F.struct("date", "step", "event")))
    ways = events.groupBy("order_id").agg(F.array_join(F.transform(steps, lambda e: e["event"]), " > ").alias("path"),
                                          F.datediff(F.max("date"), F.min("date")).alias("days"))
    found = detected.groupBy("order_id").agg(F.sum("estimated_recoverable").alias("recoverable"))
    ways = ways.join(found, "order_id", "left")
    per_path = ways.groupBy("path").agg(F.count(F.lit(1)).alias("orders"), F.count("recoverable").alias("affected_orders"),
                                        F.coalesce(F.sum("recoverable"), F.lit(0)).cast("decimal(26,2)").alias("estimated_recoverable"))
    total = events.where("event = 'ordered'").count()
    return per_path.join(exact_median(ways, "path", "days"), "path").select(
        "path", "orders", (F.col("orders") / F.lit(total)).alias("share"), F.col("median").alias("median_days"), "affected_orders",
        "estimated_recoverable")
