"""Concentration and trend reports over detections, shipments and open balances.

Per-customer figures are aggregated before they are joined, so the join sees
one row per customer and a dominant customer is never a hot join key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def customer_exposure_rollup(dets: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    per = dets.groupBy("customer_id", "exception_type").agg(
        F.count(F.lit(1)).alias("detections"),
        F.sum("gross_exposure").cast("decimal(26,2)").alias("gross_exposure"),
        F.sum("estimated_recoverable").cast("decimal(26,2)").alias("estimated_recoverable"),
        F.max("recurrence_count_30d").cast("int").alias("max_recurrence_30d"))
    order_counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    names = customers.select("customer_id", "customer_name")
    return (per.join(order_counts, "customer_id", "left").join(names, "customer_id", "left")
            .select("customer_id", "exception_type", "customer_name", "detections", "gross_exposure",
                    "estimated_recoverable", "max_recurrence_30d",
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")))


def monthly_exception_trend(dets: DataFrame) -> DataFrame:
    return (dets.groupBy(F.trunc("detected_date", "month").alias("month"), "exception_type").agg(
        F.count(F.lit(1)).alias("detections"),
        F.sum("gross_exposure").cast("decimal(26,2)").alias("gross_exposure"),
        F.sum("estimated_recoverable").cast("decimal(26,2)").alias("estimated_recoverable"),
        F.count_distinct("customer_id").alias("customers"))
        .orderBy("month", "exception_type"))


def center_late_rate(shipments: DataFrame, orders: DataFrame, short_shipments: DataFrame) -> DataFrame:
    short_ids = short_shipments.select(F.col("source_record_id").alias("shipment_id"),
                                       F.lit(True).alias("_short")).distinct()
    s = (shipments.select("shipment_id", "order_id", "fulfillment_center", "ship_date")
         .join(orders.select("order_id", "promised_ship_date"), "order_id")
         .join(short_ids, "shipment_id", "left"))
    per = s.groupBy("fulfillment_center", F.trunc("ship_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("ship_date") > F.col("promised_ship_date")).alias("late"),
        F.count_if(F.col("_short").isNotNull()).alias("short"))
    return per.select("fulfillment_center", "month", "shipments", "late", "short",
                      F.round(F.col("late") / F.col("shipments"), 4).alias("late_rate"),
                      F.round(F.col("short") / F.col("shipments"), 4).alias("short_rate"))


AGING_BUCKETS = ((0, "current"), (30, "1-30"), (60, "31-60"), (90, "61-90"))


def overdue_balance_aging(invoices: DataFrame, payments: DataFrame, order_dims: DataFrame,
                          cut: dt.date) -> DataFrame:
    """Open balances at the payment cut (later payments ignored) by segment and days past due."""
    cut_lit = F.lit(cut).cast("date")
    paid = (payments.where(F.col("payment_date") <= cut_lit)
            .groupBy("invoice_id").agg(F.sum("payment_amount").alias("paid")))
    inv = (invoices.select("invoice_id", "order_id", "invoice_amount", "due_date")
           .join(paid, "invoice_id", "left")
           .withColumn("balance", F.col("invoice_amount") - F.coalesce(F.col("paid"), F.lit(0)))
           .where(F.col("balance") > 0)
           .join(order_dims.select("order_id", "segment"), "order_id", "left"))
    days = F.datediff(cut_lit, F.col("due_date"))
    bucket = F.lit("90+")
    for bound, label in reversed(AGING_BUCKETS):
        bucket = F.when(days <= bound, F.lit(label)).otherwise(bucket)
    return (inv.groupBy("segment", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("balance").cast("decimal(26,2)").alias("balance"))
        .orderBy("segment", "bucket"))
