"""Customers' receivables accounts, month by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def monthly_statements(invoice_facts: DataFrame, payments: DataFrame, cut: dt.date) -> DataFrame:
    """Opening balance, billed, collected and closing balance per customer and month up to the cut.

    Movements are summed per customer and month before the running balance, so
    a customer with a third of all invoices is a few rows to its window.
    Months without movement are included from the customer's first one on.
    """
    zero, last = F.lit(0).cast("decimal(26,2)"), F.lit(cut).cast("date")
    billed = invoice_facts.where(F.col("invoice_date") <= last).select(
        "customer_id", F.trunc("invoice_date", "MM").alias("month"), F.col("invoice_amount").alias("billed"), zero.alias("collected"))
    collected = payments.where(F.col("payment_date") <= last).join(invoice_facts.select("invoice_id", "customer_id"), "invoice_id").select(
        "customer_id", F.trunc("payment_date", "MM").alias("month"), zero.alias("billed"), F.col("payment_amount").alias("collected"))
    moved = billed.unionByName(collected).groupBy("customer_id", "month").agg(
        F.sum("billed").alias("billed"), F.sum("collected").alias("collected"))
    following = F.lead("month").over(Window.partitionBy("customer_id").orderBy("month"))
    until = F.coalesce(F.add_months(following, -1), F.trunc(last, "MM"))
    balance = F.sum(F.col("billed") - F.col("collected")).over(
        Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    # every month with movement also stands for the quiet months after it
    filled = moved.select("*", balance.alias("balance"), until.alias("until")).select(
        "customer_id", F.col("month").alias("moved_in"), "billed", "collected", "balance",
        F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("month"))
    moves = F.col("month") == F.col("moved_in")
    change = F.when(moves, F.col("billed") - F.col("collected")).otherwise(0)
    return filled.select(
        "customer_id", "month", (F.col("balance") - change).cast("decimal(26,2)").alias("opening_balance"),
        F.when(moves, F.col("billed")).otherwise(0).cast("decimal(26,2)").alias("billed"),
        F.when(moves, F.col("collected")).otherwise(0).cast("decimal(26,2)").alias("collected"),
        F.col("balance").cast("decimal(26,2)").alias("closing_balance"))
