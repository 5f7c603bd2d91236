"""Customers' overpayments set against their own open invoices, oldest first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(26,2)"


def apply_credit(invoice_facts: DataFrame) -> DataFrame:
    """Per open invoice: what the customer's credit covers, by due date and then by id, and what is left to pay.

    What was due before is summed per customer and day first, so a customer with a
    third of all invoices is a few hundred rows to its window.
    """
    over = F.col("total_paid") - F.col("invoice_amount")
    credit = invoice_facts.where(over > 0).groupBy("customer_id").agg(F.sum(over).alias("credit"))
    owed = invoice_facts.where(over < 0).select("invoice_id", "customer_id", "due_date", (-over).cast(MONEY).alias("open_balance"))
    days = owed.groupBy("customer_id", "due_date").agg(F.sum("open_balance").alias("due"))
    earlier = Window.partitionBy("customer_id").orderBy("due_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("customer_id", "due_date", F.coalesce(F.sum("due").over(earlier), F.lit(0)).alias("due_before"))
    same_day = Window.partitionBy("customer_id", "due_date").orderBy("invoice_id").rowsBetween(Window.unboundedPreceding, -1)
    owed = owed.join(days, ["customer_id", "due_date"]).withColumn(
        "due_before", F.col("due_before") + F.coalesce(F.sum("open_balance").over(same_day), F.lit(0)))
    left = F.coalesce("credit", F.lit(0)) - F.col("due_before")
    applied = F.greatest(F.least("open_balance", left), F.lit(0)).cast(MONEY)
    return owed.join(credit, "customer_id", "left").select(
        "invoice_id", "customer_id", "due_date", "open_balance", applied.alias("credit_applied"),
        (F.col("open_balance") - applied).cast(MONEY).alias("balance_left"))


def refunds(invoice_facts: DataFrame) -> DataFrame:
    """Per customer with overpayments beyond all open invoices: what remains to be refunded."""
    over = F.col("total_paid") - F.col("invoice_amount")
    return invoice_facts.groupBy("customer_id").agg(F.sum(over).cast(MONEY).alias("refund")).where("refund > 0")
