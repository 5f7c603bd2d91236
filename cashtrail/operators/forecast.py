"""Payment-delay forecast for open invoices from customers' payment history.

Each customer's typical days from invoice to final payment is the median over
its fully paid invoices (payments up to the payment cut only).  An open
invoice is expected to be paid that many days after its invoice date.  The
customer's median is blended with its segment's, or else that of all customers,
and counts the more the longer the customer's history is.  Medians come from mergeable quantile sketches
(``percentile_approx``), so a customer with a third of all invoices is still
one partial aggregate per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtrail.operators.approx import QUANTILE_ACCURACY

#: The median of a customer's group counts as much as this many paid invoices of the customer.
GROUP_WEIGHT = 3


def _paid_totals(payments: DataFrame, cut: dt.date) -> DataFrame:
    return (payments.where(F.col("payment_date") <= F.lit(cut).cast("date"))
            .groupBy("invoice_id").agg(F.sum("payment_amount").alias("paid"),
                                       F.max("payment_date").alias("last_paid")))


def payment_history(invoices: DataFrame, payments: DataFrame, order_dims: DataFrame,
                    customers_of_orders: DataFrame, cut: dt.date) -> DataFrame:
    """Fully paid invoices (by the cut) with days from invoice to final payment."""
    paid = _paid_totals(payments, cut)
    return (invoices.select("invoice_id", "order_id", "invoice_date", "invoice_amount")
            .join(paid, "invoice_id")
            .where(F.col("paid") >= F.col("invoice_amount"))
            .join(customers_of_orders, "order_id")
            .join(order_dims.select("order_id", "segment"), "order_id", "left")
            .select("invoice_id", "customer_id", "segment",
                    F.datediff("last_paid", "invoice_date").alias("days_to_pay")))


def delay_profiles(history: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Median days to pay per customer (with its history size), per segment and overall."""
    median = F.percentile_approx("days_to_pay", 0.5, QUANTILE_ACCURACY)
    per_customer = history.groupBy("customer_id").agg(
        median.alias("customer_days"), F.count(F.lit(1)).alias("customer_history"))
    per_segment = history.groupBy("segment").agg(median.alias("segment_days"))
    overall = history.agg(median.alias("overall_days"))
    return per_customer, per_segment, overall


def predict_days(targets: DataFrame, history: DataFrame, group_weight: int = GROUP_WEIGHT) -> DataFrame:
    """``targets`` (customer_id, segment, ...) with predicted days to pay and the basis used.

    The customer's median is blended with that of the segment (of all customers, if the segment
    has none); the longer the customer's history, the more it counts.
    """
    per_customer, per_segment, overall = delay_profiles(history)
    # One row: its single value is read once and used as a literal fallback.
    overall_days = overall.first()["overall_days"]
    j = (targets.join(per_customer, "customer_id", "left")
         .join(per_segment, targets["segment"].eqNullSafe(per_segment["segment"]), "left")
         .drop(per_segment["segment"]))
    group = F.coalesce("segment_days", F.lit(overall_days))
    known = F.coalesce("customer_history", F.lit(0))
    blended = (known * F.coalesce("customer_days", F.lit(0)) + group_weight * group) / (known + group_weight)
    return (j.withColumn("predicted_days", F.round(blended).cast("int"))
            .withColumn("basis", F.when(known > 0, F.lit("customer"))
                        .when(F.col("segment_days").isNotNull(), F.lit("segment"))
                        .otherwise(F.lit("all")))
            .drop("customer_days", "customer_history", "segment_days"))


def payment_delay_forecast(invoices: DataFrame, payments: DataFrame, order_dims: DataFrame,
                           customers_of_orders: DataFrame, cut: dt.date,
                           group_weight: int = GROUP_WEIGHT) -> DataFrame:
    """Per invoice still open at the cut: expected payment date and days from the cut."""
    cut_lit = F.lit(cut).cast("date")
    paid = _paid_totals(payments, cut)
    open_inv = (invoices.select("invoice_id", "order_id", "invoice_date", "due_date", "invoice_amount")
                .join(paid, "invoice_id", "left")
                .withColumn("balance", (F.col("invoice_amount") - F.coalesce(F.col("paid"), F.lit(0)))
                            .cast("decimal(26,2)"))
                .where(F.col("balance") > 0)
                .join(customers_of_orders, "order_id")
                .join(order_dims.select("order_id", "segment"), "order_id", "left"))
    history = payment_history(invoices, payments, order_dims, customers_of_orders, cut)
    predicted = predict_days(open_inv, history, group_weight)
    expected = F.date_add(F.col("invoice_date"), F.col("predicted_days"))
    return predicted.select(
        "invoice_id", "customer_id", "segment", "invoice_date", "due_date", "balance",
        "predicted_days", expected.alias("expected_payment_date"),
        F.greatest(F.datediff(expected, cut_lit), F.lit(0)).alias("days_until_payment"), "basis")
