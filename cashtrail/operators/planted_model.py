"""A classifier learned from planted exceptions: which orders look like they carry one.

It complements the fixed rules: they say what is wrong with a record, the score
here says how much an order as a whole resembles orders known to be affected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("over_ceiling", "days_late", "shipped_share", "shipments", "overbilled", "underbilled", "invoices", "least_paid",
            "most_paid", "payments", "days_overdue", "order_value", "strategic")


def held_out(order_id: str = "order_id") -> Column:
    """One order in five, by a hash of its id, is never learned from."""
    return F.crc32(F.col(order_id).cast("binary")) % 5 == 0


def order_features(order_values: DataFrame, order_dims: DataFrame, shipment_values: DataFrame, promised: DataFrame,
                   invoice_facts: DataFrame, cut: dt.date) -> DataFrame:
    """One row of numbers per order from its terms, shipments, invoices and payments (never from the labels)."""
    shipped = shipment_values.join(promised.select("order_id", "promised_ship_date"), "order_id").groupBy("order_id").agg(
        F.max(F.datediff("ship_date", "promised_ship_date")).alias("days_late"), F.count(F.lit(1)).alias("shipments"),
        F.min(F.try_divide("quantity_shipped", "ordered_quantity")).alias("shipped_share"))
    over = F.try_divide(F.col("invoice_amount") - F.col("expected_amount"), F.col("expected_amount"))
    paid = F.try_divide("total_paid", "invoice_amount")
    billed = invoice_facts.groupBy("order_id").agg(
        F.max(over).alias("overbilled"), F.max(-over).alias("underbilled"), F.count(F.lit(1)).alias("invoices"),
        F.min(paid).alias("least_paid"), F.max(paid).alias("most_paid"), F.max("payment_count").alias("payments"),
        F.max(F.datediff(F.coalesce("latest_payment_date", F.lit(cut).cast("date")), "due_date")).alias("days_overdue"))
    joined = (order_values.join(order_dims.select("order_id", "segment"), "order_id", "left").join(shipped, "order_id", "left")
              .join(billed, "order_id", "left")
              .withColumns({"over_ceiling": F.col("discount_pct_applied") - F.col("max_discount_pct"),
                            "strategic": (F.col("segment") == "Strategic").cast("int")}))
    return joined.select("order_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])


def planted_scores(features: DataFrame, planted_orders: DataFrame, trees: int = 20, depth: int = 8) -> DataFrame:
    """(order_id, held_out, score, predicted) for every order; ``score`` is the estimated chance of an exception."""
    labelled = features.join(planted_orders.select("order_id", F.lit(1.0).alias("label")), "order_id", "left").na.fill(0.0, ["label"])
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(labelled)
    learned = rows.where(~held_out())
    if learned.isEmpty():  # nothing to learn from: no order is suspicious
        return features.select("order_id", held_out().alias("held_out"), F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7).fit(learned)
    # with a single label value there is only one class to choose from
    score = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return model.transform(rows).select("order_id", held_out().alias("held_out"), score.alias("score"),
                                        (score >= 0.5).cast("int").alias("predicted"))
