"""Orders followed through shipment, invoice and payment, and where exceptions concentrate."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtrail.catalog import EXCEPTION_TYPES

#: Dimensions of an order whose values and pairs of values are compared, by name.
DIMENSIONS = ("customer_segment", "fulfillment_center", "payment_terms", "region")


def detection_orders(detections: DataFrame, shipments: DataFrame, invoices: DataFrame) -> DataFrame:
    """(order_id, exception_type, estimated_recoverable): each detection with the one order it belongs to."""
    d = detections.select("source_table", "source_record_id", "exception_type", "estimated_recoverable")
    parts = [d.where(F.col("source_table") == "core.orders").withColumn("order_id", F.col("source_record_id"))]
    for table, df, key in (("core.shipments", shipments, "shipment_id"), ("core.invoices", invoices, "invoice_id")):
        parts.append(d.where(F.col("source_table") == table)
                     .join(df.select(F.col(key).alias("source_record_id"), "order_id"), "source_record_id"))
    cols = ["order_id", "exception_type", "estimated_recoverable"]
    return parts[0].select(*cols).unionByName(parts[1].select(*cols)).unionByName(parts[2].select(*cols))


def order_trace(order_values: DataFrame, shipments: DataFrame, invoice_facts: DataFrame, detected: DataFrame) -> DataFrame:
    """One row per order: dates and amounts of its later steps, the stage it reached and its exceptions.

    Every table is reduced to one row per order before the joins, so several
    shipments, invoices or payments never multiply each other's sums.
    """
    shipped = shipments.groupBy("order_id").agg(F.min("ship_date").alias("first_ship_date"), F.lit(True).alias("has_shipment"))
    billed = invoice_facts.groupBy("order_id").agg(
        F.min("invoice_date").alias("first_invoice_date"), F.sum("invoice_amount").alias("invoiced"),
        F.max("latest_payment_date").alias("last_payment_date"), F.sum("total_paid").alias("paid"), F.lit(True).alias("has_invoice"))
    found = detected.groupBy("order_id").agg(
        F.sort_array(F.collect_set("exception_type")).alias("types"), F.sum("estimated_recoverable").alias("recoverable"))
    joined = order_values.join(shipped, "order_id", "left").join(billed, "order_id", "left").join(found, "order_id", "left")

    def money(c: str, alias: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("decimal(26,2)").alias(alias)

    stage = (F.when(F.col("has_invoice") & (F.col("paid") >= F.col("invoiced")), "paid").when(F.col("has_invoice"), "invoiced")
             .when(F.col("has_shipment"), "shipped").otherwise("ordered"))
    return joined.select(
        "order_id", "customer_id", "order_date", money("order_value", "order_value"), "first_ship_date", "first_invoice_date",
        money("invoiced", "invoiced_amount"), "last_payment_date", money("paid", "paid_amount"), stage.alias("stage"),
        F.coalesce("types", F.array().cast("array<string>")).alias("exception_types"), money("recoverable", "estimated_recoverable"))


def hotspot_dimensions(orders: DataFrame, customers: DataFrame, contracts: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per order: segment and region of its customer, terms of its contract, center of its earliest shipment."""
    first = shipments.groupBy("order_id").agg(
        F.min(F.struct("ship_date", "shipment_id", "fulfillment_center")).alias("s")).select("order_id", "s.fulfillment_center")
    return (orders.select("order_id", "customer_id", "contract_id")
            .join(customers.select("customer_id", F.col("segment").alias("customer_segment"), "region"), "customer_id")
            .join(contracts.select("contract_id", F.format_string("Net %d", "payment_terms_days").alias("payment_terms")), "contract_id")
            .join(first, "order_id", "left")
            .select("order_id", *[F.coalesce(c, F.lit("none")).alias(c) for c in DIMENSIONS]))


def exception_hotspots(dimensions: DataFrame, detected: DataFrame) -> DataFrame:
    """Rate of each exception type per dimension value and pair of values, and its ratio to the overall rate.

    Orders are counted once per combination of all four values; singles and
    pairs are sums over these few rows.
    """
    names = [t.name for t in EXCEPTION_TYPES]
    hits = (detected.select("order_id", "exception_type").distinct().groupBy("order_id")
            .agg(*[F.max((F.col("exception_type") == n).cast("long")).alias(f"t{i}") for i, n in enumerate(names)]))
    cells = dimensions.join(hits, "order_id", "left").groupBy(*DIMENSIONS).agg(
        F.count(F.lit(1)).alias("orders"), *[F.coalesce(F.sum(f"t{i}"), F.lit(0)).alias(f"t{i}") for i in range(len(names))])
    rows = cells.select(*DIMENSIONS, "orders", F.inline(F.array(*[
        F.struct(F.lit(n).alias("exception_type"), F.col(f"t{i}").alias("affected_orders")) for i, n in enumerate(names)])))
    none = F.lit(None).cast("string")
    views = [(F.lit(None).cast("string"),) * 4]  # the total over all orders
    views += [(F.lit(a), F.col(a), none, none) for a in DIMENSIONS]
    views += [(F.lit(a), F.col(a), F.lit(b), F.col(b)) for a, b in combinations(DIMENSIONS, 2)]
    keys = ["dimension_a", "value_a", "dimension_b", "value_b"]
    sums = rows.select("exception_type", "orders", "affected_orders", F.inline(F.array(*[
        F.struct(*[c.alias(k) for c, k in zip(v, keys, strict=True)]) for v in views]))).groupBy("exception_type", *keys).agg(
            F.sum("orders").alias("orders"), F.sum("affected_orders").alias("affected_orders"))
    rate = F.col("affected_orders").cast("double") / F.col("orders")
    overall = sums.where("dimension_a is null").select("exception_type", rate.alias("overall"))
    return sums.where("dimension_a is not null").join(overall, "exception_type").select(
        "exception_type", *keys, "orders", "affected_orders", rate.alias("rate"),
        F.when(F.col("overall") > 0, rate / F.col("overall")).alias("lift"))
