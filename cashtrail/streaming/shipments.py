"""Late-shipment alerts from a stream of raw shipment rows against core orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtrail.functions.parsing import blank_to_null, safe_date, safe_numeric
from cashtrail.streaming.landing import first_copies, land_stream, landed


def run_shipment_stream(spark: SparkSession, source: str, state_dir: str,
                       file_glob: str | None = None, files_per_batch: int | None = None) -> None:
    def reject():
        # Rows without a shipment id cannot be matched to anything.
        return F.col("shipment_id").isNull()

    land_stream(spark, source, "shipments", state_dir, reject, file_glob, files_per_batch)


def late_shipments(landed_rows: DataFrame, core_orders: DataFrame) -> DataFrame:
    """Shipments after their order's promised date (one row per shipment id)."""
    first = first_copies(landed_rows.where(F.col("shipment_id").isNotNull()), "shipments")
    typed = first.select("shipment_id", "order_id", blank_to_null("fulfillment_center").alias("fulfillment_center"),
                         blank_to_null("status").alias("status"), safe_date("ship_date").alias("ship_date"),
                         safe_numeric("quantity_shipped", 14, 2).alias("quantity_shipped"))
    kept = typed.where(F.col("fulfillment_center").isNotNull() & F.col("status").isNotNull() & F.col("ship_date").isNotNull() & (F.col("quantity_shipped") > 0))
    orders = core_orders.select("order_id", "customer_id", "promised_ship_date")
    return (kept.join(orders, "order_id")
            .where(F.col("ship_date") > F.col("promised_ship_date"))
            .select("shipment_id", "order_id", "customer_id", "ship_date", "promised_ship_date",
                    F.datediff("ship_date", "promised_ship_date").cast("int").alias("days_late")))


def current_late_shipments(spark: SparkSession, state_dir: str, core_orders: DataFrame) -> DataFrame:
    return late_shipments(landed(spark, state_dir, "shipments"), core_orders)
