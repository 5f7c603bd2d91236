"""Contributing factors: the business dimension behind each case.

Late and partial shipments point at the fulfilment center; discount, billing,
missing/duplicate invoice and duplicate payment cases at the customer segment;
partial and overdue payments at the contract's payment terms.  The dimensions
are denormalised once onto orders (segment, terms) and invoices, then each case
joins on its own record key (order, invoice or shipment id) -- keys with a
bounded number of rows, unlike the customer key, which can be very hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Exception type -> (record grain, dimension).
FACTOR_PATHS = {
    "Late fulfillment": ("shipment", "fulfillment_center"),
    "Partial shipment": ("shipment", "fulfillment_center"),
    "Unauthorized discount": ("order", "customer_segment"),
    "Missing invoice": ("order", "customer_segment"),
    "Duplicate invoice": ("order", "customer_segment"),
    "Price mismatch": ("invoice", "customer_segment"),
    "Underbilling": ("invoice", "customer_segment"),
    "Duplicate payment": ("invoice", "customer_segment"),
    "Overdue payment": ("invoice", "payment_terms"),
    "Partial payment": ("invoice", "payment_terms"),
}


def order_dimensions(orders: DataFrame, customers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per core order: its customer's segment and its contract's terms as 'Net n'."""
    return (orders.select("order_id", "customer_id", "contract_id")
            .join(customers.select("customer_id", "segment"), "customer_id", "left")
            .join(contracts.select("contract_id", "payment_terms_days"), "contract_id", "left")
            .select("order_id", "segment",
                    F.when(F.col("payment_terms_days").isNotNull(),
                           F.concat(F.lit("Net "), F.col("payment_terms_days").cast("string")))
                    .alias("terms")))


def _types_of(grain: str, dim: str | None = None) -> list[str]:
    return [t for t, (g, d) in FACTOR_PATHS.items() if g == grain and (dim is None or d == dim)]


def case_factors(cases: DataFrame, order_dims: DataFrame, invoices: DataFrame,
                 shipments: DataFrame) -> DataFrame:
    """One row per case and factor (cases whose path finds no value give none)."""
    c = cases.select("detection_key", "exception_type", "source_record_id")
    dim_name = F.lit(None).cast("string")
    for t, (_, d) in FACTOR_PATHS.items():
        dim_name = F.when(F.col("exception_type") == t, F.lit(d)).otherwise(dim_name)

    ship = (c.where(F.col("exception_type").isin(_types_of("shipment")))
            .join(shipments.select(F.col("shipment_id").alias("source_record_id"),
                                   F.col("fulfillment_center").alias("factor_value")),
                  "source_record_id"))
    order = (c.where(F.col("exception_type").isin(_types_of("order")))
             .join(order_dims.select(F.col("order_id").alias("source_record_id"),
                                     F.col("segment").alias("factor_value")),
                   "source_record_id"))
    inv_dims = (invoices.select("invoice_id", "order_id")
                .join(order_dims, "order_id")
                .select(F.col("invoice_id").alias("source_record_id"), "segment", "terms"))
    inv = (c.where(F.col("exception_type").isin(_types_of("invoice")))
           .join(inv_dims, "source_record_id")
           .withColumn("factor_value", F.when(F.col("exception_type").isin(
               _types_of("invoice", "payment_terms")), F.col("terms")).otherwise(F.col("segment")))
           .drop("segment", "terms"))
    cols = ["detection_key", "exception_type", "factor_value"]
    rows = ship.select(*cols).unionByName(order.select(*cols)).unionByName(inv.select(*cols))
    # Each case has one record and one dimension, so rows are unique per case by construction.
    return (rows.where(F.col("factor_value").isNotNull())
            .select("detection_key", "exception_type", dim_name.alias("factor_dimension"),
                    "factor_value",
                    F.format_string("%s cases concentrate by %s; this case falls under %s.",
                                    F.col("exception_type"),
                                    F.regexp_replace(dim_name, "_", " "),
                                    F.col("factor_value")).alias("interpretation")))


def _pct(part, whole):
    return F.when(whole == 0, F.lit(None)).otherwise(
        F.round(F.lit(100).cast("decimal(20,0)") * part.cast("decimal(20,2)") / whole.cast("decimal(20,2)"), 2)
    ).cast("double")


def factor_summary(factors: DataFrame, cases: DataFrame) -> DataFrame:
    """Per (type, dimension, value): cases, recoverable and their shares of the type."""
    rec = cases.select("detection_key", "estimated_recoverable")
    per_value = (factors.join(rec, "detection_key")
                 .groupBy("exception_type", "factor_dimension", "factor_value")
                 .agg(F.count(F.lit(1)).alias("cases"),
                      F.sum("estimated_recoverable").cast("decimal(18,2)").alias("estimated_recoverable")))
    # The summary has a handful of values per type: a per-type window over it is small.
    per_type = Window.partitionBy("exception_type")
    return (per_value
            .withColumn("total_cases", F.sum("cases").over(per_type))
            .withColumn("total_recoverable",
                        F.sum("estimated_recoverable").over(per_type).cast("decimal(18,2)"))
            .select("exception_type", "factor_dimension", "factor_value", "cases",
                    "estimated_recoverable", "total_cases", "total_recoverable",
                    _pct(F.col("cases"), F.col("total_cases")).alias("case_share_pct"),
                    _pct(F.col("estimated_recoverable"), F.col("total_recoverable"))
                    .alias("exposure_share_pct")))


def factor_ranked(summary: DataFrame) -> DataFrame:
    return summary.orderBy("exception_type", F.col("case_share_pct").desc(),
                           F.col("estimated_recoverable").desc())


def factor_top_per_type(summary: DataFrame) -> DataFrame:
    w = Window.partitionBy("exception_type").orderBy(
        F.col("case_share_pct").desc(), F.col("estimated_recoverable").desc(),
        F.col("factor_value").asc())
    return (summary.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("exception_type", "factor_dimension", "factor_value", "cases",
                    "case_share_pct", "exposure_share_pct"))
