"""Approximate summaries with bounded error, mergeable across tasks.

HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna
(``percentile_approx``) sketches are partial aggregates: each task builds a
small sketch and only sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (well inside 5%).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: 1/10000 of the group size.
QUANTILE_ACCURACY = 10000


def approx_customers_per_type(dets: DataFrame) -> DataFrame:
    return (dets.groupBy("exception_type").agg(
        F.count(F.lit(1)).alias("detections"),
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("approx_customers"),
        F.approx_count_distinct("source_record_id", DISTINCT_RSD).alias("approx_records"))
        .orderBy("exception_type"))


def approx_days_to_pay_quantiles(invoice_facts: DataFrame, order_dims: DataFrame) -> DataFrame:
    paid = (invoice_facts.where(F.col("latest_payment_date").isNotNull())
            .select("order_id", F.datediff("latest_payment_date", "invoice_date").alias("days"))
            .join(order_dims.select("order_id", "segment"), "order_id", "left"))
    q = F.percentile_approx("days", [0.25, 0.5, 0.75, 0.95], QUANTILE_ACCURACY)
    return (paid.groupBy("segment").agg(F.count(F.lit(1)).alias("invoices"), q.alias("q"))
            .select("segment", "invoices", *[F.col("q")[i].cast("int").alias(n)
                                             for i, n in enumerate(("p25", "p50", "p75", "p95"))])
            .orderBy("segment"))


def heavy_hitter_products(items: DataFrame, k: int = 20) -> DataFrame:
    """The k products on the most lines, with their line value.

    Counts per product are exact (the catalogue is bounded, so the aggregate is
    small); the top-k is a bounded TakeOrderedAndProject.
    """
    return (items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("approx_lines"),
        F.sum("line_total").cast("decimal(26,2)").alias("line_value"))
        .orderBy(F.col("approx_lines").desc(), F.col("product_id").asc())
        .limit(k))
