"""Data-quality checks measured against the quality issues planted in the extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtrail.functions.parsing import SENTINEL_DATE, flag_missing, flag_negative
from cashtrail.sources.raw import RAW_COLUMNS

#: (issue, table) pairs that the checks look for.
ISSUES = (
    ("duplicate_raw_row", "orders"), ("duplicate_raw_row", "invoices"), ("orphan_reference", "order_items"),
    ("orphan_reference", "invoices"), ("missing_required_field", "customers"), ("malformed_field", "order_items"),
    ("malformed_field", "orders"), ("near_duplicate_customer", "customers"),
)


def found_issues(raw: dict[str, DataFrame], duplicate_clusters: DataFrame) -> DataFrame:
    """Distinct (issue_type, source_table, record_id) that the checks report; the truth log is never read."""
    items, invoices, orders, customers = (raw[t] for t in ("order_items", "invoices", "orders", "customers"))

    def repeated(table: str, key: str) -> DataFrame:
        return raw[table].groupBy(*RAW_COLUMNS[table]).count().where("count > 1").select(key)

    def orphans(child: DataFrame, key: str, parent: DataFrame) -> DataFrame:
        return child.where(F.col(key).isNotNull()).join(parent.select(key).distinct(), key, "left_anti")

    ids = (
        repeated("orders", "order_id"), repeated("invoices", "invoice_id"),
        orphans(items, "product_id", raw["products"]).select("order_item_id"), orphans(invoices, "order_id", orders).select("invoice_id"),
        customers.where(flag_missing("customer_name")).select("customer_id"),
        items.where(flag_negative("quantity_ordered")).select("order_item_id"),
        orders.where(F.col("order_date") == SENTINEL_DATE).select("order_id"),
        # all but the first of a group of like customers are the later record of some pair
        duplicate_clusters.where("customer_id != cluster_id").select("customer_id"),
    )
    parts = [df.toDF("record_id").where("record_id is not null").distinct().select(
        F.lit(issue).alias("issue_type"), F.lit(table).alias("source_table"), "record_id")
        for (issue, table), df in zip(ISSUES, ids, strict=True)]
    return reduce(DataFrame.unionByName, parts)


def issue_evaluation(raw_truth: DataFrame, found: DataFrame) -> DataFrame:
    """Planted, found, matched, missed and unlogged issues per kind and table, with recall."""
    planted = raw_truth.where(F.trim("category") == "data_quality_issue").select(
        F.trim("exception_type").alias("issue_type"), F.trim("source_table").alias("source_table"),
        F.trim("source_record_id").alias("record_id")).distinct()
    key = ["issue_type", "source_table", "record_id"]
    both = planted.withColumn("planted", F.lit(True)).join(found.withColumn("found", F.lit(True)), key, "full")
    p, f = F.col("planted").isNotNull(), F.col("found").isNotNull()
    counts = both.groupBy("issue_type", "source_table").agg(
        F.count_if(p).alias("planted"), F.count_if(f).alias("found"), F.count_if(p & f).alias("matched"),
        F.count_if(p & ~f).alias("missed"), F.count_if(f & ~p).alias("unlogged"))
    kinds = raw_truth.sparkSession.createDataFrame(ISSUES, "issue_type string, source_table string")
    names = ["planted", "found", "matched", "missed", "unlogged"]
    return F.broadcast(kinds).join(counts, ["issue_type", "source_table"], "left").na.fill(0, names).select(
        "issue_type", "source_table", *names,
        F.when(F.col("planted") > 0, F.round(F.col("matched").cast("double") / F.col("planted"), 4)).alias("recall"))
