"""One record per company: duplicate customers merged, with their contracts, orders and exceptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def company_map(customers: DataFrame, clusters: DataFrame) -> DataFrame:
    """(customer_id, company_id): core customers of a cluster belong to the smallest of their ids, all others to themselves."""
    named = customers.select("customer_id").join(clusters.select("customer_id", "cluster_id"), "customer_id", "left")
    heads = named.where("cluster_id is not null").groupBy("cluster_id").agg(F.min("customer_id").alias("head"))
    return named.join(heads, "cluster_id", "left").select("customer_id", F.coalesce("head", "customer_id").alias("company_id"))


def moved(table: DataFrame, companies: DataFrame) -> DataFrame:
    """``table`` with each customer_id replaced by that of the company."""
    return table.join(companies, "customer_id").withColumn("customer_id", F.col("company_id")).select(table.columns)


def merged_master(customers: DataFrame, companies: DataFrame) -> DataFrame:
    """The record of each company's smallest id, with the earliest signup date and the number of records merged."""
    counts = customers.join(companies, "customer_id").groupBy("company_id").agg(
        F.min("signup_date").alias("signup_date"), F.count(F.lit(1)).alias("merged_records"))
    return customers.select("customer_id", "customer_name", "region", "segment").join(
        counts.withColumnRenamed("company_id", "customer_id"), "customer_id")


def company_summary(master: DataFrame, contracts: DataFrame, orders: DataFrame, detections: DataFrame) -> DataFrame:
    """Contracts, orders and detections per company, all tables with companies as customers."""
    out = master
    for name, df in (("contracts", contracts), ("orders", orders)):
        out = out.join(df.groupBy("customer_id").agg(F.count(F.lit(1)).alias(name)), "customer_id", "left")
    found = detections.groupBy("customer_id").agg(F.count(F.lit(1)).alias("detections"), F.max("recurrence_count_30d").alias("peak_recurrence_30d"))
    return out.join(found, "customer_id", "left").fillna(0, ["contracts", "orders", "detections", "peak_recurrence_30d"])
