"""Profiles of the master data and order flow (shares, distributions, ranges).

Exact medians are selected, not sorted for: approximate quantiles narrow each
group down to the few values near its middle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Approximate quantiles are off by one part in so many at most.
QUANTILE_ACCURACY = 5000


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def value_share(df: DataFrame, column: str, dimension: str, digits: int = 4) -> DataFrame:
    counts = df.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    # One row per distinct value of a low-cardinality category: a single-task total is fine.
    total = Window.partitionBy(F.lit(dimension))
    return counts.select(F.lit(dimension).alias("dimension"), "value", "rows",
                         F.round(F.col("rows") / F.sum("rows").over(total), digits).alias("share"))


def prof_value_share(core: dict[str, DataFrame]) -> DataFrame:
    return _union([
        value_share(core["customers"], "segment", "segment"),
        value_share(core["customers"], "region", "region"),
        value_share(core["products"], "category", "category"),
        value_share(core["shipments"], "fulfillment_center", "fulfillment_center"),
        value_share(core["contracts"], "payment_terms_days", "payment_terms_days"),
    ])


def exact_median(df: DataFrame, group: str, value: str) -> DataFrame:
    """(group, median) with the mean of the two middle values for even counts.

    Nothing is sorted as a whole: approximate quantiles close to the middle bound the
    median from both sides.  Values below them are only counted, values above left out, and
    the few between, counted by value, are gone through in order.
    """
    v = df.select(F.col(group).alias("_g"), F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    near = 2 / QUANTILE_ACCURACY  # twice the largest error of the quantiles
    bounds = v.groupBy("_g").agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", [0.5 - near, 0.5 + near], QUANTILE_ACCURACY).alias("_b"))
    bounds = bounds.select(F.col("_g").alias("_h"), "_n", F.col("_b")[0].alias("_low"), F.col("_b")[1].alias("_high"))
    middle = v.join(bounds, v["_g"].eqNullSafe(bounds["_h"])).where("_v <= _high").groupBy(
        "_g", "_n", F.when(F.col("_v") >= F.col("_low"), F.col("_v")).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    so_far = Window.partitionBy("_g").orderBy(F.asc_nulls_first("_v"))  # one row for each value near the middle
    middle = middle.withColumn("_until", F.sum("_c").over(so_far))

    def has(rank):
        return ((F.col("_until") >= rank) & (F.col("_until") - F.col("_c") < rank)).cast("int")

    hits = has(F.floor((F.col("_n") + 1) / 2)) + has(F.ceil((F.col("_n") + 1) / 2))
    return middle.groupBy(F.col("_g").alias(group)).agg((F.sum(F.col("_v") * hits) / 2).alias("median"))


def describe(df: DataFrame, measure: str, group: str, value: str) -> DataFrame:
    stats = df.groupBy(group).agg(
        F.count(F.col(value)).alias("n"), F.min(value).cast("double").alias("min"),
        F.try_divide(F.sum(value).cast("double"), F.count(value)).alias("mean"),  # a decimal average would be rounded
        F.max(value).cast("double").alias("max"))
    med = exact_median(df, group, value)
    return (stats.join(med, stats[group].eqNullSafe(med[group]), "left")
            .select(F.lit(measure).alias("measure"), stats[group].cast("string").alias("group_value"),
                    F.col("n").cast("bigint"), "min", "mean", F.col("median").cast("double"), "max"))


def prof_group_describe(core: dict[str, DataFrame], order_values: DataFrame,
                        order_dims: DataFrame) -> DataFrame:
    contracts = core["contracts"].join(core["customers"].select("customer_id", "segment"), "customer_id")
    orders = order_values.select("order_id", "order_value").join(
        order_dims.select("order_id", "segment"), "order_id").where(F.col("segment").isNotNull())
    return _union([
        describe(core["products"], "list_price", "category", "list_price"),
        describe(contracts, "max_discount_pct", "segment", "max_discount_pct"),
        describe(contracts, "sla_fulfillment_days", "segment", "sla_fulfillment_days"),
        describe(orders, "order_value", "segment", "order_value"),
    ])


def prof_lines_per_order(order_values: DataFrame, order_dims: DataFrame) -> DataFrame:
    return (order_values.select("order_id", "line_count")
            .join(order_dims.select("order_id", "segment"), "order_id")
            .groupBy("segment", F.col("line_count").cast("bigint").alias("lines"))
            .agg(F.count(F.lit(1)).alias("orders"))
            .orderBy("segment", "lines"))


def prof_region_center_share(core: dict[str, DataFrame]) -> DataFrame:
    region = core["orders"].select("order_id", "customer_id").join(
        core["customers"].select("customer_id", "region"), "customer_id")
    per = (core["shipments"].select("order_id", "fulfillment_center").join(region, "order_id")
           .groupBy("region", "fulfillment_center").agg(F.count(F.lit(1)).alias("shipments")))
    # Few (region, center) pairs: the per-region total is a window over a tiny table.
    w = Window.partitionBy("region")
    return per.select("region", "fulfillment_center", "shipments",
                      F.round(F.col("shipments") / F.sum("shipments").over(w), 3).alias("share"))


def prof_contract_years(contracts: DataFrame) -> DataFrame:
    c = contracts.where(F.col("contract_start_date").isNotNull() & F.col("contract_end_date").isNotNull())
    years = F.datediff("contract_end_date", "contract_start_date") / F.lit(365.25)
    return (c.groupBy("status").agg(
        F.count(F.lit(1)).alias("contracts"), F.min(years).cast("double").alias("min_years"),
        F.avg(years).cast("double").alias("mean_years"), F.max(years).cast("double").alias("max_years"))
        .orderBy("status"))


def prof_distinct_ratio(core: dict[str, DataFrame]) -> DataFrame:
    def one(name, df, col):
        return df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(col).alias("distinct_names"),
                      F.min("created_at").alias("first_created"),
                      F.max("created_at").alias("last_created")).select(
            F.lit(name).alias("table_name"), "rows", "distinct_names", "first_created", "last_created")
    return one("customers", core["customers"], "customer_name").unionByName(
        one("products", core["products"], "product_name"))
