"""Raw-layer diagnostics and reconciliation checks.

Each check is a count; a clean extract gives 0 for the problem counts.  All
of them are aggregates or anti-joins, so they scale with the data and never
gather rows in one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtrail.functions.parsing import INTEGER_PATTERN, blank_to_null
from cashtrail.operators.ordering import row_digest
from cashtrail.sources.raw import RAW_COLUMNS

# Planted business exception types and their target rate in percent of orders.
PLANTED_TARGET_PCT = (
    ("unauthorized_discount", "1.5"), ("price_mismatch", "1.5"), ("late_fulfillment", "5"),
    ("partial_shipment", "2.5"), ("underbilling", "1.5"), ("missing_invoice", "0.75"),
    ("duplicate_invoice", "0.75"), ("partial_payment", "4"), ("overdue_payment", "7.5"),
    ("duplicate_payment", "0.75"),
)


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def checks_frame(one_row: DataFrame, names: list[str], name_col: str = "check_name",
                 value_col: str = "violations") -> DataFrame:
    """Turn a one-row frame of named counts into (name, value) rows."""
    return one_row.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias(name_col), F.col(n).cast("bigint").alias(value_col)) for n in names
    ])).alias("c")).select("c.*")


def _exact_duplicates(df: DataFrame, table: str) -> DataFrame:
    digest = row_digest(RAW_COLUMNS[table])
    return df.agg((F.count(F.lit(1)) - F.count_distinct(digest)).alias("value"))


def _single(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.lit(name).alias("check_name"), F.col("value").cast("bigint").alias("violations"))


def raw_validation_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Duplicates, orphans, missing names, negative quantities, sentinel dates, truth total."""
    items, invoices = raw["order_items"], raw["invoices"]
    products = raw["products"].select(F.col("product_id").alias("_pid")).distinct()
    orders = raw["orders"].select(F.col("order_id").alias("_oid")).distinct()
    orphan_items = items.join(products, items["product_id"] == products["_pid"], "left_anti")
    orphan_invoices = invoices.join(orders, invoices["order_id"] == orders["_oid"], "left_anti")
    qty = F.col("quantity_ordered")
    parts = [
        _single(_exact_duplicates(raw["orders"], "orders"), "orders_exact_duplicates"),
        _single(_exact_duplicates(invoices, "invoices"), "invoices_exact_duplicates"),
        _single(orphan_items.agg(F.count(F.lit(1)).alias("value")), "orphan_order_items"),
        _single(orphan_invoices.agg(F.count(F.lit(1)).alias("value")), "orphan_invoices"),
        _single(raw["customers"].agg(F.count_if(blank_to_null("customer_name").isNull()).alias("value")),
                "missing_customer_names"),
        _single(items.agg(F.count_if(F.coalesce(
            qty.rlike(INTEGER_PATTERN) & (qty.try_cast("decimal(38,0)") < 0), F.lit(False))).alias("value")),
            "negative_quantities"),
        _single(raw["orders"].agg(F.count_if(F.col("order_date") == "0000-00-00").alias("value")),
                "sentinel_order_dates"),
        _single(raw["ground_truth"].agg(F.count(F.lit(1)).alias("value")), "ground_truth_total"),
    ]
    return _union(parts)


def raw_truth_split(truth: DataFrame) -> DataFrame:
    """Truth rows per (category, type) as stored, plus a grand total row."""
    per = truth.groupBy("category", "exception_type").agg(F.count(F.lit(1)).alias("rows"))
    total = truth.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("total").alias("category"), F.lit(None).cast("string").alias("exception_type"), "rows")
    return per.unionByName(total)


def rec_row_parity(core: dict[str, DataFrame]) -> DataFrame:
    orders, invoices, payments = core["orders"], core["invoices"], core["payments"]
    inv_per_order = invoices.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    pay_per_inv = payments.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("n"))
    o = orders.select("order_id").join(inv_per_order, "order_id", "left")
    i = invoices.select("invoice_id").join(pay_per_inv, "invoice_id", "left")
    parts = [
        _single(orders.agg(F.count(F.lit(1)).alias("value")), "orders_total"),
        _single(invoices.agg(F.count(F.lit(1)).alias("value")), "invoices_total"),
        _single(payments.agg(F.count(F.lit(1)).alias("value")), "payments_total"),
        _single(o.agg(F.count_if(F.col("n").isNull()).alias("value")), "orders_without_invoice"),
        _single(o.agg(F.count_if(F.col("n") > 1).alias("value")), "orders_with_multiple_invoices"),
        _single(i.agg(F.count_if(F.col("n").isNull()).alias("value")), "invoices_without_payment"),
        _single(i.agg(F.count_if(F.col("n") > 1).alias("value")), "invoices_with_multiple_payments"),
    ]
    return _union(parts).withColumnRenamed("violations", "value")


def rec_unique_keys(raw: dict[str, DataFrame], tables) -> DataFrame:
    """Per raw table: NULL keys, repeated keys, surplus rows and conflicting keys."""
    out = []
    for t in tables:
        key = RAW_COLUMNS[t][0]
        df = raw[t]
        per_key = (df.where(F.col(key).isNotNull())
                   .groupBy(key).agg(F.count(F.lit(1)).alias("n"),
                                     F.count_distinct(row_digest(RAW_COLUMNS[t])).alias("variants")))
        keyed = per_key.agg(F.count(F.lit(1)).alias("keys"),
                            F.coalesce(F.sum("n"), F.lit(0)).alias("keyed_rows"),
                            F.count_if(F.col("n") > 1).alias("repeated_keys"),
                            F.count_if(F.col("variants") > 1).alias("conflicting_keys"))
        nulls = df.agg(F.count_if(F.col(key).isNull()).alias("null_keys"))
        # Both sides are single aggregated rows; a union + max pivots them side by side.
        wide = (keyed.select(F.lit(t).alias("table_name"), F.lit(None).cast("long").alias("null_keys"),
                             "keys", "keyed_rows", "repeated_keys", "conflicting_keys")
                .unionByName(nulls.select(F.lit(t).alias("table_name"), "null_keys",
                                          *[F.lit(None).cast("long").alias(c) for c in
                                            ("keys", "keyed_rows", "repeated_keys", "conflicting_keys")]))
                .groupBy("table_name").agg(*[F.max(c).alias(c) for c in
                                             ("null_keys", "keys", "keyed_rows", "repeated_keys",
                                              "conflicting_keys")]))
        out.append(wide.select(
            "table_name", F.col("null_keys").cast("bigint"), F.col("repeated_keys").cast("bigint"),
            (F.col("keyed_rows") - F.col("keys")).cast("bigint").alias("surplus_rows"),
            F.col("conflicting_keys").cast("bigint")))
    return _union(out)


def rec_invoice_checks(core: dict[str, DataFrame]) -> DataFrame:
    inv, orders, contracts = core["invoices"], core["orders"], core["contracts"]
    lines = core["order_items"].groupBy("order_id").agg(F.sum("line_total").alias("lines_total"))
    ships = core["shipments"].groupBy("order_id").agg(F.min("ship_date").alias("first_ship"))
    j = (inv.join(orders.select("order_id", "contract_id"), "order_id", "left")
         .join(contracts.select("contract_id", "payment_terms_days"), "contract_id", "left")
         .join(lines, "order_id", "left").join(ships, "order_id", "left"))
    one = j.agg(
        F.count_if(F.col("invoice_amount") != F.col("expected_amount")).alias("amount_ne_expected"),
        F.count_if(F.col("expected_amount") != F.coalesce(F.col("lines_total"), F.lit(0)))
        .alias("expected_ne_lines"),
        F.count_if(F.col("first_ship").isNull()).alias("no_shipment"),
        F.count_if(F.col("invoice_date") != F.col("first_ship")).alias("date_ne_ship"),
        F.count_if(F.col("due_date") != F.date_add(F.col("invoice_date"), F.col("payment_terms_days")))
        .alias("due_ne_terms"))
    return checks_frame(one, ["amount_ne_expected", "expected_ne_lines", "no_shipment", "date_ne_ship",
                              "due_ne_terms"])


def rec_payment_checks(stg_payments: DataFrame, stg_invoices: DataFrame) -> DataFrame:
    first_inv = (stg_invoices.where(F.col("invoice_id").isNotNull())
                 .groupBy("invoice_id")
                 .agg(F.min(F.struct("order_id", "invoice_date", "invoice_amount", "expected_amount",
                                     "due_date", "status")).alias("i"))
                 .select(F.col("invoice_id").alias("_inv"), F.col("i.invoice_date").alias("invoice_date"),
                         F.col("i.invoice_amount").alias("invoice_amount"),
                         F.col("i.due_date").alias("due_date")))
    j = stg_payments.join(first_inv, stg_payments["invoice_id"] == first_inv["_inv"], "left")
    amount_same = (F.col("payment_amount").isNotNull() & F.col("invoice_amount").isNotNull()
                   & (F.col("payment_amount") == F.col("invoice_amount")))
    one = j.agg(
        F.count_if(F.col("_inv").isNull()).alias("unknown_invoice"),
        F.count_if(F.col("payment_date") <= F.col("invoice_date")).alias("paid_not_after_invoice"),
        F.count_if(F.col("payment_date") > F.col("due_date")).alias("paid_after_due"),
        F.count_if(~amount_same).alias("amount_ne_invoice"),
        F.count_if(~F.coalesce(F.col("status") == "posted", F.lit(False))).alias("status_not_posted"))
    return checks_frame(one, ["unknown_invoice", "paid_not_after_invoice", "paid_after_due",
                              "amount_ne_invoice", "status_not_posted"])


def rec_shipment_checks(core: dict[str, DataFrame]) -> DataFrame:
    s = core["shipments"].join(core["orders"].select("order_id", "order_date", "promised_ship_date"),
                               "order_id")
    shipped = core["shipments"].groupBy("order_id").agg(F.sum("quantity_shipped").alias("shipped"))
    ordered = core["order_items"].groupBy("order_id").agg(F.sum("quantity_ordered").alias("ordered"))
    per_order = shipped.join(ordered, "order_id", "left")
    parts = [
        _single(s.agg(F.count_if(F.col("ship_date") > F.col("promised_ship_date")).alias("value")), "late"),
        _single(s.agg(F.count_if(F.col("ship_date") <= F.col("order_date")).alias("value")),
                "not_after_order"),
        _single(per_order.agg(F.count_if(
            F.col("shipped") != F.coalesce(F.col("ordered"), F.lit(0))).alias("value")), "qty_mismatch"),
    ]
    return _union(parts)


def rec_discount_ceiling(order_values: DataFrame, order_dims: DataFrame) -> DataFrame:
    spark = order_values.sparkSession
    segments = spark.createDataFrame([("Standard",), ("Strategic",)], "segment string")
    per = (order_values.select("order_id", "discount_pct_applied", "max_discount_pct")
           .join(order_dims.select("order_id", "segment"), "order_id")
           .groupBy("segment").agg(
               F.count(F.lit(1)).alias("orders"),
               F.count_if(F.col("discount_pct_applied") > F.col("max_discount_pct")).alias("over_ceiling")))
    return (F.broadcast(segments).join(per, "segment", "left")
            .select("segment", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("over_ceiling", F.lit(0)).cast("bigint").alias("over_ceiling"))
            .orderBy("segment"))


def rec_planted_vs_target(stg_truth: DataFrame, raw_orders: DataFrame, truth_orders: DataFrame) -> DataFrame:
    spark = stg_truth.sparkSession
    rates = spark.createDataFrame([(i, t, r) for i, (t, r) in enumerate(PLANTED_TARGET_PCT, 1)],
                                  "ord int, exception_type string, rate string")
    rates = rates.withColumn("rate", F.col("rate").cast("decimal(6,3)"))
    planted = (stg_truth.where(F.col("category") == "business_exception")
               .groupBy("exception_type").agg(F.count(F.lit(1)).alias("planted")))
    # One scalar (distinct orders) computed by a distributed aggregate.
    n_orders = raw_orders.agg(F.count_distinct("order_id")).first()[0]
    per_type = (F.broadcast(rates).join(planted, "exception_type", "left")
                .select("ord", "exception_type",
                        F.coalesce("planted", F.lit(0)).cast("bigint").alias("planted"),
                        F.round(F.col("rate") * F.lit(n_orders).cast("decimal(20,0)") / F.lit(100), 0)
                        .cast("bigint").alias("target")))
    per_type = per_type.withColumn("difference", F.col("planted") - F.col("target"))
    any_row = truth_orders.agg(F.count(F.lit(1)).cast("bigint").alias("planted")).select(
        F.lit(99).alias("ord"), F.lit("any").alias("exception_type"), "planted",
        F.lit(None).cast("bigint").alias("target"), F.lit(None).cast("bigint").alias("difference"))
    return per_type.unionByName(any_row).orderBy("ord").drop("ord")


def rec_truth_duplicates(raw_truth: DataFrame) -> DataFrame:
    t = raw_truth.select(F.trim("category").alias("category"),
                         F.trim("exception_type").alias("exception_type"),
                         F.trim("source_record_id").alias("source_record_id"))
    return (t.groupBy("category", "exception_type").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("source_record_id").alias("distinct_records"))
        .withColumn("duplicates", F.col("records") - F.col("distinct_records")))


def bill_from_shipments(core: dict[str, DataFrame]) -> DataFrame:
    """The invoice each order should carry, or the first reason it cannot be billed cleanly."""
    orders = core["orders"].select("order_id", "contract_id")
    terms = core["contracts"].select("contract_id", "payment_terms_days")
    lines = core["order_items"].groupBy("order_id").agg(
        F.sum("line_total").alias("lines_total"), F.sum("quantity_ordered").alias("ordered"))
    ships = core["shipments"].groupBy("order_id").agg(
        F.min("ship_date").alias("first_ship"), F.sum("quantity_shipped").alias("shipped"))
    j = (orders.join(terms, "contract_id", "left").join(lines, "order_id", "left")
         .join(ships, "order_id", "left"))
    reason = (F.when(F.col("first_ship").isNull(), F.lit("no_shipment"))
              .when(F.col("lines_total").isNull(), F.lit("no_lines"))
              .when(F.col("shipped") != F.col("ordered"), F.lit("shipped_ne_ordered")))
    j = j.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return j.select(
        "order_id", ok.alias("billable"),
        F.when(ok, F.col("lines_total")).cast("decimal(26,2)").alias("invoice_amount"),
        F.when(ok, F.col("first_ship")).alias("invoice_date"),
        F.when(ok, F.date_add(F.col("first_ship"), F.col("payment_terms_days"))).alias("due_date"),
        "reject_reason")


def rec_invoice_amounts(stg_invoices: DataFrame) -> DataFrame:
    """Staged invoice rows with a missing (unusable) or negative billed or expected amount."""
    one = stg_invoices.agg(
        F.count_if(F.col("invoice_amount").isNull()).alias("invoice_amount_missing"),
        F.count_if(F.col("invoice_amount") < 0).alias("invoice_amount_negative"),
        F.count_if(F.col("expected_amount").isNull()).alias("expected_amount_missing"),
        F.count_if(F.col("expected_amount") < 0).alias("expected_amount_negative"))
    return checks_frame(one, ["invoice_amount_missing", "invoice_amount_negative",
                              "expected_amount_missing", "expected_amount_negative"])


def orders_touched_share(truth_orders: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """How many distinct orders carry a planted business exception, and their share."""
    touched = truth_orders.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("touched").alias("m"), "value")
    total = raw_orders.agg(F.count_distinct("order_id").alias("value")).select(
        F.lit("total").alias("m"), "value")
    wide = touched.unionByName(total).agg(
        F.max(F.when(F.col("m") == "touched", F.col("value"))).alias("orders_touched"),
        F.max(F.when(F.col("m") == "total", F.col("value"))).alias("orders_total"))
    return wide.select(F.col("orders_touched").cast("bigint"), F.col("orders_total").cast("bigint"),
                       F.when(F.col("orders_total") == 0, F.lit(None))
                       .otherwise(F.round(F.col("orders_touched") / F.col("orders_total"), 4))
                       .alias("share"))
