"""Exception detection over the core model.

Shared aggregates are computed once per grain and joined after aggregation, so
a join never multiplies rows before a sum:

* lines are reduced to one row per order (count, quantity, value);
* payments are reduced to one row per invoice (paid, latest date, count);
* invoices are reduced to one row per order for the duplicate-invoice rule.

Each rule is a filter and projection over one of those grains.  Detections of
all ten rules share one layout; the 30-day recurrence count is computed on a
per (customer, type, day) pre-aggregate, so a dominant customer contributes at
most one row per calendar day to the window and is never one giant task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashtrail.catalog import BY_NAME, EXCEPTION_TYPES
from cashtrail.params import RunParams

MONEY = "decimal(16,2)"

DETECTION_COLUMNS = ("exception_type", "source_table", "source_record_id", "customer_id",
                     "detected_date", "severity", "confidence", "gross_exposure",
                     "estimated_recoverable", "evidence_summary")


def _lit_date(d: dt.date) -> Column:
    return F.lit(d).cast("date")


def money_text(c) -> Column:
    """Amount as plain text with two decimals (e.g. 1234.50)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.format_number(c.cast("decimal(38,2)"), 2)


def half_up_ratio(num: str, den: str, scale: int = 2) -> Column:
    """round(num / den, scale) half-up for non-negative decimal SQL expressions.

    Uses exact integral division, so no intermediate rounding can move a value
    across a half-cent boundary.
    """
    factor = 10 ** scale
    return F.expr(f"CAST((({2 * factor} * ({num})) + ({den})) DIV (2 * ({den})) AS DECIMAL(38,0))"
                  f" / {factor}").cast(f"decimal(38,{scale})")


# ---------------------------------------------------------------- shared aggregates

def line_totals(items: DataFrame) -> DataFrame:
    """One row per order with core lines: line_count, ordered_quantity, order_value."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity_ordered").alias("ordered_quantity"),
        F.sum("line_total").alias("order_value"),
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """One row per invoice with core payments: total_paid, latest date, count."""
    return payments.groupBy("invoice_id").agg(
        F.sum("payment_amount").alias("total_paid"),
        F.max("payment_date").alias("latest_payment_date"),
        F.count(F.lit(1)).alias("payment_count"),
    )


def order_value(orders: DataFrame, contracts: DataFrame, totals: DataFrame) -> DataFrame:
    """Per core order: contract terms and the value of its core lines (0 if none), from :func:`line_totals`."""
    terms = contracts.select("contract_id", "max_discount_pct", "sla_fulfillment_days",
                             "payment_terms_days")
    return (orders.join(totals, "order_id", "left")
            .join(terms, "contract_id")
            .select(
                "order_id", "customer_id", "contract_id", "order_date", "discount_pct_applied",
                "max_discount_pct", "sla_fulfillment_days", "promised_ship_date",
                F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
                F.coalesce(F.col("order_value"), F.lit(0)).cast("decimal(18,2)").alias("order_value"),
                "payment_terms_days",
            ))


def shipment_value(shipments: DataFrame, orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Per core shipment of an order with lines: shipped vs the whole order's units/value, from :func:`line_totals`."""
    return (shipments.join(orders.select("order_id", "customer_id"), "order_id")
            .join(totals, "order_id")
            .select(
                "shipment_id", "order_id", "customer_id", "fulfillment_center", "ship_date",
                "quantity_shipped",
                F.col("ordered_quantity").cast("decimal(24,2)").alias("ordered_quantity"),
                F.col("order_value").cast("decimal(26,2)").alias("order_value"),
            ))


def invoice_payment_summary(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Per core invoice: total paid (0.00 if none), latest payment date, payment count."""
    return (invoices.join(payment_totals(payments), "invoice_id", "left")
            .select(
                "invoice_id", "order_id", "invoice_date", "due_date", "invoice_amount",
                "expected_amount",
                F.coalesce(F.col("total_paid"), F.lit(0)).cast("decimal(26,2)").alias("total_paid"),
                "latest_payment_date",
                F.coalesce(F.col("payment_count"), F.lit(0)).cast("bigint").alias("payment_count"),
            ))


def order_invoice_count(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per core order: number of core invoices billing it, zero included."""
    counts = invoices.groupBy("order_id").agg(F.count(F.lit(1)).alias("invoice_count"))
    return (orders.select("order_id", "customer_id")
            .join(counts, "order_id", "left")
            .select("order_id", "customer_id",
                    F.coalesce(F.col("invoice_count"), F.lit(0)).cast("bigint").alias("invoice_count")))


def invoice_facts(invoices: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Invoice payment summary with the customer of the invoice's order."""
    return invoice_payment_summary(invoices, payments).join(
        orders.select("order_id", "customer_id"), "order_id")


# ---------------------------------------------------------------- rules

def _stamp(df: DataFrame, name: str, record: str, date: Column, gross: Column,
           recoverable: Column, evidence: Column, *extra: str) -> DataFrame:
    t = BY_NAME[name]
    return df.select(
        F.lit(t.name).alias("exception_type"),
        F.lit(t.source_table).alias("source_table"),
        F.col(record).alias("source_record_id"),
        F.col("customer_id"),
        date.cast("date").alias("detected_date"),
        F.lit(t.severity).alias("severity"),
        F.lit(1).cast("decimal(5,2)").alias("confidence"),
        gross.cast(MONEY).alias("gross_exposure"),
        recoverable.cast(MONEY).alias("estimated_recoverable"),
        evidence.alias("evidence_summary"),
        *extra,
    )


def detect_unauthorized_discount(order_values: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    over = order_values.where(F.col("discount_pct_applied") > F.col("max_discount_pct"))
    excess = F.col("discount_pct_applied") - F.col("max_discount_pct")
    value = F.round(F.col("order_value") * excess * F.lit(0.01).cast("decimal(3,2)"), 2)
    evidence = F.format_string(
        "Applied discount %s%% is above the contract ceiling of %s%% on an order worth %s.",
        F.col("discount_pct_applied").cast("string"), F.col("max_discount_pct").cast("string"),
        money_text("order_value"))
    return _stamp(over, "Unauthorized discount", "order_id", F.col("order_date"), value, value, evidence, *keep)


def _price_mismatch_spec(params: RunParams) -> dict:
    diff = F.col("invoice_amount") - F.col("expected_amount")
    return dict(name="Price mismatch", record="invoice_id",
                cond=F.col("invoice_amount") > F.col("expected_amount"),
                date=F.col("invoice_date"), gross=diff, recoverable=diff,
                evidence=F.format_string("Invoice billed %s against an expected %s: %s overbilled.",
                                         money_text("invoice_amount"), money_text("expected_amount"),
                                         money_text(diff)))


def detect_price_mismatch(inv: DataFrame, params: RunParams | None = None, keep: Sequence[str] = ()) -> DataFrame:
    return _from_spec(inv, _price_mismatch_spec(params or RunParams()), keep)


def detect_late_fulfillment(shipments: DataFrame, orders: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    s = shipments.join(orders.select("order_id", "customer_id", "promised_ship_date"), "order_id")
    late = s.where(F.col("ship_date") > F.col("promised_ship_date"))
    days = F.datediff("ship_date", "promised_ship_date")
    zero = F.lit(0).cast(MONEY)
    evidence = F.format_string("Shipped on %s, %d days after the promised date %s.",
                               F.col("ship_date").cast("string"), days,
                               F.col("promised_ship_date").cast("string"))
    return _stamp(late, "Late fulfillment", "shipment_id", F.col("ship_date"), zero, zero, evidence,
                  days.cast("int").alias("days_late"), *keep)


def detect_partial_shipment(ship_values: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    short = ship_values.where(F.col("quantity_shipped") < F.col("ordered_quantity"))
    value = F.when(F.col("ordered_quantity") == 0, F.lit(0)).otherwise(half_up_ratio(
        "CAST(order_value AS DECIMAL(18,2)) * CAST(ordered_quantity - quantity_shipped AS DECIMAL(18,2))",
        "CAST(ordered_quantity AS DECIMAL(18,2))"))
    evidence = F.format_string("Shipped %s of %s ordered units; the missing share is worth %s.",
                               F.col("quantity_shipped").cast("string"),
                               F.col("ordered_quantity").cast("string"), money_text(value))
    return _stamp(short, "Partial shipment", "shipment_id", F.col("ship_date"), value, value, evidence, *keep)


def _underbilling_spec(params: RunParams) -> dict:
    diff = F.col("expected_amount") - F.col("invoice_amount")
    return dict(name="Underbilling", record="invoice_id",
                cond=F.col("invoice_amount") < F.col("expected_amount"),
                date=F.col("invoice_date"), gross=diff, recoverable=diff,
                evidence=F.format_string("Invoice billed %s against an expected %s: %s short.",
                                         money_text("invoice_amount"), money_text("expected_amount"),
                                         money_text(diff)))


def detect_underbilling(inv: DataFrame, params: RunParams | None = None, keep: Sequence[str] = ()) -> DataFrame:
    return _from_spec(inv, _underbilling_spec(params or RunParams()), keep)


def detect_missing_invoice(order_values: DataFrame, shipments: DataFrame, invoices: DataFrame,
                           params: RunParams) -> DataFrame:
    """Shipped orders never invoiced once the invoicing window after shipping has passed.

    One row per (order, distinct ship date), valued at the order's line total
    (from the per-order value table, so lines are not aggregated again).
    """
    cutoff = F.date_sub(_lit_date(params.as_of), params.grace_days)
    unbilled = order_values.select("order_id", "customer_id", "order_value").join(
        invoices.select("order_id"), "order_id", "left_anti")
    ship_days = (shipments.where(F.col("ship_date") <= cutoff)
                 .select("order_id", "ship_date").distinct())
    rows = unbilled.join(ship_days, "order_id")
    evidence = F.format_string(
        "Shipped on %s with no invoice after the %d-day window; order value %s.",
        F.col("ship_date").cast("string"), F.lit(params.grace_days), money_text("order_value"))
    date = F.date_add(F.col("ship_date"), params.grace_days)
    return _stamp(rows, "Missing invoice", "order_id", date, F.col("order_value"),
                  F.col("order_value"), evidence)


def detect_duplicate_invoice(inv: DataFrame) -> DataFrame:
    """Orders billed by more than one invoice (from the per-invoice facts, which carry the customer)."""
    per_order = (inv.groupBy("order_id", "customer_id").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("invoice_amount").alias("billed"),
        F.max("expected_amount").alias("expected"),
        F.max("invoice_date").alias("last_invoice_date"))
        .where(F.col("invoice_count") > 1))
    excess = F.greatest(F.col("billed") - F.col("expected"), F.lit(0))
    evidence = F.format_string("%d invoices bill this order for %s against an expected %s.",
                               F.col("invoice_count"), money_text("billed"), money_text("expected"))
    return _stamp(per_order, "Duplicate invoice", "order_id", F.col("last_invoice_date"), excess, excess,
                  evidence, F.col("invoice_count").cast("bigint").alias("invoice_count"))


def _partial_payment_spec(params: RunParams) -> dict:
    balance = F.col("invoice_amount") - F.col("total_paid")
    cond = ((F.col("total_paid") > 0) & (F.col("total_paid") < F.col("invoice_amount"))
            & (F.coalesce(F.col("latest_payment_date"), F.col("invoice_date")) <= F.col("due_date")))
    return dict(name="Partial payment", record="invoice_id", cond=cond,
                date=F.col("latest_payment_date"), gross=balance, recoverable=balance,
                evidence=F.format_string("Paid %s of %s by %s; %s still open before the due date %s.",
                                         money_text("total_paid"), money_text("invoice_amount"),
                                         F.col("latest_payment_date").cast("string"), money_text(balance),
                                         F.col("due_date").cast("string")),
                extra=[F.col("total_paid").cast("decimal(18,2)").alias("total_paid")])


def detect_partial_payment(inv: DataFrame, params: RunParams | None = None, keep: Sequence[str] = ()) -> DataFrame:
    return _from_spec(inv, _partial_payment_spec(params or RunParams()), keep)


def _overdue_payment_spec(params: RunParams) -> dict:
    cut = _lit_date(params.payment_as_of)
    short = F.col("total_paid") < F.col("invoice_amount")
    balance = F.col("invoice_amount") - F.col("total_paid")
    evidence = F.when(
        F.col("latest_payment_date").isNull(),
        F.format_string("Unpaid at the %s payment cut; %s was due on %s.", cut.cast("string"),
                        money_text("invoice_amount"), F.col("due_date").cast("string")),
    ).otherwise(F.format_string(
        "Last payment on %s, after the due date %s; paid %s of %s.",
        F.col("latest_payment_date").cast("string"), F.col("due_date").cast("string"),
        money_text("total_paid"), money_text("invoice_amount")))
    return dict(name="Overdue payment", record="invoice_id",
                cond=F.coalesce(F.col("latest_payment_date"), cut) > F.col("due_date"),
                date=F.coalesce(F.col("latest_payment_date"), F.col("due_date")),
                gross=F.when(short, balance).otherwise(F.col("invoice_amount")),
                recoverable=F.when(short, balance).otherwise(F.lit(0)), evidence=evidence)


def detect_overdue_payment(inv: DataFrame, params: RunParams | None = None, keep: Sequence[str] = ()) -> DataFrame:
    return _from_spec(inv, _overdue_payment_spec(params or RunParams()), keep)


def _duplicate_payment_spec(params: RunParams) -> dict:
    over = F.greatest(F.col("total_paid") - F.col("invoice_amount"), F.lit(0))
    return dict(name="Duplicate payment", record="invoice_id", cond=F.col("payment_count") > 1,
                date=F.col("latest_payment_date"), gross=over, recoverable=over,
                evidence=F.format_string("%d payments total %s against an invoice of %s.",
                                         F.col("payment_count"), money_text("total_paid"),
                                         money_text("invoice_amount")),
                extra=[F.col("payment_count").cast("bigint").alias("payment_count")])


def detect_duplicate_payment(inv: DataFrame, params: RunParams | None = None, keep: Sequence[str] = ()) -> DataFrame:
    return _from_spec(inv, _duplicate_payment_spec(params or RunParams()), keep)


INVOICE_RULE_SPECS = (_price_mismatch_spec, _underbilling_spec, _partial_payment_spec,
                      _overdue_payment_spec, _duplicate_payment_spec)


def _from_spec(df: DataFrame, spec: dict, keep: Sequence[str] = ()) -> DataFrame:
    return _stamp(df.where(spec["cond"]), spec["name"], spec["record"], spec["date"], spec["gross"],
                  spec["recoverable"], spec["evidence"], *spec.get("extra", []), *keep)


def invoice_detections(inv: DataFrame, params: RunParams) -> DataFrame:
    """All five invoice-grain rules in one pass over the invoice facts.

    Each invoice yields an array of up to five detection structs (NULL where a
    rule does not fire); ``inline`` over the non-NULL ones emits the rows, so
    the facts are scanned once instead of once per rule.
    """
    structs = []
    for make in INVOICE_RULE_SPECS:
        spec = make(params)
        t = BY_NAME[spec["name"]]
        row = F.struct(
            F.lit(t.name).alias("exception_type"), F.lit(t.source_table).alias("source_table"),
            F.col(spec["record"]).alias("source_record_id"), F.col("customer_id"),
            spec["date"].cast("date").alias("detected_date"), F.lit(t.severity).alias("severity"),
            F.lit(1).cast("decimal(5,2)").alias("confidence"),
            spec["gross"].cast(MONEY).alias("gross_exposure"),
            spec["recoverable"].cast(MONEY).alias("estimated_recoverable"),
            spec["evidence"].alias("evidence_summary"))
        structs.append(F.when(spec["cond"], row))
    fired = F.filter(F.array(*structs), lambda x: x.isNotNull())
    return inv.select(F.inline(fired))


def base_detections(core: dict[str, DataFrame], params: RunParams,
                    order_values: DataFrame | None = None, ship_values: DataFrame | None = None,
                    inv: DataFrame | None = None) -> DataFrame:
    """All ten rules in one layout (before recurrence and keys)."""
    orders, totals = core["orders"], line_totals(core["order_items"])
    if order_values is None:
        order_values = order_value(orders, core["contracts"], totals)
    if ship_values is None:
        ship_values = shipment_value(core["shipments"], orders, totals)
    if inv is None:
        inv = invoice_facts(core["invoices"], core["payments"], orders)
    parts = [
        detect_unauthorized_discount(order_values),
        detect_late_fulfillment(core["shipments"], orders),
        detect_partial_shipment(ship_values),
        detect_missing_invoice(order_values, core["shipments"], core["invoices"], params),
        detect_duplicate_invoice(inv),
        invoice_detections(inv, params),
    ]
    out = parts[0].select(*DETECTION_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.select(*DETECTION_COLUMNS))
    return out


def with_recurrence(dets: DataFrame, days: int = 30, out: str = "recurrence_count_30d") -> DataFrame:
    """Count detections of the same customer and type in [date - days, date].

    Detections are first reduced to one row per (customer, type, day); the
    range frame then runs over days, so each window partition holds at most one
    row per calendar day however many detections the customer has.
    """
    keys = ["customer_id", "exception_type", "detected_date"]
    daily = dets.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    frame = (Window.partitionBy("customer_id", "exception_type")
             .orderBy(F.unix_date("detected_date")).rangeBetween(-days, 0))
    daily = daily.select(*keys, F.sum("_n").over(frame).cast("int").alias(out))
    # NULL customer or date never matches in an equi-join; keep such rows with a count of 1.
    return (dets.join(daily, [dets[k].eqNullSafe(daily[k]) for k in keys], "left")
            .select(dets["*"], F.coalesce(daily[out], F.lit(1)).alias(out)))


def detection_key() -> Column:
    """MD5 of type, source table, record and date joined by '~' (lower-case hex)."""
    return F.md5(F.concat_ws("~", F.col("exception_type"), F.col("source_table"),
                             F.col("source_record_id"),
                             F.date_format(F.col("detected_date"), "yyyy-MM-dd")))


def keyed_detections(base: DataFrame, params: RunParams, buckets: int | None = None) -> DataFrame:
    """Detections with recurrence and stable key, one row per key, in the stored layout.

    With ``buckets``, rows are dealt out by key into so many parts, in which they can be stored as they are.
    """
    keyed = with_recurrence(base, params.recurrence_days).withColumn("detection_key", detection_key())
    if buckets:
        keyed = keyed.repartition(buckets, "detection_key")
    return keyed.dropDuplicates(["detection_key"]).select(
        "detection_key",
        "exception_type", "source_table", "source_record_id", "customer_id", "detected_date",
        "severity", "confidence", "gross_exposure", "estimated_recoverable",
        "recurrence_count_30d", "evidence_summary",
    )


def detection_summary(dets: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per type: count and summed exposures, with the catalogue position."""
    agg = dets.groupBy("exception_type").agg(
        F.count(F.lit(1)).alias("detections"),
        F.sum("gross_exposure").cast("decimal(26,2)").alias("gross_exposure"),
        F.sum("estimated_recoverable").cast("decimal(26,2)").alias("estimated_recoverable"))
    order = F.broadcast(catalogue.select(F.col("type_order"), "exception_type"))
    return (agg.join(order, "exception_type", "left")
            .select(F.coalesce("type_order", F.lit(99)).cast("int").alias("type_order"),
                    "exception_type", "detections", "gross_exposure", "estimated_recoverable")
            .orderBy("type_order"))


RULE_NAMES = tuple(t.name for t in EXCEPTION_TYPES)
INVOICE_RULES = ("Price mismatch", "Underbilling", "Partial payment", "Overdue payment",
                 "Duplicate payment")
