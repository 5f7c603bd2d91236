"""Extracts with known exceptions: a clean order-to-cash baseline, altered in chosen orders.

The baseline keeps every order that has lines and a shipment, and lets all go
well: shipped whole on the promised day, billed once, paid when due.  Each
planted exception then changes one order, and no order is changed twice, so a
detector can be measured against the log of what was planted.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cashtrail.operators.detection import line_totals
from cashtrail.operators.ordering import split_group_number
from cashtrail.operators.quality import PLANTED_TARGET_PCT
from cashtrail.params import RunParams
from cashtrail.sources.raw import as_text

#: Core tables that the baseline is made of; its invoices and payments are new.
SOURCES = ("customers", "contracts", "products", "orders", "order_items", "shipments")
#: Types that mostly fall on some orders, the column that marks these, and their share of the type.
BIASED = {"unauthorized_discount": "strategic", "price_mismatch": "strategic", "late_fulfillment": "slow_center",
          "overdue_payment": "net60"}
BIAS = Fraction(60, 100)
#: Types that only show in some orders, and the column that marks these.
NEEDS = {"unauthorized_discount": "below_ceiling", "partial_shipment": "several_units", "missing_invoice": "window_over",
         "partial_payment": "divisible"}
MARKS = tuple(dict.fromkeys([*BIASED.values(), *NEEDS.values()]))
#: Table and key that the log names for each type.
RECORDS = {
    "unauthorized_discount": ("orders", "order_id"), "missing_invoice": ("orders", "order_id"),
    "late_fulfillment": ("shipments", "shipment_id"), "partial_shipment": ("shipments", "shipment_id"),
    "price_mismatch": ("invoices", "invoice_id"), "underbilling": ("invoices", "invoice_id"), "duplicate_invoice": ("invoices", "second_invoice"),
    "partial_payment": ("payments", "payment_id"), "overdue_payment": ("payments", "payment_id"), "duplicate_payment": ("payments", "second_payment"),
}


def baseline_orders(core: dict[str, DataFrame], params: RunParams) -> DataFrame:
    """One row per order with lines worth more than 0 and a shipment: what it needs to be shipped, billed and paid."""
    first = core["shipments"].groupBy("order_id").agg(
        F.min_by(F.struct("shipment_id", "fulfillment_center"), F.struct("ship_date", "shipment_id")).alias("s")).select("order_id", "s.*")
    terms = core["contracts"].select("contract_id", "max_discount_pct", "payment_terms_days")
    last_day = F.date_sub(F.lit(params.as_of), params.grace_days)
    value, units = F.col("order_value"), F.col("ordered_quantity")
    return (core["orders"].join(line_totals(core["order_items"]).where("order_value > 0"), "order_id").join(first, "order_id")
            .join(terms, "contract_id").join(core["customers"].select("customer_id", "segment"), "customer_id")
            .select("order_id", "shipment_id", "fulfillment_center", "promised_ship_date", "payment_terms_days", "max_discount_pct",
                    value.cast("decimal(16,2)").alias("order_value"), units.alias("units"),
                    (F.col("segment") == "Strategic").alias("strategic"),
                    F.col("fulfillment_center").isin("FC-Delta", "FC-Sierra").alias("slow_center"),
                    (F.col("payment_terms_days") == 60).alias("net60"), (F.col("max_discount_pct") < 100).alias("below_ceiling"),
                    (units > 1).alias("several_units"), (F.col("promised_ship_date") <= last_day).alias("window_over"),
                    (value > F.lit("0.01").cast("decimal(3,2)")).alias("divisible")))


def _spread(left: dict[int, int], cells: list[int], wanted: int) -> dict[int, int]:
    """Orders to take from each kind, in proportion to what is left there."""
    total = sum(left[c] for c in cells)
    wanted = min(wanted, total)
    taken = {c: wanted * left[c] // total for c in cells} if total else {}
    missing = wanted - sum(taken.values())
    for c in cells:
        more = min(missing, left[c] - taken.get(c, 0))
        if more > 0:
            taken[c] += more
            missing -= more
    return taken


def quotas(sizes: dict[tuple, int]) -> list[tuple[int, str, int, int]]:
    """(kind, exception type, first, last): which orders of each kind get which exception.

    ``sizes`` counts the orders of each kind, a kind being one combination of ``MARKS``.
    """
    kinds, orders = sorted(sizes), sum(sizes.values())
    cell = {k: sum(on << i for i, on in enumerate(k)) for k in kinds}
    left, out = {cell[k]: sizes[k] for k in kinds}, []
    start = dict.fromkeys(left, 1)
    for name, percent in sorted(PLANTED_TARGET_PCT, key=lambda x: x[0] not in BIASED):
        wanted = int(Fraction(percent) * orders / 100 + Fraction(1, 2))
        fit = [k for k in kinds if name not in NEEDS or k[MARKS.index(NEEDS[name])]]
        inside = [cell[k] for k in fit if name in BIASED and k[MARKS.index(BIASED[name])]]
        outside = [cell[k] for k in fit if cell[k] not in inside]
        most = int(BIAS * wanted + Fraction(1, 2)) if name in BIASED else 0
        most = max(min(most, sum(left[c] for c in inside)), wanted - sum(left[c] for c in outside))
        for cells, n in ((inside, most), (outside, wanted - most)):
            for c, taken in _spread(left, cells, n).items():
                if taken:
                    out.append((c, name, start[c], start[c] + taken - 1))
                    start[c], left[c] = start[c] + taken, left[c] - taken
    return out


def choose_exceptions(baseline: DataFrame) -> DataFrame:
    """``baseline`` with the ``planted`` type of each chosen order, null for the others.

    Orders of each kind are numbered in the order of a hash by a distributed
    sort of their ids; the driver only sees how many there are of each kind.
    """
    kind = sum((F.col(m).cast("int") * (1 << i) for i, m in enumerate(MARKS)), F.lit(0))
    numbered = split_group_number(baseline.select("order_id", kind.alias("kind")), ["kind"], [F.xxhash64("order_id"), "order_id"], "number")
    sizes = {tuple(r[m] for m in MARKS): r["count"] for r in baseline.groupBy(*MARKS).count().collect()}
    ranges = baseline.sparkSession.createDataFrame(quotas(sizes), "kind int, planted string, first int, last int")
    planted = numbered.join(F.broadcast(ranges), (numbered["kind"] == ranges["kind"]) & F.col("number").between(
        F.col("first"), F.col("last"))).select("order_id", "planted")
    return baseline.join(planted, "order_id", "left").select(*baseline.columns, "planted")


def planned_flow(chosen: DataFrame) -> DataFrame:
    """Every order's discount, shipment, invoices and payments, with its exception (``planted``) if it has one."""
    def on(name: str, then: Column, otherwise: Column) -> Column:
        return F.when(F.col("planted") == name, then).otherwise(otherwise)

    cent, value = F.lit("0.01").cast("decimal(3,2)"), F.col("order_value")
    tenth = F.greatest(F.round(value / 10, 2), cent)
    ceiling, none = F.col("max_discount_pct"), F.lit(None).cast("string")
    flow = chosen.withColumns({
        "discount": on("unauthorized_discount", F.least(ceiling + 5, F.lit(100)), none.cast("decimal(10,2)")),
        "ship_date": on("late_fulfillment", F.date_add("promised_ship_date", 4), F.col("promised_ship_date")),
        "shipped": on("partial_shipment", F.greatest(F.floor(F.col("units") / 2), F.lit(1)), F.col("units")),
        "billed": on("price_mismatch", value + tenth, on("underbilling", value - tenth, value)).cast("decimal(16,2)"),
        "invoice_id": on("missing_invoice", none, F.concat(F.lit("INV-"), "order_id")),
        "second_invoice": on("duplicate_invoice", F.concat(F.lit("INV-"), "order_id", F.lit("-2")), none),
        "payment_id": on("missing_invoice", none, F.concat(F.lit("PAY-"), "order_id")),
        "second_payment": on("duplicate_payment", F.concat(F.lit("PAY-"), "order_id", F.lit("-2")), none),
    })
    flow = flow.withColumn("due_date", F.date_add("ship_date", F.col("payment_terms_days").cast("int")))
    return flow.withColumns({
        "paid": on("partial_payment", F.greatest(F.floor(F.col("billed") * 50) / 100, cent), F.col("billed")).cast("decimal(16,2)"),
        "payment_date": on("overdue_payment", F.date_add("due_date", 10), F.col("due_date"))})


def extracts(core: dict[str, DataFrame], flow: DataFrame) -> dict[str, DataFrame]:
    """The eight extracts, all text, of the orders in ``flow``."""
    discount = F.coalesce("discount", F.least("discount_pct_applied", "max_discount_pct"))
    orders = core["orders"].join(flow.select("order_id", "discount", "max_discount_pct"), "order_id").withColumn("discount_pct_applied", discount)
    invoices = flow.select(F.explode(F.array_compact(F.array("invoice_id", "second_invoice"))).alias("invoice_id"), "order_id",
                           F.col("ship_date").alias("invoice_date"), F.col("billed").alias("invoice_amount"),
                           F.col("order_value").alias("expected_amount"), "due_date", F.lit("issued").alias("status"))
    payments = flow.select(F.explode(F.array_compact(F.array("payment_id", "second_payment"))).alias("payment_id"), "invoice_id",
                           "payment_date", F.col("paid").alias("payment_amount"), F.lit("posted").alias("status"))
    shipments = flow.select("shipment_id", "order_id", "fulfillment_center", "ship_date", F.col("shipped").alias("quantity_shipped"),
                            F.lit("shipped").alias("status"))
    tables = {**{t: core[t] for t in ("customers", "contracts", "products")}, "orders": orders,
              "order_items": core["order_items"].join(flow.select("order_id"), "order_id", "left_semi"),
              "shipments": shipments, "invoices": invoices, "payments": payments}
    return {t: as_text(df, t) for t, df in tables.items()}


def planted_log(flow: DataFrame) -> DataFrame:
    """One row per planted exception: its type, record, order and expected impact."""
    value, billed = F.col("order_value"), F.col("billed")
    excess = F.col("discount") - F.col("max_discount_pct")
    impact = {"unauthorized_discount": value * excess / 100, "price_mismatch": billed - value, "underbilling": value - billed,
              "partial_shipment": value * (F.col("units") - F.col("shipped")) / F.col("units"), "missing_invoice": value,
              "duplicate_invoice": value, "partial_payment": billed - F.col("paid"), "overdue_payment": billed, "duplicate_payment": billed}

    def by_type(choices: dict[str, Column]) -> Column:
        return F.coalesce(*[F.when(F.col("planted") == name, x) for name, x in choices.items()])

    return flow.where("planted is not null").select(
        F.concat(F.lit("GT-"), "order_id").alias("ground_truth_id"), F.col("planted").alias("exception_type"),
        by_type({n: F.lit(t) for n, (t, _) in RECORDS.items()}).alias("source_table"),
        by_type({n: F.col(k) for n, (_, k) in RECORDS.items()}).alias("source_record_id"), "order_id",
        by_type({n: F.round(x, 2).cast("decimal(16,2)") for n, x in impact.items()}).alias("expected_financial_impact"))
