"""Core: the trusted model built from staging.

A staging row enters core when it is the first occurrence of its key, every
required field is present, its domain checks pass and its parents are in core.
Each row is classified once by the first rule it fails (repeat, missing_field,
domain, parent_missing); core is the rows with no failure and the reject report
counts the rest, so the two can never disagree.  Parents are checked against
the *core* parent, so dropping a customer cascades to its contracts, orders,
lines, shipments, invoices and payments.

Parent presence is a left join against the parent's distinct keys (an
existence join).  The hot customer / contract keys sit on the child side of
those joins, where adaptive execution splits their partitions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashtrail.operators.staging import OCCURRENCE_COLUMN

# Reject reasons in the order rows are checked; a row counts under the first it fails.
REJECT_REASONS = ("repeat", "missing_field", "domain", "parent_missing")


@dataclass(frozen=True)
class Parent:
    table: str
    child_keys: tuple[str, ...]
    parent_keys: tuple[str, ...]


@dataclass(frozen=True)
class CoreRule:
    key: str
    required: tuple[str, ...]
    checks: tuple[tuple[str, str], ...]  # (constraint name, SQL predicate)
    parents: tuple[Parent, ...] = ()
    columns: tuple[tuple[str, str], ...] = field(default=())  # (name, SQL expression with cast)


CORE_RULES: dict[str, CoreRule] = {
    "customers": CoreRule(
        key="customer_id",
        required=("customer_id", "customer_name", "region", "segment"),
        checks=(("customers_segment_domain", "segment IN ('Standard', 'Strategic')"),),
        columns=(("customer_id", "customer_id"), ("customer_name", "customer_name"),
                 ("region", "region"), ("segment", "segment"), ("signup_date", "signup_date"),
                 ("created_at", "created_at")),
    ),
    "products": CoreRule(
        key="product_id",
        required=("product_id", "product_name", "category", "list_price"),
        checks=(("products_price_non_negative", "list_price >= 0"),),
        columns=(("product_id", "product_id"), ("product_name", "product_name"),
                 ("category", "category"), ("list_price", "CAST(list_price AS DECIMAL(14,2))"),
                 ("created_at", "created_at")),
    ),
    "contracts": CoreRule(
        key="contract_id",
        required=("contract_id", "customer_id", "payment_terms_days", "max_discount_pct",
                  "sla_fulfillment_days", "status"),
        checks=(("contracts_terms_positive", "payment_terms_days > 0"),
                ("contracts_discount_range", "max_discount_pct BETWEEN 0 AND 100"),
                ("contracts_sla_positive", "sla_fulfillment_days > 0")),
        parents=(Parent("customers", ("customer_id",), ("customer_id",)),),
        columns=(("contract_id", "contract_id"), ("customer_id", "customer_id"),
                 ("contract_start_date", "contract_start_date"),
                 ("contract_end_date", "contract_end_date"),
                 ("payment_terms_days", "CAST(ROUND(payment_terms_days, 0) AS INT)"),
                 ("max_discount_pct", "CAST(max_discount_pct AS DECIMAL(8,2))"),
                 ("sla_fulfillment_days", "CAST(ROUND(sla_fulfillment_days, 0) AS INT)"),
                 ("status", "status")),
    ),
    "orders": CoreRule(
        key="order_id",
        required=("order_id", "customer_id", "contract_id", "order_date", "discount_pct_applied",
                  "promised_ship_date", "order_status"),
        checks=(("orders_discount_non_negative", "discount_pct_applied >= 0"),
                ("orders_promised_after_order", "promised_ship_date >= order_date")),
        parents=(Parent("customers", ("customer_id",), ("customer_id",)),
                 Parent("contracts", ("contract_id", "customer_id"), ("contract_id", "customer_id"))),
        columns=(("order_id", "order_id"), ("customer_id", "customer_id"),
                 ("contract_id", "contract_id"), ("order_date", "order_date"),
                 ("discount_pct_applied", "discount_pct_applied"),
                 ("promised_ship_date", "promised_ship_date"), ("order_status", "order_status"),
                 ("created_at", "created_at")),
    ),
    "order_items": CoreRule(
        key="order_item_id",
        required=("order_item_id", "order_id", "product_id", "quantity_ordered",
                  "unit_price_at_order", "line_total"),
        checks=(("order_items_quantity_positive", "quantity_ordered > 0"),
                ("order_items_price_non_negative", "unit_price_at_order >= 0"),
                ("order_items_total_non_negative", "line_total >= 0")),
        parents=(Parent("orders", ("order_id",), ("order_id",)),
                 Parent("products", ("product_id",), ("product_id",))),
        columns=(("order_item_id", "order_item_id"), ("order_id", "order_id"),
                 ("product_id", "product_id"), ("quantity_ordered", "quantity_ordered"),
                 ("unit_price_at_order", "unit_price_at_order"), ("line_total", "line_total")),
    ),
    "shipments": CoreRule(
        key="shipment_id",
        required=("shipment_id", "order_id", "fulfillment_center", "ship_date", "quantity_shipped",
                  "status"),
        checks=(("shipments_quantity_positive", "quantity_shipped > 0"),),
        parents=(Parent("orders", ("order_id",), ("order_id",)),),
        columns=(("shipment_id", "shipment_id"), ("order_id", "order_id"),
                 ("fulfillment_center", "fulfillment_center"), ("ship_date", "ship_date"),
                 ("quantity_shipped", "quantity_shipped"), ("status", "status")),
    ),
    "invoices": CoreRule(
        key="invoice_id",
        required=("invoice_id", "order_id", "invoice_date", "invoice_amount", "expected_amount",
                  "due_date", "status"),
        checks=(("invoices_amount_non_negative", "invoice_amount >= 0"),
                ("invoices_expected_non_negative", "expected_amount >= 0"),
                ("invoices_due_after_invoice", "due_date >= invoice_date")),
        parents=(Parent("orders", ("order_id",), ("order_id",)),),
        columns=(("invoice_id", "invoice_id"), ("order_id", "order_id"),
                 ("invoice_date", "invoice_date"), ("invoice_amount", "invoice_amount"),
                 ("expected_amount", "expected_amount"), ("due_date", "due_date"),
                 ("status", "status")),
    ),
    "payments": CoreRule(
        key="payment_id",
        required=("payment_id", "invoice_id", "payment_date", "payment_amount", "status"),
        checks=(("payments_amount_non_negative", "payment_amount >= 0"),),
        parents=(Parent("invoices", ("invoice_id",), ("invoice_id",)),),
        columns=(("payment_id", "payment_id"), ("invoice_id", "invoice_id"),
                 ("payment_date", "payment_date"), ("payment_amount", "payment_amount"),
                 ("status", "status")),
    ),
}

def _all(preds: list[Column]) -> Column:
    expr = F.lit(True)
    for p in preds:
        expr = expr & p
    return expr


def _implied(parent: Parent, parents: tuple[Parent, ...]) -> bool:
    """Whether another parent is in core only together with this one, as a contract is with its customer."""
    return any(parent in CORE_RULES[other.table].parents and set(parent.child_keys) <= set(other.child_keys)
               and other.child_keys == other.parent_keys for other in parents)


def classify(table: str, staging: DataFrame, core_parents: dict[str, DataFrame]) -> DataFrame:
    """Staging rows of ``table`` with ``reject_reason`` (NULL = kept in core)."""
    rule = CORE_RULES[table]
    df = staging
    present_cols = []
    for i, parent in enumerate(rule.parents):
        if _implied(parent, rule.parents):
            continue
        marker = f"_parent_{i}"
        keys = (core_parents[parent.table]
                .select(*[F.col(pk).alias(ck) for pk, ck in zip(parent.parent_keys, parent.child_keys)])
                .distinct()
                .withColumn(marker, F.lit(True)))
        df = df.join(keys, list(parent.child_keys), "left")
        present_cols.append(F.col(marker).isNotNull())
    repeat = F.col(OCCURRENCE_COLUMN[table]) > 1
    missing = ~_all([F.col(c).isNotNull() for c in rule.required])
    domain_ok = _all([F.coalesce(F.expr(pred), F.lit(False)) for _, pred in rule.checks])
    parents_ok = _all(present_cols)
    failed = dict(zip(REJECT_REASONS, (repeat, missing, ~domain_ok, ~parents_ok)))
    reason = None
    for name in REJECT_REASONS:
        reason = (F.when(failed[name], F.lit(name)) if reason is None
                  else reason.when(failed[name], F.lit(name)))
    markers = [f"_parent_{i}" for i in range(len(rule.parents))]
    return df.withColumn("reject_reason", reason).drop(*markers)


def core_columns(table: str, classified: DataFrame) -> DataFrame:
    rule = CORE_RULES[table]
    return (classified.where(F.col("reject_reason").isNull())
            .select(*[F.expr(expr).alias(name) for name, expr in rule.columns]))


def reject_counts(table: str, classified: DataFrame) -> DataFrame:
    """(table_name, reason, rows) for the excluded staging rows of one table."""
    return (classified.where(F.col("reject_reason").isNotNull())
            .groupBy(F.col("reject_reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "reason", "rows"))


def table_constraints(table: str, core: DataFrame, core_tables: dict[str, DataFrame]) -> list[DataFrame]:
    """(constraint_name, violations) rows for one core table; 0 means satisfied."""
    rule = CORE_RULES[table]
    not_null = _all([F.col(c).isNotNull() for c in rule.required])
    aggs = [
        (F.count(F.lit(1)) - F.count_distinct(F.col(rule.key))
         - F.count_if(F.col(rule.key).isNull())).alias(f"{table}_pk_unique"),
        F.count_if(~not_null).alias(f"{table}_not_null"),
    ]
    for name, pred in rule.checks:
        aggs.append(F.count_if(~F.coalesce(F.expr(pred), F.lit(False))).alias(name))
    names = [f"{table}_pk_unique", f"{table}_not_null", *[n for n, _ in rule.checks]]
    one_row = core.agg(*aggs)
    stacked = one_row.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("constraint_name"), F.col(n).cast("bigint").alias("violations"))
        for n in names])).alias("c")).select("c.*")
    out = [stacked]
    for parent in rule.parents:
        pk = core_tables[parent.table].select(*parent.parent_keys).distinct()
        cond = _all([core[ck] == pk[pk_] for ck, pk_ in zip(parent.child_keys, parent.parent_keys)])
        missing = core.join(pk, cond, "left_anti")
        out.append(missing.agg(F.count(F.lit(1)).alias("violations"))
                   .select(F.lit(f"{table}_fk_{parent.table}").alias("constraint_name"),
                           F.col("violations").cast("bigint")))
    return out
