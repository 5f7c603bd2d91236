"""Staging: type every raw table, null unusable values, flag quality problems.

Staging never drops a row: each staging table has exactly the rows of its raw
table.  Text fields are trimmed with blanks turned into NULL, dates and numbers
are kept only when well formed, and boolean ``dq_*`` flags (never NULL) record
why a value is unusable.  ``source_row_number`` numbers repeated business keys
(1 = the row first in order of all raw columns); orders and invoices number
identical rows instead (``exact_row_number``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtrail.functions.parsing import (
    DATE_PATTERN,
    NUMBER_PATTERN,
    blank_to_null,
    flag_invalid_format,
    flag_missing,
    flag_negative,
    safe_date,
    safe_numeric,
    safe_timestamp,
)
from cashtrail.operators.joins import exists_flag
from cashtrail.operators.ordering import equal_row_number, occurrence_number
from cashtrail.sources.raw import RAW_COLUMNS

# Flag columns per staging table.
DQ_FLAGS: dict[str, tuple[str, ...]] = {
    "customers": ("dq_missing_customer_name", "dq_invalid_signup_date"),
    "contracts": ("dq_invalid_payment_terms", "dq_invalid_discount", "dq_invalid_sla"),
    "products": ("dq_invalid_list_price",),
    "orders": ("dq_invalid_order_date", "dq_invalid_discount"),
    "order_items": ("dq_negative_quantity", "dq_orphan_product"),
    "shipments": ("dq_negative_quantity",),
    "invoices": ("dq_orphan_order",),
    "payments": ("dq_orphan_invoice",),
    "ground_truth": (),
}

# Occurrence column per staging table.
OCCURRENCE_COLUMN = {
    "customers": "source_row_number", "contracts": "source_row_number",
    "products": "source_row_number", "orders": "exact_row_number",
    "order_items": "source_row_number", "shipments": "source_row_number",
    "invoices": "exact_row_number", "payments": "source_row_number",
}


def _key_occurrence(raw: DataFrame, table: str) -> DataFrame:
    cols = RAW_COLUMNS[table]
    return occurrence_number(raw, [cols[0]], list(cols[1:]), OCCURRENCE_COLUMN[table])


def _exact_occurrence(raw: DataFrame, table: str) -> DataFrame:
    """Number identical rows: the key is the whole row (NULLs equal)."""
    return occurrence_number(raw, list(RAW_COLUMNS[table]), [], OCCURRENCE_COLUMN[table], nullable=False)


def stage_customers(raw: DataFrame) -> DataFrame:
    r = _key_occurrence(raw, "customers")
    return r.select(
        "customer_id",
        blank_to_null("customer_name").alias("customer_name"),
        blank_to_null("region").alias("region"),
        blank_to_null("segment").alias("segment"),
        safe_date("signup_date").alias("signup_date"),
        safe_timestamp("created_at").alias("created_at"),
        flag_missing("customer_name").alias("dq_missing_customer_name"),
        flag_invalid_format("signup_date", DATE_PATTERN).alias("dq_invalid_signup_date"),
        "source_row_number",
    )


def stage_contracts(raw: DataFrame) -> DataFrame:
    r = _key_occurrence(raw, "contracts")
    return r.select(
        "contract_id",
        "customer_id",
        safe_date("contract_start_date").alias("contract_start_date"),
        safe_date("contract_end_date").alias("contract_end_date"),
        # Unconstrained numbers keep 12 decimals so core's rounding happens once.
        safe_numeric("payment_terms_days", 30, 12).alias("payment_terms_days"),
        safe_numeric("max_discount_pct", 30, 12).alias("max_discount_pct"),
        safe_numeric("sla_fulfillment_days", 30, 12).alias("sla_fulfillment_days"),
        blank_to_null("status").alias("status"),
        flag_invalid_format("payment_terms_days", NUMBER_PATTERN).alias("dq_invalid_payment_terms"),
        flag_invalid_format("max_discount_pct", NUMBER_PATTERN).alias("dq_invalid_discount"),
        flag_invalid_format("sla_fulfillment_days", NUMBER_PATTERN).alias("dq_invalid_sla"),
        "source_row_number",
    )


def stage_products(raw: DataFrame) -> DataFrame:
    r = _key_occurrence(raw, "products")
    return r.select(
        "product_id",
        blank_to_null("product_name").alias("product_name"),
        blank_to_null("category").alias("category"),
        safe_numeric("list_price", 14, 2).alias("list_price"),
        safe_timestamp("created_at").alias("created_at"),
        flag_invalid_format("list_price", NUMBER_PATTERN).alias("dq_invalid_list_price"),
        "source_row_number",
    )


def stage_orders(raw: DataFrame) -> DataFrame:
    r = equal_row_number(raw.select(*RAW_COLUMNS["orders"]), OCCURRENCE_COLUMN["orders"])
    return r.select(
        "order_id",
        "customer_id",
        "contract_id",
        safe_date("order_date").alias("order_date"),
        safe_numeric("discount_pct_applied", 8, 2).alias("discount_pct_applied"),
        safe_date("promised_ship_date").alias("promised_ship_date"),
        blank_to_null("order_status").alias("order_status"),
        safe_timestamp("created_at").alias("created_at"),
        flag_invalid_format("order_date", DATE_PATTERN).alias("dq_invalid_order_date"),
        flag_invalid_format("discount_pct_applied", NUMBER_PATTERN).alias("dq_invalid_discount"),
        "exact_row_number",
    )


def stage_order_items(raw: DataFrame, raw_products: DataFrame) -> DataFrame:
    r = _key_occurrence(raw, "order_items")
    # The product catalogue has a bounded size: its keys are broadcast after a size check.
    r = exists_flag(r, raw_products, "product_id", "product_id", "dq_orphan_product")
    return r.select(
        "order_item_id",
        "order_id",
        "product_id",
        safe_numeric("quantity_ordered", 14, 2).alias("quantity_ordered"),
        safe_numeric("unit_price_at_order", 14, 2).alias("unit_price_at_order"),
        safe_numeric("line_total", 16, 2).alias("line_total"),
        flag_negative("quantity_ordered").alias("dq_negative_quantity"),
        "dq_orphan_product",
        "source_row_number",
    )


def stage_shipments(raw: DataFrame) -> DataFrame:
    r = _key_occurrence(raw, "shipments")
    return r.select(
        "shipment_id",
        "order_id",
        blank_to_null("fulfillment_center").alias("fulfillment_center"),
        safe_date("ship_date").alias("ship_date"),
        safe_numeric("quantity_shipped", 14, 2).alias("quantity_shipped"),
        blank_to_null("status").alias("status"),
        flag_negative("quantity_shipped").alias("dq_negative_quantity"),
        "source_row_number",
    )


def stage_invoices(raw: DataFrame, raw_orders: DataFrame) -> DataFrame:
    # Equal rows have equal orders, so they are numbered where the look-up of the order has put them.
    r = _exact_occurrence(exists_flag(raw, raw_orders, "order_id", "order_id", "dq_orphan_order"), "invoices")
    return r.select(
        "invoice_id",
        "order_id",
        safe_date("invoice_date").alias("invoice_date"),
        safe_numeric("invoice_amount", 16, 2).alias("invoice_amount"),
        safe_numeric("expected_amount", 16, 2).alias("expected_amount"),
        safe_date("due_date").alias("due_date"),
        blank_to_null("status").alias("status"),
        "dq_orphan_order",
        "exact_row_number",
    )


def stage_payments(raw: DataFrame, raw_invoices: DataFrame) -> DataFrame:
    r = _key_occurrence(raw, "payments")
    r = exists_flag(r, raw_invoices, "invoice_id", "invoice_id", "dq_orphan_invoice")
    return r.select(
        "payment_id",
        "invoice_id",
        safe_date("payment_date").alias("payment_date"),
        safe_numeric("payment_amount", 16, 2).alias("payment_amount"),
        blank_to_null("status").alias("status"),
        "dq_orphan_invoice",
        "source_row_number",
    )


def stage_ground_truth(raw: DataFrame) -> DataFrame:
    return raw.select(
        "ground_truth_id",
        blank_to_null("category").alias("category"),
        blank_to_null("exception_type").alias("exception_type"),
        blank_to_null("source_table").alias("source_table"),
        blank_to_null("source_record_id").alias("source_record_id"),
        blank_to_null("planted_condition").alias("planted_condition"),
        safe_numeric("expected_financial_impact", 16, 2).alias("expected_financial_impact"),
        safe_timestamp("generation_timestamp").alias("generation_timestamp"),
    )


def stage_table(table: str, raw: dict[str, DataFrame]) -> DataFrame:
    """Stage one table given the raw tables it needs (by name)."""
    if table == "order_items":
        return stage_order_items(raw["order_items"], raw["products"])
    if table == "invoices":
        return stage_invoices(raw["invoices"], raw["orders"])
    if table == "payments":
        return stage_payments(raw["payments"], raw["invoices"])
    single = {
        "customers": stage_customers, "contracts": stage_contracts, "products": stage_products,
        "orders": stage_orders, "shipments": stage_shipments, "ground_truth": stage_ground_truth,
    }
    return single[table](raw[table])


def any_flag(table: str) -> F.Column:
    flags = DQ_FLAGS[table]
    if not flags:
        return F.lit(False)
    expr = F.col(flags[0])
    for f in flags[1:]:
        expr = expr | F.col(f)
    return expr
