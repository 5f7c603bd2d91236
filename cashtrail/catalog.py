"""The exception catalogue: one entry per rule, in catalogue order.

Everything the later layers look up per exception type lives here, so the
rules, the case scoring, the evidence rows, the factor joins and the outcome
rate card all agree on one definition.  The catalogue is ten rows; it is
turned into a DataFrame and broadcast wherever a join needs it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class ExceptionType:
    order: int
    name: str  # display name used by detections and cases
    label: str  # snake_case name used by the planted answer key
    severity: str
    source_table: str
    evidence_field: str
    factor_dimension: str
    action: str
    recovery_base: str  # share of the recoverable amount recovered at least
    recovery_spread: str  # extra share spread by the outcome hash


# The ten exception types in catalogue order.  Severity, source table,
# triggering field and the outcome rate card (base + spread) are fixed business
# values; the action texts are this library's own playbook wording.
EXCEPTION_TYPES: tuple[ExceptionType, ...] = (
    ExceptionType(1, "Unauthorized discount", "unauthorized_discount", "High", "core.orders",
                  "discount_pct_applied", "customer_segment",
                  "Ask the account owner for the discount approval and bill the excess back.",
                  "0.65", "0.30"),
    ExceptionType(2, "Price mismatch", "price_mismatch", "Critical", "core.invoices",
                  "invoice_amount", "customer_segment",
                  "Issue a credit note for the overbilled amount and fix the invoice price.",
                  "0.75", "0.20"),
    ExceptionType(3, "Late fulfillment", "late_fulfillment", "High", "core.shipments",
                  "ship_date", "fulfillment_center",
                  "Review the fulfilment center backlog and confirm any SLA penalty.",
                  "0", "0"),
    ExceptionType(4, "Partial shipment", "partial_shipment", "Medium", "core.shipments",
                  "quantity_shipped", "fulfillment_center",
                  "Ship the missing units or bill only what was delivered.",
                  "0.45", "0.40"),
    ExceptionType(5, "Underbilling", "underbilling", "Critical", "core.invoices",
                  "invoice_amount", "customer_segment",
                  "Raise a supplementary invoice for the shortfall.",
                  "0.70", "0.25"),
    ExceptionType(6, "Missing invoice", "missing_invoice", "Critical", "core.orders",
                  "invoice_id", "customer_segment",
                  "Create and send the invoice for the shipped order.",
                  "0.85", "0.15"),
    ExceptionType(7, "Duplicate invoice", "duplicate_invoice", "High", "core.orders",
                  "invoice_count", "customer_segment",
                  "Void the extra invoice and refund or credit any amount collected twice.",
                  "0.85", "0.15"),
    ExceptionType(8, "Partial payment", "partial_payment", "Medium", "core.invoices",
                  "payment_amount", "payment_terms",
                  "Send a balance reminder before the due date.",
                  "0.50", "0.40"),
    ExceptionType(9, "Overdue payment", "overdue_payment", "High", "core.invoices",
                  "due_date", "payment_terms",
                  "Start collections on the overdue balance.",
                  "0.45", "0.45"),
    ExceptionType(10, "Duplicate payment", "duplicate_payment", "High", "core.invoices",
                  "payment_count", "customer_segment",
                  "Refund the overpayment or apply it to an open invoice.",
                  "0.90", "0.10"),
)

BY_NAME = {t.name: t for t in EXCEPTION_TYPES}

# Severity points of the case score.
SEVERITY_POINTS = {"Critical": 25, "High": 20, "Medium": 12, "Low": 5}

SEVERITIES = tuple(SEVERITY_POINTS)

# Priority bands, their lower score bound and display order.
BANDS = (("P1 - Immediate", 75, 1), ("P2 - High", 50, 2), ("P3 - Routine", 0, 3))

# Case workflow states in workflow order; the first two are active.
STATUSES = ("Open", "Investigating", "Resolved", "Dismissed")
ACTIVE_STATUSES = ("Open", "Investigating")
CLOSED_STATUSES = ("Resolved", "Dismissed")

DEFAULT_ACTION = "Review the case and decide on a recovery step."

CATALOGUE_SCHEMA = T.StructType([
    T.StructField("type_order", T.IntegerType(), False),
    T.StructField("exception_type", T.StringType(), False),
    T.StructField("truth_label", T.StringType(), False),
    T.StructField("severity", T.StringType(), False),
    T.StructField("source_table", T.StringType(), False),
    T.StructField("evidence_field", T.StringType(), False),
    T.StructField("factor_dimension", T.StringType(), False),
    T.StructField("recommended_action", T.StringType(), False),
    T.StructField("recovery_base", T.DecimalType(4, 2), False),
    T.StructField("recovery_spread", T.DecimalType(4, 2), False),
])


def catalogue_frame(spark: SparkSession) -> DataFrame:
    """The catalogue as a ten-row DataFrame (safe to broadcast: fixed size)."""
    from decimal import Decimal

    rows = [
        (t.order, t.name, t.label, t.severity, t.source_table, t.evidence_field,
         t.factor_dimension, t.action, Decimal(t.recovery_base), Decimal(t.recovery_spread))
        for t in EXCEPTION_TYPES
    ]
    return spark.createDataFrame(rows, CATALOGUE_SCHEMA)
