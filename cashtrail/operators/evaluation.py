"""Detector evaluation against the planted answer key.

The detector never reads the truth.  Truth records are matched to detections
of the same type on the record the detector reports: duplicate invoices by the
order of the planted invoice, the three payment types by the invoice of the
planted payment, the others by the record itself.  Matched truth is TP,
unmatched truth FN, and detections no truth matched are FP.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtrail.catalog import EXCEPTION_TYPES

PAYMENT_LABELS = ("partial_payment", "overdue_payment", "duplicate_payment")


def display_type(label) -> F.Column:
    """snake_case label -> display name: underscores to spaces, first letter upper."""
    c = F.regexp_replace(F.col(label) if isinstance(label, str) else label, "_", " ")
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 1 << 20))


def business_truth(staged_truth: DataFrame) -> DataFrame:
    """Distinct planted business exceptions (type, record) from the staged truth."""
    known = [t.label for t in EXCEPTION_TYPES]
    t = staged_truth.where((F.col("category") == "business_exception")
                           & F.col("exception_type").isin(*known))
    return (t.groupBy("exception_type", "source_record_id")
            .agg(F.min(F.struct("planted_condition", "expected_financial_impact")).alias("t"))
            .select(F.col("exception_type").alias("label"),
                    display_type("exception_type").alias("exception_type"),
                    F.col("source_record_id").alias("ground_truth_record_id"),
                    "t.planted_condition", "t.expected_financial_impact"))


def truth_anchors(truth: DataFrame, raw_invoices: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Each truth record with the record id the detector would report for it.

    Planted duplicate invoices are reported on their order and the three
    payment types on their invoice; one keyed lookup table (invoice -> order,
    payment -> invoice, taken from the raw extracts) serves both, so truth is
    joined once.  Repeated raw rows give repeated anchors; the match removes them.
    """
    lookup = (raw_invoices.select(F.lit("invoice").alias("kind"), F.col("invoice_id").alias("rid"),
                                  F.col("order_id").alias("anchor"))
              .unionByName(raw_payments.select(F.lit("payment").alias("kind"),
                                               F.col("payment_id").alias("rid"),
                                               F.col("invoice_id").alias("anchor")))
              .where(F.col("rid").isNotNull() & F.col("anchor").isNotNull()))
    kind = (F.when(F.col("label") == "duplicate_invoice", F.lit("invoice"))
            .when(F.col("label").isin(*PAYMENT_LABELS), F.lit("payment")))
    t = truth.withColumn("kind", kind).withColumn("rid", F.col("ground_truth_record_id"))
    direct = t.where(F.col("kind").isNull()).withColumn("anchor", F.col("rid"))
    mapped = t.where(F.col("kind").isNotNull()).join(lookup, ["kind", "rid"])
    return direct.unionByName(mapped).drop("kind", "rid")


def match_truth(anchors: DataFrame, detections: DataFrame) -> DataFrame:
    """(truth record, detection) pairs of the same type on the anchored record."""
    d = detections.select("detection_key", "exception_type",
                          F.col("source_record_id").alias("detected_record_id"),
                          "gross_exposure", "estimated_recoverable")
    return (anchors.select("exception_type", "ground_truth_record_id", "anchor")
            .join(d, (anchors["exception_type"] == d["exception_type"])
                  & (anchors["anchor"] == d["detected_record_id"]))
            .select(anchors["exception_type"], "ground_truth_record_id", "detection_key",
                    "detected_record_id", "gross_exposure", "estimated_recoverable")
            .distinct())


def evaluation_detail(truth: DataFrame, matches: DataFrame, detections: DataFrame) -> DataFrame:
    """One row per TP (truth, detection), FN (truth) and FP (detection)."""
    tp = matches.withColumn("result", F.lit("TP"))
    fn = (truth.select("exception_type", "ground_truth_record_id")
          .join(matches.select("exception_type", "ground_truth_record_id"),
                ["exception_type", "ground_truth_record_id"], "left_anti")
          .select("exception_type", "ground_truth_record_id",
                  F.lit(None).cast("string").alias("detection_key"),
                  F.lit(None).cast("string").alias("detected_record_id"),
                  F.lit(None).cast("decimal(16,2)").alias("gross_exposure"),
                  F.lit(None).cast("decimal(16,2)").alias("estimated_recoverable"),
                  F.lit("FN").alias("result")))
    fp = (detections.join(matches.select("detection_key"), "detection_key", "left_anti")
          .select("exception_type", F.lit(None).cast("string").alias("ground_truth_record_id"),
                  "detection_key", F.col("source_record_id").alias("detected_record_id"),
                  "gross_exposure", "estimated_recoverable", F.lit("FP").alias("result")))
    cols = ["exception_type", "ground_truth_record_id", "detection_key", "detected_record_id",
            "result", "gross_exposure", "estimated_recoverable"]
    return tp.select(*cols).unionByName(fn.select(*cols)).unionByName(fp.select(*cols))


def _ratio(num, den):
    return F.when(den == 0, F.lit(None)).otherwise(
        F.round(num.cast("double") / den.cast("double"), 4))


def evaluation_summary(detail: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per type (all ten): TP, FP, FN, truth and detected cases, precision, recall, F1."""
    agg = detail.groupBy("exception_type").agg(
        F.count_if(F.col("result") == "TP").alias("tp"),
        F.count_if(F.col("result") == "FP").alias("fp"),
        F.count_if(F.col("result") == "FN").alias("fn"))
    types = F.broadcast(catalogue.select("type_order", "exception_type"))
    j = types.join(agg, "exception_type", "left").na.fill(0, ["tp", "fp", "fn"])
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return (j.select(
        "type_order", "exception_type",
        tp.cast("bigint").alias("true_positives"), fp.cast("bigint").alias("false_positives"),
        fn.cast("bigint").alias("false_negatives"),
        (tp + fn).alias("ground_truth_cases"), (tp + fp).alias("detected_cases"),
        _ratio(tp, tp + fp).alias("precision"), _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))
        .orderBy("type_order").drop("type_order"))


def false_negatives(detail: DataFrame, truth: DataFrame) -> DataFrame:
    fn = detail.where(F.col("result") == "FN").select("exception_type", "ground_truth_record_id")
    return (fn.join(truth.select("exception_type", "ground_truth_record_id", "planted_condition",
                                 "expected_financial_impact"),
                    ["exception_type", "ground_truth_record_id"])
            .select("exception_type", "ground_truth_record_id", "planted_condition",
                    F.col("expected_financial_impact").cast("decimal(16,2)"))
            .orderBy("exception_type", "ground_truth_record_id"))


def truth_to_orders(staged_truth: DataFrame, raw_invoices: DataFrame, raw_shipments: DataFrame,
                    raw_payments: DataFrame) -> DataFrame:
    """Distinct orders touched by planted business exceptions of any grain."""
    t = (staged_truth.where(F.col("category") == "business_exception")
         .select("source_table", F.col("source_record_id").alias("rid")))
    inv = raw_invoices.select(F.col("invoice_id").alias("rid"), "order_id")
    shp = raw_shipments.select(F.col("shipment_id").alias("rid"), "order_id")
    pay = raw_payments.select(F.col("payment_id").alias("rid"), F.col("invoice_id").alias("inv"))
    parts = [
        t.where(F.col("source_table") == "orders").select(F.col("rid").alias("order_id")),
        t.where(F.col("source_table") == "invoices").join(inv, "rid").select("order_id"),
        t.where(F.col("source_table") == "shipments").join(shp, "rid").select("order_id"),
        # payments of planted records first, then their invoices: the large tables only meet the small truth table
        t.where(F.col("source_table") == "payments").join(pay, "rid").select(F.col("inv").alias("rid")).distinct()
        .join(inv, "rid").select("order_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("order_id").isNotNull()).distinct()
