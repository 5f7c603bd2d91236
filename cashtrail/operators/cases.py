"""Cases: every detection becomes a scored, banded case with one evidence row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashtrail.catalog import DEFAULT_ACTION
from cashtrail.functions.scoring import (
    band_order,
    confidence_points,
    financial_points,
    priority_band,
    recurrence_points,
    severity_points,
)

CASE_COLUMNS = (
    "detection_key", "exception_type", "source_table", "source_record_id", "customer_id",
    "detected_date", "severity", "confidence", "gross_exposure", "estimated_recoverable",
    "recurrence_count_30d", "evidence_summary", "actual_recovered", "financial_points",
    "severity_points", "recurrence_points", "confidence_points", "priority_score",
    "priority_band", "recommended_action", "status", "owner", "action_taken",
    "resolution_reason", "opened_at", "resolved_at",
)


def build_cases(detections: DataFrame, catalogue: DataFrame, opened_at: dt.datetime) -> DataFrame:
    """One Open case per detection, keyed by its detection_key."""
    actions = F.broadcast(catalogue.select("exception_type", "recommended_action"))
    d = detections.join(actions, "exception_type", "left")
    pts = {
        "financial_points": financial_points("estimated_recoverable"),
        "severity_points": severity_points("severity"),
        "recurrence_points": recurrence_points("recurrence_count_30d"),
        "confidence_points": confidence_points("confidence"),
    }
    d = d.select("*", *[v.alias(k) for k, v in pts.items()])
    score = (F.col("financial_points") + F.col("severity_points") + F.col("recurrence_points")
             + F.col("confidence_points")).cast("decimal(6,2)")
    return (d.withColumn("priority_score", score)
            .withColumn("priority_band", priority_band("priority_score"))
            .withColumn("recommended_action", F.coalesce("recommended_action", F.lit(DEFAULT_ACTION)))
            .withColumn("actual_recovered", F.lit(0).cast("decimal(16,2)"))
            .withColumn("status", F.lit("Open"))
            .withColumn("owner", F.lit(None).cast("string"))
            .withColumn("action_taken", F.lit(None).cast("string"))
            .withColumn("resolution_reason", F.lit(None).cast("string"))
            # Built from text so no time zone (session or process) can shift it.
            .withColumn("opened_at", F.lit(opened_at.isoformat(sep=" ")).cast("timestamp_ntz"))
            .withColumn("resolved_at", F.lit(None).cast("timestamp_ntz"))
            .select(*CASE_COLUMNS))


def build_evidence(cases: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One primary evidence row per case: the table, record and field that triggered it.

    The case carries its own detection's columns, so no join back to the
    detections is needed and a case can never fan out into several rows.
    """
    fields = F.broadcast(catalogue.select("exception_type", F.col("evidence_field").alias("field_name")))
    return (cases.join(fields, "exception_type", "left")
            .select(
                "detection_key",
                F.col("source_table").alias("related_table"),
                F.col("source_record_id").alias("related_record_id"),
                "field_name",
                F.lit(None).cast("string").alias("expected_value"),
                F.lit(None).cast("string").alias("actual_value"),
                F.lit(None).cast("decimal(16,2)").alias("delta_value"),
                F.concat_ws("", F.lit("Primary evidence: "), F.col("evidence_summary"))
                .alias("evidence_description"),
            ))


def band_summary(cases: DataFrame) -> DataFrame:
    return (cases.groupBy("priority_band").agg(
        F.count(F.lit(1)).alias("cases"),
        F.sum("gross_exposure").cast("decimal(26,2)").alias("gross_exposure"),
        F.sum("estimated_recoverable").cast("decimal(26,2)").alias("estimated_recoverable"))
        .select(band_order("priority_band").alias("band_order"), "priority_band", "cases",
                "gross_exposure", "estimated_recoverable")
        .orderBy("band_order"))


def priority_order() -> list:
    """Score descending, recoverable descending, key ascending: a total order of cases."""
    return [F.col("priority_score").desc(), F.col("estimated_recoverable").desc(),
            F.col("detection_key").asc()]


def top_cases(cases: DataFrame, n: int = 25) -> DataFrame:
    """The n highest-priority cases (a bounded top-k: each task keeps only n rows)."""
    top = cases.orderBy(*priority_order()).limit(n)
    # Numbering a result of at most n rows.
    w = Window.orderBy(*priority_order())
    return (top.withColumn("rank", F.row_number().over(w).cast("int"))
            .select("rank", "detection_key", "exception_type", "source_record_id", "customer_id",
                    "priority_score", "priority_band", "estimated_recoverable")
            .orderBy("rank"))
