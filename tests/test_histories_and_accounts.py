"""Case history, statements, backfill, issue scores and the planted-exception classifier on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from cashtrail.catalog import catalogue_frame
from cashtrail.operators import accounts, case_history, evaluation, planted_model
from cashtrail.plans import jobs
from cashtrail.plans.backfill import month_ends
from cashtrail.sources.raw import RAW_COLUMNS, read_raw, text_schema, write_extracts_csv


def _at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 9, day, hour)


def test_status_history_and_backlog(spark):
    cases = spark.createDataFrame(
        [(k, "Underbilling", r, D(v), _at(1)) for k, r, v in (("a", "N1", "10.00"), ("b", "N2", "5.00"), ("c", "N3", "1.00"))],
        "detection_key string, exception_type string, source_record_id string, estimated_recoverable decimal(16,2), opened_at timestamp_ntz")
    updates = spark.createDataFrame([
        (5, "Underbilling", "N1", "resolved", _at(2)),             # unknown status: no update
        (4, "Underbilling", "N1", "Resolved ", _at(4, 9)),
        (2, "Underbilling", "N1", "Investigating", _at(3, 8)),
        (3, "Underbilling", "N1", "Open", _at(3, 8)),               # same moment, higher id: stays Open
        (6, "Underbilling", "N1", "Investigating", _at(4, 7)),
        (7, "Underbilling", "N2", "Dismissed", _at(1)),             # at the opening: never Open
        (8, "Underbilling", "N9", "Resolved", _at(9)),              # names no case
    ], "update_id long, exception_type string, source_record_id string, status string, updated_at timestamp_ntz")
    history = case_history.status_history(cases, updates)
    assert sorted(map(tuple, history.collect()), key=str) == sorted([
        ("a", "Open", _at(1), _at(4, 7)), ("a", "Investigating", _at(4, 7), _at(4, 9)), ("a", "Resolved", _at(4, 9), None),
        ("b", "Dismissed", _at(1), None), ("c", "Open", _at(1), None)], key=str)
    backlog = {(r.day.day, r.status): (r.cases, r.estimated_recoverable)
               for r in case_history.daily_backlog(history, cases, dt.date(2026, 9, 1)).collect()}
    assert len(backlog) == 16 and backlog[3, "Open"] == (2, D("11.00")) and backlog[4, "Open"] == (1, D("1.00"))
    assert backlog[4, "Investigating"] == (0, D("0.00")) and backlog[4, "Resolved"] == (1, D("10.00"))
    assert case_history.daily_backlog(history.limit(0), cases, dt.date(2026, 9, 1)).count() in (0, 4)


def test_statement_fills_quiet_months(spark):
    facts = spark.createDataFrame([("N1", "C1", dt.date(2026, 5, 31), D("100.00")), ("N2", "C1", dt.date(2026, 9, 13), D("7.00"))],
                                  "invoice_id string, customer_id string, invoice_date date, invoice_amount decimal(16,2)")
    paid = spark.createDataFrame([("N1", dt.date(2026, 7, 1), D("120.00")), ("N2", dt.date(2026, 9, 12), D("1.00"))],
                                 "invoice_id string, payment_date date, payment_amount decimal(16,2)")
    got = [tuple(map(str, r)) for r in accounts.monthly_statements(facts, paid, dt.date(2026, 9, 12)).orderBy("month").collect()]
    assert got == [
        ("C1", "2026-05-01", "0.00", "100.00", "0.00", "100.00"), ("C1", "2026-06-01", "100.00", "0.00", "0.00", "100.00"),
        ("C1", "2026-07-01", "100.00", "0.00", "120.00", "-20.00"), ("C1", "2026-08-01", "-20.00", "0.00", "0.00", "-20.00"),
        ("C1", "2026-09-01", "-20.00", "0.00", "1.00", "-21.00")]


def test_evaluation_without_true_positives(spark):
    detail = spark.createDataFrame([("Underbilling", "N1", None, "FN"), ("Underbilling", None, "N2", "FP")],
                                   "exception_type string, ground_truth_record_id string, detected_record_id string, result string")
    rows = {r.exception_type: r for r in evaluation.evaluation_summary(detail, catalogue_frame(spark)).collect()}
    assert rows["Underbilling"].f1 == 0.0 and rows["Underbilling"].ground_truth_cases == 1 and rows["Price mismatch"].f1 is None


def test_csv_keeps_every_character(spark):
    """Values that are easily changed by CSV, invented for this test."""
    odd = ['a,"b"', "back\\slash\\", '\\"', "two\nlines", "dos\r\nline", "\r", " outer ", "NULL", "NA", '"', '""', "#x", "é 😀", "x" * 50_000, "\t"]
    rows = [(v, odd[-i], None, "", v, "z") for i, v in enumerate(odd)] * 2
    folder = os.path.join(tempfile.mkdtemp(prefix="odd-csv-"), "extracts")
    write_extracts_csv({"customers": spark.createDataFrame(rows, text_schema("customers"))}, folder)
    got = read_raw(spark, folder, "customers").collect()
    assert sorted(map(str, got)) == sorted(str(r) for r in spark.createDataFrame(
        [tuple(v or None for v in r) for r in rows], text_schema("customers")).collect())


def test_detections_from_csv_equal_those_from_parquet(spark, sf_small):
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-source-"), "extracts")
    write_extracts_csv({t: read_raw(spark, sf_small, t) for t in RAW_COLUMNS}, folder)
    got, want = (sorted(map(tuple, jobs.exception_detection(spark, f).collect())) for f in (folder, sf_small))
    assert got == want and got


def test_backfill_adds_up(spark, sf_small):
    assert month_ends(dt.date(2025, 11, 30), dt.date(2026, 2, 1)) == [
        dt.date(2025, 11, 30), dt.date(2025, 12, 31), dt.date(2026, 1, 31), dt.date(2026, 2, 28)]
    rows = jobs.month_end_detection_backfill(spark, sf_small, dt.date(2026, 5, 31)).orderBy("exception_type", "as_of").collect()
    assert len(rows) == 40
    for before, now in zip(rows, rows[1:]):
        if before.exception_type == now.exception_type:
            assert now.records == before.records + now.appeared - now.cleared
    # rules that do not depend on a later day give the same records on the last day as the detector itself
    last = {r.exception_type: r.records for r in rows if r.as_of == dt.date(2026, 8, 31)}
    known = jobs.det_late_fulfillment(spark, sf_small).where("detected_date <= date'2026-08-31'")
    assert last["Late fulfillment"] == known.count() > 0


def test_planted_scores_on_held_out_orders(spark, sf_medium):
    planted = jobs.truth_to_orders(spark, sf_medium).withColumn("planted", F.lit(1))
    scored = jobs.planted_exception_classifier(spark, sf_medium).join(planted, "order_id", "left").na.fill(0, ["planted"])
    right, base = scored.where("held_out").agg(F.avg((F.col("predicted") == F.col("planted")).cast("int")), 1 - F.avg("planted")).first()
    assert right > base + 0.05
    assert set(planted_model.FEATURES).isdisjoint({"label", "planted"})
