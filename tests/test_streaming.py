"""Streams fed in pieces, out of order and with a restart, give the batch answer."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cashtrail.sources.raw import read_raw
from cashtrail.streaming import payments as pay_stream


def _batch_ledger(spark, raw):
    # Batch definition: drop malformed rows, keep the first copy of each payment id.
    ok = raw.where(~pay_stream.malformed_payment())
    return pay_stream.payment_ledger(pay_stream.unique_payments(ok))


def test_payment_ledger_any_order_and_restart(spark, sf_small):
    raw = read_raw(spark, sf_small, "payments")
    src = tempfile.mkdtemp(prefix="stream-src-")
    state = os.path.join(tempfile.mkdtemp(prefix="stream-state-"), "payments")
    # Three deliveries: a reversed slice, a slice with repeated rows, then the rest later.
    bucket = F.pmod(F.xxhash64("payment_id", "invoice_id", "payment_date", "payment_amount", "status"), F.lit(3))
    raw.where(bucket == 0).orderBy(F.col("payment_id").desc()).write.parquet(os.path.join(src, "p0"))
    part1 = raw.where(bucket == 1)
    part1.unionByName(part1.limit(20)).write.parquet(os.path.join(src, "p1"))
    pay_stream.run_payment_stream(spark, src, state, file_glob="part-*.parquet")
    raw.where(bucket == 2).write.parquet(os.path.join(src, "p2"))
    pay_stream.run_payment_stream(spark, src, state, file_glob="part-*.parquet")  # restart picks up p2 only
    got = sorted(map(tuple, pay_stream.payment_ledger(pay_stream.current_payments(spark, state)).collect()))
    want = sorted(map(tuple, _batch_ledger(spark, raw).collect()))
    assert got == want
    quarantined = pay_stream.landed(spark, state, "payments", "quarantine").count()
    assert quarantined == raw.where(pay_stream.malformed_payment()).count()


def test_streams_read_csv_extracts_like_parquet(spark, sf_small):
    from cashtrail.plans import jobs
    from cashtrail.sources.raw import RAW_COLUMNS, write_extracts_csv

    folder = tempfile.mkdtemp(prefix="csv-extracts-")
    write_extracts_csv({t: read_raw(spark, sf_small, t) for t in RAW_COLUMNS}, folder)
    for query in (jobs.stream_payment_ledger, jobs.stream_duplicate_payment_alerts, jobs.stream_late_shipment_alerts):
        got, want = (sorted(map(repr, query(spark, f).drop("alerted_at").collect())) for f in (folder, sf_small))
        assert got == want and got


def test_differing_copies_of_a_payment(spark):
    # Made-up copies of one payment: values come before NULL, as in staging.
    rows = [("P1", None, "2026-01-02", "5.00", "posted"), ("P1", "I1", "2026-01-03", "7.00", "posted")]
    landed = spark.createDataFrame(rows, "payment_id string, invoice_id string, payment_date string, payment_amount string, status string")
    assert pay_stream.unique_payments(landed).first().invoice_id == "I1"


def test_duplicate_payment_alerts_once(spark, sf_small):
    raw = read_raw(spark, sf_small, "payments")
    payments = pay_stream.unique_payments(raw.where(~pay_stream.malformed_payment()))
    alerts = pay_stream.duplicate_payment_alerts(payments)
    log_dir = os.path.join(tempfile.mkdtemp(prefix="alerts-"), "alerts")
    first = pay_stream.record_alerts(spark, alerts, log_dir).count()
    second = pay_stream.record_alerts(spark, alerts, log_dir).count()
    assert first == second == alerts.count()
    # The second payment is the later one by (date, id) among distinct payment ids.
    for r in alerts.collect():
        ids = sorted((p.payment_date, p.payment_id) for p in payments.where(F.col("invoice_id") == r.invoice_id).collect())
        assert r.second_payment_id == ids[1][1]
        break


def test_late_shipments_stream_matches_rule(spark, sf_small):
    from cashtrail.plans import jobs

    late = jobs.stream_late_shipment_alerts(spark, sf_small)
    rule = jobs.det_late_fulfillment(spark, sf_small)
    assert sorted(r.shipment_id for r in late.collect()) == sorted(r.source_record_id for r in rule.collect())
