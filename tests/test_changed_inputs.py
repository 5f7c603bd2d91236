"""Extracts that come as folders, are replaced, or grow while a session runs."""

import os
import shutil
import tempfile

import pytest

from cashtrail.plans import jobs
from cashtrail.streaming.payments import run_payment_stream


@pytest.fixture()
def extracts(sf_small):
    """A copy of the extracts that a test may change."""
    folder = os.path.join(tempfile.mkdtemp(prefix="extracts-"), "tables")
    shutil.copytree(sf_small, folder, ignore=lambda d, names: [
        n for n in names if not n.startswith(("raw_", "case_updates"))])
    os.chmod(folder, 0o755)
    return folder


def _split(spark, folder, table, parts, keep=None):
    """Replace a single-file extract by a folder of part files."""
    path = f"{folder}/raw_{table}.parquet"
    rows = spark.read.parquet(path).toPandas()
    os.rename(path, f"{path}.old")
    frame = spark.createDataFrame(rows[:keep], spark.read.parquet(f"{path}.old").schema)
    frame.repartition(parts).write.parquet(path)
    return rows


def _rows(df, *drop):
    return sorted(map(str, df.drop(*drop).collect()))


def test_streams_read_files_and_folders_alike(spark, sf_small, extracts):
    _split(spark, extracts, "payments", 3)
    _split(spark, extracts, "shipments", 3)
    for job in (jobs.stream_payment_ledger, jobs.stream_duplicate_payment_alerts, jobs.stream_late_shipment_alerts):
        want = _rows(job(spark, sf_small), "alerted_at")
        assert want and _rows(job(spark, extracts), "alerted_at") == want


def test_missing_stream_source_is_an_error(spark, extracts):
    with pytest.raises(FileNotFoundError):
        run_payment_stream(spark, f"{extracts}/no_such_table", f"{extracts}/state")


def test_late_shipment_stream_equals_the_rule(spark, sf_medium):
    stream = {r.shipment_id for r in jobs.stream_late_shipment_alerts(spark, sf_medium).collect()}
    rule = {r.source_record_id for r in jobs.det_late_fulfillment(spark, sf_medium).collect()}
    assert stream == rule


def test_new_payment_file_is_noticed(spark, extracts):
    rows = _split(spark, extracts, "payments", 1, keep=300)
    core = {r.table_name: r for r in jobs.layer_row_counts(spark, extracts).collect()}
    alerts = {r.invoice_id: tuple(r) for r in jobs.stream_duplicate_payment_alerts(spark, extracts).collect()}
    tickets = jobs.ticket_handoff_append(spark, extracts).count()
    rest = spark.createDataFrame(rows[300:], spark.read.parquet(f"{extracts}/raw_payments.parquet").schema)
    rest.write.mode("append").parquet(f"{extracts}/raw_payments.parquet")
    later = {r.table_name: r for r in jobs.layer_row_counts(spark, extracts).collect()}
    assert later != core
    again = {r.invoice_id: tuple(r) for r in jobs.stream_duplicate_payment_alerts(spark, extracts).collect()}
    assert len(again) > len(alerts) and again.items() >= alerts.items()
    assert jobs.ticket_handoff_append(spark, extracts).count() >= tickets
