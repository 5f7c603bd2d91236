"""Payment ledger and duplicate-payment alerts from a stream of raw payment rows.

Rows without a payment id, or with an amount or date that staging would not
accept, go to the quarantine.  A payment id counts once however often it is
delivered; when its copies differ, the copy first in order of all columns
wins.  Late rows count whenever they arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtrail.functions.parsing import DATE_PATTERN, NUMBER_PATTERN, safe_date, safe_numeric
from cashtrail.streaming.landing import first_copies, land_stream, landed


def malformed_payment() -> Column:
    ok = (F.col("payment_id").isNotNull()
          & F.coalesce(F.col("payment_amount").rlike(NUMBER_PATTERN), F.lit(False))
          & F.coalesce(F.col("payment_date").rlike(DATE_PATTERN), F.lit(False))
          & safe_date("payment_date").isNotNull()
          & safe_numeric("payment_amount", 16, 2).isNotNull())
    return ~ok


def run_payment_stream(spark: SparkSession, source: str, state_dir: str,
                       file_glob: str | None = None, files_per_batch: int | None = None) -> None:
    land_stream(spark, source, "payments", state_dir, malformed_payment, file_glob, files_per_batch)


def unique_payments(landed_rows: DataFrame) -> DataFrame:
    """One typed row per payment id: the copy first in order of all columns."""
    return first_copies(landed_rows, "payments").select("payment_id", "invoice_id", safe_date("payment_date").alias("payment_date"),
                        safe_numeric("payment_amount", 16, 2).alias("payment_amount"))


def payment_ledger(payments: DataFrame) -> DataFrame:
    return payments.groupBy("invoice_id").agg(
        F.sum("payment_amount").cast("decimal(26,2)").alias("total_paid"),
        F.count(F.lit(1)).alias("payment_count"),
        F.max("payment_date").alias("latest_payment_date"))


def duplicate_payment_alerts(payments: DataFrame) -> DataFrame:
    """Invoices with two or more distinct payments and the id of the second one.

    The second payment (by date, then id) is found with two aggregates -- the
    first payment, then the first among the rest -- never by gathering an
    invoice's payments into a list.
    """
    ledger = payment_ledger(payments).where(F.col("payment_count") >= 2)
    first = payments.groupBy("invoice_id").agg(
        F.min(F.struct("payment_date", "payment_id")).alias("f")).select(
        "invoice_id", F.col("f.payment_id").alias("_first_id"))
    rest = payments.join(first, "invoice_id").where(F.col("payment_id") != F.col("_first_id"))
    second = rest.groupBy("invoice_id").agg(
        F.min(F.struct("payment_date", "payment_id")).alias("s")).select(
        "invoice_id", F.col("s.payment_id").alias("second_payment_id"))
    return ledger.join(second, "invoice_id").select("invoice_id", "payment_count", "total_paid",
                                                    "second_payment_id")


def current_payments(spark: SparkSession, state_dir: str) -> DataFrame:
    return unique_payments(landed(spark, state_dir, "payments"))


def record_alerts(spark: SparkSession, alerts: DataFrame, alert_dir: str) -> DataFrame:
    """Append alerts for invoices not alerted before; return the whole alert log.

    The log is append-only and keyed by invoice, so each invoice is alerted
    once across restarts and reruns.
    """
    import uuid

    from cashtrail.sources.raw import _jvm_path

    pattern, fs = _jvm_path(spark, f"{alert_dir}/part=*/_SUCCESS")
    parts = sorted(st.getPath().getParent().toString() for st in (fs.globStatus(pattern) or []))
    if parts:
        old = spark.read.parquet(*parts)
        fresh = alerts.join(old.select("invoice_id"), "invoice_id", "left_anti")
    else:
        fresh = alerts
    fresh = fresh.withColumn("alerted_at", F.current_timestamp())
    target = f"{alert_dir}/part={uuid.uuid4().hex}"
    fresh.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(*(parts + [target]))
