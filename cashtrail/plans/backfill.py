"""What the detector would have reported on past dates, found in one pass over the history.

Between two events (a shipment, an invoice, a payment, a due date that passes) nothing
changes for a record.  So instead of running the rules once for every date, each record
gets the spans of dates on which a rule reports it.  Counts and sums per date then
follow from where spans begin and end, and every core table is read once however many
dates are asked for.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashtrail.catalog import EXCEPTION_TYPES
from cashtrail.operators import detection as det
from cashtrail.plans.pipeline import OrderToCash

#: A rule reports a record on the dates numbered ``since`` to ``until`` - 1.
SPAN = ("exception_type", "source_record_id", "since", "until", "gross_exposure", "estimated_recoverable")


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last days of all months from that of ``first`` to that of ``last``."""
    months = range(first.year * 12 + first.month, last.year * 12 + last.month + 1)
    return [dt.date(m // 12, m % 12 + 1, 1) - dt.timedelta(days=1) for m in months]


def _from_date(day: Column, dates: list[dt.date]) -> Column:
    """Number of the first date that is not before ``day``; the number of dates if all are."""
    return reduce(lambda a, b: a + b, [(day > F.lit(d)).cast("int") for d in dates])


def invoice_states(invoices: DataFrame, payments: DataFrame, dates: list[dt.date]) -> DataFrame:
    """What was paid on each invoice, for every span of dates with the same payments known.

    ``invoices`` has the date number ``since`` from which an invoice is known; a payment
    counts from its own date on, and not before its invoice.
    """
    paid = payments.select("invoice_id", "payment_amount", "payment_date", _from_date(F.col("payment_date"), dates).alias("paid_since"),
                           F.lit(1).alias("payments"))

    def event(since: Column, amount: Column, day: Column, n: Column) -> Column:
        return F.struct(since.alias("since"), amount.cast("decimal(16,2)").alias("payment_amount"), day.cast("date").alias("payment_date"), n.alias("payments"))

    # The invoice's own event comes once for each payment; it adds nothing to the sums.
    known = event(F.col("since"), F.lit(0), F.lit(None), F.lit(0))
    payment = F.when(F.col("payments").isNotNull(), event(
        F.greatest("since", "paid_since"), F.col("payment_amount"), F.col("payment_date"), F.col("payments")))
    events = invoices.join(paid, "invoice_id", "left").select(
        *[c for c in invoices.columns if c != "since"], F.inline(F.array_compact(F.array(known, payment))))
    so_far = Window.partitionBy("invoice_id").orderBy("since")  # events of the same date are peers and count together
    return events.select(
        *[c for c in invoices.columns if c != "since"], "since", F.lead("since", 1, len(dates)).over(so_far).alias("until"),
        F.sum("payment_amount").over(so_far).alias("total_paid"), F.max("payment_date").over(so_far).alias("latest_payment_date"),
        F.sum("payments").over(so_far).alias("payment_count")).where("since < until")


def _duplicate_invoices(invoices: DataFrame, dates: list[dt.date]) -> DataFrame:
    so_far = Window.partitionBy("order_id").orderBy("since")
    excess = F.greatest(F.sum("invoice_amount").over(so_far) - F.max("expected_amount").over(so_far), F.lit(0))
    return invoices.select(
        F.lit("Duplicate invoice").alias("exception_type"), F.col("order_id").alias("source_record_id"), "since",
        F.lead("since", 1, len(dates)).over(so_far).alias("until"), excess.alias("gross_exposure"), excess.alias("estimated_recoverable"),
        F.count("*").over(so_far).alias("n")).where("n > 1")


def _missing_invoices(orders: DataFrame, shipments: DataFrame, invoices: DataFrame, grace_days: int, dates: list[dt.date]) -> DataFrame:
    """From the end of the grace period after a shipment until the first invoice of its order."""
    billed = invoices.groupBy("order_id").agg(F.min("since").alias("billed"))
    shipped = shipments.select("order_id", "ship_date").distinct().withColumn(
        "late", _from_date(F.date_add("ship_date", grace_days), dates))
    return orders.join(shipped, "order_id").join(billed, "order_id", "left").select(
        F.lit("Missing invoice").alias("exception_type"), F.col("order_id").alias("source_record_id"), F.greatest("since", "late").alias("since"),
        F.coalesce("billed", F.lit(len(dates))).alias("until"), F.col("order_value").alias("gross_exposure"),
        F.col("order_value").alias("estimated_recoverable"))


def _named(table: str, dates: list[dt.date]) -> str:
    return f"{table}_{dates[0]:%Y%m%d}_{dates[-1]:%Y%m%d}_{len(dates)}"


def detection_spans(run: OrderToCash, dates: list[dt.date]) -> DataFrame:
    """For all ten rules: the spans of dates (ascending, by number) on which each record is reported, with its exposure."""
    core, end, params = run.core, F.lit(len(dates)), replace(run.params, payment_as_of=dates[-1])
    orders = run.order_values().withColumn("since", _from_date(F.col("order_date"), dates))
    known = orders.select("order_id", F.col("since").alias("ordered"))

    def following(df: DataFrame, day: str) -> DataFrame:
        """Records of an order, known from their own date on but not before the order."""
        return df.join(known, "order_id").withColumn("since", F.greatest("ordered", _from_date(F.col(day), dates))).drop("ordered")

    shipments = following(core("shipments"), "ship_date")
    # Several rules read these two, which are joined and summed once.
    invoices = run.analytics(_named("known_invoices", dates), lambda: following(core("invoices"), "invoice_date").join(
        core("orders").select("order_id", "customer_id"), "order_id"), "invoice_id")
    states = run.analytics(_named("invoice_states", dates), lambda: invoice_states(invoices, core("payments"), dates), "invoice_id")
    lasting = [
        det.detect_unauthorized_discount(orders, ["since"]),
        det.detect_late_fulfillment(shipments, core("orders"), ["since"]),
        det.detect_partial_shipment(following(run.shipment_values(), "ship_date"), ["since"]),
        det.detect_price_mismatch(invoices, params, ["since"]),
        det.detect_underbilling(invoices, params, ["since"]),
    ]
    unpaid = F.col("latest_payment_date").isNull()
    due = states.withColumn("since", F.when(unpaid, F.greatest("since", _from_date(F.date_add("due_date", 1), dates))).otherwise(F.col("since")))
    passing = [rule(df, params, ["since", "until"]) for rule, df in (
        (det.detect_partial_payment, states), (det.detect_overdue_payment, due), (det.detect_duplicate_payment, states))]
    spans = [df.withColumn("until", end) for df in lasting] + passing + [
        _duplicate_invoices(invoices, dates), _missing_invoices(orders, shipments, invoices, params.grace_days, dates)]
    return reduce(DataFrame.unionByName, [df.select(
        *SPAN[:4], *[F.col(c).cast("decimal(16,2)").alias(c) for c in SPAN[4:]]) for df in spans]).where("since < until")


def detection_backfill(run: OrderToCash, dates: list[dt.date]) -> DataFrame:
    """Per date (ascending) and exception type: records detected, new and gone since the date before, and exposures."""
    spans = run.analytics(_named("detection_spans", dates), lambda: detection_spans(run, dates))
    # Spans of a record that touch or overlap are one stay among the detections.
    record = Window.partitionBy("exception_type", "source_record_id").orderBy("since", "until")
    before = F.max("until").over(record.rowsBetween(Window.unboundedPreceding, -1))
    stays = spans.select("*", F.coalesce(F.col("since") > before, F.lit(True)).cast("int").alias("new"))
    stays = stays.withColumn("stay", F.sum("new").over(record.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        "exception_type", "source_record_id", "stay").agg(F.min("since").alias("since"), F.max("until").alias("until"))

    def changes(at: str, df: DataFrame, **values: Column) -> DataFrame:
        none = {c: F.lit(0) for c in ("appeared", "cleared", "gross", "recoverable")}
        return df.select("exception_type", F.col(at).alias("n"), *[
            v.cast("decimal(26,2)" if c in ("gross", "recoverable") else "bigint").alias(c) for c, v in (none | values).items()])

    gross, recoverable = F.col("gross_exposure"), F.col("estimated_recoverable")
    moved = reduce(DataFrame.unionByName, [
        changes("since", stays, appeared=F.lit(1)), changes("until", stays, cleared=F.lit(1)),
        changes("since", spans, gross=gross, recoverable=recoverable), changes("until", spans, gross=-gross, recoverable=-recoverable)])
    moved = moved.groupBy("exception_type", "n").agg(*[F.sum(c).alias(c) for c in ("appeared", "cleared", "gross", "recoverable")])
    grid = run.spark.createDataFrame([(i, d, t.name) for i, d in enumerate(dates) for t in EXCEPTION_TYPES],
                                     "n int, as_of date, exception_type string")
    so_far = Window.partitionBy("exception_type").orderBy("n")  # one row for each date

    def total(c: Column, kind: str) -> Column:
        return F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(kind)

    appeared, cleared = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("appeared", "cleared"))
    return grid.join(moved, ["exception_type", "n"], "left").select(
        "as_of", "exception_type", total(appeared - cleared, "bigint").alias("records"), appeared.alias("appeared"), cleared.alias("cleared"),
        total(F.col("gross"), "decimal(26,2)").alias("gross_exposure"), total(F.col("recoverable"), "decimal(26,2)").alias("estimated_recoverable"))
