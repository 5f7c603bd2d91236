"""A later detector run that keeps the analysts' work on the cases of the run before."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtrail.operators.cases import build_cases
from cashtrail.operators.detection import base_detections, keyed_detections
from cashtrail.operators.outcomes import apply_updates
from cashtrail.operators.tickets import tickets_from_updates
from cashtrail.plans.pipeline import OrderToCash

#: What makes a case the same in two runs; its date and amounts may change.
CASE = ["exception_type", "source_record_id"]
#: What analysts put into a case.
WORK = ("status", "action_taken", "resolution_reason", "resolved_at", "actual_recovered")
KNOWN_SINCE = {"orders": "order_date", "shipments": "ship_date", "invoices": "invoice_date", "payments": "payment_date"}


def cases_as_of(run: OrderToCash, day: dt.date) -> DataFrame:
    """Cases of the detector run on a day, from core records dated up to it."""
    def build() -> DataFrame:
        params = replace(run.params, as_of=day, payment_as_of=day)
        known = {t: df.where(F.col(KNOWN_SINCE[t]) <= F.lit(day)) if t in KNOWN_SINCE else df for t, df in run.core_tables().items()}
        return build_cases(keyed_detections(base_detections(known, params), params), run.catalogue(), params.opened_at)
    return run.analytics(f"cases_as_of_{day:%Y%m%d}", build)


def carried_cases(now: DataFrame, worked: DataFrame) -> DataFrame:
    """Cases of the later run with the analysts' work from the earlier one; recovered amounts stay with one case of a record."""
    work = worked.groupBy(*CASE).agg(F.max(F.struct(*WORK[:4])).alias("w"), F.sum("actual_recovered").alias("recovered"))
    first = now.groupBy(*CASE).agg(F.min("detection_key").alias("first_key"))
    joined = now.join(work, CASE, "left").join(first, CASE)
    seen = F.col("w").isNotNull()
    recovered = F.when(F.col("detection_key") == F.col("first_key"), F.coalesce("recovered", F.lit(0))).otherwise(0)
    return joined.withColumns({c: F.when(seen, F.col(f"w.{c}")).otherwise(F.col(c)) for c in WORK[:4]} | {
        "actual_recovered": recovered.cast("decimal(26,2)")}).select(now.columns)


def relinked_tickets(tickets: DataFrame, before: DataFrame, now: DataFrame) -> DataFrame:
    """Tickets of the earlier run's cases under the keys that these cases have now; tickets of cases that are gone keep theirs."""
    keys = now.groupBy(*CASE).agg(F.min("detection_key").alias("new_key"))
    links = before.select("detection_key", *CASE).join(keys, CASE).select("detection_key", "new_key")
    return tickets.join(links, "detection_key", "left").withColumn("detection_key", F.coalesce("new_key", "detection_key")).select(tickets.columns)


def carry_over(run: OrderToCash, first: dt.date, second: dt.date) -> DataFrame:
    """Per record in either run: whether its case was kept, is new or gone, the analysts' work, and its value before and now.

    The carried-over cases and their tickets are stored; repeating the run reads them again.
    """
    before, now = cases_as_of(run, first), cases_as_of(run, second)
    name = f"{first:%Y%m%d}_{second:%Y%m%d}"
    worked = run.analytics(f"worked_cases_{name}", lambda: apply_updates(before, run.case_updates()))
    run.analytics(f"carried_cases_{name}", lambda: carried_cases(now, worked))
    run.analytics(f"carried_tickets_{name}", lambda: relinked_tickets(tickets_from_updates(before, run.case_updates()), before, now))
    old = worked.groupBy(*CASE).agg(F.max("status").alias("status"), F.max("action_taken").alias("action_taken"),
                                    F.sum("actual_recovered").alias("recovered"), F.sum("estimated_recoverable").alias("was"))
    new = now.groupBy(*CASE).agg(F.sum("estimated_recoverable").alias("is"))

    def money(c: str, alias: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("decimal(26,2)").alias(alias)

    change = F.when(F.col("was").isNull(), "new").when(F.col("is").isNull(), "gone").otherwise("kept")
    return old.join(new, CASE, "full").select(
        *CASE, change.alias("change"), F.coalesce("status", F.lit("Open")).alias("status"), "action_taken", money("recovered", "actual_recovered"),
        money("was", "recoverable_before"), money("is", "recoverable_now"))
