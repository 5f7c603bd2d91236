"""Status history of cases from analyst updates, and the backlog it makes day by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashtrail.catalog import STATUSES


def status_history(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """(detection_key, status, valid_from, valid_to): stretches of equal status without gaps.

    A case is Open from its opening until its first update.  Updates count in
    the order of updated_at, whatever order they arrive in; of several at one
    moment the highest update_id counts.  Updates without a time, with an
    unknown status or naming no case are passed over.
    """
    valid = updates.select("update_id", "exception_type", "source_record_id", F.trim("status").alias("status"),
                           F.col("updated_at").cast("timestamp_ntz").alias("at")).where(
        F.col("status").isin(*STATUSES) & F.col("at").isNotNull())
    named = valid.join(cases.select("detection_key", "exception_type", "source_record_id"), ["exception_type", "source_record_id"])
    changes = named.groupBy("detection_key", "at").agg(F.max_by("status", "update_id").alias("status"))
    first = changes.groupBy("detection_key").agg(F.min("at").alias("first"))
    opened = (cases.select("detection_key", F.col("opened_at").cast("timestamp_ntz").alias("at")).join(first, "detection_key", "left")
              .where(F.col("first").isNull() | (F.col("first") > F.col("at"))).select("detection_key", "at", F.lit("Open").alias("status")))
    by_time = Window.partitionBy("detection_key").orderBy("at")
    turns = changes.unionByName(opened).withColumn("before", F.lag("status").over(by_time)).where(
        F.col("before").isNull() | (F.col("before") != F.col("status")))
    return turns.select("detection_key", "status", F.col("at").alias("valid_from"), F.lead("at").over(by_time).alias("valid_to"))


def daily_backlog(history: DataFrame, cases: DataFrame, start: dt.date) -> DataFrame:
    """Cases and recoverable value per status at the end of each day from ``start`` to the latest change.

    Each stretch adds a case on the day it begins and takes it away on the day
    it ends; changes within a day so cancel out.  Running sums go over days.
    """
    begin = F.lit(start).cast("date")
    value = history.join(cases.select("detection_key", "estimated_recoverable"), "detection_key")

    def moves(at: str, sign: int) -> DataFrame:
        return value.where(F.col(at).isNotNull()).groupBy(F.greatest(F.to_date(at), begin).alias("day"), "status").agg(
            (F.count(F.lit(1)) * sign).alias("n"), (F.sum("estimated_recoverable") * sign).alias("amount"))

    change = moves("valid_from", 1).unionByName(moves("valid_to", -1)).groupBy("day", "status").agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    days = history.agg(F.max(F.to_date("valid_from")).alias("last")).select(F.explode(F.sequence(begin, F.greatest("last", begin))).alias("day"))
    days = days.select("day", F.explode(F.array(*map(F.lit, STATUSES))).alias("status"))
    so_far = Window.partitionBy("status").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(change, ["day", "status"], "left").select(
        "day", "status", F.coalesce(F.sum("n").over(so_far), F.lit(0)).cast("bigint").alias("cases"),
        F.coalesce(F.sum("amount").over(so_far), F.lit(0)).cast("decimal(26,2)").alias("estimated_recoverable"))
