"""Hand-off tickets raised from analyst updates that request a team."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TICKET_COLUMNS = ("update_id", "detection_key", "assigned_team", "priority_band", "status",
                  "created_at", "title", "description")


def tickets_from_updates(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """One ticket per (update with a team, case it names); (update_id, detection_key) is its key."""
    u = updates.where(F.col("assigned_team").isNotNull()).select(
        "update_id", "exception_type", "source_record_id", "assigned_team", "updated_at")
    c = cases.select("detection_key", "exception_type", "source_record_id", "priority_band")
    return u.join(c, ["exception_type", "source_record_id"]).select(
        F.col("update_id").cast("bigint"), "detection_key", "assigned_team", "priority_band",
        F.lit("Open").alias("status"),
        F.col("updated_at").cast("timestamp_ntz").alias("created_at"),
        F.concat(F.col("exception_type"), F.lit(" on "), F.col("source_record_id")).alias("title"),
        F.format_string("Hand-off to %s for the %s case on record %s (%s).", F.col("assigned_team"),
                        F.col("exception_type"), F.col("source_record_id"), F.col("priority_band"))
        .alias("description"))


def new_tickets(candidates: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Candidates not yet in ``existing`` (idempotent append)."""
    if existing is None:
        return candidates
    return candidates.join(existing.select("update_id", "detection_key"),
                           ["update_id", "detection_key"], "left_anti")


def latest_ticket_per_case(tickets: DataFrame) -> DataFrame:
    """Newest ticket per case (latest created_at, then highest update_id) and the ticket count."""
    best = F.max(F.struct("created_at", "update_id", "assigned_team", "priority_band")).alias("t")
    return (tickets.groupBy("detection_key")
            .agg(best, F.count(F.lit(1)).alias("tickets"))
            .select("detection_key", "t.update_id", "t.assigned_team", "t.priority_band",
                    "t.created_at", "tickets"))


def team_ticket_backlog(tickets: DataFrame, current_cases: DataFrame) -> DataFrame:
    """Per team: tickets, distinct cases, and cases still active with their recoverable value.

    Tickets are first reduced to distinct (team, case) pairs, so a case handed
    to a team twice counts its exposure once.
    """
    per_case = tickets.groupBy("assigned_team", "detection_key").agg(F.count(F.lit(1)).alias("n"))
    active = F.col("status").isin("Open", "Investigating")
    j = per_case.join(current_cases.select("detection_key", "status", "estimated_recoverable"),
                      "detection_key", "left")
    return (j.groupBy("assigned_team").agg(
        F.sum("n").cast("bigint").alias("tickets"),
        F.count(F.lit(1)).alias("cases"),
        F.count_if(active).alias("active_cases"),
        F.coalesce(F.sum(F.when(active, F.col("estimated_recoverable"))), F.lit(0))
        .cast("decimal(26,2)").alias("active_exposure"))
        .orderBy("assigned_team"))
