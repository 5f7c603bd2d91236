"""Outcomes: simulated case outcomes, analyst updates and recovery KPIs.

Simulated outcomes are a pure function of the case key (MD5-derived units), so
they are reproducible and need no coordination between tasks.  Analyst updates
are merged last-writer-wins with a plain aggregate (the maximum of
(updated_at, update_id, values) per case), never a per-case window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashtrail.catalog import ACTIVE_STATUSES, CLOSED_STATUSES, STATUSES
from cashtrail.functions.hashing import TWO_POW_32, hash_bucket, hash_days, hash_int, hash_unit
from cashtrail.functions.parsing import blank_to_null
from cashtrail.operators.detection import half_up_ratio

# Cumulative thresholds of the simulated status draw.
OUTCOME_THRESHOLDS = ((0.68, "Resolved"), (0.78, "Dismissed"), (0.90, "Investigating"))
OUTCOME_OTHERWISE = "Open"

# Reason and action recorded with a simulated outcome.
OUTCOME_TEXT = {
    "Resolved": ("Recovered through the recommended action", "Recommended action completed"),
    "Dismissed": ("Reviewed and accepted as a valid business exception", "Closed after review"),
    "Investigating": (None, "Evidence requested from the owning team"),
    "Open": (None, None),
}


def elapsed_days(start, end) -> Column:
    """Fractional days between two timestamps (no time-zone shifts)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e).cast("double") / F.lit(86400000000.0)


def simulate_outcomes(cases: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One reproducible outcome per case: status, recovered amount, resolution days."""
    rates = F.broadcast(catalogue.select("exception_type", "recovery_base", "recovery_spread"))
    c = cases.select("detection_key", "exception_type", "estimated_recoverable").join(
        rates, "exception_type", "left")
    status = hash_bucket(hash_unit("detection_key"), OUTCOME_THRESHOLDS, OUTCOME_OTHERWISE)
    h2 = hash_int("detection_key", "-time").cast("decimal(12,0)")
    two32 = F.lit(TWO_POW_32).cast("decimal(12,0)")
    # recoverable * (base + h2 / 2^32 * spread), kept exact until the final rounding.
    c = c.withColumns({"status": status, "share": F.col("recovery_base") * two32 + h2 * F.col("recovery_spread")})
    recovered = half_up_ratio("estimated_recoverable * share", str(TWO_POW_32))
    reason = F.lit(None).cast("string")
    action = F.lit(None).cast("string")
    for st, (r, a) in OUTCOME_TEXT.items():
        reason = F.when(F.col("status") == st, F.lit(r)).otherwise(reason)
        action = F.when(F.col("status") == st, F.lit(a)).otherwise(action)
    return c.select(
        "detection_key", "exception_type", "status",
        F.when((F.col("status") == "Resolved") & F.col("recovery_base").isNotNull(), recovered)
        .otherwise(F.lit(0)).cast("decimal(16,2)").alias("actual_recovered"),
        F.when(F.col("status").isin(*CLOSED_STATUSES), hash_days("detection_key"))
        .cast("int").alias("resolution_days"),
        reason.alias("resolution_reason"),
        action.alias("action_taken"),
    )


def apply_outcomes(cases: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Cases updated with their outcome; resolved_at = opened_at + resolution days."""
    o = outcomes.select("detection_key", F.col("status").alias("_st"),
                        F.col("actual_recovered").alias("_rec"), F.col("resolution_days").alias("_days"),
                        F.col("resolution_reason").alias("_reason"), F.col("action_taken").alias("_act"))
    j = cases.join(o, "detection_key", "left")
    hit = F.col("_st").isNotNull()
    return (j.withColumn("status", F.when(hit, F.col("_st")).otherwise(F.col("status")))
            .withColumn("actual_recovered", F.when(hit, F.col("_rec")).otherwise(F.col("actual_recovered")))
            .withColumn("resolution_reason", F.when(hit, F.col("_reason")).otherwise(F.col("resolution_reason")))
            .withColumn("action_taken", F.when(hit, F.col("_act")).otherwise(F.col("action_taken")))
            .withColumn("resolved_at", F.when(hit & F.col("_days").isNotNull(),
                                              F.timestamp_add("DAY", F.col("_days"), F.col("opened_at")))
                        .otherwise(F.when(hit, F.lit(None)).otherwise(F.col("resolved_at")))
                        .cast("timestamp_ntz"))
            .drop("_st", "_rec", "_days", "_reason", "_act"))


def latest_updates(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """Per case, the winning analyst update (latest updated_at, then highest update_id).

    Updates name a case by (exception_type, source_record_id); statuses are
    trimmed and must be one of the four workflow states.  Updates naming no
    case drop out of the join.
    """
    u = (updates.select(
        "update_id", "exception_type", "source_record_id",
        F.trim(F.col("status")).alias("status"),
        blank_to_null("action_taken").alias("action_taken"),
        blank_to_null("resolution_reason").alias("resolution_reason"),
        "actual_recovered", "updated_at")
        .where(F.col("status").isin(*STATUSES)))
    keyed = u.join(cases.select("detection_key", "exception_type", "source_record_id"),
                   ["exception_type", "source_record_id"])
    best = F.max(F.struct("updated_at", "update_id", "status", "action_taken", "resolution_reason",
                          "actual_recovered")).alias("w")
    return keyed.groupBy("detection_key").agg(best).select("detection_key", "w.*")


def apply_updates(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge analyst updates into cases (last writer wins); others keep their values."""
    w = latest_updates(cases, updates).select(
        "detection_key", F.col("updated_at").alias("_at"), F.col("status").alias("_st"),
        F.col("action_taken").alias("_act"), F.col("resolution_reason").alias("_reason"),
        F.col("actual_recovered").alias("_rec"))
    j = cases.join(w, "detection_key", "left")
    hit = F.col("_st").isNotNull()
    capped = F.least(F.greatest(F.coalesce(F.col("_rec"), F.lit(0)), F.lit(0)),
                     F.col("estimated_recoverable")).cast("decimal(16,2)")
    return (j.withColumn("status", F.when(hit, F.col("_st")).otherwise(F.col("status")))
            .withColumn("action_taken", F.when(hit, F.col("_act")).otherwise(F.col("action_taken")))
            .withColumn("resolution_reason",
                        F.when(hit, F.col("_reason")).otherwise(F.col("resolution_reason")))
            .withColumn("actual_recovered", F.when(hit, capped).otherwise(F.col("actual_recovered")))
            .withColumn("resolved_at", F.when(hit, F.when(F.col("_st").isin(*CLOSED_STATUSES),
                                                          F.col("_at")))
                        .otherwise(F.col("resolved_at")).cast("timestamp_ntz"))
            .drop("_at", "_st", "_act", "_reason", "_rec"))


def _rate(recovered: Column, recoverable: Column) -> Column:
    return F.when(recoverable == 0, F.lit(None)).otherwise(
        F.round(F.lit(100).cast("decimal(5,0)") * recovered / recoverable, 2)).cast("double")


def _avg_days(closed: Column) -> Column:
    return F.round(F.avg(F.when(closed, elapsed_days("opened_at", "resolved_at"))), 2)


def outcome_kpis(cases: DataFrame) -> DataFrame:
    closed = F.col("status").isin(*CLOSED_STATUSES)
    agg = cases.agg(
        F.count(F.lit(1)).alias("total_cases"),
        F.count_if(F.col("status") == "Resolved").alias("resolved_cases"),
        F.count_if(F.col("status") == "Dismissed").alias("dismissed_cases"),
        F.count_if(F.col("status") == "Investigating").alias("investigating_cases"),
        F.count_if(F.col("status") == "Open").alias("open_cases"),
        F.coalesce(F.sum("estimated_recoverable"), F.lit(0)).cast("decimal(26,2)").alias("total_recoverable"),
        F.coalesce(F.sum("actual_recovered"), F.lit(0)).cast("decimal(26,2)").alias("total_recovered"),
        _avg_days(closed).alias("avg_resolution_days"))
    return agg.select("total_cases", "resolved_cases", "dismissed_cases", "investigating_cases",
                      "open_cases", "total_recoverable", "total_recovered",
                      _rate(F.col("total_recovered"), F.col("total_recoverable")).alias("recovery_rate_pct"),
                      F.col("avg_resolution_days").cast("double"))


def outcome_by_type(cases: DataFrame) -> DataFrame:
    closed = F.col("status").isin(*CLOSED_STATUSES)
    agg = cases.groupBy("exception_type").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(F.col("status") == "Resolved").alias("resolved_cases"),
        F.count_if(F.col("status") == "Dismissed").alias("dismissed_cases"),
        F.sum("estimated_recoverable").cast("decimal(26,2)").alias("total_recoverable"),
        F.sum("actual_recovered").cast("decimal(26,2)").alias("total_recovered"),
        _avg_days(closed).alias("avg_resolution_days"))
    return (agg.select("exception_type", "cases", "resolved_cases", "dismissed_cases",
                       "total_recoverable", "total_recovered",
                       _rate(F.col("total_recovered"), F.col("total_recoverable")).alias("recovery_rate_pct"),
                       F.col("avg_resolution_days").cast("double"))
            .orderBy(F.col("total_recovered").desc(), "exception_type"))


def unresolved_by_status(cases: DataFrame) -> DataFrame:
    return (cases.where(F.col("status").isin(*ACTIVE_STATUSES))
            .groupBy("status").agg(
                F.count(F.lit(1)).alias("cases"),
                F.sum("estimated_recoverable").cast("decimal(26,2)").alias("estimated_recoverable"))
            .orderBy("status"))
