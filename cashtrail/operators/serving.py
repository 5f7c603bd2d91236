"""Serving queries over the current cases (outcomes plus analyst updates).

These are the reads behind a case-management screen: headline KPIs, the ranked
action queue, the active worklist, case detail, ticket defaults.  Rankings over
all cases use distributed numbering (range-partitioned sort + partition
offsets), never a window without partition; first-page reads are bounded top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashtrail.catalog import ACTIVE_STATUSES, STATUSES
from cashtrail.operators.cases import priority_order
from cashtrail.operators.ordering import rank_by
from cashtrail.operators.outcomes import elapsed_days


def _active():
    return F.col("status").isin(*ACTIVE_STATUSES)


def _rate(recovered, recoverable):
    return F.when(recoverable == 0, F.lit(None)).otherwise(
        F.round(F.lit(100).cast("decimal(5,0)") * recovered / recoverable, 2)).cast("double")


def _avg_resolution_days():
    return F.round(F.avg(F.when(F.col("resolved_at").isNotNull(),
                                elapsed_days("opened_at", "resolved_at"))), 2).cast("double")


def global_case_kpis(cases: DataFrame) -> DataFrame:
    agg = cases.agg(
        F.count(F.lit(1)).alias("total_cases"),
        F.count_if(F.col("status") == "Open").alias("open_cases"),
        F.count_if(F.col("status") == "Investigating").alias("investigating_cases"),
        F.count_if(F.col("status") == "Resolved").alias("resolved_cases"),
        F.count_if(F.col("status") == "Dismissed").alias("dismissed_cases"),
        F.coalesce(F.sum("estimated_recoverable"), F.lit(0)).cast("decimal(26,2)").alias("estimated_recoverable"),
        F.coalesce(F.sum("actual_recovered"), F.lit(0)).cast("decimal(26,2)").alias("actual_recovered"),
        _avg_resolution_days().alias("avg_resolution_days"))
    return agg.select("total_cases", "open_cases", "investigating_cases", "resolved_cases",
                      "dismissed_cases", "estimated_recoverable", "actual_recovered",
                      _rate(F.col("actual_recovered"), F.col("estimated_recoverable")).alias("recovery_rate"),
                      "avg_resolution_days")


def unresolved_exposure(cases: DataFrame) -> DataFrame:
    return cases.agg(
        F.coalesce(F.sum(F.when(_active(), F.col("estimated_recoverable"))), F.lit(0))
        .cast("decimal(26,2)").alias("unresolved_exposure"),
        F.count_if(_active() & (F.col("priority_band") == "P1 - Immediate")).alias("active_p1_cases"),
        F.count_if(_active()).alias("active_cases"))


def exception_type_list(cases: DataFrame) -> DataFrame:
    types = cases.select("exception_type").distinct()
    # At most one row per exception type: numbering it in one task is trivial.
    w = Window.orderBy("exception_type")
    return (types.withColumn("sort_order", F.row_number().over(w).cast("int"))
            .select("sort_order", "exception_type").orderBy("sort_order"))


def filter_cases(cases: DataFrame, status: str = "All", band: str = "All", type_: str = "All") -> DataFrame:
    """Optional exact-match filters; 'All' (or None) means no filter."""
    for col, value in (("status", status), ("priority_band", band), ("exception_type", type_)):
        if value is not None and value != "All":
            cases = cases.where(F.col(col) == value)
    return cases


QUEUE_COLUMNS = ("rank", "detection_key", "priority_band", "priority_score", "exception_type",
                 "customer_name", "severity", "estimated_recoverable", "recurrence_count_30d",
                 "status", "recommended_action")


def with_customer_names(cases: DataFrame, customers: DataFrame) -> DataFrame:
    """Cases with their customer's name (the dominant customer's cases via a skew split)."""
    return cases.join(customers.select("customer_id", "customer_name"), "customer_id", "left")


def action_queue(cases: DataFrame, customers: DataFrame, status: str = "All", band: str = "All",
                 type_: str = "All") -> DataFrame:
    """Filtered queue with customer names, ranked by priority over all matching cases."""
    q = with_customer_names(filter_cases(cases, status, band, type_), customers)
    return rank_by(q, priority_order(), "rank").select(*QUEUE_COLUMNS)


def action_queue_page(cases: DataFrame, customers: DataFrame, size: int = 80) -> DataFrame:
    """First page of the unfiltered queue: a bounded top-k, numbered within the page."""
    top = cases.orderBy(*priority_order()).limit(size)
    w = Window.orderBy(*priority_order())  # numbers at most ``size`` rows
    page = with_customer_names(top, customers).withColumn("rank", F.row_number().over(w).cast("int"))
    return page.select("rank", "detection_key", "priority_band", "priority_score", "exception_type",
                       "customer_name", "estimated_recoverable", "status").orderBy("rank")


def case_detail(cases: DataFrame, customers: DataFrame, factors: DataFrame) -> DataFrame:
    cust = customers.select("customer_id", "customer_name", "region", "segment")
    fac = factors.select("detection_key", "factor_dimension", "factor_value")
    return (cases.join(cust, "customer_id", "left").join(fac, "detection_key", "left")
            .select("detection_key", "exception_type", "source_record_id", "customer_name", "region",
                    "segment", "status", "priority_band", "estimated_recoverable", "actual_recovered",
                    "factor_dimension", "factor_value"))


def open_worklist(cases: DataFrame) -> DataFrame:
    active = cases.where(_active())
    return rank_by(active, priority_order(), "rank").select(
        "rank", "detection_key", "exception_type", "priority_band", "priority_score",
        "estimated_recoverable", "status", "recommended_action")


def status_exposure(cases: DataFrame) -> DataFrame:
    order = F.lit(None).cast("int")
    for i, s in reversed(list(enumerate(STATUSES, start=1))):
        order = F.when(F.col("status") == s, F.lit(i)).otherwise(order)
    return (cases.groupBy("status").agg(
        F.count(F.lit(1)).alias("cases"),
        F.sum("estimated_recoverable").cast("decimal(26,2)").alias("exposure"))
        .select(order.alias("status_order"), "status", "cases", "exposure")
        .orderBy("status_order"))


def type_performance(cases: DataFrame) -> DataFrame:
    agg = cases.groupBy("exception_type").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(F.col("status") == "Resolved").alias("resolved_cases"),
        F.sum("estimated_recoverable").cast("decimal(26,2)").alias("estimated_recoverable"),
        F.sum("actual_recovered").cast("decimal(26,2)").alias("actual_recovered"),
        _avg_resolution_days().alias("avg_resolution_days"))
    # One row per exception type: a single-task window over at most ten rows.
    w = Window.orderBy(F.col("estimated_recoverable").desc(), F.col("exception_type").asc())
    return (agg.withColumn("rank", F.row_number().over(w).cast("int"))
            .select("rank", "exception_type", "cases", "resolved_cases", "estimated_recoverable",
                    "actual_recovered",
                    _rate(F.col("actual_recovered"), F.col("estimated_recoverable")).alias("recovery_rate"),
                    "avg_resolution_days")
            .orderBy("rank"))


def ticket_default_text(cases: DataFrame) -> DataFrame:
    amount = F.format_number(F.col("estimated_recoverable").cast("decimal(38,2)"), 2)
    return cases.select(
        "detection_key",
        F.concat(F.col("exception_type"), F.lit(" · Case "), F.col("detection_key")).alias("title"),
        F.concat(F.lit("Case "), F.col("detection_key"), F.lit(": "), F.col("exception_type"),
                 F.lit(". Estimated recoverable value: $"), amount,
                 F.lit(". Recommended action: "), F.coalesce(F.col("recommended_action"), F.lit("")))
        .alias("description"))


def case_factor_list(factors: DataFrame) -> DataFrame:
    """Factors of cases for display: NULL dimensions dropped, repeats removed."""
    return factors.dropna(subset=["factor_dimension"]).dropDuplicates(
        ["detection_key", "factor_dimension", "factor_value"])


def case_picker(cases: DataFrame) -> DataFrame:
    """Case keys in priority order, for choosing a case to open (distributed ranking)."""
    return rank_by(cases.select("detection_key", "priority_score", "estimated_recoverable"),
                   priority_order(), "rank").select("rank", "detection_key")


def evidence_for_case(evidence: DataFrame, detection_key: str) -> DataFrame:
    """Evidence rows of one case, in a stable order."""
    return (evidence.where(F.col("detection_key") == detection_key)
            .orderBy("related_table", "related_record_id", "field_name"))


def case_for_key(cases: DataFrame, customers: DataFrame, factors: DataFrame, detection_key: str) -> DataFrame:
    """Detail rows of one case (the single-case form of :func:`case_detail`)."""
    return case_detail(cases.where(F.col("detection_key") == detection_key), customers, factors)
