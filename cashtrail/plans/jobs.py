"""Query entry points: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds the raw extracts (``raw_<table>.parquet``) and the case
update feed.  Layers are built on first use and shared by every query over the
same extracts (see :mod:`cashtrail.plans.pipeline`).
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtrail.operators import accounts as account_ops
from cashtrail.operators import approx as approx_ops
from cashtrail.operators import case_history as history_ops
from cashtrail.operators import cases as case_ops
from cashtrail.operators import dedupe as dedupe_ops
from cashtrail.operators import companies as company_ops
from cashtrail.operators import core as core_ops
from cashtrail.operators import credits as credit_ops
from cashtrail.operators import detection as det
from cashtrail.operators import evaluation as eval_ops
from cashtrail.operators import factors as factor_ops
from cashtrail.operators import forecast as forecast_ops
from cashtrail.operators import outcomes as outcome_ops
from cashtrail.operators import planted_issues as issue_ops
from cashtrail.operators import planted_model as model_ops
from cashtrail.operators import planting as planting_ops
from cashtrail.operators import process_paths as path_ops
from cashtrail.operators import profiling as prof_ops
from cashtrail.operators import quality as quality_ops
from cashtrail.operators import sampling as sampling_ops
from cashtrail.operators import serving
from cashtrail.operators import tickets as ticket_ops
from cashtrail.operators import traces as trace_ops
from cashtrail.operators import trends as trend_ops
from cashtrail.operators.staging import any_flag
from cashtrail.plans.backfill import detection_backfill, month_ends
from cashtrail.plans.carry_over import carry_over
from cashtrail.plans.pipeline import OrderToCash, pipeline_for
from cashtrail.sources.raw import ENTITIES, RAW_COLUMNS, read_raw, require_sources, write_extracts_csv
from cashtrail.sources.store import LayerStore, shared_work_dir


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _count(df: DataFrame, alias: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(alias))


# ---------------------------------------------------------------- layer builds

def raw_extract_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the nine extracts as an all-text raw layer; rows loaded per table and in total."""
    require_sources(spark, source_dir)
    p = pipeline_for(spark, source_dir)
    counts = []
    for t in RAW_COLUMNS:
        landed = p.raw(t)
        counts.append(_count(landed, "rows_loaded").select(F.lit(t).alias("table_name"), "rows_loaded"))
    per_table = _union(counts)
    total = per_table.agg(F.sum("rows_loaded").cast("bigint").alias("rows_loaded")).select(
        F.lit("total").alias("table_name"), "rows_loaded")
    return per_table.unionByName(total)


def csv_extract_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the extracts as CSV, load the raw layer from there, and count rows, values and characters per column."""
    folder = f"{shared_work_dir(spark)}/cashtrail/csv/{uuid.uuid4().hex}"
    write_extracts_csv({t: read_raw(spark, source_dir, t) for t in RAW_COLUMNS}, folder)
    require_sources(spark, folder)
    p = pipeline_for(spark, folder)
    counts = []
    for t, columns in RAW_COLUMNS.items():
        one = p.raw(t).agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(f"n_{c}") for c in columns],
                           *[F.coalesce(F.sum(F.length(c)), F.lit(0)).alias(f"len_{c}") for c in columns])
        counts.append(one.select(F.lit(t).alias("table_name"), F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col("rows").alias("rows_loaded"), F.col(f"n_{c}").alias("filled_values"),
                     F.col(f"len_{c}").alias("characters")) for c in columns]))))
    return _union(counts)


def _metrics(parts: list[tuple[str, str, DataFrame]], names: list[str]) -> DataFrame:
    """Side-by-side one-row metrics: (table, metric, one-row frame of ``value``) -> a row per table."""
    long = _union([df.select(F.lit(t).alias("table_name"), F.lit(m).alias("metric"),
                             F.col("value").cast("bigint").alias("value"))
                   for t, m, df in parts])
    wide = long.groupBy("table_name").agg(
        *[F.max(F.when(F.col("metric") == n, F.col("value"))).alias(n) for n in names])
    return wide


def _n(df: DataFrame, pred=None) -> DataFrame:
    return df.agg((F.count(F.lit(1)) if pred is None else F.count_if(pred)).alias("value"))


def staging_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw table: raw rows, staging rows (always equal) and rows with any DQ flag."""
    p = pipeline_for(spark, source_dir)
    parts = []
    for t in RAW_COLUMNS:
        parts += [(t, "raw_rows", _n(p.raw(t))), (t, "staging_rows", _n(p.staging(t))),
                  (t, "flagged_rows", _n(p.staging(t), any_flag(t)))]
    return _metrics(parts, ["raw_rows", "staging_rows", "flagged_rows"])


def core_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per entity: staging rows and core rows."""
    p = pipeline_for(spark, source_dir)
    parts = []
    for t in ENTITIES:
        parts += [(t, "staging_rows", _n(p.staging(t))), (t, "core_rows", _n(p.core(t)))]
    return _metrics(parts, ["staging_rows", "core_rows"])


def layer_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    p = pipeline_for(spark, source_dir)
    parts = []
    for t in ENTITIES:
        parts += [(t, "raw_rows", _n(p.raw(t))), (t, "staging_rows", _n(p.staging(t))),
                  (t, "core_rows", _n(p.core(t)))]
    return _metrics(parts, ["raw_rows", "staging_rows", "core_rows"])


def core_reject_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Excluded staging rows per table and first failing rule."""
    p = pipeline_for(spark, source_dir)
    return _union([core_ops.reject_counts(t, p.classified(t)) for t in ENTITIES])


def core_constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every declared key, reference, not-null and check constraint with its violation count."""
    p = pipeline_for(spark, source_dir)
    core = p.core_tables()
    parts = []
    for t in ENTITIES:
        parts.extend(core_ops.table_constraints(t, core[t], core))
    d = p.detections()
    from cashtrail.catalog import SEVERITIES

    det_checks = d.agg(
        F.count_if(~F.coalesce(F.col("severity").isin(*SEVERITIES), F.lit(False)))
        .alias("detected_exceptions_severity_domain"),
        F.count_if(~F.coalesce(F.col("confidence").between(0, 1), F.lit(False)))
        .alias("detected_exceptions_confidence_range"),
        (F.count(F.lit(1)) - F.count_distinct("detection_key")).alias("detected_exceptions_key_unique"))
    names = ["detected_exceptions_severity_domain", "detected_exceptions_confidence_range",
             "detected_exceptions_key_unique"]
    parts.append(det_checks.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("constraint_name"), F.col(n).cast("bigint").alias("violations"))
        for n in names])).alias("c")).select("c.*"))
    return _union(parts)


# ---------------------------------------------------------------- detection

def exception_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline_for(spark, source_dir).detections()


def _rule(name: str, extra: tuple[str, ...] = ()):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        df = pipeline_for(spark, source_dir).rule(name)
        cols = ["exception_type", "source_table", "source_record_id", "customer_id", "detected_date",
                "severity", *extra, "gross_exposure", "estimated_recoverable"]
        return df.select(*cols)
    run.__name__ = name.lower().replace(" ", "_")
    run.__doc__ = f"Detections of the '{name}' rule."
    return run


det_unauthorized_discount = _rule("Unauthorized discount")
det_price_mismatch = _rule("Price mismatch")
det_late_fulfillment = _rule("Late fulfillment", ("days_late",))
det_partial_shipment = _rule("Partial shipment")
det_underbilling = _rule("Underbilling")
det_missing_invoice = _rule("Missing invoice")
det_duplicate_invoice = _rule("Duplicate invoice", ("invoice_count",))
det_partial_payment = _rule("Partial payment", ("total_paid",))
det_overdue_payment = _rule("Overdue payment")
det_duplicate_payment = _rule("Duplicate payment", ("payment_count",))


def order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline_for(spark, source_dir).order_values().drop("payment_terms_days")


def shipment_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline_for(spark, source_dir).shipment_values()


def invoice_payment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline_for(spark, source_dir).invoice_facts().select(
        "invoice_id", "order_id", "invoice_date", "due_date", "invoice_amount", "expected_amount",
        "total_paid", "latest_payment_date", "payment_count")


def order_invoice_count(spark: SparkSession, source_dir: str) -> DataFrame:
    p = pipeline_for(spark, source_dir)
    return det.order_invoice_count(p.core("orders"), p.core("invoices"))


def detection_recurrence_30d(spark: SparkSession, source_dir: str) -> DataFrame:
    return exception_detection(spark, source_dir).select(
        "exception_type", "source_record_id", "customer_id", "detected_date", "recurrence_count_30d")


def detection_summary_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    p = pipeline_for(spark, source_dir)
    return det.detection_summary(p.detections(), p.catalogue())


# ---------------------------------------------------------------- evaluation

def detection_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline_for(spark, source_dir).evaluation_summary()


def eval_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline_for(spark, source_dir).evaluation_detail()


def eval_false_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    p = pipeline_for(spark, source_dir)
    return eval_ops.false_negatives(p.evaluation_detail(), p.business_truth())


def truth_to_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline_for(spark, source_dir).truth_orders()


def quality_issue_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data-quality checks scored against the quality issues planted in the extracts."""
    p = pipeline_for(spark, source_dir)
    found = issue_ops.found_issues({t: p.raw(t) for t in ENTITIES}, dedupe_ops.duplicate_clusters(p.staging("customers")))
    return issue_ops.issue_evaluation(p.raw("ground_truth"), found)


def planted_exception_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of a business exception for every order, learned from the planted ones."""
    p = pipeline_for(spark, source_dir)
    features = p.analytics("order_features", lambda: model_ops.order_features(
        p.order_values(), p.order_dimensions(), p.shipment_values(), p.core("orders"), p.invoice_facts(), p.params.payment_as_of))
    return model_ops.planted_scores(features, p.truth_orders())


def month_end_detection_backfill(spark: SparkSession, source_dir: str, first: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """What the detector would have reported at every month end since ``first``."""
    p = pipeline_for(spark, source_dir)
    return detection_backfill(p, month_ends(first, p.params.as_of))


# ---------------------------------------------------------------- cases and factors

def exception_case_build(spark: SparkSession, source_dir: str) -> DataFrame:
    p = pipeline_for(spark, source_dir)
    p.evidence()
    return p.cases().select(
        "detection_key", "exception_type", "source_record_id", "customer_id", "estimated_recoverable",
        "financial_points", "severity_points", "recurrence_points", "confidence_points",
        "priority_score", "priority_band", "status", "actual_recovered", "recommended_action")


def case_evidence(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline_for(spark, source_dir).evidence()


def case_band_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return case_ops.band_summary(pipeline_for(spark, source_dir).cases())


def case_top25(spark: SparkSession, source_dir: str) -> DataFrame:
    return case_ops.top_cases(pipeline_for(spark, source_dir).cases(), 25)


def contributing_factor_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline_for(spark, source_dir).factor_summary()


def case_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline_for(spark, source_dir).case_factors()


def factor_ranked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Factor summary ranked for display: by type, case share and recoverable value."""
    return factor_ops.factor_ranked(pipeline_for(spark, source_dir).factor_summary())


def factor_top_per_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return factor_ops.factor_top_per_type(pipeline_for(spark, source_dir).factor_summary())


# ---------------------------------------------------------------- outcomes

def case_outcome_simulation(spark: SparkSession, source_dir: str) -> DataFrame:
    p = pipeline_for(spark, source_dir)
    p.simulated_cases()
    return p.outcomes().select("detection_key", "exception_type", "status", "actual_recovered",
                               "resolution_days")


def outcome_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return outcome_ops.outcome_kpis(pipeline_for(spark, source_dir).simulated_cases())


def outcome_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return outcome_ops.outcome_by_type(pipeline_for(spark, source_dir).simulated_cases())


def unresolved_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return outcome_ops.unresolved_by_status(pipeline_for(spark, source_dir).simulated_cases())


def case_resolution_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline_for(spark, source_dir).merged_cases().select(
        "detection_key", "status", "action_taken", "resolution_reason", "actual_recovered",
        "resolved_at")


def ticket_handoff_append(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline_for(spark, source_dir).tickets().select(*ticket_ops.TICKET_COLUMNS)


def team_ticket_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hand-off tickets per team with the cases still active and their exposure."""
    p = pipeline_for(spark, source_dir)
    return ticket_ops.team_ticket_backlog(p.tickets(), p.current_cases())


def latest_ticket_per_case(spark: SparkSession, source_dir: str) -> DataFrame:
    return ticket_ops.latest_ticket_per_case(pipeline_for(spark, source_dir).tickets())


def case_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every status each case has had, with its start and end."""
    p = pipeline_for(spark, source_dir)
    return p.analytics("case_status_history", lambda: history_ops.status_history(p.cases(), p.case_updates()))


def daily_case_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cases and recoverable value per status at the end of each day."""
    p = pipeline_for(spark, source_dir)
    return history_ops.daily_backlog(case_status_history(spark, source_dir), p.cases(), p.params.opened_at.date())


# ---------------------------------------------------------------- serving

def _current(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline_for(spark, source_dir).current_cases()


def global_case_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.global_case_kpis(_current(spark, source_dir))


def unresolved_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.unresolved_exposure(_current(spark, source_dir))


def exception_type_list(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.exception_type_list(_current(spark, source_dir))


def action_queue(spark: SparkSession, source_dir: str, status: str = "All", band: str = "All",
                 type_: str = "All") -> DataFrame:
    return pipeline_for(spark, source_dir).queue(status, band, type_)


def action_queue_page(spark: SparkSession, source_dir: str) -> DataFrame:
    p = pipeline_for(spark, source_dir)
    return serving.action_queue_page(p.current_cases(), p.core("customers"), 80)


def case_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    p = pipeline_for(spark, source_dir)
    return serving.case_detail(p.current_cases(), p.core("customers"), p.case_factors())


def open_worklist(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline_for(spark, source_dir).worklist()


def status_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.status_exposure(_current(spark, source_dir))


def type_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.type_performance(_current(spark, source_dir))


def ticket_default_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.ticket_default_text(_current(spark, source_dir))


# ---------------------------------------------------------------- validation and reconciliation

def raw_validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    p = pipeline_for(spark, source_dir)
    return quality_ops.raw_validation_report({t: p.raw(t) for t in RAW_COLUMNS})


def raw_truth_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_ops.raw_truth_split(pipeline_for(spark, source_dir).raw("ground_truth"))


def rec_row_parity(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_ops.rec_row_parity(pipeline_for(spark, source_dir).core_tables())


def rec_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    p = pipeline_for(spark, source_dir)
    return quality_ops.rec_unique_keys({t: p.raw(t) for t in ENTITIES}, ENTITIES)


def rec_invoice_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_ops.rec_invoice_checks(pipeline_for(spark, source_dir).core_tables())


def rec_payment_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    p = pipeline_for(spark, source_dir)
    return quality_ops.rec_payment_checks(p.staging("payments"), p.staging("invoices"))


def rec_shipment_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_ops.rec_shipment_checks(pipeline_for(spark, source_dir).core_tables())


def rec_discount_ceiling(spark: SparkSession, source_dir: str) -> DataFrame:
    p = pipeline_for(spark, source_dir)
    return quality_ops.rec_discount_ceiling(p.order_values(), p.order_dimensions())


def rec_planted_vs_target(spark: SparkSession, source_dir: str) -> DataFrame:
    p = pipeline_for(spark, source_dir)
    return quality_ops.rec_planted_vs_target(p.staging("ground_truth"), p.raw("orders"), p.truth_orders())


def rec_invoice_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged invoices whose billed or expected amount is unusable or negative."""
    return quality_ops.rec_invoice_amounts(pipeline_for(spark, source_dir).staging("invoices"))


def orders_touched_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of distinct orders that carry any planted business exception."""
    p = pipeline_for(spark, source_dir)
    return quality_ops.orders_touched_share(p.truth_orders(), p.raw("orders"))


def rec_truth_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_ops.rec_truth_duplicates(pipeline_for(spark, source_dir).raw("ground_truth"))


def bill_from_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derived invoice per order; billable rows and rejects are also stored as their own tables."""
    p = pipeline_for(spark, source_dir)
    billing = p.store.write(quality_ops.bill_from_shipments(p.core_tables()), "analytics", "billing_plan")
    p.store.write(billing.where("billable").drop("reject_reason"), "analytics", "derived_invoices")
    p.store.write(billing.where(~F.col("billable")).select("order_id", "reject_reason"),
                  "analytics", "billing_rejects")
    return billing


# ---------------------------------------------------------------- profiles

def prof_value_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return prof_ops.prof_value_share(pipeline_for(spark, source_dir).core_tables())


def prof_group_describe(spark: SparkSession, source_dir: str) -> DataFrame:
    p = pipeline_for(spark, source_dir)
    return prof_ops.prof_group_describe(p.core_tables(), p.order_values(), p.order_dimensions())


def prof_lines_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    p = pipeline_for(spark, source_dir)
    return prof_ops.prof_lines_per_order(p.order_values(), p.order_dimensions())


def prof_region_center_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return prof_ops.prof_region_center_share(pipeline_for(spark, source_dir).core_tables())


def prof_contract_years(spark: SparkSession, source_dir: str) -> DataFrame:
    return prof_ops.prof_contract_years(pipeline_for(spark, source_dir).core("contracts"))


def prof_distinct_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    return prof_ops.prof_distinct_ratio(pipeline_for(spark, source_dir).core_tables())


# ---------------------------------------------------------------- sampling and keys

def hash_bucket_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    return sampling_ops.hash_bucket_assignment(pipeline_for(spark, source_dir).raw("orders"), "order_id")


def biased_quota_sample(spark: SparkSession, source_dir: str, n: int = 1000, fraction: float = 0.6,
                        salt: str = "review") -> DataFrame:
    """Review sample of core orders not already planted, 60% shipped from FC-Delta or FC-Sierra."""
    p = pipeline_for(spark, source_dir)
    stratum = (p.core("shipments").where(F.col("fulfillment_center").isin("FC-Delta", "FC-Sierra"))
               .select("order_id").distinct().withColumn("in_stratum", F.lit(True)))
    candidates = (p.core("orders").select("order_id")
                  .join(p.truth_orders(), "order_id", "left_anti")
                  .join(stratum, "order_id", "left")
                  .withColumn("in_stratum", F.coalesce("in_stratum", F.lit(False))))
    return sampling_ops.biased_quota_sample(candidates, "order_id", "in_stratum", n, fraction, salt)


def next_key_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """New invoice ids for resolved analyst updates, continuing the INV sequence."""
    p = pipeline_for(spark, source_dir)
    resolved = p.case_updates().where(F.trim(F.col("status")) == "Resolved")
    return sampling_ops.next_key_allocation(p.raw("invoices"), "invoice_id", "INV", resolved,
                                            "update_id", "new_invoice_id")


# ---------------------------------------------------------------- orders and accounts

def _detected_orders(p: OrderToCash) -> DataFrame:
    return trace_ops.detection_orders(p.detections(), p.core("shipments"), p.core("invoices"))


def order_to_cash_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order's way through shipment, invoice and payment, with its exceptions."""
    p = pipeline_for(spark, source_dir)
    return trace_ops.order_trace(p.order_values(), p.core("shipments"), p.invoice_facts(), _detected_orders(p))


def customer_statement_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer's receivables account month by month."""
    p = pipeline_for(spark, source_dir)
    return account_ops.monthly_statements(p.invoice_facts(), p.core("payments"), p.params.payment_as_of)


def order_process_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sequences of events that orders go through, how long they take, and their exceptions."""
    p = pipeline_for(spark, source_dir)
    events = p.analytics("order_events", lambda: path_ops.event_log(
        p.core("orders"), p.core("shipments"), p.core("invoices"), p.core("payments")))
    return path_ops.process_paths(events, _detected_orders(p))


def credit_application(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open invoices after the customer's own overpayments are set against them; refunds are stored beside."""
    p = pipeline_for(spark, source_dir)
    paid = p.core("payments").where(F.col("payment_date") <= F.lit(p.params.payment_as_of))
    facts = p.analytics("invoice_facts_at_cut", lambda: det.invoice_facts(p.core("invoices"), paid, p.core("orders")))
    p.analytics("customer_refunds", lambda: credit_ops.refunds(facts))
    return credit_ops.apply_credit(facts)


def customer_master_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per company, with contracts, orders and exceptions of all its customer records seen together."""
    p = pipeline_for(spark, source_dir)
    companies = p.analytics("company_map", lambda: company_ops.company_map(
        p.core("customers"), dedupe_ops.duplicate_clusters(p.staging("customers"))))
    master = p.analytics("company_master", lambda: company_ops.merged_master(p.core("customers"), companies))
    contracts, orders = (p.analytics(f"company_{t}", lambda t=t: company_ops.moved(p.core(t), companies)) for t in ("contracts", "orders"))
    detections = p.analytics("company_detections", lambda: det.keyed_detections(company_ops.moved(p.base_detections(), companies), p.params))
    return company_ops.company_summary(master, contracts, orders, detections)


def case_carry_over(spark: SparkSession, source_dir: str, first: dt.date = dt.date(2026, 7, 31),
                    second: dt.date = dt.date(2026, 8, 31)) -> DataFrame:
    """Cases of a detector run a month later, with the analysts' work on those of the first run."""
    return carry_over(pipeline_for(spark, source_dir), first, second)


# ---------------------------------------------------------------- concentration and trends

def exception_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exception rates per customer, contract and fulfilment dimension, and pairs of them."""
    p = pipeline_for(spark, source_dir)
    dimensions = trace_ops.hotspot_dimensions(p.core("orders"), p.core("customers"), p.core("contracts"), p.core("shipments"))
    return trace_ops.exception_hotspots(dimensions, _detected_orders(p))


def customer_exposure_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    p = pipeline_for(spark, source_dir)
    return trend_ops.customer_exposure_rollup(p.detections(), p.core("orders"), p.core("customers"))


def monthly_exception_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return trend_ops.monthly_exception_trend(pipeline_for(spark, source_dir).detections())


def center_late_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    p = pipeline_for(spark, source_dir)
    return trend_ops.center_late_rate(p.core("shipments"), p.core("orders"), p.rule("Partial shipment"))


def overdue_balance_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    p = pipeline_for(spark, source_dir)
    return trend_ops.overdue_balance_aging(p.core("invoices"), p.core("payments"), p.order_dimensions(),
                                           p.params.payment_as_of)


def near_duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return dedupe_ops.near_duplicate_pairs(pipeline_for(spark, source_dir).staging("customers"))


def customer_duplicate_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return dedupe_ops.duplicate_clusters(pipeline_for(spark, source_dir).staging("customers"))


# ---------------------------------------------------------------- approximate summaries

def approx_customers_per_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_ops.approx_customers_per_type(pipeline_for(spark, source_dir).detections())


def approx_days_to_pay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    p = pipeline_for(spark, source_dir)
    return approx_ops.approx_days_to_pay_quantiles(p.invoice_facts(), p.order_dimensions())


def payment_delay_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected payment date of every invoice still open at the payment cut."""
    p = pipeline_for(spark, source_dir)
    return forecast_ops.payment_delay_forecast(
        p.core("invoices"), p.core("payments"), p.order_dimensions(),
        p.core("orders").select("order_id", "customer_id"), p.params.payment_as_of)


def heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_ops.heavy_hitter_products(pipeline_for(spark, source_dir).core("order_items"), 20)


def exception_planting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write clean extracts and the same with exceptions planted; the log of what was planted.

    Stops if the detector finds anything in the clean extracts.  The layers
    ``clean_extracts``, ``planted_extracts`` and ``planted_log`` of the run hold the tables.
    """
    p = pipeline_for(spark, source_dir)
    core = {t: p.core(t) for t in planting_ops.SOURCES}
    baseline = p.analytics("planting_baseline", lambda: planting_ops.baseline_orders(core, p.params), "order_id")
    none = F.lit(None).cast("string")
    clean = planting_ops.extracts(core, planting_ops.planned_flow(baseline.withColumn("planted", none)))
    clean = {t: p.store.write(df, "clean_extracts", t) for t, df in clean.items()}
    found = OrderToCash(spark, source_dir, p.params, LayerStore(spark, f"{p.store.root}/clean_run"), clean, p.buckets).detections()
    if not found.isEmpty():
        raise ValueError("the detector finds exceptions in the clean extracts")
    flow = planting_ops.planned_flow(p.analytics("planting_plan", lambda: planting_ops.choose_exceptions(baseline), "order_id"))
    for t, df in planting_ops.extracts(core, flow).items():
        p.store.write(df, "planted_extracts", t)
    return p.store.write(planting_ops.planted_log(flow), "planted_log", "ground_truth")


# ---------------------------------------------------------------- streams

def stream_payment_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-invoice paid totals maintained from the payment extract read as a stream."""
    from cashtrail.streaming import payments as pay_stream

    p = pipeline_for(spark, source_dir)
    state = p.payment_stream()
    return pay_stream.payment_ledger(pay_stream.current_payments(spark, state))


def stream_duplicate_payment_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices with a second distinct payment on the stream; each is alerted once."""
    from cashtrail.streaming import payments as pay_stream

    p = pipeline_for(spark, source_dir)
    state = p.payment_stream()
    alerts = pay_stream.duplicate_payment_alerts(pay_stream.current_payments(spark, state))
    pay_stream.record_alerts(spark, alerts, f"{state}/alerts")
    return alerts


def stream_late_shipment_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late shipments flagged from the shipment extract read as a stream."""
    from cashtrail.streaming import shipments as ship_stream

    p = pipeline_for(spark, source_dir)
    state = p.shipment_stream()
    return ship_stream.current_late_shipments(spark, state, p.core("orders"))


# ---------------------------------------------------------------- orchestration

ANALYTICS_TABLES = ("detected_exceptions", "detection_evaluation_detail", "detection_evaluation_summary",
                    "exception_cases", "exception_evidence", "case_contributing_factors",
                    "contributing_factor_summary", "case_outcomes", "exception_cases_simulated")


def full_refresh_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild raw, staging, core and analytics layers in dependency order.

    Every table is written whole or not at all (write-once folders with a
    commit marker), so a run stopped midway and started again reuses the
    tables it finished and rebuilds from the first incomplete one.
    """
    require_sources(spark, source_dir)
    p = pipeline_for(spark, source_dir)
    written: list[tuple[str, str, DataFrame]] = []
    for t in RAW_COLUMNS:
        written.append(("raw", t, p.raw(t)))
    p.build_core_layers()
    written += [("staging", t, p.staging(t)) for t in RAW_COLUMNS]  # includes the truth log
    written += [("core", t, p.core(t)) for t in ENTITIES]
    steps = [p.detections, p.evaluation_detail, p.evaluation_summary, p.cases, p.evidence,
             p.case_factors, p.factor_summary, p.outcomes, p.simulated_cases]
    for name, step in zip(ANALYTICS_TABLES, steps):
        written.append(("analytics", name, step()))
    return _union([df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                   .select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "row_count")
                   for layer, table, df in written])
