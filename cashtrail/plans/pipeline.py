"""The layered batch pipeline: raw -> staging -> core -> analytics.

``OrderToCash`` builds each layer table on first use, writes it to the layer
store (write-once Parquet in the shared checkpoint folder) and serves the
stored copy afterwards, so every query over the same extracts and parameters
reuses the same finished tables and a restarted run resumes where it stopped.
``pipeline_for`` keeps one pipeline per (Spark application, source folder,
parameters).
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtrail.catalog import catalogue_frame
from cashtrail.operators import cases as case_ops
from cashtrail.operators import core as core_ops
from cashtrail.operators import detection as det
from cashtrail.operators import evaluation as eval_ops
from cashtrail.operators import factors as factor_ops
from cashtrail.operators import outcomes as outcome_ops
from cashtrail.operators import serving as serving_ops
from cashtrail.operators import tickets as ticket_ops
from cashtrail.operators.staging import stage_table
from cashtrail.params import RunParams
from cashtrail.sources.raw import ENTITIES, RAW_COLUMNS, found_source, read_case_updates, read_raw, source_path
from cashtrail.sources.store import LayerStore, input_bytes, input_fingerprint, shared_work_dir

# Version of the stored table layouts; part of every store folder name, so a
# release that changes a layout never reuses tables written by an older one.
LAYOUT_VERSION = "2"


def _code_digest() -> str:
    """Digest of the library's own source and SQL files (part of the store key)."""
    from pathlib import Path

    root = Path(__file__).resolve().parent.parent
    h = hashlib.sha256()
    for path in sorted(list(root.rglob("*.py")) + list(root.rglob("*.sql"))):
        h.update(path.relative_to(root).as_posix().encode())
        h.update(path.read_bytes())
    return h.hexdigest()[:12]


CODE_DIGEST = _code_digest()

# Master data: small next to the order flow, so a child's core build may re-derive
# these parents' core keys inside its own plan instead of waiting for them.
MASTER_TABLES = ("customers", "contracts", "products")

# Core tables kept in buckets, by the key that most joins on them use.
BUCKETED = {"orders": "order_id", "order_items": "order_id", "shipments": "order_id", "invoices": "invoice_id", "payments": "invoice_id"}
# Bytes of extracts for one bucket, and limits to the number of buckets.
BUCKET_BYTES, FEWEST_BUCKETS, MOST_BUCKETS = 128 << 20, 8, 1 << 16

# Raw tables each staging table reads.
STAGING_INPUTS = {
    "order_items": ("order_items", "products"),
    "invoices": ("invoices", "orders"),
    "payments": ("payments", "invoices"),
}


def inputs_digest(spark: SparkSession, source_dir: str) -> str:
    """Changes whenever an extract or the update feed is replaced."""
    paths = [source_path(source_dir, t, kind) for t in RAW_COLUMNS for kind in ("parquet", "csv")]
    return input_fingerprint(spark, [*paths, f"{source_dir.rstrip('/')}/case_updates.parquet"])


def default_store(spark: SparkSession, source_dir: str, params: RunParams) -> LayerStore:
    key = f"v{LAYOUT_VERSION}|{CODE_DIGEST}|{params.token()}|{source_dir}|{inputs_digest(spark, source_dir)}"
    return LayerStore(spark, f"{shared_work_dir(spark)}/cashtrail/{hashlib.sha256(key.encode()).hexdigest()[:20]}")


def lasting_store(spark: SparkSession, source_dir: str) -> LayerStore:
    """Where tickets, stream positions and alerts of a source are kept, whatever its files and the code are."""
    name = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:20]
    return LayerStore(spark, f"{shared_work_dir(spark)}/cashtrail/state/{name}")


class OrderToCash:
    """Lazily built, materialised layers of one run over one set of extracts."""

    def __init__(self, spark: SparkSession, source_dir: str, params: RunParams | None = None,
                 store: LayerStore | None = None, raw_tables: dict[str, DataFrame] | None = None, buckets: int | None = None):
        """``raw_tables`` (all-text frames by table, optionally with a typed
        ``case_updates`` frame) replaces reading ``source_dir``; such frames have
        no size that tells the number of ``buckets``, so large ones need it given."""
        self.spark = spark
        self.source_dir = source_dir
        self.params = params or RunParams()
        self.raw_tables = raw_tables
        if buckets:
            self.buckets = buckets
        if store is None and raw_tables is not None:
            # Frames given in memory have no files to fingerprint: use a fresh folder.
            store = LayerStore(spark, f"{shared_work_dir(spark)}/cashtrail/frames/{uuid.uuid4().hex}")
        self.state = store or lasting_store(spark, source_dir)
        self.store = store or default_store(spark, source_dir, self.params)
        self._memo: dict[tuple, DataFrame] = {}
        self._locks: dict[tuple, threading.Lock] = {}
        self._guard = threading.Lock()

    def _once(self, key: tuple, build) -> DataFrame:
        with self._guard:
            lock = self._locks.setdefault(key, threading.Lock())
        with lock:
            if key not in self._memo:
                self._memo[key] = build()
        return self._memo[key]

    def concurrently(self, builds) -> None:
        """Run table builds from several driver threads and wait for all of them.

        Builds that read each other's tables wait through the per-table locks;
        the rest run side by side, so the scheduler can fill idle executor slots
        while small tables finish.
        """
        builds = list(builds)
        if len(builds) == 1:
            builds[0]()
            return
        with ThreadPoolExecutor(max_workers=len(builds)) as pool:
            for f in [pool.submit(b) for b in builds]:
                f.result()

    def build_core_layers(self) -> None:
        """Build staging, core and the shared facts with every table submitted at once.

        Each build waits (through its table's lock) only for the tables it
        reads, so a table starts as soon as its own inputs are written; the
        dependencies are acyclic, so the waits cannot deadlock.
        """
        builds = [lambda t=t: self.staging(t) for t in ENTITIES]
        builds += [lambda t=t: self.core(t) for t in ENTITIES]
        builds += [self.order_values, self.shipment_values, self.invoice_facts]
        self.concurrently(builds)

    def _stored(self, layer: str, table: str, build, key: str | None = None) -> DataFrame:
        return self._once((layer, table), lambda: self.store.write(build(), layer, table, key, self.buckets if key else 0))

    @cached_property
    def buckets(self) -> int:
        """Buckets of this run's tables: all have the same number, which follows the size of the extracts."""
        size = 0 if self.raw_tables is not None else input_bytes(
            self.spark, [source_path(self.source_dir, t, kind) for t in RAW_COLUMNS for kind in ("parquet", "csv")])
        return min(MOST_BUCKETS, FEWEST_BUCKETS + size // BUCKET_BYTES)

    # ------------------------------------------------------------ raw / staging / core
    def raw(self, table: str) -> DataFrame:
        if self.raw_tables is not None:
            return self.raw_tables[table]
        return self._stored("raw", table, lambda: read_raw(self.spark, self.source_dir, table))

    def case_updates(self) -> DataFrame:
        if self.raw_tables is not None and "case_updates" in self.raw_tables:
            return self.raw_tables["case_updates"]
        return self._once(("raw", "case_updates"), lambda: read_case_updates(self.spark, self.source_dir))

    def staging(self, table: str) -> DataFrame:
        inputs = STAGING_INPUTS.get(table, (table,))
        return self._stored("staging", table,
                            lambda: stage_table(table, {t: self.raw(t) for t in inputs}))

    def _parents(self, table: str) -> dict[str, DataFrame]:
        return {p.table: self._parent(p.table) for p in core_ops.CORE_RULES[table].parents}

    def _parent(self, table: str) -> DataFrame:
        """A parent's core rows: master data derived in the child's plan, the rest stored."""
        if table in MASTER_TABLES:
            return self._once(("core_derived", table), lambda: core_ops.core_columns(
                table, core_ops.classify(table, self.staging(table), self._parents(table))))
        return self.core(table)

    def classified(self, table: str) -> DataFrame:
        """Staging rows with the first core rule each fails (NULL = kept)."""
        return core_ops.classify(table, self.staging(table), self._parents(table))

    def _core_rows(self, table: str) -> DataFrame:
        """Rows for core; those kept in their parent's buckets are dealt out once, for the look-up of the parent and for storing."""
        key = BUCKETED.get(table)
        if not any(p.child_keys == (key,) and BUCKETED.get(p.table) == key for p in core_ops.CORE_RULES[table].parents):
            return core_ops.core_columns(table, self.classified(table))
        dealt = self.staging(table).where(F.col(key).isNotNull()).repartition(self.buckets, key)
        return core_ops.core_columns(table, core_ops.classify(table, dealt, self._parents(table)))

    def core(self, table: str) -> DataFrame:
        return self._stored("core", table, lambda: self._core_rows(table), BUCKETED.get(table))

    def core_tables(self) -> dict[str, DataFrame]:
        return {t: self.core(t) for t in ENTITIES}

    # ------------------------------------------------------------ shared aggregates
    def line_totals(self) -> DataFrame:
        """Lines, units and value of every order; order lines are summed only here."""
        return self._stored("analytics", "line_totals", lambda: det.line_totals(self.core("order_items")), "order_id")

    def order_values(self) -> DataFrame:
        return self._stored("analytics", "order_value", lambda: det.order_value(
            self.core("orders"), self.core("contracts"), self.line_totals()), "order_id")

    def shipment_values(self) -> DataFrame:
        return self._stored("analytics", "shipment_value", lambda: det.shipment_value(
            self.core("shipments"), self.core("orders"), self.line_totals()), "order_id")

    def invoice_facts(self) -> DataFrame:
        return self._stored("analytics", "invoice_facts", lambda: det.invoice_facts(
            self.core("invoices"), self.core("payments"), self.core("orders")))

    def analytics(self, table: str, build, key: str | None = None) -> DataFrame:
        """A further table of this run, built once and stored with the others, in buckets of ``key`` if there is one."""
        return self._stored("analytics", table, build, key)

    # ------------------------------------------------------------ detection
    def rule(self, name: str) -> DataFrame:
        """One rule's detections with its own extra columns."""
        p, c = self.params, self.core
        rules = {
            "Unauthorized discount": lambda: det.detect_unauthorized_discount(self.order_values()),
            "Price mismatch": lambda: det.detect_price_mismatch(self.invoice_facts(), p),
            "Late fulfillment": lambda: det.detect_late_fulfillment(c("shipments"), c("orders")),
            "Partial shipment": lambda: det.detect_partial_shipment(self.shipment_values()),
            "Underbilling": lambda: det.detect_underbilling(self.invoice_facts(), p),
            "Missing invoice": lambda: det.detect_missing_invoice(
                self.order_values(), c("shipments"), c("invoices"), p),
            "Duplicate invoice": lambda: det.detect_duplicate_invoice(self.invoice_facts()),
            "Partial payment": lambda: det.detect_partial_payment(self.invoice_facts(), p),
            "Overdue payment": lambda: det.detect_overdue_payment(self.invoice_facts(), p),
            "Duplicate payment": lambda: det.detect_duplicate_payment(self.invoice_facts(), p),
        }
        return rules[name]()

    def base_detections(self) -> DataFrame:
        """The ten rules in one layout; the five invoice rules share one scan."""
        parts = [self.rule(n).select(*det.DETECTION_COLUMNS) for n in det.RULE_NAMES
                 if n not in det.INVOICE_RULES]
        parts.append(det.invoice_detections(self.invoice_facts(), self.params))
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def detections(self) -> DataFrame:
        def build():
            self.build_core_layers()
            return det.keyed_detections(self.base_detections(), self.params, self.buckets)
        return self._stored("analytics", "detected_exceptions", build, "detection_key")

    def catalogue(self) -> DataFrame:
        return self._once(("static", "catalogue"), lambda: catalogue_frame(self.spark))

    # ------------------------------------------------------------ evaluation
    def business_truth(self) -> DataFrame:
        return self._once(("eval", "truth"), lambda: eval_ops.business_truth(self.staging("ground_truth")))

    def evaluation_matches(self) -> DataFrame:
        def build():
            anchors = eval_ops.truth_anchors(self.business_truth(), self.raw("invoices"), self.raw("payments"))
            return eval_ops.match_truth(anchors, self.detections())
        return self._stored("analytics", "detection_evaluation_matches", build)

    def evaluation_detail(self) -> DataFrame:
        return self._stored("analytics", "detection_evaluation_detail", lambda: eval_ops.evaluation_detail(
            self.business_truth(), self.evaluation_matches(), self.detections()))

    def evaluation_summary(self) -> DataFrame:
        return self._stored("analytics", "detection_evaluation_summary", lambda: eval_ops.evaluation_summary(
            self.evaluation_detail(), self.catalogue()))

    def truth_orders(self) -> DataFrame:
        return self._stored("analytics", "truth_orders", lambda: eval_ops.truth_to_orders(
            self.staging("ground_truth"), self.raw("invoices"), self.raw("shipments"),
            self.raw("payments")))

    # ------------------------------------------------------------ cases and factors
    def cases(self) -> DataFrame:
        """Freshly built cases (all Open), one per detection."""
        return self._stored("analytics", "exception_cases", lambda: case_ops.build_cases(
            self.detections(), self.catalogue(), self.params.opened_at), "detection_key")

    def evidence(self) -> DataFrame:
        return self._stored("analytics", "exception_evidence", lambda: case_ops.build_evidence(
            self.cases(), self.catalogue()), "detection_key")

    def order_dimensions(self) -> DataFrame:
        return self._stored("analytics", "order_dimensions", lambda: factor_ops.order_dimensions(
            self.core("orders"), self.core("customers"), self.core("contracts")))

    def case_factors(self) -> DataFrame:
        return self._stored("analytics", "case_contributing_factors", lambda: factor_ops.case_factors(
            self.cases(), self.order_dimensions(), self.core("invoices"), self.core("shipments")), "detection_key")

    def factor_summary(self) -> DataFrame:
        return self._stored("analytics", "contributing_factor_summary", lambda: factor_ops.factor_summary(
            self.case_factors(), self.cases()))

    # ------------------------------------------------------------ outcomes and updates
    def outcomes(self) -> DataFrame:
        return self._stored("analytics", "case_outcomes", lambda: outcome_ops.simulate_outcomes(
            self.cases(), self.catalogue()), "detection_key")

    def simulated_cases(self) -> DataFrame:
        """Cases after the simulated outcomes are applied."""
        return self._stored("analytics", "exception_cases_simulated", lambda: outcome_ops.apply_outcomes(
            self.cases(), self.outcomes()), "detection_key")

    def merged_cases(self) -> DataFrame:
        """Freshly built cases with the analysts' updates merged."""
        return self._stored("analytics", "exception_cases_merged", lambda: outcome_ops.apply_updates(
            self.cases(), self.case_updates()), "detection_key")

    def current_cases(self) -> DataFrame:
        """Simulated outcomes with the analysts' updates merged on top."""
        return self._stored("analytics", "exception_cases_current", lambda: outcome_ops.apply_updates(
            self.simulated_cases(), self.case_updates()), "detection_key")

    def tickets(self) -> DataFrame:
        """Hand-off tickets after appending those the update feed requests (idempotent)."""
        def build():
            layer, table = "analytics", "exception_tickets"
            existing = self.state.read_all(layer, table)
            fresh = ticket_ops.new_tickets(
                ticket_ops.tickets_from_updates(self.cases(), self.case_updates()), existing)
            self.state.append(fresh, layer, table, self.params.token())
            return self.state.read_all(layer, table)
        return self._once(("analytics", "exception_tickets"), build)

    # ------------------------------------------------------------ queues
    def queue(self, status: str = "All", band: str = "All", type_: str = "All") -> DataFrame:
        """The ranked action queue for these filters; sorted and stored by the first call only."""
        name = "action_queue_" + hashlib.sha256(f"{status}~{band}~{type_}".encode()).hexdigest()[:12]
        return self._stored("analytics", name, lambda: serving_ops.action_queue(
            self.current_cases(), self.core("customers"), status, band, type_))

    def worklist(self) -> DataFrame:
        """Active cases in priority order, stored like the queue."""
        return self._stored("analytics", "open_worklist", lambda: serving_ops.open_worklist(self.current_cases()))

    # ------------------------------------------------------------ streams
    def _stream_source(self, table: str) -> str:
        return found_source(self.spark, self.source_dir, table) or source_path(self.source_dir, table)

    def payment_stream(self) -> str:
        """Consume the payment extract as a stream (once per pipeline); return its state folder."""
        from cashtrail.streaming.payments import run_payment_stream

        state = f"{self.state.root}/streams/payments"
        self._once(("stream", "payments"), lambda: run_payment_stream(
            self.spark, self._stream_source("payments"), state))
        return state

    def shipment_stream(self) -> str:
        from cashtrail.streaming.shipments import run_shipment_stream

        state = f"{self.state.root}/streams/shipments"
        self._once(("stream", "shipments"), lambda: run_shipment_stream(
            self.spark, self._stream_source("shipments"), state))
        return state


_PIPELINES: dict[tuple, OrderToCash] = {}
_PIPELINES_LOCK = threading.Lock()


def pipeline_for(spark: SparkSession, source_dir: str, params: RunParams | None = None,
                 store: LayerStore | None = None) -> OrderToCash:
    """The pipeline of this Spark application over ``source_dir`` (one per parameters and state of the files).

    ``store`` chooses where the first pipeline for these inputs keeps its layers
    (default: a content-addressed folder in the shared work folder).
    """
    params = params or RunParams()
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), params, inputs_digest(spark, source_dir))
    with _PIPELINES_LOCK:
        if key not in _PIPELINES:
            _PIPELINES[key] = OrderToCash(spark, source_dir, params, store)
        return _PIPELINES[key]
