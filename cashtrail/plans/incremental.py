"""Detections kept up to date batch by batch, recomputing only the customers a batch touches.

Every rule, and the recurrence window, depends only on rows of one customer (an
order, its lines, shipments, invoices and payments all belong to the order's
customer), except through the product catalogue, which is small and always read
whole.  So raw rows and detections are kept in folders by bucket of their customer:

1. every row of a batch gets the bucket of its customer, looked up through the
   orders and invoices kept so far; rows whose parent is unknown, and products, go to
   bucket -1, which is always read;
2. touched are the buckets of the batch's rows, of earlier rows with the same keys,
   and of orders with lines of changed products;
3. only these buckets' rows are read and their detections written anew; all other files
   stay as they are.

Every step writes its table once under the batch's name.  A run that stopped goes on
where it was, and the batch counts once its list of buckets is there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtrail.params import RunParams
from cashtrail.plans.pipeline import OrderToCash
from cashtrail.sources.raw import ENTITIES, RAW_COLUMNS, as_text, text_schema
from cashtrail.sources.store import LayerStore, materialize

UNOWNED = -1
#: Tables whose rows belong to the customer of another table's row, and that row's key.
PARENTS = {"order_items": ("orders", "order_id"), "shipments": ("orders", "order_id"), "invoices": ("orders", "order_id"),
           "payments": ("invoices", "invoice_id")}


def customer_bucket(customer_id: Column | str, buckets: int) -> Column:
    return F.coalesce(F.pmod(F.xxhash64(customer_id), F.lit(buckets)).cast("int"), F.lit(UNOWNED))


def linked(buckets: set[int], links: set[tuple[int, int]]) -> set[int]:
    """``buckets`` with all that are linked to them, directly or through others."""
    while more := {b for pair in links for b in pair if buckets & set(pair)} - buckets:
        buckets = buckets | more
    return buckets


class DetectionHistory:
    """Raw rows and detections of all batches so far, under one folder."""

    def __init__(self, spark: SparkSession, root: str, params: RunParams | None = None, buckets: int = 40):
        self.spark, self.params, self.buckets = spark, params or RunParams(), buckets
        self.store = LayerStore(spark, root)

    def batches(self) -> list[str]:
        """Names of the finished batches, in their order."""
        return self.store.tables("batches")

    def _rows(self, table: str, batch: str) -> DataFrame:
        return self.spark.read.schema(text_schema(table).add("bucket", "integer")).parquet(self.store.complete_path(f"rows/{table}", batch))

    def _known(self, table: str, batches: list[str]) -> DataFrame:
        none = self.spark.createDataFrame([], text_schema(table).add("bucket", "integer")).limit(0)  # plans leave out what is sure to be empty
        return reduce(DataFrame.unionByName, [self._rows(table, b) for b in batches], none)

    def _placed(self, table: str, rows: DataFrame, batch: str, earlier: list[str]) -> DataFrame:
        """Rows of a batch with the bucket of their customer; parents of the same batch are stored already."""
        if table == "products":
            return rows.withColumn("bucket", F.lit(UNOWNED))
        if table not in PARENTS:
            return rows.withColumn("bucket", customer_bucket("customer_id", self.buckets))
        parent, key = PARENTS[table]
        owners = self._known(parent, earlier).select(key, "bucket").join(rows.select(key).distinct(), key, "left_semi")
        owners = owners.unionByName(self._rows(parent, batch).select(key, "bucket"))
        rows = rows.join(owners.groupBy(key).agg(F.max("bucket").alias("bucket")), key, "left")
        return rows.withColumn("bucket", F.coalesce("bucket", F.lit(UNOWNED)))

    def _touched(self, batch: str, earlier: list[str]) -> set[tuple[int, int]]:
        """Pairs of buckets that hold rows with a key of the batch; a bucket that has such a key for itself is paired with itself."""
        found, held = [], []
        for table in ENTITIES:
            key = RAW_COLUMNS[table][0]
            new = self._rows(table, batch).select(F.col(key).alias("key"), "bucket")
            if table == "products":
                lines = self._known("order_items", earlier).join(new.select(F.col("key").alias("product_id")).distinct(), "product_id", "left_semi")
                found.append(lines.select(F.col("bucket").alias("a"), F.col("bucket").alias("b")))
                continue
            old = self._known(table, earlier).select(F.col(key).alias("key"), "bucket").join(new.select("key").distinct(), "key", "left_semi")
            held.append(new.unionByName(old).where(F.col("bucket") != UNOWNED).select(F.xxhash64(F.lit(table), "key").alias("code"), "key", "bucket"))
        held = reduce(DataFrame.unionByName, held)
        # few keys are in several buckets; equal hashes tell which may be, so only numbers move between tasks
        several = materialize(held.where("key is not null").groupBy("code").agg(F.min("bucket").alias("a"), F.max("bucket").alias("b"))
                              .where("a < b").select("code", "a"))
        found += [held.select(F.col("bucket").alias("a"), F.col("bucket").alias("b")),
                  held.where("key is not null").join(several, "code").select("a", F.col("bucket").alias("b"))]
        pairs = reduce(DataFrame.unionByName, found).where(F.col("a") != UNOWNED).distinct()  # at most the square of the number of buckets
        return {(r.a, r.b) for r in pairs.collect()}

    def _links(self, batch: str) -> set[tuple[int, int]]:
        return {(r.a, r.b) for r in self.store.read("batches", batch).collect()}

    def refresh(self, tables: dict[str, DataFrame], batch: str) -> DataFrame:
        """Take in a batch of raw rows (any of the tables) and return all detections as of it.

        The result equals a full rebuild from all rows so far.  Batches come in the
        order of their names; one that is finished is not taken in again.
        """
        earlier = [b for b in self.batches() if b < batch]
        if batch in self.batches():
            return self.detections()
        if len(earlier) < len(self.batches()):
            raise ValueError(f"batch {batch} comes before {self.batches()[-1]}, which is finished")
        for table in ("customers", "contracts", "products", "orders", "order_items", "shipments", "invoices", "payments"):
            rows = as_text(tables[table], table) if table in tables else self.spark.createDataFrame([], text_schema(table))
            self.store.write_parts(self._placed(table, rows, batch, earlier), f"rows/{table}", batch, "bucket")
        pairs = self._touched(batch, earlier)
        links = reduce(set.union, map(self._links, earlier), pairs)
        touched = linked({b for pair in pairs for b in pair}, {(a, b) for a, b in links if a != b})
        scope = F.col("bucket").isin([*touched, UNOWNED])
        raw = {t: self._known(t, [*earlier, batch]).where(scope).drop("bucket") for t in ENTITIES}
        run = OrderToCash(self.spark, "", self.params, LayerStore(self.spark, f"{self.store.root}/runs/{batch}"), raw_tables=raw)
        found = run.detections().withColumn("bucket", customer_bucket("customer_id", self.buckets)).where(F.col("bucket").isin([*touched]))
        self.store.write_parts(found, "detections", batch, "bucket")
        rewritten = pairs | {(b, b) for b in touched}
        self.store.write(self.spark.createDataFrame(sorted(rewritten), "a int, b int"), "batches", batch)
        return self.detections()

    def detections(self) -> DataFrame:
        """Detections of every bucket from the last batch that touched it."""
        latest = {bucket: batch for batch in self.batches() for pair in self._links(batch) for bucket in pair}
        parts = []
        for batch in sorted(set(latest.values())):
            path = self.store.complete_path("detections", batch)
            stored = self.spark.read.parquet(path) if self.store.has_parts("detections", batch) else None
            if stored is not None:
                parts.append(stored.where(F.col("bucket").isin([b for b, last in latest.items() if last == batch])).drop("bucket"))
        if not parts:
            raise ValueError("no batch so far has a detection")
        return reduce(DataFrame.unionByName, parts)
