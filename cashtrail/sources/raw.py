"""Readers and writers for the all-text raw extracts.

The raw layer is deliberately untyped: every column is text exactly as landed,
malformed values included, so that staging can decide what is usable and flag
the rest.  Extracts may arrive as Parquet files/folders named ``raw_<table>``
or as CSV folders; both are read with an explicit all-string schema (no schema
inference, which would scan the data twice and silently coerce values).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column lists of the nine raw extracts, in source order.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id", "customer_name", "region", "segment", "signup_date", "created_at"),
    "contracts": ("contract_id", "customer_id", "contract_start_date", "contract_end_date",
                  "payment_terms_days", "max_discount_pct", "sla_fulfillment_days", "status"),
    "products": ("product_id", "product_name", "category", "list_price", "created_at"),
    "orders": ("order_id", "customer_id", "contract_id", "order_date", "discount_pct_applied",
               "promised_ship_date", "order_status", "created_at"),
    "order_items": ("order_item_id", "order_id", "product_id", "quantity_ordered",
                    "unit_price_at_order", "line_total"),
    "shipments": ("shipment_id", "order_id", "fulfillment_center", "ship_date",
                  "quantity_shipped", "status"),
    "invoices": ("invoice_id", "order_id", "invoice_date", "invoice_amount", "expected_amount",
                 "due_date", "status"),
    "payments": ("payment_id", "invoice_id", "payment_date", "payment_amount", "status"),
    "ground_truth": ("ground_truth_id", "category", "exception_type", "source_table",
                     "source_record_id", "planted_condition", "expected_financial_impact",
                     "generation_timestamp"),
}

# CSV with doubled quotes, line ends of one character, and outer spaces kept.
CSV_FORMAT = {"escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# The eight business entities (the planted-truth log is not one of them).
ENTITIES: tuple[str, ...] = ("customers", "contracts", "products", "orders", "order_items",
                             "shipments", "invoices", "payments")

# Typed schema of the analysts' case update feed.
CASE_UPDATES_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("exception_type", T.StringType()),
    T.StructField("source_record_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("action_taken", T.StringType()),
    T.StructField("resolution_reason", T.StringType()),
    T.StructField("actual_recovered", T.DecimalType(16, 2)),
    T.StructField("assigned_team", T.StringType()),
    T.StructField("updated_by", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])


def text_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS[table]])


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its (possibly distributed) file system."""
    p, fs = _jvm_path(spark, path)
    return bool(fs.exists(p))


def source_path(source_dir: str, table: str, kind: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/raw_{table}.{kind}"


def found_source(spark: SparkSession, source_dir: str, table: str) -> str | None:
    """Path of a table's extract, Parquet before CSV; None if there is neither."""
    paths = (source_path(source_dir, table, kind) for kind in ("parquet", "csv"))
    return next((p for p in paths if path_exists(spark, p)), None)


def require_sources(spark: SparkSession, source_dir: str, tables=tuple(RAW_COLUMNS)) -> None:
    """Fail before anything is written if any source extract is missing."""
    missing = [t for t in tables if found_source(spark, source_dir, t) is None]
    if missing:
        raise FileNotFoundError(
            f"missing source extracts in {source_dir}: {', '.join('raw_' + t for t in missing)}")


def as_text(df: DataFrame, table: str) -> DataFrame:
    """Project ``df`` onto the declared raw columns, every one as text."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS[table]])


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one raw extract (Parquet or CSV) as all-text columns, values untouched."""
    path = found_source(spark, source_dir, table)
    if path is None:
        raise FileNotFoundError(f"missing source extract: {source_path(source_dir, table)} or .csv")
    return read_raw_csv(spark, path, table) if path.endswith(".csv") else as_text(spark.read.parquet(path), table)


def read_raw_csv(spark: SparkSession, path: str, table: str, line_breaks: bool = True) -> DataFrame:
    """Permissive CSV scan with a header and an all-string schema.

    Empty fields become NULL as in a database CSV load; everything else is kept
    character for character for staging to judge.  Quoted values may hold line
    breaks, so every file is one task; deliver large tables as many files (as
    :func:`write_csv` does), or pass ``line_breaks=False`` for files without
    such values, which are then split.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"missing source extract: {path}")
    df = (spark.read.schema(text_schema(table)).options(header=True, mode="PERMISSIVE", multiLine=line_breaks, **CSV_FORMAT)
          .csv(path))
    return df.select(*[F.nullif(c, F.lit("")).alias(c) for c in df.columns])


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType,
                   date_format: str = "yyyy-MM-dd") -> DataFrame:
    """CSV scan with a declared typed schema (dates parsed, numbers typed).

    Values that do not parse become NULL (PERMISSIVE mode) instead of failing
    the job; no schema inference pass is made.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"missing source extract: {path}")
    return (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
            .option("dateFormat", date_format).option("escape", '"').csv(path))


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write a table as CSV with a header into a new folder (an existing path is an error)."""
    df.write.mode("errorifexists").options(header=True, quoteAll=True, maxRecordsPerFile=rows_per_file, **CSV_FORMAT).csv(path)


def write_extracts_csv(tables: dict[str, DataFrame], folder: str) -> None:
    """Write raw tables as a source folder of CSV extracts that :func:`read_raw` takes."""
    for table, df in tables.items():
        write_csv(df, source_path(folder, table, "csv"))


def read_case_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    path = f"{source_dir.rstrip('/')}/case_updates.parquet"
    if not path_exists(spark, path):
        raise FileNotFoundError(f"missing case update feed: {path}")
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CASE_UPDATES_SCHEMA])
