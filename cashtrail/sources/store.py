"""Materialised layer tables in the cluster's shared checkpoint folder.

Each layer table (staging, core, analytics) is written once as Parquet and read
back, which cuts the lineage: a lost executor re-reads a finished table instead
of recomputing the chain from the raw extracts.  Writes never overwrite or
delete anything: every attempt goes to a fresh ``attempt=<id>`` folder and a
table counts as written only once Spark's commit marker (``_SUCCESS``) is
there, so a table is visible whole or not at all.  Tables that are joined on one
key again and again can be written in buckets of it: rows with equal keys then lie in
the same numbered file of every table, and such joins and groupings need no shuffle.  A store is rooted at a
folder derived from the input files and the run parameters, so a restarted run
over the same inputs finds and reuses the tables it already finished, while
changed inputs get a fresh root.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from cashtrail.sources.raw import _jvm_path

#: Codec of stored tables; they are written once and take a good third less room than with Spark's default.
COMPRESSION = "zstd"


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and materialised tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Only
    a local-mode session without one gets a private temporary folder; on a
    cluster the setting is required because executors must see the folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="cashtrail-")
    sc.setCheckpointDir(local)
    return local


def input_fingerprint(spark: SparkSession, paths: list[str], extra: str = "") -> str:
    """Digest of each input's size, number of files and modification time (three calls per path)."""
    parts = [extra]
    for path in sorted(paths):
        p, fs = _jvm_path(spark, path)
        if not fs.exists(p):
            parts.append(f"{path}:missing")
            continue
        summary = fs.getContentSummary(p)
        changed = fs.getFileStatus(p).getModificationTime()
        parts.append(f"{path}:{summary.getLength()}:{summary.getFileCount()}:{changed}")
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:20]


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the files and folders among ``paths`` that exist."""
    found = [_jvm_path(spark, path) for path in paths]
    return sum(fs.getContentSummary(p).getLength() for p, fs in found if fs.exists(p))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a fresh folder in the shared work folder and read it back.

    Cuts the lineage like a reliable checkpoint but with a single job (an RDD
    checkpoint recomputes its input to write it) and a columnar file.
    """
    spark = df.sparkSession
    target = f"{shared_work_dir(spark)}/cashtrail/scratch/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(target, compression=COMPRESSION)
    return spark.read.parquet(target)


def _catalogue_name(path: str) -> str:
    """Name in Spark's catalogue of a bucketed table, from the id of the attempt that wrote it."""
    return f"cashtrail_{path.rpartition('=')[2].partition('.')[0]}"


class LayerStore:
    """Write-once Parquet tables under ``root/<layer>/<table>/attempt=<id>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def complete_path(self, layer: str, table: str) -> str | None:
        """Folder of a finished attempt of the table, or None."""
        pattern, fs = _jvm_path(self.spark, f"{self.table_dir(layer, table)}/attempt=*/_SUCCESS")
        found = fs.globStatus(pattern)
        if not found:
            return None
        return sorted(st.getPath().getParent().toString() for st in found)[0]

    def has(self, layer: str, table: str) -> bool:
        return self.complete_path(layer, table) is not None

    def read(self, layer: str, table: str) -> DataFrame:
        path = self.complete_path(layer, table)
        if path is None:
            raise FileNotFoundError(f"{layer}.{table} has not been written under {self.root}")
        _, *buckets = path.rpartition("/")[2].split(".")
        return self._bucketed(path, *buckets) if buckets else self.spark.read.parquet(path)

    def _bucketed(self, path: str, key: str, buckets: str) -> DataFrame:
        """A bucketed table; Spark knows buckets through its catalogue only, so a new application enters the folder again."""
        name = _catalogue_name(path)
        if not self.spark.catalog.tableExists(name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.spark.read.parquet(path).schema)
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
                           f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}'")
        return self.spark.table(name)

    def write(self, df: DataFrame, layer: str, table: str, key: str | None = None, buckets: int = 0) -> DataFrame:
        """Write ``df`` unless a finished copy exists; return the stored table.

        With ``key``, rows go to ``buckets`` files by the hash of that column, sorted by it.
        """
        if not self.has(layer, table):
            target = f"{self.table_dir(layer, table)}/attempt={uuid.uuid4().hex}"
            if key:
                target += f".{key}.{buckets}"
                (df.repartition(buckets, key).write.mode("errorifexists").format("parquet").bucketBy(buckets, key).sortBy(key)
                 .options(path=target, compression=COMPRESSION).saveAsTable(_catalogue_name(target)))
            else:
                df.write.mode("errorifexists").parquet(target, compression=COMPRESSION)
        return self.read(layer, table)

    def write_parts(self, df: DataFrame, layer: str, table: str, by: str) -> None:
        """Write ``df`` in folders by the values of column ``by``, unless a finished copy exists.

        Every task writes its own file into each folder, so rows stay where they are and no folder is one task's work.
        """
        if not self.has(layer, table):
            df.write.mode("errorifexists").partitionBy(by).parquet(
                f"{self.table_dir(layer, table)}/attempt={uuid.uuid4().hex}", compression=COMPRESSION)

    def has_parts(self, layer: str, table: str) -> bool:
        """Whether a table written in folders has any row."""
        pattern, fs = _jvm_path(self.spark, f"{self.complete_path(layer, table)}/*=*")
        return bool(fs.globStatus(pattern))

    def tables(self, layer: str) -> list[str]:
        """Names of the layer's finished tables, sorted."""
        pattern, fs = _jvm_path(self.spark, f"{self.root}/{layer}/*/attempt=*/_SUCCESS")
        return sorted({st.getPath().getParent().getParent().getName() for st in fs.globStatus(pattern) or ()})

    def read_all(self, layer: str, table: str) -> DataFrame | None:
        """Union of every finished part of an append-only table, or None."""
        pattern, fs = _jvm_path(self.spark, f"{self.table_dir(layer, table)}/part=*/_SUCCESS")
        found = fs.globStatus(pattern)
        if not found:
            return None
        paths = sorted(st.getPath().getParent().toString() for st in found)
        return self.spark.read.parquet(*paths)

    def append(self, df: DataFrame, layer: str, table: str, part: str) -> None:
        """Add ``df`` as a new part of an append-only table (a part id is written once)."""
        target = f"{self.table_dir(layer, table)}/part={part}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(target, compression=COMPRESSION)
