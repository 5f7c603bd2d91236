"""Land a stream of raw extract rows exactly once, with a quarantine for bad rows.

Each micro-batch is written by ``foreachBatch`` into a folder named after its
epoch (one write-once attempt folder inside it).  Spark replays an epoch with
the same rows after a failure, and a replay finds the epoch already committed
(an attempt with ``_SUCCESS``) and skips it, so a restart never counts a row
twice; an attempt cut short leaves no marker and is ignored by readers.  The
stream's own checkpoint (in the shared work folder) records which source files
were consumed.

Downstream views read every landed epoch and de-duplicate by key with an
aggregate (``min`` of the row as a struct), so the result is the same
whatever order and batch sizes the rows arrived in.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtrail.sources.raw import CSV_FORMAT, RAW_COLUMNS, _jvm_path, path_exists, text_schema


def _committed(spark: SparkSession, epoch_dir: str) -> bool:
    pattern, fs = _jvm_path(spark, f"{epoch_dir}/attempt=*/_SUCCESS")
    return bool(fs.globStatus(pattern))


def land_stream(spark: SparkSession, source: str, table: str, state_dir: str,
                reject: Callable[[], Column] | None = None, file_glob: str | None = None,
                files_per_batch: int | None = None) -> None:
    """Consume every available file of ``table`` rows under ``source`` into ``state_dir``.

    ``source`` is a file or a folder, of CSV if its name ends so and else of Parquet; files are
    also found in subfolders (e.g. one folder per delivery).  ``file_glob`` narrows them down by name, and
    ``files_per_batch`` bounds a micro-batch (default: all there is).  Rows matching ``reject`` go to ``state_dir/quarantine`` instead of
    ``state_dir/landed``.  Runs with an available-now trigger: it processes
    what is there in micro-batches and stops; running it again later picks up
    only new files.
    """
    if not path_exists(spark, source):
        raise FileNotFoundError(f"missing stream source: {source}")
    options = {"pathGlobFilter": file_glob, "maxFilesPerTrigger": files_per_batch}
    stream = (spark.readStream.schema(text_schema(table))
              .option("recursiveFileLookup", True)
              .options(**{k: v for k, v in options.items() if v is not None}))
    if source.endswith(".csv"):
        stream = stream.options(header=True, multiLine=True, **CSV_FORMAT).csv(source)
        stream = stream.select(*[F.nullif(c, F.lit("")).alias(c) for c in stream.columns])
    else:
        stream = stream.parquet(source)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        targets = {"landed": batch, "quarantine": None}
        if reject is not None:
            bad = reject()
            targets = {"landed": batch.where(~bad), "quarantine": batch.where(bad)}
        for kind, rows in targets.items():
            if rows is None:
                continue
            epoch_dir = f"{state_dir}/{kind}/epoch={epoch_id:012d}"
            if not _committed(spark, epoch_dir):
                rows.write.mode("errorifexists").parquet(f"{epoch_dir}/attempt={uuid.uuid4().hex}")

    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def first_copies(rows: DataFrame, table: str) -> DataFrame:
    """One row per key of a table: the copy first in order of all columns, NULL last as in staging."""
    key, *others = RAW_COLUMNS[table]
    least = F.min(F.struct(*[F.struct(F.col(c).isNull(), F.col(c).alias("v")) for c in others])).alias("r")
    return rows.groupBy(key).agg(least).select(key, *[F.col(f"r.col{i}.v").alias(c) for i, c in enumerate(others, 1)])


def landed(spark: SparkSession, state_dir: str, table: str, kind: str = "landed") -> DataFrame:
    """All committed epochs of a landed stream (empty frame if none yet)."""
    pattern, fs = _jvm_path(spark, f"{state_dir}/{kind}/epoch=*/attempt=*/_SUCCESS")
    found = fs.globStatus(pattern)
    if not found:
        return spark.createDataFrame([], text_schema(table))
    first_per_epoch: dict[str, str] = {}
    for st in found:
        attempt = st.getPath().getParent()
        epoch = attempt.getParent().toString()
        first_per_epoch[epoch] = min(first_per_epoch.get(epoch, attempt.toString()), attempt.toString())
    paths = sorted(first_per_epoch.values())
    return spark.read.schema(text_schema(table)).parquet(*paths)
