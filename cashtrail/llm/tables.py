"""Small helpers shared by the corpus operators: stored tables and grouped streams."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cashtrail.sources.store import shared_work_dir


def stored(df: DataFrame) -> DataFrame:
    """Write a table once into the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor re-reads finished files instead of
    repeating the steps before, and every reader sees the same rows.
    """
    path = f"{shared_work_dir(df.sparkSession)}/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, column: str, limit: int = 1_000_000, rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of at most ``rows`` rows with about ``limit`` bytes of text, one row at least.

    After a batch, freed memory goes back to the system: workers live on between tasks, beside the JVM.
    """
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
    start, held = 0, 0
    for i, n in enumerate(sizes):
        if i - start == rows or held and held + n > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    if start < len(sizes):
        yield batch.slice(start)
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[tuple, pa.Table]]:
    """Rows of each key from a stream that is sorted by the keys, one group in memory at a time."""
    current, parts = None, []
    for batch in batches:
        values = list(zip(*(batch.column(k).to_pylist() for k in keys), strict=True))
        start = 0
        for i in range(1, len(values) + 1):
            if i == len(values) or values[i] != values[start]:
                if parts and values[start] != current:
                    yield current, pa.Table.from_batches(parts)
                    parts = []
                current = values[start]
                parts.append(batch.slice(start, i - start))
                start = i
    if parts:
        yield current, pa.Table.from_batches(parts)
