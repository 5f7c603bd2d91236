"""Positions and ranks in a total order without single-task windows.

A window without a partition, or one partitioned by a key that may hold a large
share of all rows (a NULL key, a dominant customer), moves that whole group
into one task.  These operators instead sort with Spark's range partitioning,
which samples the full sort key and therefore splits even a single hot key
across many tasks, then number rows from per-partition counts:

1. ``orderBy`` range-partitions and sorts; ``monotonically_increasing_id``
   then encodes (partition index, row index in partition) in sorted order.
2. The sorted result is written once to the shared work folder (a reliable
   materialisation), so the ids are fixed and the lineage is cut.
3. Rows per partition are counted (one row per partition: a table bounded by
   the partition count, so broadcasting it is safe) and turned into start
   offsets; position = partition offset + row index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _sort_cols(cols: Sequence) -> list[Column]:
    out = []
    for c in cols:
        out.append(F.col(c).asc_nulls_last() if isinstance(c, str) else c)
    return out


def global_positions(df: DataFrame, order: Sequence, out: str = "position") -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order`` (ties by data order)."""
    from cashtrail.sources.store import materialize

    ordered = materialize(df.orderBy(*_sort_cols(order))
                          .withColumn("_row_id", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_row_id"), _ROW_BITS)
    per_part = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a table the size of the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_row_id") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return (ordered.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(out, F.col("_offset") + local + F.lit(1))
            .drop("_part", "_offset", "_row_id"))


def split_group_number(df: DataFrame, keys: Sequence[str], order: Sequence, out: str) -> DataFrame:
    """Number rows 1..n within each key group in ``order``, for groups of any size.

    Rows are numbered from their positions in a range-partitioned sort
    (:func:`global_positions`), which splits one group across many tasks.  NULL
    keys form one group.
    """
    marks = {f"_k{i}": F.struct(F.col(k).isNull(), F.coalesce(F.col(k).cast("string"), F.lit("")))
             for i, k in enumerate(keys)}
    positions = global_positions(df.withColumns(marks), [*marks, *order], "_pos")
    starts = positions.groupBy(*marks).agg(F.min("_pos").alias("_start"))
    return (positions.join(starts, list(marks))
            .withColumn(out, (F.col("_pos") - F.col("_start") + 1).cast("int"))
            .select(*df.columns, out))


def occurrence_number(df: DataFrame, keys: Sequence[str], order: Sequence, out: str,
                      nullable: bool = True) -> DataFrame:
    """Number the copies of each key 1..n in ``order`` (NULL keys form one group).

    Most keys occur once, which their hashes tell without moving whole rows.  Only
    rows of the others are brought together and numbered by a window over the
    key, as a key has few copies.  NULL keys may be any share of the table: their
    rows are numbered from a distributed sort.  Pass ``nullable=False`` for keys that are never NULL, or
    that are whole rows, of which none has many copies.
    """
    window = Window.partitionBy(*keys).orderBy(*(_sort_cols(order) or [F.lit(1)]))
    if not nullable:
        return df.withColumn(out, F.row_number().over(window))
    missing = F.lit(False)
    for k in keys:
        missing = missing | F.col(k).isNull()
    return _numbered_copies(df.where(~missing), keys, window, out).unionByName(split_group_number(df.where(missing), keys, order, out))


def _numbered_copies(df: DataFrame, keys: Sequence[str], window: WindowSpec, out: str) -> DataFrame:
    """Number rows in ``window``, which brings only those together whose keys have a hash that occurs again."""
    from cashtrail.sources.store import materialize

    coded = df.withColumn("_code", F.xxhash64(*keys))
    repeated = materialize(coded.groupBy("_code").count().where("count > 1").select("_code"))
    single = coded.join(repeated, "_code", "left_anti").withColumn(out, F.lit(1))
    several = coded.join(repeated, "_code", "left_semi").withColumn(out, F.row_number().over(window))
    return single.unionByName(several).drop("_code")


def equal_row_number(df: DataFrame, out: str) -> DataFrame:
    """Number equal rows 1..n (NULLs equal); rows that occur once are not moved between tasks."""
    return _numbered_copies(df, df.columns, Window.partitionBy(*df.columns).orderBy(F.lit(1)), out)


def row_digest(cols: Sequence[str]) -> Column:
    """SHA-256 of the whole row; equal rows (NULLs equal) share a digest."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def rank_by(df: DataFrame, order: Sequence, out: str = "rank") -> DataFrame:
    """Rank all rows 1..n by ``order`` (a total order) with distributed numbering."""
    return global_positions(df, order, out).withColumn(out, F.col(out).cast("int"))
