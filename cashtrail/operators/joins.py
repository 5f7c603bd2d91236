"""Existence flags against a parent table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exists_flag(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str, out: str) -> DataFrame:
    """Add ``out``: TRUE when ``child_key`` is non-NULL and absent from ``parent``.

    The parent is reduced to its distinct keys first so a repeated parent key
    never multiplies child rows.  A NULL child key is not an orphan.
    """
    keys = (parent.select(F.col(parent_key).alias("_parent_key"))
            .where(F.col("_parent_key").isNotNull()).distinct()
            .withColumn("_parent_present", F.lit(True)))
    joined = child.join(keys, child[child_key] == keys["_parent_key"], "left")
    return (joined.withColumn(out, F.col(child_key).isNotNull() & F.col("_parent_present").isNull())
            .drop("_parent_key", "_parent_present"))
