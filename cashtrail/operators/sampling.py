"""Reproducible sampling and key allocation.

Samples are ordered by a salted MD5 of the key, so the same keys are chosen
whatever the partitioning; each group contributes a bounded top-n (every task
keeps at most n rows), so the sample never scans a group into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashtrail.functions.hashing import hash_bucket, hash_days, hash_unit
from cashtrail.operators.ordering import rank_by

BUCKET_THRESHOLDS = ((0.68, "A"), (0.78, "B"), (0.90, "C"))


def hash_bucket_assignment(keys: DataFrame, key: str) -> DataFrame:
    u = hash_unit(key)
    return keys.select(key).distinct().select(
        key, u.alias("u"), hash_bucket(u, BUCKET_THRESHOLDS, "D").alias("bucket"),
        hash_days(key).alias("resolution_days"))


def biased_quota_sample(candidates: DataFrame, key: str, in_stratum: str, n: int, fraction: float,
                        salt: str) -> DataFrame:
    """n distinct keys, round(n * fraction) from the stratum, the rest from others, with backfill."""
    want_s = int(math.floor(n * fraction + 0.5))
    want_r = n - want_s
    order = F.md5(F.concat(F.lit(salt), F.col(key)))
    c = candidates.select(key, F.col(in_stratum).alias("in_stratum"), order.alias("_h"))
    top_s = c.where("in_stratum").orderBy("_h", key).limit(n)
    top_r = c.where(~F.col("in_stratum")).orderBy("_h", key).limit(n)
    pool = top_s.unionByName(top_r)  # at most 2n rows
    w = Window.partitionBy("in_stratum").orderBy("_h", key)
    pool = (pool.withColumn("_rank", F.row_number().over(w))
            .withColumn("_avail", F.count(F.lit(1)).over(Window.partitionBy("in_stratum"))))
    avail_s = F.max(F.when(F.col("in_stratum"), F.col("_avail"))).over(Window.partitionBy(F.lit(1)))
    avail_r = F.max(F.when(~F.col("in_stratum"), F.col("_avail"))).over(Window.partitionBy(F.lit(1)))
    pool = pool.withColumn("_as", F.coalesce(avail_s, F.lit(0))).withColumn("_ar", F.coalesce(avail_r, F.lit(0)))
    take_s = F.least(F.col("_as"), F.lit(want_s) + F.greatest(F.lit(want_r) - F.col("_ar"), F.lit(0)))
    take_r = F.least(F.col("_ar"), F.lit(want_r) + F.greatest(F.lit(want_s) - F.col("_as"), F.lit(0)))
    keep = F.when(F.col("in_stratum"), F.col("_rank") <= take_s).otherwise(F.col("_rank") <= take_r)
    return pool.where(keep).select(key, "in_stratum")


def next_key_allocation(existing: DataFrame, key: str, prefix: str, new_rows: DataFrame,
                        order_col: str, out: str) -> DataFrame:
    """Keys continuing ``prefix`` + zero-padded number after the largest existing one."""
    pattern = f"^{prefix}([0-9]+)$"
    suffix = F.regexp_extract(F.col(key), pattern, 1)
    matching = existing.where(F.col(key).rlike(pattern)).select(suffix.alias("s"))
    # Two scalars from a distributed aggregate.
    top = matching.agg(F.max(F.col("s").cast("decimal(38,0)")).alias("m"),
                       F.max(F.length("s")).alias("w")).first()
    m = int(top["m"]) if top["m"] is not None else 0
    width = int(top["w"]) if top["w"] is not None else 1
    ranked = rank_by(new_rows.select(order_col), [F.col(order_col).asc()], "_pos")
    number = (F.lit(m).cast("decimal(38,0)") + F.col("_pos")).cast("decimal(38,0)").cast("string")
    padded = F.when(F.length(number) >= width, number).otherwise(F.lpad(number, width, "0"))
    return ranked.select(order_col, F.concat(F.lit(prefix), padded).alias(out))
