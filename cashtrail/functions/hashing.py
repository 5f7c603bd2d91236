"""Reproducible pseudo-random numbers and buckets derived from key hashes.

A key's value depends on the key alone, never on row order or on what else is
in the table, so outcome simulation, holdouts and review samples can be rerun
and distributed freely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_int(key, salt: str = "") -> Column:
    """First 8 hex digits of MD5(key || salt) as an integer in [0, 2^32)."""
    text = _col(key).cast("string")
    if salt:
        text = F.concat(text, F.lit(salt))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def hash_unit(key, salt: str = "") -> Column:
    """The hash integer divided by 2^32: a double in [0, 1)."""
    return hash_int(key, salt).cast("double") / F.lit(float(TWO_POW_32))


def hash_bucket(u: Column, thresholds: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """First label whose cumulative threshold exceeds ``u``."""
    expr = None
    for bound, label in thresholds:
        expr = (F.when(u < F.lit(bound), F.lit(label)) if expr is None
                else expr.when(u < F.lit(bound), F.lit(label)))
    return expr.otherwise(F.lit(otherwise))


def hash_days(key, salt: str = "-time", low: int = 2, span: int = 28) -> Column:
    """greatest(1, round(low + u * span)) with u the salted hash unit."""
    return F.greatest(F.lit(1), F.round(F.lit(float(low)) + hash_unit(key, salt) * F.lit(float(span)))
                      ).cast("int")
