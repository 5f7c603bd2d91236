"""Case priority scoring: four point components, their sum and the band.

Score = financial (0-50) + severity (5-25) + recurrence (0-15) + confidence
(0-10).  A case scoring 75 or more is P1, 50 or more P2, else P3.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cashtrail.catalog import BANDS, SEVERITY_POINTS

POINTS = "decimal(6,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def financial_points(recoverable) -> Column:
    """least(50, round(recoverable / 10000 * 50, 2)), exact in DECIMAL."""
    r = _col(recoverable).cast("decimal(16,2)")
    return F.least(F.lit(50).cast(POINTS), F.round(r * F.lit(0.005).cast("decimal(4,3)"), 2)).cast(POINTS)


def severity_points(severity) -> Column:
    s = _col(severity)
    expr = None
    for name, pts in SEVERITY_POINTS.items():
        expr = (F.when(s == name, F.lit(pts)) if expr is None else expr.when(s == name, F.lit(pts)))
    return expr.otherwise(F.lit(0)).cast(POINTS)


def recurrence_points(count) -> Column:
    """least(15, greatest((count - 1) * 3, 0))."""
    return F.least(F.lit(15), F.greatest((_col(count) - 1) * 3, F.lit(0))).cast(POINTS)


def confidence_points(confidence) -> Column:
    return F.round(_col(confidence).cast("decimal(5,2)") * 10, 2).cast(POINTS)


def priority_band(score) -> Column:
    s = _col(score)
    (p1, b1, _), (p2, b2, _), (p3, _, _) = BANDS
    return F.when(s >= b1, F.lit(p1)).when(s >= b2, F.lit(p2)).otherwise(F.lit(p3))


def band_order(band) -> Column:
    b = _col(band)
    expr = None
    for name, _, order in BANDS:
        expr = F.when(b == name, F.lit(order)) if expr is None else expr.when(b == name, F.lit(order))
    return expr.cast("int")
