"""Column functions that type raw text and flag malformed values.

All of them are plain Catalyst expressions (regex match + ``try_cast``), so they
run inside whole-stage code generation on the executors.  Regexes are anchored
with ``\\z`` (true end of input): Java's ``$`` would also accept a value that
ends in a newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes of raw text values.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATE_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"^-?[0-9]+\z"
# Placeholder some source systems write for "no date".
SENTINEL_DATE = "0000-00-00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Trim surrounding spaces; an empty result becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def safe_date(c) -> Column:
    """YYYY-MM-DD text that is a real calendar date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN) & (c != F.lit(SENTINEL_DATE)), c.try_cast("date"))


def safe_timestamp(c) -> Column:
    """Text starting with a real YYYY-MM-DD date read as a timestamp, else NULL."""
    c = _col(c)
    return F.when(
        c.rlike(DATE_PREFIX_PATTERN) & (F.substring(c, 1, 10) != F.lit(SENTINEL_DATE)),
        c.try_cast("timestamp_ntz"),
    )


def safe_numeric(c, precision: int = 18, scale: int = 4) -> Column:
    """Plain decimal text (optional minus, digits, optional fraction) as DECIMAL.

    Casting rounds half-up to ``scale`` places; values too large for the type
    become NULL instead of failing the job.
    """
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast(f"decimal({precision},{scale})"))


def flag_invalid_format(c, pattern: str) -> Column:
    """TRUE when the value is present and does not match ``pattern``; never NULL."""
    return F.coalesce(~_col(c).rlike(pattern), F.lit(False))


def flag_missing(c) -> Column:
    """TRUE when the value is NULL or blank."""
    return blank_to_null(c).isNull()


def flag_negative(c) -> Column:
    """TRUE when the value is a well-formed number below zero; never NULL."""
    c = _col(c)
    return F.coalesce(c.rlike(NUMBER_PATTERN) & (c.try_cast("decimal(38,10)") < 0), F.lit(False))
