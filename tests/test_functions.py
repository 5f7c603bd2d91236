"""Column functions on edge values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cashtrail.functions.hashing import hash_unit
from cashtrail.functions.parsing import (
    DATE_PATTERN,
    NUMBER_PATTERN,
    blank_to_null,
    flag_invalid_format,
    flag_missing,
    flag_negative,
    safe_date,
    safe_numeric,
    safe_timestamp,
)
from cashtrail.functions.scoring import financial_points, priority_band, recurrence_points


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r.o for r in df.select(expr.alias("o")).collect()]


def test_safe_date(spark):
    values = [None, "", "0000-00-00", "2026-1-5", "2026-02-30", "2026-02-28", "2026-02-28\n", "31/12/2000"]
    assert _one(spark, values, safe_date("v")) == [
        None, None, None, None, None, dt.date(2026, 2, 28), None, None]


def test_date_flag_never_null(spark):
    values = [None, "", "0000-00-00", "2026-02-30", "31/12/2000", "2026-02-28"]
    assert _one(spark, values, flag_invalid_format("v", DATE_PATTERN)) == [False, True, False, False, True, False]


def test_safe_timestamp(spark):
    got = _one(spark, ["2023-07-03 06:58:57", "0000-00-00 00:00:00", "x", None], safe_timestamp("v"))
    assert got == [dt.datetime(2023, 7, 3, 6, 58, 57), None, None, None]


def test_safe_numeric_rounds_half_up(spark):
    values = ["-1", "1.", ".5", "1e3", "12.345", "12.344", "$12.50", "1,234.50", None]
    got = _one(spark, values, safe_numeric("v", 16, 2))
    assert got == [Decimal("-1.00"), None, None, None, Decimal("12.35"), Decimal("12.34"), None, None, None]
    assert _one(spark, ["abc", None, "5"], flag_invalid_format("v", NUMBER_PATTERN)) == [True, False, False]


def test_blank_missing_negative(spark):
    assert _one(spark, ["  a ", "   ", "", None], blank_to_null("v")) == ["a", None, None, None]
    assert _one(spark, ["  a ", "   ", None], flag_missing("v")) == [False, True, True]
    assert _one(spark, ["-1", "-0.5", "0", "x", None], flag_negative("v")) == [True, True, False, False, False]


def test_hash_unit_value(spark):
    # First 8 hex digits of md5('1') divided by 2^32.
    assert abs(_one(spark, ["1"], hash_unit("v"))[0] - 0.7687112223356962) < 1e-15


def test_score_boundaries(spark):
    df = spark.createDataFrame([(Decimal(x),) for x in ("9999.99", "10000.00", "10001.00", "0.01")],
                               "r decimal(16,2)")
    assert [r.p for r in df.select(financial_points("r").alias("p")).collect()] == [
        Decimal("50.00"), Decimal("50.00"), Decimal("50.00"), Decimal("0.00")]
    df = spark.createDataFrame([(1,), (6,), (7,), (0,)], "n int")
    assert [r.p for r in df.select(recurrence_points("n").alias("p")).collect()] == [
        Decimal("0.00"), Decimal("15.00"), Decimal("15.00"), Decimal("0.00")]
    df = spark.createDataFrame([(Decimal(x),) for x in ("49.99", "50.00", "74.99", "75.00")], "s decimal(6,2)")
    assert [r.b for r in df.select(priority_band("s").alias("b")).collect()] == [
        "P3 - Routine", "P2 - High", "P2 - High", "P1 - Immediate"]


def test_contract_numbers_round_once(spark):
    from cashtrail.operators.staging import stage_contracts

    # Made-up contract rows: a ceiling just below a half-cent and terms with a fraction.
    raw = spark.createDataFrame([("K1", "C1", "2025-01-01", "2026-01-01", "44.5", "15.00499", "3", "active")],
                                "contract_id string, customer_id string, contract_start_date string, "
                                "contract_end_date string, payment_terms_days string, max_discount_pct string, "
                                "sla_fulfillment_days string, status string")
    row = stage_contracts(raw).selectExpr("CAST(max_discount_pct AS DECIMAL(8,2)) AS c",
                                          "CAST(ROUND(payment_terms_days, 0) AS INT) AS t").first()
    assert row.c == Decimal("15.00") and row.t == 45


def test_company_name_normalisation(spark):
    from cashtrail.operators.dedupe import normalised_name

    # Made-up company names: case, punctuation, spacing, legal forms and accents.
    names = ["Ørvik  Works Co.", "ørvik works", "Séltane, Inc.", "ACME-Tools GmbH", "Inc. Co."]
    got = _one(spark, names, normalised_name("v"))
    assert got == ["ørvik works", "ørvik works", "séltane", "acmetools", ""]
