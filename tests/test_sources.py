"""Raw extracts: CSV round trip, all-text reads, missing sources fail before writing."""

from __future__ import annotations

import os
import tempfile

import pytest

from cashtrail.sources.raw import RAW_COLUMNS, read_raw, read_raw_csv, require_sources, write_csv


def test_csv_round_trip_keeps_text_exactly(spark, sf_small):
    out = tempfile.mkdtemp(prefix="csv-")
    for table in ("customers", "order_items", "payments"):
        raw = read_raw(spark, sf_small, table)
        path = os.path.join(out, table)
        write_csv(raw, path)
        back = read_raw_csv(spark, path, table)
        assert back.columns == list(RAW_COLUMNS[table])
        # Blank fields come back as NULL (as a database CSV load reads them); everything else is exact.
        want = sorted(tuple(None if v == "" else v for v in r) for r in raw.collect())
        got = sorted(tuple(r) for r in back.collect())
        assert got == want


def test_raw_columns_are_text(spark, sf_small):
    for table in RAW_COLUMNS:
        assert {t for _, t in read_raw(spark, sf_small, table).dtypes} == {"string"}


def test_missing_source_fails_first(spark):
    empty = tempfile.mkdtemp(prefix="no-extracts-")
    with pytest.raises(FileNotFoundError):
        require_sources(spark, empty)


def test_typed_csv_round_trip(spark, sf_small):
    from cashtrail.plans.pipeline import pipeline_for
    from cashtrail.sources.raw import read_typed_csv

    invoices = pipeline_for(spark, sf_small).core("invoices")
    path = os.path.join(tempfile.mkdtemp(prefix="typed-csv-"), "invoices")
    write_csv(invoices, path)
    back = read_typed_csv(spark, path, invoices.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, invoices.collect()))
