"""Reports over the extracts of a small made-up company, against rows worked out by hand.

O1 runs as agreed.  O2 has too high a discount, ships late and short, is billed too low and paid in
two parts, the last one late.  O3 is invoiced twice.  O4 has no lines and no shipment, O5 no invoice.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from cashtrail.plans import jobs

#: Made-up rows; an empty field is NULL.
EXTRACTS = {
    "customers": ("customer_id customer_name region segment signup_date created_at", """
        C1|Acme Tools|North|Strategic|2023-01-01|2023-01-02 08:00:00
        C2|Borel|South|Standard|2023-01-01|2023-01-03 08:00:00
        C3|Acme Tools|South|Standard|2023-01-01|2023-02-01 08:00:00
        C4||North|Standard|2023-01-01|2022-01-01 08:00:00
        C4||South|Standard|2023-01-01|2022-01-01 08:00:00"""),
    "contracts": ("contract_id customer_id contract_start_date contract_end_date payment_terms_days max_discount_pct "
                  "sla_fulfillment_days status", """
        K1|C1|2024-01-01|2026-01-01|30|10.00|4|active
        K2|C2|2025-01-01|2026-01-01|60|5.00|7|active
        K3|C3|2023-01-01|2024-01-01|30|20.00|2|expired"""),
    "products": ("product_id product_name category list_price created_at", """
        P1|Press|Equipment|100.00|2023-01-01 07:00:00
        P2|Saw|Equipment|50.00|2023-01-04 07:00:00
        P3|Gloves|Supplies|2.50|2023-01-02 07:00:00
        P4|Lamp|Equipment|30.00|2023-01-03 07:00:00"""),
    "orders": ("order_id customer_id contract_id order_date discount_pct_applied promised_ship_date order_status created_at", """
        O1|C1|K1|2025-03-01|10.00|2025-03-05|confirmed|2025-03-01 09:00:00
        O2|C1|K1|2025-03-02|12.00|2025-03-06|confirmed|2025-03-02 09:00:00
        O3|C2|K2|2025-03-03|0.00|2025-03-10|confirmed|2025-03-03 09:00:00
        O4|C2|K2|2025-03-04|0.00|2025-03-11|confirmed|2025-03-04 09:00:00
        O5|C2|K2|2025-03-05|0.00|2025-03-12|confirmed|2025-03-05 09:00:00
        O5|C2|K2|2025-03-05|0.00|2025-03-12|confirmed|2025-03-05 09:00:00"""),
    "order_items": ("order_item_id order_id product_id quantity_ordered unit_price_at_order line_total", """
        I1|O1|P1|1|100.00|100.00
        I2|O1|P3|4|2.50|10.00
        I3|O2|P2|2|50.00|100.00
        I4|O3|P3|10|2.50|25.00
        I5|O5|P4|1|30.00|30.00
        I6|O1|PX|1|9.00|9.00
        I7|O1|P1|-1|100.00|100.00"""),
    "shipments": ("shipment_id order_id fulfillment_center ship_date quantity_shipped status", """
        S1|O1|FC-A|2025-03-04|5|shipped
        S2|O2|FC-A|2025-03-08|1|shipped
        S3|O3|FC-B|2025-03-03|10|shipped
        S4|O5|FC-A|2025-03-09|1|shipped
        |O5|FC-B|2025-03-09|1|shipped"""),
    "invoices": ("invoice_id order_id invoice_date invoice_amount expected_amount due_date status", """
        V1|O1|2025-03-04|110.00|110.00|2025-04-03|issued
        V2|O2|2025-03-08|90.00|100.00|2025-04-07|issued
        V3|O3|2025-03-05|25.00|25.00|2025-05-04|issued
        V4|O4|2025-03-06|5.00|5.00|2025-03-31|issued
        V5|O3|2025-03-06|25.00|25.00|2025-05-05|issued"""),
    "payments": ("payment_id invoice_id payment_date payment_amount status", """
        Y1|V1|2025-03-20|110.00|posted
        Y2|V2|2025-04-08|50.00|posted
        Y3|V2|2025-03-08|40.00|posted
        Y4|V9|2025-03-20|7.00|posted
        Y5|V3|2025-03-10|25.00|pending"""),
    "ground_truth": ("ground_truth_id category exception_type source_table source_record_id planted_condition "
                     "expected_financial_impact generation_timestamp", """
        G1|data_quality_issue|missing_required_field|customers|C4|no name|0.00|2025-06-01 00:00:00
        G2|data_quality_issue|orphan_reference|order_items|I6|no product|0.00|2025-06-01 00:00:00
        G3|data_quality_issue|orphan_reference|order_items|I6|no product|0.00|2025-06-01 00:00:00
        G4|data_quality_issue|malformed_field|orders|O4|no date|0.00|2025-06-01 00:00:00
        G5|data_quality_issue|malformed_field|order_items|I7|below zero|0.00|2025-06-01 00:00:00
        G6|data_quality_issue|malformed_field|order_items|I2|below zero|0.00|2025-06-01 00:00:00
        G7|business_exception|missing_invoice|orders|O5|not billed|30.00|2025-06-01 00:00:00"""),
}


@pytest.fixture(scope="module")
def company(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("company"))
    for table, (columns, text) in EXTRACTS.items():
        rows = [[value or None for value in line.strip().split("|")] for line in text.strip().splitlines()]
        schema = ", ".join(f"{c} string" for c in columns.split())
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/raw_{table}.parquet")
    return folder


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_invoices_against_lines_shipments_and_terms(spark, company):
    got = dict(_rows(jobs.rec_invoice_checks(spark, company)))
    assert got == {"amount_ne_expected": 1, "expected_ne_lines": 1, "no_shipment": 1, "date_ne_ship": 2, "due_ne_terms": 1}


def test_payments_against_invoices(spark, company):
    got = dict(_rows(jobs.rec_payment_checks(spark, company)))
    assert got == {"unknown_invoice": 1, "paid_not_after_invoice": 1, "paid_after_due": 1, "amount_ne_invoice": 3, "status_not_posted": 1}


def test_shipments_against_orders(spark, company):
    assert dict(_rows(jobs.rec_shipment_checks(spark, company))) == {"late": 1, "not_after_order": 1, "qty_mismatch": 1}


def test_discounts_above_the_ceiling(spark, company):
    assert _rows(jobs.rec_discount_ceiling(spark, company)) == {("Strategic", 2, 1), ("Standard", 3, 0)}


def test_orders_invoices_and_payments_cover_each_other(spark, company):
    assert dict(_rows(jobs.rec_row_parity(spark, company))) == {
        "orders_total": 5, "invoices_total": 5, "payments_total": 4, "orders_without_invoice": 1,
        "orders_with_multiple_invoices": 1, "invoices_without_payment": 2, "invoices_with_multiple_payments": 1}


def test_repeated_and_missing_keys(spark, company):
    assert _rows(jobs.rec_unique_keys(spark, company)) == {
        ("customers", 0, 1, 1, 1), ("contracts", 0, 0, 0, 0), ("products", 0, 0, 0, 0), ("orders", 0, 1, 1, 0),
        ("order_items", 0, 0, 0, 0), ("shipments", 1, 0, 0, 0), ("invoices", 0, 0, 0, 0), ("payments", 0, 0, 0, 0)}


def test_truth_logged_twice(spark, company):
    assert _rows(jobs.rec_truth_duplicates(spark, company)) == {
        ("business_exception", "missing_invoice", 1, 1, 0), ("data_quality_issue", "malformed_field", 3, 3, 0),
        ("data_quality_issue", "missing_required_field", 1, 1, 0), ("data_quality_issue", "orphan_reference", 2, 1, 1)}


def test_quality_checks_against_planted_issues(spark, company):
    assert {tuple(r)[:7] + (None if r.recall is None else float(r.recall),) for r in
            jobs.quality_issue_evaluation(spark, company).collect()} == {
        ("duplicate_raw_row", "orders", 0, 1, 0, 0, 1, None), ("duplicate_raw_row", "invoices", 0, 0, 0, 0, 0, None),
        ("malformed_field", "order_items", 2, 1, 1, 1, 0, 0.5), ("malformed_field", "orders", 1, 0, 0, 1, 0, 0.0),
        ("missing_required_field", "customers", 1, 1, 1, 0, 0, 1.0), ("near_duplicate_customer", "customers", 0, 0, 0, 0, 0, None),
        ("orphan_reference", "order_items", 1, 1, 1, 0, 0, 1.0), ("orphan_reference", "invoices", 0, 0, 0, 0, 0, None)}


def test_value_shares(spark, company):
    got = {(r.value, r["rows"], r["share"]) for r in jobs.prof_value_share(spark, company).collect()}
    assert got == {("Strategic", 1, 0.3333), ("Standard", 2, 0.6667), ("North", 1, 0.3333), ("South", 2, 0.6667),
                   ("Equipment", 3, 0.75), ("Supplies", 1, 0.25), ("FC-A", 3, 0.75), ("FC-B", 1, 0.25),
                   ("30", 2, 0.6667), ("60", 1, 0.3333)}


def test_least_mean_median_and_most(spark, company):
    assert _rows(jobs.prof_group_describe(spark, company)) == {
        ("list_price", "Equipment", 3, 30.0, 60.0, 50.0, 100.0), ("list_price", "Supplies", 1, 2.5, 2.5, 2.5, 2.5),
        ("max_discount_pct", "Strategic", 1, 10.0, 10.0, 10.0, 10.0), ("max_discount_pct", "Standard", 2, 5.0, 12.5, 12.5, 20.0),
        ("sla_fulfillment_days", "Strategic", 1, 4.0, 4.0, 4.0, 4.0), ("sla_fulfillment_days", "Standard", 2, 2.0, 4.5, 4.5, 7.0),
        ("order_value", "Strategic", 2, 100.0, 105.0, 105.0, 110.0), ("order_value", "Standard", 3, 0.0, 55 / 3, 25.0, 30.0)}


def test_lines_per_order(spark, company):
    assert _rows(jobs.prof_lines_per_order(spark, company)) == {
        ("Strategic", 2, 1), ("Strategic", 1, 1), ("Standard", 1, 2), ("Standard", 0, 1)}


def test_centers_of_a_region(spark, company):
    assert _rows(jobs.prof_region_center_share(spark, company)) == {
        ("North", "FC-A", 2, 1.0), ("South", "FC-A", 1, 0.5), ("South", "FC-B", 1, 0.5)}


def test_contract_years(spark, company):
    got = {r.status: tuple(r)[1:] for r in jobs.prof_contract_years(spark, company).collect()}
    assert got == {"active": (2, *map(pytest.approx, (365 / 365.25, 548 / 365.25, 731 / 365.25))),
                   "expired": (1, *[pytest.approx(365 / 365.25)] * 3)}


def test_names_and_dates_of_the_masters(spark, company):
    assert {tuple(r)[:3] + tuple(str(t) for t in r[3:]) for r in jobs.prof_distinct_ratio(spark, company).collect()} == {
        ("customers", 3, 2, "2023-01-02 08:00:00", "2023-02-01 08:00:00"),
        ("products", 4, 4, "2023-01-01 07:00:00", "2023-01-04 07:00:00")}


def test_way_of_every_order(spark, company):
    day = dt.date
    got = {r.order_id: tuple(r)[3:] for r in jobs.order_to_cash_trace(spark, company).collect()}
    assert got == {
        "O1": (D("110.00"), day(2025, 3, 4), day(2025, 3, 4), D("110.00"), day(2025, 3, 20), D("110.00"), "paid", [], D("0.00")),
        # 2 % of 100 too much discount, half of 100 not shipped, 10 not billed
        "O2": (D("100.00"), day(2025, 3, 8), day(2025, 3, 8), D("90.00"), day(2025, 4, 8), D("90.00"), "paid",
               ["Duplicate payment", "Late fulfillment", "Overdue payment", "Partial shipment", "Unauthorized discount",
                "Underbilling"], D("62.00")),
        # the second invoice is one too many, and unpaid
        "O3": (D("25.00"), day(2025, 3, 3), day(2025, 3, 5), D("50.00"), day(2025, 3, 10), D("25.00"), "invoiced",
               ["Duplicate invoice", "Overdue payment"], D("50.00")),
        "O4": (D("0.00"), None, day(2025, 3, 6), D("5.00"), None, D("0.00"), "invoiced", ["Overdue payment"], D("5.00")),
        "O5": (D("30.00"), day(2025, 3, 9), None, D("0.00"), None, D("0.00"), "shipped", ["Missing invoice"], D("30.00"))}


def test_where_late_shipments_concentrate(spark, company):
    rows = jobs.exception_hotspots(spark, company).collect()
    assert len(rows) == 10 * (9 + 18)  # types, by single values and pairs that occur
    late = {tuple(r)[1:7]: (r.rate, r.lift) for r in rows if r.exception_type == "Late fulfillment"}
    assert late["customer_segment", "Strategic", None, None, 2, 1] == (0.5, 2.5)
    assert late["fulfillment_center", "FC-A", None, None, 3, 1] == (pytest.approx(1 / 3), pytest.approx(5 / 3))
    assert late["fulfillment_center", "none", None, None, 1, 0] == (0, 0)
    assert late["customer_segment", "Standard", "fulfillment_center", "FC-A", 1, 0] == (0, 0)
    assert late["payment_terms", "Net 30", "region", "North", 2, 1] == (0.5, 2.5)
    assert {r.lift for r in rows if r.exception_type == "Price mismatch"} == {None}
