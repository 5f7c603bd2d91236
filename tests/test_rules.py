"""Detection rules on small made-up core tables with edge rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from cashtrail.operators import detection as det
from cashtrail.params import RunParams

P = RunParams()


def _orders(spark, rows):
    return spark.createDataFrame(rows, "order_id string, customer_id string, contract_id string, order_date date, "
                                       "discount_pct_applied decimal(8,2), promised_ship_date date, "
                                       "order_status string, created_at timestamp_ntz")


def _order(oid, cust="C1", promised=dt.date(2026, 6, 5)):
    return (oid, cust, "K1", dt.date(2026, 6, 1), D("1.00"), promised, "confirmed", None)


def _items(spark, rows):
    return spark.createDataFrame(rows, "order_item_id string, order_id string, product_id string, "
                                       "quantity_ordered decimal(14,2), unit_price_at_order decimal(14,2), "
                                       "line_total decimal(16,2)")


def _ships(spark, rows):
    return spark.createDataFrame(rows, "shipment_id string, order_id string, fulfillment_center string, "
                                       "ship_date date, quantity_shipped decimal(14,2), status string")


def _invoices(spark, rows):
    return spark.createDataFrame(rows, "invoice_id string, order_id string, invoice_date date, "
                                       "invoice_amount decimal(16,2), expected_amount decimal(16,2), due_date date, "
                                       "status string")


def _payments(spark, rows):
    return spark.createDataFrame(rows, "payment_id string, invoice_id string, payment_date date, "
                                       "payment_amount decimal(16,2), status string")


def test_partial_shipment_two_shipments_and_rounding(spark):
    orders = _orders(spark, [_order("O1"), _order("O2")])
    items = _items(spark, [("I1", "O1", "P", D("3"), D("33.33"), D("100.00")),
                           ("I2", "O1", "P", D("0"), D("0"), D("0.01"))])
    ships = _ships(spark, [("S1", "O1", "FC", dt.date(2026, 6, 2), D("2"), "partial"),
                           ("S2", "O1", "FC", dt.date(2026, 6, 3), D("1"), "partial"),
                           ("S3", "O2", "FC", dt.date(2026, 6, 3), D("1"), "shipped")])  # O2 has no lines
    rows = det.detect_partial_shipment(det.shipment_value(ships, orders, det.line_totals(items))).collect()
    got = {r.source_record_id: r.gross_exposure for r in rows}
    # 100.01 * 1/3 = 33.336..., 100.01 * 2/3 = 66.673...
    assert got == {"S1": D("33.34"), "S2": D("66.67")}


def test_missing_invoice_one_row_per_ship_day(spark):
    orders = _orders(spark, [_order("O1"), _order("O2"), _order("O3")])
    items = _items(spark, [("I1", "O1", "P", D("1"), D("10"), D("10.00")),
                           ("I2", "O1", "P", D("1"), D("5"), D("5.00"))])
    ships = _ships(spark, [("S1", "O1", "FC", dt.date(2026, 6, 2), D("1"), "s"),
                           ("S2", "O1", "FC", dt.date(2026, 6, 2), D("1"), "s"),
                           ("S3", "O1", "FC", dt.date(2026, 8, 24), D("1"), "s"),
                           ("S4", "O1", "FC", dt.date(2026, 8, 25), D("1"), "s"),
                           ("S5", "O2", "FC", dt.date(2026, 6, 2), D("1"), "s"),
                           ("S6", "O3", "FC", dt.date(2026, 6, 2), D("1"), "s")])
    invoices = _invoices(spark, [("N1", "O3", dt.date(2026, 6, 2), D("1"), D("1"), dt.date(2026, 7, 2), "issued")])
    contracts = spark.createDataFrame([("K1", "C1", D("5.00"), 3, 30)], "contract_id string, customer_id string, "
                                      "max_discount_pct decimal(8,2), sla_fulfillment_days int, "
                                      "payment_terms_days int")
    values = det.order_value(orders, contracts, det.line_totals(items))
    rows = det.detect_missing_invoice(values, ships, invoices, P).collect()
    got = sorted((r.source_record_id, r.detected_date, r.gross_exposure) for r in rows)
    assert got == [("O1", dt.date(2026, 6, 9), D("15.00")), ("O1", dt.date(2026, 8, 31), D("15.00")),
                   ("O2", dt.date(2026, 6, 9), D("0.00"))]


def test_payment_rules_boundaries(spark):
    orders = _orders(spark, [_order("O1")])
    due = dt.date(2026, 7, 1)
    inv = _invoices(spark, [(f"N{i}", "O1", dt.date(2026, 6, 1), D("100.00"), D("100.00"), due, "issued")
                            for i in range(1, 7)] +
                    [("N7", "O1", dt.date(2026, 8, 1), D("100.00"), D("100.00"), dt.date(2026, 9, 30), "issued")])
    pays = _payments(spark, [
        ("A", "N1", due, D("100.00"), "posted"),                    # paid exactly on due: nothing
        ("B", "N2", dt.date(2026, 6, 20), D("40.00"), "posted"),     # part-paid before due: partial only
        ("C", "N3", dt.date(2026, 7, 5), D("40.00"), "posted"),      # part-paid after due: overdue balance
        ("D", "N4", dt.date(2026, 7, 5), D("100.00"), "posted"),     # paid in full late: overdue, recoverable 0
        ("E", "N6", dt.date(2026, 6, 5), D("60.00"), "posted"),
        ("F", "N6", dt.date(2026, 6, 6), D("60.00"), "posted"),      # two payments, overpaid by 20
    ])
    facts = det.invoice_facts(inv, pays, orders)
    partial = {r.source_record_id: r.gross_exposure for r in det.detect_partial_payment(facts).collect()}
    overdue = {r.source_record_id: (r.gross_exposure, r.estimated_recoverable, r.detected_date)
               for r in det.detect_overdue_payment(facts, P).collect()}
    dup = {r.source_record_id: r.gross_exposure for r in det.detect_duplicate_payment(facts).collect()}
    assert partial == {"N2": D("60.00")}
    assert overdue == {"N3": (D("60.00"), D("60.00"), dt.date(2026, 7, 5)),
                       "N4": (D("100.00"), D("0.00"), dt.date(2026, 7, 5)),
                       "N5": (D("100.00"), D("100.00"), due)}  # unpaid past the cut
    assert dup == {"N6": D("20.00")}
    assert not set(partial) & set(overdue)


def test_recurrence_window_edges(spark):
    base = dt.date(2026, 3, 1)
    rows = [("Late fulfillment", f"S{i}", "C1", base + dt.timedelta(days=d))
            for i, d in enumerate([0, 0, 30, 31, 61])]
    rows.append(("Underbilling", "N1", "C1", base))
    rows.append(("Late fulfillment", "S9", "C2", base))
    df = spark.createDataFrame(rows, "exception_type string, source_record_id string, customer_id string, "
                                     "detected_date date")
    got = {r.source_record_id: r.recurrence_count_30d for r in det.with_recurrence(df, 30).collect()}
    # Same-day peers count each other; exactly 30 days back counts, 31 does not.
    assert got == {"S0": 2, "S1": 2, "S2": 3, "S3": 2, "S4": 2, "N1": 1, "S9": 1}


def test_one_pass_invoice_rules_equal_separate_rules(spark, sf_small):
    from cashtrail.plans.pipeline import pipeline_for

    p = pipeline_for(spark, sf_small)
    facts = p.invoice_facts()
    one_pass = sorted(map(tuple, det.invoice_detections(facts, P).collect()))
    separate = []
    for name in det.INVOICE_RULES:
        separate += [tuple(r) for r in p.rule(name).select(*det.DETECTION_COLUMNS).collect()]
    assert one_pass == sorted(separate)
