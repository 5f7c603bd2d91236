, j AS (
    SELECT i.*, k.payment_terms_days, l.lines_total, s.first_ship
    FROM core_invoices i LEFT JOIN core_orders o USING (order_id)
    LEFT JOIN core_contracts k ON k.contract_id = o.contract_id
    LEFT JOIN (SELECT order_id, SUM(line_total) AS lines_total FROM core_order_items GROUP BY 1) l ON l.order_id = i.order_id
    LEFT JOIN (SELECT order_id, MIN(ship_date) AS first_ship FROM core_shipments GROUP BY 1) s ON s.order_id = i.order_id
)
SELECT * FROM (
    SELECT 'amount_ne_expected' AS check_name, COUNT(*) FILTER (WHERE invoice_amount <> expected_amount) AS violations FROM j
    UNION ALL SELECT 'expected_ne_lines', COUNT(*) FILTER (WHERE expected_amount <> COALESCE(lines_total, 0)) FROM j
    UNION ALL SELECT 'no_shipment', COUNT(*) FILTER (WHERE first_ship IS NULL) FROM j
    UNION ALL SELECT 'date_ne_ship', COUNT(*) FILTER (WHERE invoice_date <> first_ship) FROM j
    UNION ALL SELECT 'due_ne_terms', COUNT(*) FILTER (WHERE due_date <> invoice_date + payment_terms_days) FROM j
)
