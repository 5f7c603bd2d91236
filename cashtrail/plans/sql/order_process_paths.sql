, events AS (
    SELECT order_id, order_date AS day, 1 AS step, 'ordered' AS event FROM core_orders
    UNION ALL SELECT order_id, ship_date, 2, 'shipped' FROM core_shipments
    UNION ALL SELECT order_id, invoice_date, 3, 'invoiced' FROM core_invoices
    UNION ALL SELECT i.order_id, p.payment_date, 4, 'paid' FROM core_payments p JOIN core_invoices i USING (invoice_id)
),
ways AS (SELECT order_id, string_agg(event, ' > ' ORDER BY day, step) AS path, MAX(day) - MIN(day) AS days FROM events GROUP BY 1),
found AS (
    SELECT COALESCE(s.order_id, i.order_id, d.source_record_id) AS order_id, SUM(d.estimated_recoverable) AS recoverable
    FROM dets d LEFT JOIN core_shipments s ON d.source_table = 'core.shipments' AND s.shipment_id = d.source_record_id
    LEFT JOIN core_invoices i ON d.source_table = 'core.invoices' AND i.invoice_id = d.source_record_id GROUP BY 1
)
SELECT path, COUNT(*) AS orders, COUNT(*) / (SELECT COUNT(*) FROM core_orders)::DOUBLE AS share, MEDIAN(days)::DOUBLE AS median_days,
       COUNT(recoverable) AS affected_orders, COALESCE(SUM(recoverable), 0)::DECIMAL(26,2) AS estimated_recoverable
FROM ways LEFT JOIN found USING (order_id) GROUP BY 1
