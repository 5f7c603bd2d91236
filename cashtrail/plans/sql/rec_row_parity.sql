, ic AS (SELECT o.order_id, COUNT(i.invoice_id) AS n FROM core_orders o LEFT JOIN core_invoices i USING (order_id) GROUP BY 1),
pc AS (SELECT i.invoice_id, COUNT(p.payment_id) AS n FROM core_invoices i LEFT JOIN core_payments p USING (invoice_id) GROUP BY 1)
SELECT * FROM (
    SELECT 'orders_total' AS check_name, (SELECT COUNT(*) FROM core_orders) AS value
    UNION ALL SELECT 'invoices_total', (SELECT COUNT(*) FROM core_invoices)
    UNION ALL SELECT 'payments_total', (SELECT COUNT(*) FROM core_payments)
    UNION ALL SELECT 'orders_without_invoice', (SELECT COUNT(*) FROM ic WHERE n = 0)
    UNION ALL SELECT 'orders_with_multiple_invoices', (SELECT COUNT(*) FROM ic WHERE n > 1)
    UNION ALL SELECT 'invoices_without_payment', (SELECT COUNT(*) FROM pc WHERE n = 0)
    UNION ALL SELECT 'invoices_with_multiple_payments', (SELECT COUNT(*) FROM pc WHERE n > 1)
)
