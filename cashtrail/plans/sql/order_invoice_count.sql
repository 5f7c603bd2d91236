SELECT o.order_id, o.customer_id, COUNT(i.invoice_id) AS invoice_count
FROM core_orders o LEFT JOIN core_invoices i ON i.order_id = o.order_id GROUP BY 1, 2
