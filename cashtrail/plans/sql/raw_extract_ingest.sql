, loaded AS (
    SELECT 'customers' AS table_name, COUNT(*) AS rows_loaded FROM raw_customers
    UNION ALL SELECT 'contracts', COUNT(*) FROM raw_contracts
    UNION ALL SELECT 'products', COUNT(*) FROM raw_products
    UNION ALL SELECT 'orders', COUNT(*) FROM raw_orders
    UNION ALL SELECT 'order_items', COUNT(*) FROM raw_order_items
    UNION ALL SELECT 'shipments', COUNT(*) FROM raw_shipments
    UNION ALL SELECT 'invoices', COUNT(*) FROM raw_invoices
    UNION ALL SELECT 'payments', COUNT(*) FROM raw_payments
    UNION ALL SELECT 'ground_truth', COUNT(*) FROM raw_ground_truth
)
SELECT table_name, rows_loaded FROM loaded
UNION ALL SELECT 'total', SUM(rows_loaded) FROM loaded
