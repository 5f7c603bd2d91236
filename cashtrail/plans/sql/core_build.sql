SELECT * FROM (
    SELECT 'customers' AS table_name, (SELECT COUNT(*) FROM stg_customers) AS staging_rows, (SELECT COUNT(*) FROM core_customers) AS core_rows
    UNION ALL SELECT 'contracts', (SELECT COUNT(*) FROM stg_contracts), (SELECT COUNT(*) FROM core_contracts)
    UNION ALL SELECT 'products', (SELECT COUNT(*) FROM stg_products), (SELECT COUNT(*) FROM core_products)
    UNION ALL SELECT 'orders', (SELECT COUNT(*) FROM stg_orders), (SELECT COUNT(*) FROM core_orders)
    UNION ALL SELECT 'order_items', (SELECT COUNT(*) FROM stg_order_items), (SELECT COUNT(*) FROM core_order_items)
    UNION ALL SELECT 'shipments', (SELECT COUNT(*) FROM stg_shipments), (SELECT COUNT(*) FROM core_shipments)
    UNION ALL SELECT 'invoices', (SELECT COUNT(*) FROM stg_invoices), (SELECT COUNT(*) FROM core_invoices)
    UNION ALL SELECT 'payments', (SELECT COUNT(*) FROM stg_payments), (SELECT COUNT(*) FROM core_payments)
)
